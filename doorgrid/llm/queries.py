"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from doorgrid.llm.main_text import extract_main_text
from doorgrid.llm.manifest import fold, merkle_paths, record_digest
from doorgrid.llm.mixing import mix_sources
from doorgrid.llm.perplexity import judge_quality
from doorgrid.llm.pieces import Vocabulary, encode_pieces
from doorgrid.llm.ranked_search import best_documents
from doorgrid.llm.repeats import repeated_passages
from doorgrid.llm.scratch import scratch_path
from doorgrid.llm.secrets import judge_secrets
from doorgrid.llm.shingle_join import similar_groups
from doorgrid.llm.small_world import nearest_vectors
from doorgrid.llm.spot_signatures import fingerprint_documents
from doorgrid.llm.token_files import read_token_files, write_token_files
from doorgrid.llm.url_rules import judge_urls

#: Host, path and verdict of the standing url rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people found to be good and not toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def piece_vocabulary(folder: str | None = None) -> Vocabulary:
    """The SentencePiece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Vocabulary.from_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, and whether it is good enough to keep."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), trusted_documents(spark, data_dir))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again as a check."""
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), piece_vocabulary())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "draws")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, ends = batch.column("ids"), np.cumsum(pc.list_value_length(batch.column("ids")).to_numpy())
        flat = ids.flatten().to_numpy().astype("<u4")
        sums = [zlib.crc32(part.tobytes()) for part in np.split(flat, ends[:-1])]
        counts = np.diff(ends, prepend=0).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Writes all documents as token files, reads them back and gives length and checksum of each document's ids.

    ``folder`` holds the vocabulary, by default the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    files = scratch_path(spark)
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), files, vocabulary, end=2)
    return read_token_files(spark, files, _digest_ids, "n_tokens long, ids_crc32 long")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string in the documents that looks like a secret, and whether it is one."""
    return judge_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    found = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by four fifths or more."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url with the rule that decides on it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding, searched among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest, tried out on documents of which a fifth lost their capitals."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, record_digest(*kept, F.translate("text", UPPER, UPPER.lower())))
    leaves = documents.select("doc_id", "source", record_digest(*kept, F.col("text")).alias("leaf"), changed.alias("changed"))
    found = merkle_paths(leaves).withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path")))
    proof = F.sha2(F.array_join(F.transform("path", lambda run: F.concat(run["left"], run["right"])), ""), 256)
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", verified.alias("verified"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), 10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))

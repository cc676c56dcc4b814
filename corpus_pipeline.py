"""From raw documents to training tokens, in stages that each store their result.

``run(spark, data_dir)`` reads ``documents.parquet`` and ``labels.parquet`` in
``data_dir``. Each stage works on all that the stage before it kept. Ids may be
missing or repeated: what a stage decides holds for rows, told apart by all
their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from doorgrid.llm.mixing import mixed_documents
from doorgrid.llm.perplexity import judge_quality
from doorgrid.llm.pieces import encode_pieces
from doorgrid.llm.queries import piece_vocabulary, trusted_documents
from doorgrid.llm.scratch import stored
from doorgrid.llm.secrets import hide_secrets
from doorgrid.llm.shingle_join import similar_groups


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the whole row as ``doc_id``, and the given id as ``_given_id``. Only equal rows share a key."""
    key = F.xxhash64(*(part for c in docs.columns for part in (F.col(c), F.col(c).isNull())))  # the hash alone skips nulls
    return docs.select(key.alias("_key"), "*").withColumnsRenamed({"doc_id": "_given_id", "_key": "doc_id"})


def _unkeyed(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.drop("doc_id").withColumnRenamed("_given_id", "doc_id").select(columns)


def _recount(docs: DataFrame) -> DataFrame:
    """Makes ``n_chars``, if there is one, tell the length of the text as it is now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose perplexity shows that they are not ordinary text."""
    rows = _keyed(docs)
    trusted = trusted_documents(spark, data_dir).withColumnRenamed("doc_id", "_given_id")
    poor = judge_quality(rows, rows.select("doc_id", "_given_id").join(trusted, "_given_id", "left_semi")).where("not keep")
    return _unkeyed(rows.join(poor.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: of those with the smallest id, if any has one."""
    rows = _keyed(docs)
    groups = similar_groups(rows).select("doc_id", "component_id").distinct()
    members = groups.join(rows.select("doc_id", "_given_id").distinct(), "doc_id")
    first = F.min(F.struct(F.col("_given_id").isNull(), "_given_id", "doc_id"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.doc_id")
    return _unkeyed(rows.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts a mark in place of keys and tokens."""
    return _recount(hide_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes from each source its share, in shuffled shards; documents may repeat."""
    return _recount(_unkeyed(mixed_documents(_keyed(docs)), docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turns each document into the ids of its pieces."""
    return encode_pieces(docs, piece_vocabulary())


STAGES = [
    ("quality", drop_poor_text),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs

"""Mixing of sources to target weights.

Each source gets a target in words. Its documents are put in a random order,
as on a tape, and taken from the start of the tape until the target is met,
going round again if the source is smaller than its target. The tapes are cut
into blocks, and a splitting tree deals the blocks out to output shards: it
halves the shards again and again and draws, from a multivariate
hypergeometric distribution, how many of each source's blocks go to either
half. Each shard thus gets disjoint blocks, as many as any other, in a mix that
a random draw would have given. Inside its shard a document has a random place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from doorgrid.llm.batches import text_slices, word_counts
from doorgrid.llm.scratch import stored

MOST_REPEATS = 3
BLOCKS_PER_SHARD = 1000
#: There are so many shards that each gets about SHARD_WORDS words, some 250 MB, and never fewer than LEAST_SHARDS.
SHARD_WORDS, LEAST_SHARDS = 40_000_000, 64
#: Documents that are put in order together.
BUCKET_ROWS = 50_000


def cyclic_weights(sources: list[str | None], weights: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights in turn for the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[k % len(weights)] for k, s in enumerate(ordered)}


def targets(sizes: dict, weights: dict, most: float = MOST_REPEATS) -> dict:
    """Shares the sum of ``sizes`` by weight. None gets over ``most`` times its size; what is over goes to the others."""
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return out | {s: unit * weights[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def split_blocks(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """For each source the first block of each shard, and the end: an array of sources by ``shards + 1``."""
    counts = np.zeros((len(blocks), shards), np.int64)
    todo = [(0, shards, blocks.astype(np.int64))]
    while todo:
        first, n, have = todo.pop()
        if n == 1:
            counts[:, first] = have
            continue
        half = n // 2
        rng = np.random.default_rng([seed, first, n])
        part = rng.multivariate_hypergeometric(have, int(have.sum()) * half // n, method="marginals")
        todo += [(first, half, part), (first + half, n - half, have - part)]
    return np.concatenate([np.zeros((len(blocks), 1), np.int64), counts.cumsum(axis=1)], axis=1)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [word_counts(data, bounds) for _, data, bounds in text_slices(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]).astype(np.int64))], ["doc_id", "source", "size"]
        )


def _shard_of(block: str, shards: int) -> str:
    """SQL for the last of the ascending ``edges`` that is not above ``block``, found by halving the step."""
    steps = ", ".join(str(1 << k) for k in reversed(range(shards.bit_length())))
    return f"aggregate(array({steps}), 0, (at, step) -> if(coalesce(get(edges, at + step) <= {block}, false), at + step, at))"


def mix_sources(
    documents: DataFrame, weigh: Callable[[list], dict] = cyclic_weights, shard_words: int = SHARD_WORDS, least_shards: int = LEAST_SHARDS, seed: int = 17
) -> DataFrame:
    """What the mix takes of each document.

    Returns for each row of ``documents(doc_id, text, source)``: ``doc_id,
    source, size`` in words, ``source_size, target`` of its source, and
    ``draws``, one for each time that it is taken: ``shard``, ``place`` to sort
    by in the shard, and ``words``. The last draw from a source may take only a
    document's first words, so that the target is met to the word. Documents
    without words have no draws. A null source is a source too. Repeated rows
    are documents of their own. Equal input and seed give an equal mix.

    The plan holds a row for each source, with a number for each shard: mixes
    are made of named sources.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"))
    sizes = stored(texts.mapInArrow(_sizes, f"doc_id {kind}, source string, size long").withColumn("chance", F.xxhash64("doc_id", F.lit(seed))))

    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.sum(F.signum("size").cast("long")).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    total = {r["source"]: r["size"] for r in found}
    goal = targets(total, weigh(list(total)))
    shards = max(least_shards, -(-sum(total.values()) // shard_words))
    passes = np.array([goal[r["source"]] / max(1, r["size"]) for r in found])
    draws = np.ceil(passes * [r["rows"] for r in found]).astype(np.int64)
    block = max(1, -(-int(draws.sum()) // (shards * BLOCKS_PER_SHARD)))
    edges = split_blocks(-(-draws // block), shards, seed) if found else []
    plan = spark.createDataFrame(
        [(r["source"], r["size"], r["rows"], goal[r["source"]], int(-(-r["rows"] // BUCKET_ROWS)) or 1, e.tolist()) for r, e in zip(found, edges)],
        "from string, source_size long, source_rows long, target double, buckets int, edges array<long>",
    )

    rows = sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("from")))  # a row for each named source
    rows = rows.withColumn("bucket", F.pmod("chance", "buckets").cast("int"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("w"), F.sum(F.signum("size").cast("long")).alias("n"))
    starts = starts.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("w"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    before = Window.partitionBy("source", "bucket").orderBy("chance", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "words_before": F.coalesce(F.sum("size").over(before), F.lit(0)),
        "rows_before": F.coalesce(F.sum(F.signum("size").cast("long")).over(before), F.lit(0)),
    }).join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))

    # In round k of its source a document starts k * source_size + its own offset words along the tape.
    whole = "round(target) - k * source_size - w - words_before"
    draw = f"""transform(sequence(0, {MOST_REPEATS}), k -> struct(
        k, cast(least(size, greatest(0, {whole})) as long) as words,
        cast(floor((k * source_rows + n + rows_before) / {block}) as long) as block))"""
    shard = _shard_of("d.block % edges[size(edges) - 1]", shards)
    dealt = f"transform(filter({draw}, d -> d.words > 0), d -> struct({shard} as shard, xxhash64(doc_id, d.k, {seed}) as place, d.words as words))"
    return rows.select("doc_id", "source", "size", "source_size", "target", F.expr(dealt).alias("draws"))


def mixed_documents(documents: DataFrame, **plan) -> DataFrame:
    """The mix itself: a row of ``documents`` for each draw, in shards and in random order inside each.

    ``plan`` are arguments of ``mix_sources``. Rows that share a ``doc_id`` are
    drawn alike.
    """
    draws = mix_sources(documents, **plan).where("size(draws) > 0").dropDuplicates(["doc_id"])
    draws = draws.select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.explode("draws").alias("_draw"))
    first_words = r"array_join(slice(split(regexp_replace(text, '^[ \\t-\\r]+', ''), '[ \\t-\\r]+'), 1, cast(_draw.words as int)), ' ')"
    rows = documents.join(draws, documents["doc_id"].eqNullSafe(draws["_id"]))
    rows = rows.withColumn("text", F.when(F.col("_draw.words") == F.col("_size"), F.col("text")).otherwise(F.expr(first_words)))
    return rows.repartition("_draw.shard").sortWithinPartitions("_draw.shard", "_draw.place").select(documents.columns)

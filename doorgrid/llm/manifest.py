"""A Merkle manifest of a dataset: one root that changes with any value of any row.

Rows are the leaves of one tree for each source, in ascending order of id; the
roots of these trees, ordered by source, are the leaves of a tree above them.
Every 16 neighbours are hashed into the node above.

Where a leaf stands follows from counting, not from sorting: the ids of a source
are kept as bitmaps of 1,024 ids with counts of the bits before each word, so an
id's rank is one lookup and one popcount. From then on a node's place is a number,
and each level up is a grouping by that number without its last four bits, which
names the slot that the node fills.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from doorgrid.llm.scratch import stored

#: Neighbours hashed into one node: 2 to the power of SHIFT.
SHIFT = 4
WIDTH = 1 << SHIFT
#: A bitmap covers WORDS words of 64 ids.
WORDS = 16


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts one after another, as lowercase hex."""
    return F.sha2(F.concat(*texts), 256)


def record_digest(*values: Column) -> Column:
    """Hash of a row. Each value counts as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the neighbours on its way up."""
    return F.aggregate(path, leaf, lambda node, run: digest(run["left"], node, run["right"]))


def _beside(slots: Column, slot: Column) -> Column:
    """What stands left and right of a slot in its run."""
    return F.struct(
        F.array_join(F.slice(slots, 1, slot), "").alias("left"),
        F.array_join(F.slice(slots, slot + 2, WIDTH), "").alias("right"),
    )


def _no_path() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def rank_directory(ids: DataFrame) -> DataFrame:
    """For each block of ids in a tree: ``words``, the ids ``before`` each word, and the tree's ``total``.

    Of ``ids(tree, id)``; repeated ids count once. Counts are summed in blocks of
    blocks first, so no task sees all blocks of a large tree.
    """
    word = F.shiftright("id", 6).bitwiseAND(WORDS - 1)
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    bitmaps = ids.groupBy("tree", F.shiftright("id", 10).alias("block")).agg(
        *(F.bit_or(F.when(word == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in range(WORDS))
    )
    counts = [F.bit_count(f"w{w}").cast("long") for w in range(WORDS)]
    before = [reduce(Column.__add__, counts[:w], F.lit(0).cast("long")) for w in range(WORDS)]
    blocks = bitmaps.select(
        "tree", "block", F.shiftright("block", 10).alias("part"), F.array(*(f"w{w}" for w in range(WORDS))).alias("words"),
        F.array(*before).alias("inside"), (before[-1] + counts[-1]).alias("n"),
    )
    earlier = (Window.unboundedPreceding, -1)
    parts = blocks.groupBy("tree", "part").agg(F.sum("n").alias("n")).select(
        F.col("tree").alias("part_tree"), F.col("part").alias("its_part"),
        F.coalesce(F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("parts_before"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"),
    )
    inner = F.coalesce(F.sum("n").over(Window.partitionBy("tree", "part").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    placed = blocks.withColumn("blocks_before", inner).join(
        parts, F.col("tree").eqNullSafe(F.col("part_tree")) & (F.col("part") == F.col("its_part"))
    )
    start = F.col("parts_before") + F.col("blocks_before")
    return placed.select("tree", "block", "words", F.transform("inside", lambda n: n + start).alias("before"), "total")


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves(tree, id, ...)`` with the ``place`` of each id among those of its tree, from 0, and their ``total``."""
    directory = rank_directory(leaves.where("id is not null").select("tree", "id")).withColumnsRenamed({"tree": "its_tree", "block": "its_block"})
    same = F.col("tree").eqNullSafe(F.col("its_tree")) & (F.shiftright("id", 10) == F.col("its_block"))
    word = (F.shiftright("id", 6).bitwiseAND(WORDS - 1) + 1).cast("int")
    lower = F.expr("~shiftleft(-1L, cast(id & 63 as int))")
    place = F.element_at("before", word) + F.bit_count(F.element_at("words", word).bitwiseAND(lower))
    return leaves.join(directory, same, "left").select(*leaves.columns, place.alias("place"), "total")


def _runs(nodes: DataFrame) -> DataFrame:
    """Puts each node of ``nodes(tree, place, node, total)`` into its slot of the run above.

    A run of the only node of a tree is that node itself.
    """
    slot = F.col("place").bitwiseAND(WIDTH - 1)
    filled = nodes.groupBy("tree", F.shiftright("place", SHIFT).alias("place")).agg(
        *(F.min(F.when(slot == s, F.col("node"))).alias(f"s{s}") for s in range(WIDTH)), F.max("total").alias("below")
    )
    slots = F.array_compact(F.array(*(f"s{s}" for s in range(WIDTH))))
    above = F.shiftright(F.col("below") + WIDTH - 1, SHIFT)
    return filled.select("tree", "place", slots.alias("slots"), "below", above.alias("total")).withColumn(
        "node", F.when(F.col("below") == 1, F.col("slots")[0]).otherwise(digest(F.array_join("slots", "")))
    )


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs of all trees, level by level, each stored."""
    levels = [stored(_runs(nodes))]
    most = levels[0].agg(F.max("total")).first()[0] or 1
    while most > 1:
        levels.append(stored(_runs(levels[-1].where("total > 1"))))
        most = -(-most // WIDTH)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (runs.where("total = 1").select("tree", F.col("node").alias("top")) for runs in levels))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs with the way from each to the end of ``tops(tree, top, path)``, which begins where its tree ends."""
    tops = tops.withColumnsRenamed({"tree": "its_tree"})
    found = None
    for runs in reversed(levels):
        ended = runs.where("total = 1").join(tops, F.col("tree").eqNullSafe(F.col("its_tree"))).drop("its_tree")
        if found is not None:
            above = found.select(F.col("tree").alias("its_tree"), F.col("place").alias("its_place"), F.col("slots").alias("its_slots"), "top", F.col("path").alias("rest"))
            way = F.concat(F.array(_beside(F.col("its_slots"), F.col("place").bitwiseAND(WIDTH - 1).cast("int"))), "rest")
            same = F.col("tree").eqNullSafe(F.col("its_tree")) & (F.shiftright("place", SHIFT) == F.col("its_place"))
            ended = ended.unionByName(runs.where("total > 1").join(above, same).select(*runs.columns, "top", way.alias("path")))
        found = ended
    return found


def _in_order(tops: DataFrame) -> DataFrame:
    """``tops(tree, top)`` with their places by tree, null first, counted partition by partition."""
    order = F.col("tree").asc_nulls_first()
    dealt = stored(tops.repartitionByRange(order).sortWithinPartitions(order).select(
        "tree", "top", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row")
    ))
    sizes = dealt.groupBy("part").agg(F.count("*").alias("n"))  # one row for each partition
    ahead = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select(F.col("part"), ahead.alias("ahead"), F.sum("n").over(Window.partitionBy()).alias("total"))
    return dealt.join(sizes, "part").select("tree", "top", (F.col("row") + F.col("ahead")).alias("place"), "total")


def merkle_paths(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot, root`` and ``path`` to ``leaves(doc_id, source, leaf, ...)``.

    ``path`` holds, from the leaf to the root, what stands left and right of the
    node in each run, so ``fold(leaf, path)`` gives the root back. A source may be
    null. Rows without an id have no place in the manifest: their paths and roots
    are null. Where rows share source and id, the smallest leaf stands for them, so
    exact copies have the same path and other contents don't lead to the root.
    """
    own = leaves.columns
    rows = stored(leaves.select(F.struct(*own).alias("row"), F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("id"), F.col("leaf").alias("node")))
    rows = stored(ranked(rows))
    levels = _levels(rows.where("id is not null").select("tree", "place", "node", "total"))
    tops = _in_order(_tops(levels))
    upper = _levels(tops.select(F.lit("").alias("tree"), "place", F.col("top").alias("node"), "total"))
    root = _tops(upper).first()
    ends = _with_paths(upper, upper[0].sparkSession.createDataFrame([("", "")], "tree string, top string").withColumn("path", _no_path()))
    ends = ends.select(F.col("place").alias("its_place"), "slots", "below", "path")
    tops = tops.join(ends, F.shiftright("place", SHIFT) == F.col("its_place")).select("tree", "top", _from_slot().alias("path"))
    found = stored(_with_paths(levels, tops)).select(F.col("tree").alias("its_tree"), F.col("place").alias("its_place"), "slots", "below", "top", "path")
    same = F.col("tree").eqNullSafe(F.col("its_tree")) & (F.shiftright("place", SHIFT) == F.col("its_place"))
    return rows.join(found, same, "left").select(
        "row.*", F.col("top").alias("subroot"), F.when(F.col("top").isNotNull(), F.lit(root["top"] if root else None)).alias("root"), _from_slot().alias("path")
    )


def _from_slot() -> Column:
    """The path of a run, and before it what stands beside the node in it, if it isn't a tree's only one."""
    first = F.array(_beside(F.col("slots"), F.col("place").bitwiseAND(WIDTH - 1).cast("int")))
    return F.when(F.col("below") > 1, F.concat(first, F.col("path"))).otherwise(F.col("path"))

"""List numbers that stay with a list from one cut to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.ranking import list_label, rank_within
from doorgrid.sources.storage import stored


def continued_lists(before: DataFrame, after: DataFrame) -> DataFrame:
    """``geo, old, new``: for each old list, the new one that continues it.

    Both have ``id, geo, final_turf``. Pairs are taken by shared members, most first, then
    by keys, and each list only once. A pair that comes first among those of both
    its lists can be taken at once, so a few rounds settle all areas together.
    """
    shared = before.select("id", "geo", F.col("final_turf").alias("old")).join(
        after.select("id", "geo", F.col("final_turf").alias("new")), ["id", "geo"]).groupBy("geo", "old", "new").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = stored(shared.select("geo", F.struct(-F.col("n"), "old", "new").alias("pair")))
    taken = None
    while not pairs.isEmpty():
        firsts = [pairs.groupBy("geo", f"pair.{side}").agg(F.min("pair").alias("pair")).select("geo", "pair") for side in ("old", "new")]
        now = stored(firsts[0].join(firsts[1], ["geo", "pair"]).select("geo", "pair.old", "pair.new"))
        taken = now if taken is None else taken.unionByName(now)
        for side in ("old", "new"):
            gone = now.select(F.col("geo").alias("_geo"), F.col(side).alias("_list"))
            pairs = pairs.join(gone, (F.col("geo") == F.col("_geo")) & (F.col(f"pair.{side}") == F.col("_list")), "left_anti")
        pairs = stored(pairs)
    return taken if taken is not None else pairs.select("geo", "pair.old", "pair.new")


def keep_numbers(before: DataFrame, after: DataFrame, max_zoom: int = 14) -> DataFrame:
    """``id, geo, final_turf, final_turf_size, list_number, kept`` of every member of a new list.

    Both frames are final lists. A list that continues an old one keeps its
    label; the others are numbered on after the area's highest old number,
    largest first.
    """
    lists = ["geo", "final_turf"]
    old = before.where("final_list_number is not null").select(*lists, "final_list_number").distinct()
    new = stored(after.where("final_list_number is not null").select("id", *lists, "final_turf_size"))
    number = F.expr("cast(substring(final_list_number, length(geo) + 4) as bigint)")
    highest = old.groupBy("geo").agg(F.max(number).alias("highest"))
    continued = continued_lists(before.where("final_list_number is not null"), new).join(
        old.select("geo", F.col("final_turf").alias("old"), "final_list_number"), ["geo", "old"])
    continued = stored(continued.select("geo", F.col("new").alias("final_turf"), F.col("final_list_number").alias("list_number")))
    others = new.select(*lists, "final_turf_size").distinct().join(continued, lists, "left_anti")
    ranked = rank_within(others, "geo", "final_turf_size", "final_turf", max(1, max_zoom - 3)).join(highest, "geo", "left")
    added = ranked.withColumn("rank", F.col("rank") + F.coalesce("highest", F.lit(0))).select(*lists, list_label("geo", "rank").alias("list_number"))
    labels = continued.withColumn("kept", F.lit(True)).unionByName(added.withColumn("kept", F.lit(False)))
    return new.join(labels, lists).select("id", *lists, "final_turf_size", "list_number", "kept")

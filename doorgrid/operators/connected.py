"""Merging undersized turfs as a whole into turfs that they touch.

Turfs are nodes of a graph whose edges join tiles with a common piece of border,
also across zoom levels. Undersized groups are contracted along these edges in rounds:
every group names the edge it would merge along first, and edges that both their
groups name are merged. So each group takes part in one merge a round, sizes are
always current, and some edge is merged in every round until none is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.geo import tile_key, tile_x, tile_y
from doorgrid.sources.storage import stored


def touching_turfs(turfs: DataFrame, min_zoom: int = 9) -> DataFrame:
    """``geo, a, b`` with ``a < b``: turfs of ``turfs(geo, turf)`` whose tiles share a piece of border.

    The tile next to one side of a turf lies in the neighbour there if that is
    as large or larger; smaller neighbours find the turf from their side.
    """
    side = F.explode(F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)))))
    zoom = F.length("turf")
    beside = turfs.select("geo", "turf", tile_x("turf").alias("x"), tile_y("turf").alias("y"), side.alias("side")).select(
        "geo", "turf", (F.col("x") + F.col("side.dx")).alias("x"), (F.col("y") + F.col("side.dy")).alias("y"))
    last = F.pow(F.lit(2.0), zoom)
    beside = beside.where((F.col("x") >= 0) & (F.col("y") >= 0) & (F.col("x") < last) & (F.col("y") < last))
    keys = beside.select("geo", "turf", tile_key(F.col("x"), F.col("y"), zoom).alias("key"))
    holders = keys.select("geo", "turf", F.explode(F.transform(F.sequence(F.lit(min_zoom), zoom), lambda z: F.substring("key", F.lit(1), z))).alias("other"))
    found = holders.join(turfs.select("geo", F.col("turf").alias("other")), ["geo", "other"])
    return found.select("geo", F.least("turf", "other").alias("a"), F.greatest("turf", "other").alias("b")).distinct()


def connected_groups(sizes: DataFrame, small_below: int = 10, recipient_max: int = 40, min_zoom: int = 9) -> DataFrame:
    """``geo, turf, final_turf`` for every turf of ``sizes(geo, turf, n)``.

    Groups below ``small_below`` join a touching group of at most
    ``recipient_max``, the one with which they stay smallest. In the end none
    touches such a group. ``final_turf`` is the group's largest turf.
    """
    groups = stored(sizes.select("geo", "turf", F.col("turf").alias("group"), "n"))
    links = touching_turfs(groups.select("geo", "turf"), min_zoom)
    while True:
        links = stored(links)
        total = groups.groupBy("geo", "group").agg(F.sum("n").alias("n"))
        ends = links.join(total.select("geo", F.col("group").alias("a"), F.col("n").alias("na")), ["geo", "a"]).join(
            total.select("geo", F.col("group").alias("b"), F.col("n").alias("nb")), ["geo", "b"])
        open_ = ends.where((F.least("na", "nb") < small_below) & (F.greatest("na", "nb") <= recipient_max)).select(
            "geo", F.struct((F.col("na") + F.col("nb")).alias("n"), "a", "b").alias("edge"))
        named = open_.select("geo", "edge", F.explode(F.array("edge.a", "edge.b")).alias("group")).groupBy("geo", "group").agg(
            F.min("edge").alias("edge"))
        merged = stored(named.groupBy("geo", "edge").agg(F.count(F.lit(1)).alias("by")).where("by = 2").select(
            "geo", F.col("edge.a").alias("into"), F.col("edge.b").alias("group")))
        if merged.isEmpty():
            break
        groups = stored(groups.join(merged, ["geo", "group"], "left").select(
            "geo", "turf", F.coalesce("into", "group").alias("group"), "n"))
        for end in ("a", "b"):
            moved = merged.select("geo", F.col("group").alias(end), "into")
            links = links.join(moved, ["geo", end], "left").withColumn(end, F.coalesce("into", end)).drop("into")
        links = links.where("a != b").select("geo", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    largest = groups.groupBy("geo", "group").agg(F.min(F.struct(-F.col("n"), F.col("turf").alias("turf")))["turf"].alias("final_turf"))
    return groups.join(largest, ["geo", "group"]).select("geo", "turf", "final_turf")

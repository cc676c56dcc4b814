"""The cut into tiles whose turfs come closest to a size range.

Among all ways to cut an area into tiles, the best one follows from the finest tiles
upward: a tile is either one turf, or it is cut as its four children are cut best,
whichever misses the range by less in total. So each level is one grouping of the level
below, and the whole choice takes a single shuffle: all tiles under one coarsest tile
lie together, which are at most ``4 ** (max_zoom - min_zoom)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.operators.cut import finest_tiles


def best_range_tiles(tiles: DataFrame, low: int, high: int, min_zoom: int, max_zoom: int) -> DataFrame:
    """``geo, turf``: the tiles of the best cut of ``tiles(geo, quadkey, n)``.

    A turf of fewer than ``low`` or more than ``high`` members misses by the
    difference. Where cuts tie, tiles stay whole.
    """

    def miss(n: Column) -> Column:
        return F.greatest(low - n, n - high, F.lit(0).cast("long"))

    cut = tiles.select(
        "geo", F.substring("quadkey", 1, min_zoom).alias("root"), F.col("quadkey").alias("tile"), "n",
        miss(F.col("n")).alias("miss"), F.array("quadkey").alias("turfs"),
    ).repartition("geo", "root")
    for zoom in range(max_zoom - 1, min_zoom - 1, -1):
        above = cut.groupBy("geo", "root", F.substring("tile", 1, zoom).alias("tile")).agg(
            F.sum("n").alias("n"), F.sum("miss").alias("below"), F.flatten(F.collect_list("turfs")).alias("turfs"))
        whole = miss(F.col("n"))
        cut = above.select("geo", "root", "tile", "n", F.least(whole, F.col("below")).alias("miss"),
                           F.when(F.col("below") < whole, F.col("turfs")).otherwise(F.array("tile")).alias("turfs"))
    return cut.select("geo", F.explode("turfs").alias("turf"))


def best_range_cut(universe: DataFrame, low: int = 10, high: int = 20, min_zoom: int = 8, max_zoom: int = 18) -> DataFrame:
    """``universe`` with the ``zoom`` and ``turf`` of the best cut; both NULL without an area or a key."""
    tiles = finest_tiles(universe)
    turfs = best_range_tiles(tiles, low, high, min_zoom, max_zoom)
    zooms = F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom")
    prefixes = tiles.select("geo", "quadkey", zooms).withColumn("turf", F.expr("substring(quadkey, 1, zoom)"))
    return universe.join(prefixes.join(turfs, ["geo", "turf"]), ["geo", "quadkey"], "left")

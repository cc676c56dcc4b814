"""Canvass launch points and door lists.

A launch point is the centre of a first-stage turf tile, ranked within its
area by target density (targets per finest tile, so tiles of different levels
compare). A door list holds the targets nearest to a point in the same area,
in any turf; lists of different points may share doors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.functions.geo import tile_center, valid_coordinates
from doorgrid.functions.ranking import rank_within
from doorgrid.operators.nearest import nearest_k


def _tiles(assigned: DataFrame, max_zoom: int) -> DataFrame:
    tiles = (
        assigned.where(F.col("geo").isNotNull() & F.col("turf").isNotNull())
        .groupBy("geo", F.col("turf").alias("tile"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    zoom = F.length("tile")
    density = (F.col("n") * F.pow(F.lit(4.0), zoom - max_zoom)).cast("double")
    return tiles.withColumn("density", density)


def _with_centre(df: DataFrame) -> DataFrame:
    lat, lon = tile_center("tile")
    return df.withColumn("lat", lat).withColumn("lon", lon)


def launch_points(assigned: DataFrame, max_zoom: int = 14) -> DataFrame:
    """``(geo, tile, n, density, rank, lat, lon)`` for every first-stage turf tile.

    Ranked within the area by density, highest first, then tile key.
    """
    ranked = rank_within(_tiles(assigned, max_zoom), "geo", "density", "tile",
                         max(1, max_zoom - 3))
    return _with_centre(ranked).select("geo", "tile", "n", "density", "rank", "lat", "lon")


def top_launch_points(assigned: DataFrame, top_n: int, max_zoom: int = 14) -> DataFrame:
    """The ``top_n`` densest launch points of each area.

    A ``row_number`` filter that Spark plans with a partial per-group limit
    before the shuffle, so a large area never sends all its tiles to one task.
    """
    w = Window.partitionBy("geo").orderBy(F.col("density").desc(), F.col("tile").asc())
    ranked = (
        _tiles(assigned, max_zoom)
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= top_n)
    )
    return _with_centre(ranked).select("geo", "tile", "n", "density", "rank", "lat", "lon")


def nearest_doors(points: DataFrame, doors: DataFrame, k: int = 40,
                  point_key: tuple[str, ...] = ("geo", "tile")) -> DataFrame:
    """The ``k`` doors nearest each point of the same area.

    ``points`` has ``point_key`` columns (``geo`` among them) and ``lat``,
    ``lon``; ``doors`` has ``id, geo, lat, lon``. Returns the point key plus
    ``id, door_rank, dist_mm``, ranks 1..k by distance then smaller id.
    """
    extra = [c for c in point_key if c != "geo"]
    qid = F.struct(*[F.col(c) for c in extra]) if extra else F.lit(0)
    queries = points.where(valid_coordinates("lat", "lon") & F.col("geo").isNotNull()).select(
        "geo", qid.alias("qid"), "lat", "lon"
    )
    cands = doors.where(valid_coordinates("lat", "lon")).select(
        "geo", F.col("id").alias("cid"), "lat", "lon"
    )
    found = nearest_k(queries, cands, k)
    return found.select(
        "geo", *[F.col(f"qid.{c}").alias(c) for c in extra],
        F.col("cid").alias("id"), F.col("rank").alias("door_rank"), "dist_mm",
    )

"""Door lists of staging locations that have room for a limited number of doors.

Doors and locations both prefer the nearest. Taking all pairs in order of
distance would give each door the nearest location that still has room. The
same lists come from offers: every door asks its nearest location, a full
location keeps its nearest doors, and those sent away ask their next choice,
until nobody is sent away. So only a few pairs are ever made for each door.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.functions.geo import valid_coordinates
from doorgrid.operators.nearest import nearest_k
from doorgrid.sources.storage import checkpoint

FIRST_CHOICES = 4


def _choices(doors: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """Each door's ``k`` nearest locations as a sorted array of ``dist_mm, location_id``."""
    found = nearest_k(doors, places.select("geo", F.col("location_id").alias("cid"), "lat", "lon"), k)
    options = F.sort_array(F.collect_list(F.struct("dist_mm", F.col("cid").alias("location_id"))))
    return found.groupBy(F.col("qid").alias("id"), "geo").agg(options.alias("options")).withColumn("k", F.lit(k))


def _offers(choices: DataFrame, last: DataFrame) -> DataFrame:
    """Each door with its first choice that would still take it; without one ``location_id`` is NULL.

    ``last`` has the last door, as ``dist_mm, id``, that each full location keeps.
    """
    options = choices.select("id", "geo", F.inline("options"))
    open_ = options.join(last, "location_id", "left").where(
        F.col("last").isNull() | (F.struct("dist_mm", "id") <= F.col("last")))
    first = open_.groupBy("id").agg(F.min(F.struct("dist_mm", "location_id")).alias("to"))
    return choices.join(first, "id", "left").select("id", "geo", "options", "k", "to.location_id", "to.dist_mm")


def capacity_lists(doors: DataFrame, places: DataFrame) -> DataFrame:
    """``location_id, door_rank, id, dist_mm``: each door on the list of one location of its area.

    ``doors`` has ``id, geo, lat, lon``, ``places`` has ``location_id, geo,
    lat, lon`` and ``room``, the most doors it takes. A door is left out only
    if every location of its area is full with nearer doors.
    """
    places = checkpoint(places.where(F.col("geo").isNotNull() & valid_coordinates("lat", "lon") & (F.col("room") > 0)))
    queries = doors.select("geo", F.col("id").alias("qid"), "lat", "lon")
    most = places.agg(F.max("room")).first()[0] or 0
    choices = checkpoint(_choices(queries, places, FIRST_CHOICES))
    last = checkpoint(places.select("location_id", F.lit(None).cast("struct<dist_mm:bigint,id:bigint>").alias("last")))
    by_distance = Window.partitionBy("location_id").orderBy("dist_mm", "id")
    while True:
        offers = _offers(choices, last)
        # The limit is the same for all, so that it applies before the shuffle, too.
        kept = offers.where("location_id is not null").select("location_id", "dist_mm", "id").withColumn(
            "door_rank", F.row_number().over(by_distance).cast("long")).where(F.col("door_rank") <= most)
        full = kept.join(places.select("location_id", "room"), "location_id").where(F.col("door_rank") == F.col("room"))
        now = checkpoint(last.select("location_id", F.col("last").alias("before")).join(
            full.select("location_id", F.struct("dist_mm", "id").alias("last")), "location_id", "left"))
        last = now.select("location_id", "last")
        if not now.where(~F.col("last").eqNullSafe(F.col("before"))).isEmpty():
            continue
        # Doors without a taker look further, unless all that is further off is full with nearer doors.
        reach = places.join(last, "location_id").groupBy("geo").agg(
            F.max(F.coalesce("last.dist_mm", F.lit(2**62))).alias("reach"))
        further = offers.where(F.col("location_id").isNull() & (F.size("options") == F.col("k"))).join(reach, "geo").where(
            F.element_at("options", -1)["dist_mm"] <= F.col("reach")).select("id", "k")
        further = checkpoint(further)
        k = further.agg(F.max("k")).first()[0]
        if k is None:
            return kept
        more = _choices(queries.join(further.select(F.col("id").alias("qid")), "qid", "left_semi"), places, 4 * k)
        choices = checkpoint(choices.join(further, "id", "left_anti").unionByName(more))

"""Reports over the final lists, for choosing parameters and checking results.

All of them are aggregates over turf-level or target-level rows; none keeps a
whole area or turf in one task except where a per-group result is the point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.functions.geo import haversine_m, tile_bounds, to_mm, valid_coordinates


def _turf_sizes(df: DataFrame, turf_col: str) -> DataFrame:
    return (
        df.where(F.col("geo").isNotNull() & F.col(turf_col).isNotNull())
        .groupBy("geo", turf_col)
        .agg(F.count(F.lit(1)).alias("size"))
    )


def turf_size_summary(final: DataFrame) -> DataFrame:
    """Per area: targets, turfs before and after the merge, size ranges, unlisted."""
    per_geo = final.where(F.col("geo").isNotNull()).groupBy("geo").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("final_turf").isNull()).alias("unlisted"),
    )
    cut = _turf_sizes(final, "turf").groupBy("geo").agg(
        F.count(F.lit(1)).alias("turfs_cut"), F.min("size").alias("min_cut"),
        F.max("size").alias("max_cut"),
    )
    fin = _turf_sizes(final, "final_turf").groupBy("geo").agg(
        F.count(F.lit(1)).alias("turfs_final"), F.min("size").alias("min_final"),
        F.max("size").alias("max_final"),
    )
    out = per_geo.join(cut, "geo", "left").join(fin, "geo", "left")
    return out.select(
        "geo", "targets",
        F.coalesce("turfs_cut", F.lit(0)).cast("long").alias("turfs_cut"),
        F.coalesce("turfs_final", F.lit(0)).cast("long").alias("turfs_final"),
        "min_cut", "max_cut", "min_final", "max_final", F.col("unlisted").cast("long"),
    )


def turf_size_histogram(final: DataFrame) -> DataFrame:
    """How many turfs of each size exist before ('cut') and after ('final') the merge."""
    parts = []
    for stage, col in (("cut", "turf"), ("final", "final_turf")):
        parts.append(
            _turf_sizes(final, col).groupBy("size").agg(F.count(F.lit(1)).alias("turfs"))
            .select(F.lit(stage).alias("stage"), "size", "turfs")
        )
    out = parts[0].unionByName(parts[1])
    return out.select("stage", F.col("size").cast("long"), F.col("turfs").cast("long"),
                      (F.col("size") * F.col("turfs")).cast("long").alias("targets"))


def small_turf_report(merged: DataFrame, small_below: int = 10) -> DataFrame:
    """For each small first-stage turf: members moved, stayed, unlisted, recipients."""
    small = merged.where(
        F.col("geo").isNotNull() & F.col("turf").isNotNull() & (F.col("turf_size") < small_below)
    )
    moved = F.col("final_turf").isNotNull() & (F.col("final_turf") != F.col("turf"))
    return small.groupBy("geo", "turf").agg(
        F.first("turf_size").alias("turf_size"),
        F.count_if(moved).alias("moved"),
        F.count_if(F.col("final_turf") == F.col("turf")).alias("stayed"),
        F.count_if(F.col("final_turf").isNull()).alias("unlisted"),
        F.count_distinct(F.when(moved, F.col("final_turf"))).alias("recipients"),
    ).select("geo", "turf", F.col("turf_size").cast("long"), F.col("moved").cast("long"),
             F.col("stayed").cast("long"), F.col("unlisted").cast("long"),
             F.col("recipients").cast("long"))


def unlisted_targets(final: DataFrame) -> DataFrame:
    """Targets on no list, with why: no key, no area, or no eligible recipient."""
    reason = (
        F.when(F.col("quadkey").isNull(), "no_key")
        .when(F.col("geo").isNull(), "no_geo")
        .otherwise("no_recipient")
    )
    return final.where(F.col("final_list_number").isNull()).select("id", "geo", reason.alias("reason"))


def oversized_turfs(final: DataFrame, turf_max: int = 40) -> DataFrame:
    """Final turfs above ``turf_max`` members, with how many came from other turfs."""
    grouped = final.where(F.col("geo").isNotNull() & F.col("final_turf").isNotNull()).groupBy(
        "geo", "final_turf"
    ).agg(
        F.count(F.lit(1)).alias("final_turf_size"),
        F.count_if(~F.col("turf").eqNullSafe(F.col("final_turf"))).alias("received"),
    )
    return grouped.where(F.col("final_turf_size") > turf_max).select(
        "geo", "final_turf", F.col("final_turf_size").cast("long"),
        F.length("final_turf").cast("int").alias("zoom"), F.col("received").cast("long"),
        (F.col("final_turf_size") - F.col("received")).cast("long").alias("first_size"),
    )


def turf_extents(final: DataFrame) -> DataFrame:
    """Bounding box and its diagonal for each final turf's located members."""
    located = final.where(
        F.col("geo").isNotNull() & F.col("final_turf").isNotNull() & valid_coordinates("lat", "lon")
    )
    box = located.groupBy("geo", "final_turf").agg(
        F.count(F.lit(1)).alias("members"), F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"), F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    )
    return box.withColumn(
        "diagonal_mm", to_mm(haversine_m("min_lat", "min_lon", "max_lat", "max_lon"))
    ).select("geo", "final_turf", F.col("members").cast("long"), "min_lat", "max_lat",
             "min_lon", "max_lon", "diagonal_mm")


def turf_spread(final: DataFrame) -> DataFrame:
    """Mean and largest distance of each final turf's located members from its centre.

    Two aggregates: the centre per turf, then distances per member joined to
    it. Both are partial aggregates, so a very large turf is never gathered
    into one task.
    """
    located = final.where(
        F.col("geo").isNotNull() & F.col("final_turf").isNotNull() & valid_coordinates("lat", "lon")
    ).select("geo", "final_turf", "lat", "lon")
    centre = located.groupBy("geo", "final_turf").agg(
        F.count(F.lit(1)).alias("members"), F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon")
    )
    d = located.join(centre, ["geo", "final_turf"]).withColumn(
        "_m", haversine_m("lat", "lon", "c_lat", "c_lon")
    )
    return d.groupBy("geo", "final_turf", "members", "c_lat", "c_lon").agg(
        F.avg("_m").alias("mean_m"), F.max("_m").alias("max_m")
    ).select("geo", "final_turf", F.col("members").cast("long"), F.col("c_lat").alias("lat"),
             F.col("c_lon").alias("lon"), "mean_m", "max_m")


def geo_coverage(final: DataFrame) -> DataFrame:
    """Per area (NULL included): targets, keyed, located, listed, and list count."""
    return final.groupBy("geo").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("quadkey").isNotNull()).alias("keyed"),
        F.count_if(valid_coordinates("lat", "lon")).alias("located"),
        F.count_if(F.col("final_list_number").isNotNull()).alias("listed"),
        F.count_distinct("final_list_number").alias("lists"),
    ).select("geo", *[F.col(c).cast("long").alias(c)
                      for c in ("targets", "keyed", "located", "listed", "lists")])


def turf_tile_bounds(assigned: DataFrame) -> DataFrame:
    """Map edges of every first-stage turf tile."""
    turfs = assigned.where(F.col("geo").isNotNull() & F.col("turf").isNotNull()).select(
        "geo", "turf"
    ).distinct()
    b = tile_bounds("turf")
    return turfs.select("geo", "turf", *[b[k].alias(k) for k in ("north", "south", "east", "west")])


def densest_tiles(universe: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` finest tiles with most targets in each area."""
    tiles = universe.where(F.col("geo").isNotNull() & F.col("quadkey").isNotNull()).groupBy(
        "geo", F.col("quadkey").alias("tile")
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("geo").orderBy(F.col("n").desc(), F.col("tile").asc())
    return tiles.withColumn("rank", F.row_number().over(w).cast("long")).where(
        F.col("rank") <= top_n
    ).select("geo", "tile", F.col("n").cast("long"), "rank")


def sample_members(final: DataFrame, per_turf: int = 3, seed: int = 17) -> DataFrame:
    """``min(per_turf, size)`` members drawn uniformly from every final turf.

    Members are ordered by a seeded 64-bit hash of their id, a uniform random
    order over seeds that is the same on every recomputation, so a task rerun
    after a lost executor draws the same members. The per-turf ``row_number``
    limit is applied partially before the shuffle.
    """
    turfs = final.where(F.col("geo").isNotNull() & F.col("final_turf").isNotNull())
    w = Window.partitionBy("geo", "final_turf").orderBy(F.col("_u"), F.col("id"))
    return (
        turfs.withColumn("_u", F.xxhash64(F.col("id"), F.lit(seed)))
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= per_turf)
        .select("geo", "final_turf", "final_list_number", "id")
    )


def walk_list_overlap(doors: DataFrame) -> DataFrame:
    """Doors on the lists of two or more points, with how many and their best rank."""
    return doors.groupBy("geo", "id").agg(
        F.count(F.lit(1)).alias("list_count"), F.min("door_rank").alias("best_rank")
    ).where(F.col("list_count") >= 2).select(
        "geo", "id", F.col("list_count").cast("long"), F.col("best_rank").cast("long")
    )


def walk_list_radius(doors: DataFrame) -> DataFrame:
    """Per launch point: doors listed and the nearest and farthest door distance."""
    return doors.groupBy("geo", "tile").agg(
        F.count(F.lit(1)).cast("long").alias("doors"),
        F.min("dist_mm").alias("nearest_mm"), F.max("dist_mm").alias("farthest_mm"),
    )



def merge_outcome(merged: DataFrame, params) -> DataFrame:
    """One row summarising a merge: moved, unlisted, final turfs and how many
    exceed ``recipient_max``. One aggregate over members, each carrying the
    size of its final turf."""
    from doorgrid.operators.merge import with_turf_sizes

    sized = with_turf_sizes(merged.drop("final_size"), "final_turf", "final_size")
    small = F.col("geo").isNotNull() & F.col("turf").isNotNull() & (
        F.col("turf_size") < params.small_below
    )
    listed = F.col("geo").isNotNull() & F.col("final_turf").isNotNull()
    turf_key = F.struct("geo", "final_turf")
    out = sized.agg(
        F.count_if(F.col("final_turf").isNotNull() & (F.col("final_turf") != F.col("turf"))).alias("moved"),
        F.count_if(small & F.col("final_turf").isNull()).alias("unlisted"),
        F.count_distinct(F.when(listed, turf_key)).alias("final_turfs"),
        F.count_distinct(
            F.when(listed & (F.col("final_size") > params.recipient_max), turf_key)
        ).alias("over_max"),
    )
    return out.select(
        F.lit(params.small_below).alias("small_below"),
        F.lit(params.recipient_min).alias("recipient_min"),
        F.lit(params.recipient_max).alias("recipient_max"),
        *[F.col(c).cast("long").alias(c) for c in ("moved", "unlisted", "final_turfs", "over_max")],
    )


def approx_size_quantiles(final: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per area: turf count, estimated median and 90th percentile size, largest size.

    ``percentile_approx`` keeps a mergeable sketch per area, so a large area
    is summarised map-side; its rank error is at most ``1 / accuracy``.
    """
    sizes = _turf_sizes(final, "final_turf")
    return sizes.groupBy("geo").agg(
        F.count(F.lit(1)).alias("turfs"),
        F.percentile_approx("size", [0.5, 0.9], accuracy).alias("_q"),
        F.max("size").alias("max_size"),
    ).select("geo", F.col("turfs").cast("long"), F.col("_q")[0].cast("long").alias("p50"),
             F.col("_q")[1].cast("long").alias("p90"), F.col("max_size").cast("long"))

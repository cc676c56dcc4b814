"""Dissolving undersized turfs into their neighbours.

The merge is one pass on first-stage sizes: every member of a turf smaller
than ``small_below`` moves, on its own, to the turf of its nearest other
target in the same area whose turf size lies in the recipient range. Only the
record itself is excluded as a neighbour, so a small turf can keep members
when it is itself eligible. Nothing iterates; a small turf may scatter over
several recipients, and a recipient may end above ``recipient_max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.geo import valid_coordinates
from doorgrid.functions.ranking import null_safe_join
from doorgrid.operators.nearest import nearest_k
from doorgrid.params import TurfParams
from doorgrid.sources.storage import checkpoint


def with_turf_sizes(assigned: DataFrame, turf_col: str = "turf",
                    size_col: str = "turf_size") -> DataFrame:
    """Attach each member's turf size (members of ``(geo, turf)``, NULLs matching)."""
    sizes = assigned.groupBy("geo", turf_col).agg(F.count(F.lit(1)).alias(size_col))
    return null_safe_join(assigned, sizes, ["geo", turf_col], "left")


def _is_small(params: TurfParams, turf_col: str, size_col: str) -> F.Column:
    return (
        F.col("geo").isNotNull()
        & F.col(turf_col).isNotNull()
        & (F.col(size_col) < params.small_below)
    )


def _is_recipient(params: TurfParams, turf_col: str, size_col: str) -> F.Column:
    return (
        F.col("geo").isNotNull()
        & F.col(turf_col).isNotNull()
        & F.col(size_col).between(params.recipient_min, params.recipient_max)
    )


def nearest_eligible(sized: DataFrame, params: TurfParams = TurfParams(),
                     turf_col: str = "turf", size_col: str = "turf_size") -> DataFrame:
    """``(id, neighbor_id, neighbor_turf, dist_mm)`` for members of small turfs.

    The neighbour is the nearest other target of the same area whose turf
    size is within the recipient range; ties go to the smaller id. Members
    without valid coordinates or without any eligible target get no row.
    """
    valid = valid_coordinates("lat", "lon")
    queries = sized.where(_is_small(params, turf_col, size_col) & valid).select(
        "geo", F.col("id").alias("qid"), "lat", "lon"
    )
    cands = sized.where(_is_recipient(params, turf_col, size_col) & valid).select(
        "geo", F.col("id").alias("cid"), "lat", "lon", F.col(turf_col).alias("neighbor_turf")
    )
    found = nearest_k(queries, cands, 1, exclude_self=True, cand_cols=["neighbor_turf"])
    return found.select(
        F.col("qid").alias("id"), F.col("cid").alias("neighbor_id"), "neighbor_turf", "dist_mm"
    )


def merge_small_turfs(sized: DataFrame, params: TurfParams = TurfParams(),
                      neighbours: DataFrame | None = None) -> DataFrame:
    """Sized turfs plus ``final_turf`` and the neighbour used.

    ``final_turf`` is the own turf for members of turfs that are not small
    (or have no area or turf); otherwise the neighbour's turf, or NULL when
    there is none (the own turf with ``on_no_recipient='keep'``).
    """
    if neighbours is None:
        neighbours = nearest_eligible(sized, params)
    out = sized.join(neighbours, "id", "left")
    fallback = F.col("turf") if params.on_no_recipient == "keep" else F.lit(None).cast("string")
    final = F.when(~_is_small(params, "turf", "turf_size"), F.col("turf")).otherwise(
        F.coalesce(F.col("neighbor_turf"), fallback)
    )
    return out.withColumn("final_turf", final)


def turf_centroids(assigned: DataFrame, turf_col: str = "turf") -> DataFrame:
    """``(geo, turf, turf_size, lat, lon)`` for turfs with an area and a key.

    The centre is the mean position of members with valid coordinates. Sums
    are taken over whole 1e-7 degree units, so the result does not depend on
    how rows are partitioned or ordered.
    """
    valid = valid_coordinates("lat", "lon")

    def mean(c: str) -> F.Column:
        units = F.when(valid, F.round(F.col(c) * 1e7).cast("long"))
        return (F.sum(units) / F.count(units) / 1e7).alias(c)

    return (
        assigned.where(F.col("geo").isNotNull() & F.col(turf_col).isNotNull())
        .groupBy("geo", F.col(turf_col).alias("turf"))
        .agg(F.count(F.lit(1)).alias("turf_size"), mean("lat"), mean("lon"))
    )


def merge_to_centroids(sized: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """Cheaper merge: members of small turfs go to the eligible turf whose
    centre is nearest (whole millimetres, ties to the smaller turf key)."""
    valid = valid_coordinates("lat", "lon")
    centres = turf_centroids(sized)
    cands = centres.where(
        F.col("turf_size").between(params.recipient_min, params.recipient_max)
        & F.col("lat").isNotNull()
    ).select("geo", F.col("turf").alias("cid"), "lat", "lon")
    queries = sized.where(_is_small(params, "turf", "turf_size") & valid).select(
        "geo", F.col("id").alias("qid"), "lat", "lon"
    )
    found = nearest_k(queries, cands, 1).select(
        F.col("qid").alias("id"), F.col("cid").alias("neighbor_turf"), "dist_mm"
    )
    return merge_small_turfs(sized, params, found.withColumn("neighbor_id", F.lit(None).cast("long")))


def iterated_merge(assigned: DataFrame, params: TurfParams = TurfParams(),
                   max_rounds: int = 10) -> DataFrame:
    """Repeat the merge on current sizes until no target changes turf.

    Each round uses the sizes at its start; members with no eligible
    neighbour keep their current turf. Stops after the first round without
    a change, or after ``max_rounds``. Returns ``id, geo, final_turf, moves``.

    Each round's table is checkpointed to the session's checkpoint folder, so
    lineage stays short and a lost executor recomputes one round at most.
    """
    cur = assigned.select("id", "geo", "lat", "lon", F.col("turf").alias("cur_turf"),
                          F.lit(0).alias("moves"))
    cur = checkpoint(cur)
    for _ in range(max_rounds):
        sized = with_turf_sizes(cur, "cur_turf", "cur_size")
        found = nearest_eligible(sized, params, "cur_turf", "cur_size")
        step = sized.join(found.select("id", "neighbor_turf"), "id", "left")
        new_turf = F.coalesce(F.col("neighbor_turf"), F.col("cur_turf"))
        changed = ~new_turf.eqNullSafe(F.col("cur_turf"))
        step = step.select(
            "id", "geo", "lat", "lon", new_turf.alias("cur_turf"),
            (F.col("moves") + F.when(changed, 1).otherwise(0)).alias("moves"),
            changed.alias("_changed"),
        )
        step = checkpoint(step)
        if step.where("_changed").limit(1).count() == 0:
            cur = step.drop("_changed")
            break
        cur = step.drop("_changed")
    return cur.select("id", "geo", F.col("cur_turf").alias("final_turf"),
                      F.col("moves").cast("int").alias("moves"))

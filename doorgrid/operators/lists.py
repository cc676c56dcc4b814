"""Turf sizes and readable list numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.ranking import list_label, rank_within


def number_turfs(assigned: DataFrame, turf_col: str = "turf", max_zoom: int = 14) -> DataFrame:
    """``(geo, turf, turf_size, rank, list_number)``, one row per ``(geo, turf)``.

    Sizes count members (one row per id). Turfs are ranked within their area
    by size, largest first, then by key with NULL last; the NULL-turf group
    takes a rank too. The label is ``'<geo> - <rank>'`` with the rank padded
    to at least two digits; NULL when the area is NULL.
    """
    sizes = assigned.groupBy("geo", turf_col).agg(F.count(F.lit(1)).alias("turf_size"))
    ranked = rank_within(sizes, "geo", "turf_size", turf_col, max(1, max_zoom - 3))
    return ranked.select(
        "geo",
        F.col(turf_col).alias("turf"),
        "turf_size",
        "rank",
        list_label("geo", "rank").alias("list_number"),
    )


def attach_numbers(df: DataFrame, numbers: DataFrame, turf_col: str,
                   size_col: str, label_col: str) -> DataFrame:
    """Attach a turf's size and label to each member.

    A member without an area or a turf is on no list, so both stay NULL. The
    members of an area without a turf still take one rank together.
    """
    right = numbers.select(
        "geo", F.col("turf").alias(turf_col), F.col("turf_size").alias(size_col),
        F.col("list_number").alias(label_col),
    )
    return df.join(right, ["geo", turf_col], "left")

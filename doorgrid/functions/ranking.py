"""Numbering rows within a group when one group may be huge.

``row_number() over (partition by g order by ...)`` sorts each group in a
single task. Turf numbering partitions by organising area, and one area can
hold a large share of all turfs, so that window would put a large share of the
work in one task.

``rank_within`` gives exactly the same numbers as

    row_number() over (partition by group
                       order by metric desc, key asc nulls last)

but splits each group. The rank of a row is the sum of

* rows of its group with a larger metric (window over a per-(group, metric)
  histogram, one row per distinct metric value),
* rows with the same metric whose key falls in an earlier key-prefix bucket
  (window over a per-(group, metric, bucket) histogram), and
* its position inside its own bucket (window over rows sharing a bucket).

Comparing key prefixes orders buckets the same way as comparing whole keys,
so the three parts add up to the exact row number. For tile keys a bucket of
prefix length ``max_zoom - 3`` holds at most 85 distinct keys, so every window
works on small partitions whatever the skew between groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL, keeping one copy of each key.

    The right side's keys are renamed first so that frames derived from the
    same source never produce ambiguous column references.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns]
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def rank_within(
    df: DataFrame,
    group: str,
    metric: str,
    key: str,
    prefix_length: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Append ``rank_col`` numbering rows 1, 2, 3 within ``group``.

    Order is ``metric`` descending, then ``key`` ascending with NULL last.
    ``(group, key)`` must be unique. NULL groups form their own group.
    """
    if prefix_length < 1:
        raise ValueError("prefix_length must be positive")
    tagged = df.withColumn("_key_null", F.col(key).isNull()).withColumn(
        "_bucket", F.substring(F.col(key), 1, prefix_length)
    )

    by_metric = tagged.groupBy(group, metric).agg(F.count(F.lit(1)).alias("_c1"))
    w1 = (
        Window.partitionBy(group)
        .orderBy(F.col(metric).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_metric = by_metric.select(
        group, metric, F.coalesce(F.sum("_c1").over(w1), F.lit(0)).alias("_before_metric")
    )

    by_bucket = tagged.groupBy(group, metric, "_key_null", "_bucket").agg(
        F.count(F.lit(1)).alias("_c2")
    )
    w2 = (
        Window.partitionBy(group, metric)
        .orderBy(F.col("_key_null").asc(), F.col("_bucket").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_bucket = by_bucket.select(
        group,
        metric,
        "_key_null",
        "_bucket",
        F.coalesce(F.sum("_c2").over(w2), F.lit(0)).alias("_before_bucket"),
    )

    w3 = Window.partitionBy(group, metric, "_key_null", "_bucket").orderBy(F.col(key).asc())
    local = tagged.withColumn("_in_bucket", F.row_number().over(w3))

    out = null_safe_join(local, by_metric, [group, metric])
    out = null_safe_join(out, by_bucket, [group, metric, "_key_null", "_bucket"])
    return out.withColumn(
        rank_col,
        (F.col("_before_metric") + F.col("_before_bucket") + F.col("_in_bucket")).cast("long"),
    ).drop("_key_null", "_bucket", "_before_metric", "_before_bucket", "_in_bucket")


def list_label(geo: str, rank: str) -> F.Column:
    """Readable list number such as ``'91001 - 07'``; NULL when the area is NULL.

    The rank is padded to at least two digits and never truncated.
    """
    return F.concat(F.col(geo), F.lit(" - "), F.format_string("%02d", F.col(rank)))

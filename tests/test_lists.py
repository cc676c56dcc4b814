"""Turf numbering: split ranking equals a plain window; labels never collide."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from doorgrid.functions.ranking import rank_within
from doorgrid.operators.lists import number_turfs


def _plain_rank(df):
    w = Window.partitionBy("geo").orderBy(F.col("size").desc(), F.col("key").asc_nulls_last())
    return df.withColumn("expected", F.row_number().over(w))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]),
                          st.one_of(st.none(), st.text("0123", min_size=1, max_size=6)),
                          st.integers(1, 4)),
                max_size=60))
def test_rank_within_matches_window(spark, rows):
    seen, unique = set(), []
    for g, k, s in rows:
        if (g, k) not in seen:
            seen.add((g, k))
            unique.append((g, k, s))
    df = spark.createDataFrame(unique, "geo string, key string, size long")
    got = rank_within(df, "geo", "size", "key", 2)
    check = _plain_rank(got)
    assert check.where(F.col("rank") != F.col("expected")).count() == 0


def test_labels_past_99_stay_unique(spark):
    random.seed(4)
    # 120 turfs in one area, of random sizes.
    rows = []
    for t in range(120):
        key = format(t, "b").zfill(9).replace("1", "3")
        for i in range(random.randint(1, 5)):
            rows.append((t * 10 + i, "A", key))
    df = spark.createDataFrame(rows, "id long, geo string, turf string")
    out = number_turfs(df).collect()
    labels = [r.list_number for r in out]
    assert len(labels) == len(set(labels)) == 120
    assert {r.rank for r in out} == set(range(1, 121))
    assert "A - 07" in labels and "A - 120" in labels


def test_null_groups(spark):
    rows = [(1, "A", "00"), (2, "A", "00"), (3, "A", None), (4, None, "01")]
    out = {(r.geo, r.turf): (r.turf_size, r.rank, r.list_number)
           for r in number_turfs(spark.createDataFrame(rows, "id long, geo string, turf string")).collect()}
    assert out[("A", "00")] == (2, 1, "A - 01")
    assert out[("A", None)] == (1, 2, "A - 02")
    assert out[(None, "01")] == (1, 1, None)


def test_ties_go_to_the_smaller_key(spark):
    rows = [(1, "A", "02"), (2, "A", "01"), (3, "A", "03"), (4, "A", "03")]
    out = {r.turf: r.rank for r in number_turfs(spark.createDataFrame(rows, "id long, geo string, turf string")).collect()}
    assert out == {"03": 1, "01": 2, "02": 3}


def test_top_launch_points_plan_limits_per_area(spark):
    from doorgrid.operators.planning import top_launch_points

    rows = [(i, "A" if i % 3 else "B", "0320101" + format(i % 16, "04b").replace("1", "3"))
            for i in range(64)]
    df = spark.createDataFrame(rows, "id long, geo string, turf string")
    top = top_launch_points(df, 2)
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
    assert top.groupBy("geo").count().where("count > 2").count() == 0

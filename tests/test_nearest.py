"""The grid nearest-k search against a brute-force search over all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from doorgrid.functions.geo import haversine_mm, valid_coordinates
from doorgrid.operators.nearest import _within, nearest_k


def brute_force(queries, candidates, k, exclude_self=False, cand_cols=()):
    """Every query paired with every candidate of its area; for small inputs only."""
    usable = F.col("geo").isNotNull() & valid_coordinates("lat", "lon")
    q = queries.where(usable).select("geo", "qid", F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    c = candidates.where(usable).select("geo", "cid", "lat", "lon", *cand_cols)
    pairs = q.join(c, "geo")
    if exclude_self:
        pairs = pairs.where(F.col("cid") != F.col("qid"))
    pairs = pairs.withColumn("dist_mm", haversine_mm("q_lat", "q_lon", "lat", "lon"))
    w = Window.partitionBy("qid").orderBy("dist_mm", "cid")
    return (pairs.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= k).select("qid", "geo", "rank", "cid", "dist_mm", *cand_cols))


def _points(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.25:  # a crowded building: many targets at one position
            lat, lon = 39.5, -86.1
        elif kind < 0.5:  # a dense core
            lat, lon = 39.5 + rnd.gauss(0, 0.002), -86.1 + rnd.gauss(0, 0.002)
        elif kind < 0.9:  # a wide area
            lat, lon = 39 + rnd.random() * 2, -87 + rnd.random() * 3
        elif kind < 0.95:  # far away, across the antimeridian
            lat, lon = rnd.choice([(-16.5, 179.99), (-16.5, -179.99), (71.0, 10.0)])
        else:  # unusable coordinates
            lat, lon = rnd.choice([(None, None), (float("nan"), 1.0), (391.0, -86.0)])
        rows.append((rnd.choice(["A", "A", "B", None]), i, lat, lon))
    return rows


def _same(a, b):
    cols = ["qid", "rank", "cid", "dist_mm"]
    x = sorted(tuple(r[c] for c in cols) for r in a.collect())
    y = sorted(tuple(r[c] for c in cols) for r in b.collect())
    return x == y


@pytest.mark.parametrize("k,exclude", [(1, True), (3, True), (5, False), (40, False)])
def test_matches_brute_force(spark, k, exclude):
    rows = _points(k, 400)
    cands = spark.createDataFrame(rows, "geo string, cid long, lat double, lon double")
    queries = spark.createDataFrame(_points(k + 100, 150) if not exclude else rows,
                                    "geo string, qid long, lat double, lon double")
    got = nearest_k(queries, cands, k, exclude_self=exclude)
    want = brute_force(queries, cands, k, exclude)
    assert _same(got, want)


@pytest.mark.parametrize("k,exclude", [(1, True), (7, False)])
def test_small_blocks_and_many_levels_give_the_same(spark, k, exclude):
    rows = _points(k + 50, 500)
    cands = spark.createDataFrame(rows, "geo string, cid long, lat double, lon double").repartition(7)
    queries = cands.withColumnRenamed("cid", "qid")
    got = nearest_k(queries, cands, k, exclude_self=exclude, block_rows=2, fan_out=2, listed=2)
    assert _same(got, brute_force(queries, cands, k, exclude))


def test_far_only_candidate_is_found(spark):
    q = spark.createDataFrame([("A", 1, 39.0, -86.0)], "geo string, qid long, lat double, lon double")
    c = spark.createDataFrame([("A", 7, 45.0, -70.0), ("B", 8, 39.0, -86.0)],
                              "geo string, cid long, lat double, lon double")
    r = nearest_k(q, c, 1).collect()
    assert [(x.qid, x.cid) for x in r] == [(1, 7)]
    assert r[0].dist_mm > 1_000_000_000


def test_fewer_candidates_than_k(spark):
    q = spark.createDataFrame([("A", 1, 39.0, -86.0)], "geo string, qid long, lat double, lon double")
    c = spark.createDataFrame([("A", i, 39.0 + i / 100, -86.0) for i in range(3)],
                              "geo string, cid long, lat double, lon double")
    assert [r.cid for r in nearest_k(q, c, 40).orderBy("rank").collect()] == [0, 1, 2]


def test_candidate_without_coordinates_is_never_chosen(spark):
    q = spark.createDataFrame([("A", 1, 39.0, -86.0)], "geo string, qid long, lat double, lon double")
    c = spark.createDataFrame([("A", 5, None, None), ("A", 6, 40.0, -86.0)],
                              "geo string, cid long, lat double, lon double")
    assert [r.cid for r in nearest_k(q, c, 1).collect()] == [6]


def test_plan_has_no_cartesian_product_or_python(spark):
    rows = _points(9, 50)
    c = spark.createDataFrame(rows, "geo string, cid long, lat double, lon double")
    q = spark.createDataFrame(rows, "geo string, qid long, lat double, lon double")
    plan = nearest_k(q, c, 1, exclude_self=True)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_top_k_windows_limit_before_the_shuffle(spark):
    rows = _points(5, 50)
    c = spark.createDataFrame(rows, "geo string, cid long, lat double, lon double")
    q = spark.createDataFrame(rows, "geo string, qid long, lat double, lon double")
    plan = nearest_k(q, c, 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_lonely_query_does_not_visit_a_whole_dense_place(spark):
    """Forty full boxes begin within the bound, but only those next to the query can hold its nearest candidate."""
    box = "node long, n long, key long, x0 double, x1 double, y0 double, y1 double, z0 double, z1 double"
    boxes = [(i, 32, i, 1000.0 + 10 * i, 1010.0 + 10 * i, 0.0, 10.0, 0.0, 10.0) for i in range(40)]
    q = spark.createDataFrame([(0.0, 0.0, 0.0, 9e6, boxes)], f"q_x double, q_y double, q_z double, bound double, boxes array<struct<{box.replace(' long', ':long').replace(' double', ':double')}>>")
    assert [r.node for r in _within(2)(q).orderBy("node").collect()] == [0, 1]

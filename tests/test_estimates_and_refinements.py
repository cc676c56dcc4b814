"""Jobs without exact SQL: estimates within their error, samples and refinements by their laws."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F
from doorgrid.plans import jobs
from doorgrid.sources.tables import read_person_quadkeys


@pytest.fixture(scope="module")
def final(spark, medium_dir):
    return jobs.final_lists(spark, medium_dir).cache()


def test_approx_zoom_profile_within_error(spark, medium_dir):
    exact = {r.zoom: r for r in jobs.zoom_profile(spark, medium_dir).collect()}
    approx = {r.zoom: r for r in jobs.approx_zoom_profile(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    for z, e in exact.items():
        a = approx[z]
        assert abs(a.tiles - e.tiles) <= 0.02 * e.tiles
        assert abs(a.min_n - e.min_n) <= 0.05 * e.min_n + 0.5
        assert abs(a.max_n - e.max_n) <= 0.05 * e.max_n
        for c in ("below", "within", "above"):
            assert abs(getattr(a, c) - getattr(e, c)) <= 0.05 * e.tiles


def test_approx_quantiles_within_rank_error(spark, medium_dir, final):
    sizes = final.where("geo is not null and final_turf is not null").groupBy(
        "geo", "final_turf").agg(F.count("*").alias("s"))
    by_geo = {}
    for r in sizes.collect():
        by_geo.setdefault(r.geo, []).append(r.s)
    for r in jobs.approx_turf_size_quantiles(spark, medium_dir).collect():
        s = sorted(by_geo[r.geo])
        assert r.turfs == len(s) and r.max_size == s[-1]
        slack = max(1, 0.01 * len(s))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(s))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_sample_audit(spark, medium_dir, final):
    sample = jobs.sample_turf_audit(spark, medium_dir)
    sizes = final.where("geo is not null and final_turf is not null").groupBy(
        "geo", "final_turf").agg(F.count("*").alias("s"))
    drawn = sample.groupBy("geo", "final_turf").agg(F.count("*").alias("d"))
    joined = sizes.join(drawn, ["geo", "final_turf"], "left")
    assert joined.where(F.coalesce("d", F.lit(0)) != F.least("s", F.lit(3))).count() == 0
    members = sample.join(final.select("id", "geo", "final_turf"), ["id", "geo", "final_turf"])
    assert members.count() == sample.count() == sample.select("id").distinct().count()


def test_split_oversized(spark, medium_dir, final):
    out = jobs.split_oversized_turfs(spark, medium_dir).cache()
    listed = final.where("geo is not null and final_turf is not null")
    assert out.count() == listed.count()
    # Pieces stay inside their final turf. A member that was split sits in a
    # piece that fits, unless its key ran out: then the piece is its whole key.
    assert out.where(~F.col("split_turf").startswith(F.col("final_turf"))).count() == 0
    keys = read_person_quadkeys(spark, medium_dir).select("id", F.col("quadkey").alias("full"))
    split = out.where(F.col("split_turf") != F.col("final_turf")).join(keys.dropDuplicates(["id"]), "id")
    assert split.where((F.col("split_size") > 40) & (F.col("split_turf") != F.col("full"))).count() == 0
    # A turf that fitted is left alone.
    small = out.join(listed.groupBy("geo", "final_turf").count().where("count <= 40"),
                     ["geo", "final_turf"])
    assert small.where(F.col("split_turf") != F.col("final_turf")).count() == 0


def test_balance_turfs(spark, small_dir):
    out = jobs.balance_turfs_to_range(spark, small_dir)
    assert out.count() == out.select("id").distinct().count()
    sizes = out.where("turf is not null").groupBy("geo", "turf").agg(F.count("*").alias("s"))
    listed = {(r.geo, r.turf): r.turf_size for r in out.where("turf is not null").collect()}
    assert {(r.geo, r.turf): r.s for r in sizes.collect()} == listed
    areas = sizes.groupBy("geo").agg(F.count("*").alias("turfs"), F.min("s").alias("low"), F.max("s").alias("high")).collect()
    assert all(r.high <= 20 and (r.low >= 10 or r.turfs == 1) for r in areas)
    assert any(r.turfs > 1 for r in areas)


def test_iterated_merge_moves_only_small_members(spark, small_dir):
    out = jobs.iterated_merge_until_stable(spark, small_dir)
    first = jobs.merge_small_turfs(spark, small_dir)
    j = out.join(first.select("id", "turf", "turf_size"), "id")
    moved = j.where(~F.col("final_turf").eqNullSafe(F.col("turf")))
    assert moved.where("moves = 0").count() == 0
    assert j.where("moves < 0 or moves > 10").count() == 0

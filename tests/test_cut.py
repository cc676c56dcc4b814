"""The density-adaptive cut: the sibling rule, boundaries, NULLs and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from doorgrid.operators import cut
from doorgrid.operators.universe import build_universe
from doorgrid.params import TurfParams
from doorgrid.sources.tables import read_person_quadkeys, read_targets

P, Q = "032010110", "032010111"
SIBLINGS = [
    # id, geo, key, max_10..max_14, zoom, turf
    (1, "A", P + "00000", [7, 6, 5, 4, 3], 14, P + "00000"),
    (2, "A", P + "00000", [7, 6, 5, 4, 3], 14, P + "00000"),
    (3, "A", P + "00000", [7, 6, 5, 4, 3], 14, P + "00000"),
    (4, "A", P + "00001", [7, 6, 5, 4, 3], 14, P + "00001"),
    (5, "A", P + "00010", [7, 6, 5, 4, 1], 13, P + "0001"),
    (6, "A", P + "00100", [7, 6, 5, 1, 1], 12, P + "001"),
    (7, "A", P + "01000", [7, 6, 1, 1, 1], 11, P + "01"),
    (8, "A", P + "10000", [7, 1, 1, 1, 1], 10, P + "1"),
    (9, "A", P + "13333", [7, 1, 1, 1, 1], 10, P + "1"),
    (10, "A", Q + "00000", [1, 1, 1, 1, 1], 9, Q),
    (11, "A", Q + "30000", [1, 1, 1, 1, 1], 9, Q),
    (12, "B", P + "00000", [1, 1, 1, 1, 1], 9, P),
    (13, "A", None, [None] * 5, 9, None),
    (14, None, P + "00000", [None] * 5, 9, P),
]


@pytest.fixture()
def siblings(spark):
    return spark.createDataFrame([(i, g, k) for i, g, k, *_ in SIBLINGS],
                                 "id long, geo string, quadkey string")


def test_densest_child(spark, siblings):
    got = {r.id: [r.max_10, r.max_11, r.max_12, r.max_13, r.max_14]
           for r in cut.densest_child(siblings, TurfParams(split_at=3)).collect()}
    assert got == {i: m for i, _, _, m, _, _ in SIBLINGS}


def test_sibling_rule_zoom_and_turf(spark, siblings):
    got = {r.id: (r.zoom, r.turf) for r in cut.assign_turfs(siblings, TurfParams(split_at=3)).collect()}
    assert got == {i: (z, t) for i, _, _, _, z, t in SIBLINGS}


def test_four_small_siblings_stay_one_turf(spark):
    rows = [(i, "A", P + "0000" + str(i % 4)) for i in range(8)]
    df = spark.createDataFrame(rows, "id long, geo string, quadkey string")
    turfs = {r.turf for r in cut.assign_turfs(df, TurfParams(split_at=3)).collect()}
    assert turfs == {P + "0000"}


def test_one_address_with_fifty_targets(spark):
    df = spark.createDataFrame([(i, "A", P + "00000") for i in range(50)],
                               "id long, geo string, quadkey string")
    out = cut.assign_turfs(df, TurfParams(split_at=20)).select("zoom", "turf").distinct().collect()
    assert [(r.zoom, r.turf) for r in out] == [(14, P + "00000")]


def test_per_level_thresholds(spark, siblings):
    params = TurfParams(split_at={10: 8, 11: 6, 12: 6, 13: 4, 14: 4})
    got = {r.id: r.zoom for r in cut.assign_turfs(siblings, params).collect()}
    # max_L for id 1 is 7, 6, 5, 4, 3: level 14 fails (3 < 4), level 13 passes (4 >= 4).
    assert got[1] == 13
    # id 8 has 7, 1, 1, 1, 1: only level 10 could pass and 7 < 8, so the fallback.
    assert got[8] == 9


def test_quadtree_by_total(spark, siblings):
    got = {r.id: (r.zoom, r.turf) for r in
           cut.quadtree_cut_by_total(siblings, TurfParams(), turf_max=3).collect()}
    # Tile P holds 9 ids of A; P+0 holds 7, P+00 holds 6, P+000 holds 5, P+0000 holds 4,
    # and P+00000 holds 3, so ids 1-3 go to zoom 14; id 5 sits alone in P+0001.
    assert got[1] == (14, P + "00000")
    assert got[5] == (13, P + "0001")
    assert got[8] == (10, P + "1")
    assert got[13] == (9, None)
    assert got[14] == (9, P)


@pytest.fixture(scope="module")
def real_turfs(spark, medium_dir):
    u = build_universe(read_targets(spark, medium_dir), read_person_quadkeys(spark, medium_dir))
    return cut.assign_turfs(u, TurfParams()).cache()


def test_no_turf_nests_in_another(real_turfs):
    t = real_turfs.where("geo is not null and turf is not null").select("geo", "turf").distinct()
    pairs = t.alias("a").join(t.alias("b"), "geo").where(
        (F.col("a.turf") != F.col("b.turf")) & F.col("b.turf").startswith(F.col("a.turf"))
    )
    assert pairs.count() == 0


def test_coarse_turfs_hold_at_most_76(real_turfs):
    sizes = real_turfs.where("geo is not null and turf is not null and length(turf) < 14").groupBy(
        "geo", "turf").count()
    assert sizes.agg(F.max("count")).first()[0] <= 4 * 19


def test_one_row_per_id(real_turfs):
    assert real_turfs.count() == real_turfs.select("id").distinct().count()


def test_order_and_partitioning_do_not_matter(spark, medium_dir, real_turfs):
    t = read_targets(spark, medium_dir).repartition(13).orderBy(F.rand(3))
    k = read_person_quadkeys(spark, medium_dir).repartition(5)
    again = cut.assign_turfs(build_universe(t, k), TurfParams())
    cols = ["id", "geo", "zoom", "turf"]
    assert again.select(cols).exceptAll(real_turfs.select(cols)).count() == 0
    assert real_turfs.select(cols).exceptAll(again.select(cols)).count() == 0


def test_zoom_profile_adds_up(spark, medium_dir):
    u = build_universe(read_targets(spark, medium_dir), read_person_quadkeys(spark, medium_dir))
    for r in cut.zoom_profile(u).collect():
        assert r.below + r.within + r.above == r.tiles


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], "id long, geo string, quadkey string")
    out = cut.assign_turfs(empty, TurfParams())
    assert out.count() == 0
    assert {"id", "geo", "quadkey", "zoom", "turf"} <= set(out.columns)

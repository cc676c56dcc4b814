"""The one-pass merge, the centroid merge and numbering after the merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from doorgrid.operators.merge import (
    iterated_merge,
    merge_small_turfs,
    merge_to_centroids,
    nearest_eligible,
    with_turf_sizes,
)
from doorgrid.params import TurfParams
from doorgrid.plans.pipeline import final_lists, turf_assignments

PARAMS = TurfParams(small_below=3, recipient_min=3, recipient_max=4)

# A small worked example along the equator (latitude 0); turf keys are labels.
ROWS = (
    [(i, "A", 0.0, [0.00, 0.01, 0.02][i - 1], "00") for i in (1, 2, 3)]
    + [(i, "A", 0.0, 0.10 + (i - 4) * 0.01, "01") for i in (4, 5, 6, 7)]
    + [(i, "A", 0.0, 0.20 + (i - 8) * 0.01, "02") for i in (8, 9, 10, 11, 12)]
    + [(13, "A", 0.0, 0.03, "03"), (14, "A", 0.0, 0.19, "03"), (15, "B", 0.0, 0.02, "00")]
)


@pytest.fixture()
def stage_one(spark):
    df = spark.createDataFrame(ROWS, "id long, geo string, lat double, lon double, turf string")
    return df.select(
        "id", F.lit(None).cast("string").alias("name"), *[F.lit(None).cast("string").alias(c)
        for c in ("state", "city", "county", "zip", "address")], "geo", "lat", "lon",
        F.col("turf").alias("quadkey"), F.length("turf").alias("zoom"), "turf",
    )


def test_nearest_eligible(spark, stage_one):
    got = {r.id: (r.neighbor_id, r.dist_mm) for r in nearest_eligible(with_turf_sizes(stage_one), PARAMS).collect()}
    assert got[13][0] == 3 and abs(got[13][1] - 1_111_951) <= 1
    assert got[14][0] == 7 and abs(got[14][1] - 6_671_705) <= 1
    assert 15 not in got


def test_merge_and_final_lists(spark, stage_one):
    merged = {r.id: r.final_turf for r in merge_small_turfs(with_turf_sizes(stage_one), PARAMS).collect()}
    assert merged[13] == "00" and merged[14] == "01" and merged[15] is None
    assert all(merged[i] == t for i, _, _, _, t in ROWS if i < 13)

    final = {r.id: r for r in final_lists(turf_assignments(stage_one, PARAMS), PARAMS).collect()}
    assert [final[i].list_number for i in (1, 4, 8, 13)] == ["A - 03", "A - 02", "A - 01", "A - 04"]
    assert final[15].list_number == "B - 01"
    assert final[4].final_list_number == "A - 01" and final[4].final_turf_size == 5
    assert final[8].final_list_number == "A - 02"
    assert final[13].final_list_number == "A - 03"
    # A member left without a recipient is on no list.
    assert final[15].final_turf is None
    assert (final[15].final_turf_size, final[15].final_list_number) == (None, None)


def test_keep_option(spark, stage_one):
    keep = PARAMS.with_(on_no_recipient="keep")
    merged = {r.id: r.final_turf for r in merge_small_turfs(with_turf_sizes(stage_one), keep).collect()}
    assert merged[15] == "00"


def test_centroid_merge_agrees_here(spark, stage_one):
    got = {r.id: r.final_turf for r in merge_to_centroids(with_turf_sizes(stage_one), PARAMS).collect()}
    assert got[13] == "00" and got[14] == "01" and got[15] is None


def test_two_single_turfs_swap(spark):
    rows = [(1, "A", 0.0, 0.0, "10"), (2, "A", 0.0, 0.01, "11")]
    df = spark.createDataFrame(rows, "id long, geo string, lat double, lon double, turf string")
    p = TurfParams(small_below=2, recipient_min=1, recipient_max=4)
    got = {r.id: r.final_turf for r in merge_small_turfs(with_turf_sizes(df), p).collect()}
    assert got == {1: "11", 2: "10"}


def test_iterated_merge_reaches_a_fixed_point(spark, stage_one):
    out = {r.id: (r.final_turf, r.moves) for r in iterated_merge(stage_one, PARAMS).collect()}
    assert out[13] == ("00", 1) and out[14][0] == "01"
    assert out[15] == ("00", 0)


def _iterate_by_hand(rows, params, max_rounds=10):
    """Plain-Python rounds of the merge: sizes at each round's start, nearest
    eligible other target (ties to the smaller id), stop when nothing moves."""
    import math

    def dist_mm(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dl = math.radians(b[1]) - math.radians(a[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return math.floor(2 * 6371008.8 * math.asin(min(math.sqrt(h), 1.0)) * 1000 + 0.5)

    cur = {i: t for i, _, _, _, t in rows}
    moves = {i: 0 for i, *_ in rows}
    info = {i: (g, (la, lo)) for i, g, la, lo, _ in rows}
    for _ in range(max_rounds):
        sizes = {}
        for i, t in cur.items():
            sizes[(info[i][0], t)] = sizes.get((info[i][0], t), 0) + 1
        nxt = dict(cur)
        for i, t in cur.items():
            g, pos = info[i]
            if g is None or t is None or sizes[(g, t)] >= params.small_below:
                continue
            cands = [(dist_mm(pos, info[j][1]), j) for j, tj in cur.items()
                     if j != i and info[j][0] == g and tj is not None
                     and params.recipient_min <= sizes[(g, tj)] <= params.recipient_max]
            if cands:
                nxt[i] = cur[min(cands)[1]]
        changed = [i for i in cur if nxt[i] != cur[i]]
        for i in changed:
            moves[i] += 1
        cur = nxt
        if not changed:
            break
    return cur, moves


def test_iterated_merge_matches_hand_rounds(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(60):
        g = rnd.choice(["A", "B"])
        turf = rnd.choice(["t1", "t2", "t3", "t4", "t5", "t6"])
        rows.append((i, g, 39 + rnd.random() * 0.2, -86 + rnd.random() * 0.2, turf))
    df = spark.createDataFrame(rows, "id long, geo string, lat double, lon double, turf string")
    params = TurfParams(small_below=6, recipient_min=6, recipient_max=9)
    want_turf, want_moves = _iterate_by_hand(rows, params)
    assert any(want_moves.values())
    got = {r.id: (r.final_turf, r.moves) for r in iterated_merge(df, params).collect()}
    assert got == {i: (want_turf[i], want_moves[i]) for i in want_turf}

"""Household lines, walking orders, outlines, histories and repairs, worked by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from doorgrid.functions.geo import haversine_mm, quadkey
from doorgrid.operators import sheets
from doorgrid.operators.changes import target_history, upsert_target_changes
from doorgrid.operators.repair import repair_universe
from doorgrid.sources.tables import SCHEMAS

FINAL = "id long, geo string, final_turf string, final_list_number string, name string, address string, lat double, lon double"


def _final(spark, rows):
    return spark.createDataFrame([(i, "A", turf, "A - 01", f"n{i}", address, lat, lon) for i, turf, address, lat, lon in rows], FINAL)


def test_households(spark):
    final = _final(spark, [
        (5, "03", "12  Oak St (ring twice)", 1.0, 1.0), (2, "03", " 12 oak st\t", 1.0, 1.0), (3, "03", "12 Oak St Apt 1", 1.0, 1.0),
        (7, "03", None, 1.0, 1.0), (8, "03", "(no address)", 1.0, 1.0), (9, "02", "12 Oak St", 1.0, 1.0), (10, None, "12 Oak St", 1.0, 1.0),
    ])
    rows = {r.door_id: (r.ids, r.names, r.residents, r.address) for r in sheets.households(final).collect()}
    assert rows == {
        2: ([2, 5], ["n2", "n5"], 2, " 12 oak st\t"), 3: ([3], ["n3"], 1, "12 Oak St Apt 1"), 7: ([7], ["n7"], 1, None),
        8: ([8], ["n8"], 1, "(no address)"), 9: ([9], ["n9"], 1, "12 Oak St"),
    }


def test_walk_always_goes_to_the_nearest_next_door(spark):
    random.seed(3)
    rows = [(i, "0320", None, 40 + random.randrange(12) / 1000, -86 + random.randrange(12) / 1000) for i in range(60)]
    rows += [(101, "0320", None, None, None), (100, "0320", None, float("nan"), 1.0), (200, "0321", None, None, 3.0)]
    got = {(r.final_turf, r.stop): (r.id, r.step_mm) for r in sheets.walk_order(_final(spark, rows)).collect()}
    assert len(got) == len(rows)

    places = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows[:60]], "id long, lat double, lon double")
    pairs = places.crossJoin(places.toDF("to", "lat2", "lon2")).select("id", "to", haversine_mm("lat", "lon", "lat2", "lon2"))
    steps = {(a, b): mm for a, b, mm in pairs.collect()}
    here, left = got[("0320", 1)][0], set(range(60))
    left.remove(here)
    for stop in range(2, 61):
        mm, there = min((steps[here, i], i) for i in left)
        assert got[("0320", stop)] == (there, mm)
        here = there
        left.remove(there)
    assert [got[("0320", 61)], got[("0320", 62)], got[("0321", 1)]] == [(100, None), (101, None), (200, None)]


def _turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def test_outlines_are_the_convex_hull(spark):
    random.seed(5)
    groups = {f"{n:03d}": [(random.randrange(7), random.randrange(7)) for _ in range(n)] for n in range(1, 25)}
    groups["line"] = [(1, 1), (3, 3), (2, 2), (1, 1)]
    groups["upright"] = [(1, 4), (1, 2), (1, 3)]
    rows, i = [], 0
    for turf, points in groups.items():
        for x, y in points:
            i += 1
            rows.append((i, turf, None, y / 1e6, x / 1e6))
    outlines = sheets.turf_outlines(_final(spark, rows)).cache()
    got = {r.final_turf: [(round(p.lon * 1e6), round(p.lat * 1e6)) for p in r.outline] for r in outlines.collect()}
    for turf, points in groups.items():
        distinct = set(points)
        # An edge of the outline has no point on its right, and none on its line outside it.
        edges = {a: b for a, b in permutations(distinct, 2) if all(
            _turn(a, b, p) > 0 or (_turn(a, b, p) == 0 and min(a, b) <= p <= max(a, b)) for p in distinct)}
        want = [min(distinct)]
        while len(distinct) > 1 and edges[want[-1]] != want[0]:
            want.append(edges[want[-1]])
        assert got[turf] == want, turf
    shapes = [json.loads(r.value)["geometry"] for r in sheets.map_features(outlines).collect()]
    assert {s["type"] for s in shapes} == {"Point", "LineString", "Polygon"}
    rings = [s["coordinates"][0] for s in shapes if s["type"] == "Polygon"]
    assert all(len(ring) > 3 and ring[0] == ring[-1] for ring in rings)


def _record(i, day, city):
    return {"id": i, "city": city, "target_kind": "person", "updated_at": day}


def _table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_history_of_a_target(spark):
    day = [dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc) for n in range(1, 10)]
    targets = _table(spark, "targets", [_record(1, day[0], "old"), _record(1, day[0], "old"), _record(2, day[0], "stays")])
    additions = _table(spark, "target_additions", [
        _record(1, day[4], "late") | {"added_at": day[4], "loaded_at": day[8]},
        _record(1, day[2], "new") | {"added_at": day[2], "loaded_at": day[2]},
        _record(1, day[2], "new") | {"added_at": day[2], "loaded_at": day[2]},
        _record(3, day[3], "undone") | {"added_at": day[3], "loaded_at": day[3]},
    ])
    removals = _table(spark, "target_removals", [
        {"id": 1, "removed_at": day[3], "loaded_at": day[3]}, {"id": 3, "removed_at": day[3], "loaded_at": day[3]}])
    history = target_history(targets, additions, removals)
    span = [F.date_format(c, "d") for c in ("valid_from", "valid_to")]
    got = sorted(map(tuple, history.select("id", "city", *span).collect()))
    assert got == [(1, "late", "5", None), (1, "new", "3", "4"), (1, "old", "1", "3"), (2, "stays", "1", None)]
    current = upsert_target_changes(targets, additions, removals)
    assert history.where("valid_to is null").select(current.columns).exceptAll(current).count() == 0


def test_repairs_fill_gaps_only(spark):
    areas = _table(spark, "geo_areas", [
        {"county_code": "2", "center_latitude": 40.0, "center_longitude": -86.0},
        {"county_code": "1", "center_latitude": 39.0, "center_longitude": -90.0}])
    rows = [(1, "9", 40.1, -86.1, "0" * 14), (2, None, -86.1, 40.1, None), (3, None, 0.0, 0.0, None), (4, None, None, None, None)]
    universe = spark.createDataFrame(rows, "id long, geo string, lat double, lon double, quadkey string")
    home = spark.range(1).select(quadkey(F.lit(39.1), F.lit(-90.1), 16)).first()[0]
    keys = spark.createDataFrame([(3, f" {home}"), (4, "0123"), (1, home)], "id long, quadkey string")
    got = {r.id: r for r in repair_universe(universe, keys, areas).collect()}
    assert [(got[i].place_source, got[i].geo) for i in (1, 2, 3, 4)] == [("stored", "9"), ("swapped", "2"), ("key", "1"), ("none", None)]
    assert (got[1].quadkey, got[2].lat, got[2].lon) == ("0" * 14, 40.1, -86.1)
    assert (got[3].quadkey, got[4].quadkey, got[4].lat) == (home[:14], None, None)


def test_walk_through_many_blocks_goes_to_the_nearest_place_left():
    """A grid of places, where many steps tie, against a search through all places left."""
    rnd = random.Random(4)
    places = [(39 + i * 1e-4, -86 + j * 1e-4) for i in range(30) for j in range(30)] + [(39 + rnd.random(), -86 + rnd.random()) for _ in range(100)]
    rnd.shuffle(places)
    stands, left, want = (39.001, -86.001), set(range(len(places))), []
    while left:
        want.append(min(left, key=lambda i: (sheets._millimetres(*stands, *places[i]), i)))
        stands = places[want[-1]]
        left.remove(want[-1])
    lat, lon = np.array(places).T
    assert sheets.visiting_order(lat, lon, np.arange(len(places)), (39.001, -86.001)).tolist() == want

"""Launch points, door lists and turf centres against values worked out by hand."""

from __future__ import annotations

import pytest

from doorgrid.operators.merge import turf_centroids
from doorgrid.operators.planning import launch_points, nearest_doors


def test_launch_points_rank_by_targets_per_finest_tile(spark):
    members = [("A", "0")] * 3 + [("A", "30"), ("B", "0"), (None, "0"), ("A", None)]
    found = {(r.geo, r.tile): r for r in launch_points(spark.createDataFrame(members, "geo string, turf string"), 2).collect()}
    # Tile 0 spans four tiles of zoom 2, so its three targets are less dense than the one in tile 30.
    assert {k: (r.n, r.density, r.rank) for k, r in found.items()} == {
        ("A", "30"): (1, 1.0, 1), ("A", "0"): (3, 0.75, 2), ("B", "0"): (1, 0.25, 1)}
    assert (found["A", "0"].lat, found["A", "0"].lon) == pytest.approx((66.5133, -90.0), abs=1e-3)
    assert (found["A", "30"].lat, found["A", "30"].lon) == pytest.approx((-40.9799, 45.0), abs=1e-3)


def test_nearest_doors_take_the_smaller_id_on_ties_and_stay_in_the_area(spark):
    points = spark.createDataFrame([("A", "x", 40.0, -90.0)], "geo string, tile string, lat double, lon double")
    doors = [(1, "A", 40.002, -90.0), (9, "A", 40.001, -90.0), (4, "A", 39.999, -90.0), (5, "B", 40.0, -90.0),
             (6, "A", None, None), (7, "A", 45.0, -90.0)]
    found = nearest_doors(points, spark.createDataFrame(doors, "id long, geo string, lat double, lon double"), 3).collect()
    assert [(r.id, r.door_rank) for r in sorted(found, key=lambda r: r.door_rank)] == [(4, 1), (9, 2), (1, 3)]
    # A thousandth of a degree of latitude is about 111.2 m.
    assert {r.id: round(r.dist_mm / 1000) for r in found} == {4: 111, 9: 111, 1: 222}


def test_turf_centroids_are_means_of_located_members(spark):
    members = [("A", "0", 10.0, 20.0), ("A", "0", 20.0, 40.0), ("A", "0", None, None), ("A", "1", None, None), (None, "0", 1.0, 1.0)]
    found = turf_centroids(spark.createDataFrame(members, "geo string, turf string, lat double, lon double")).collect()
    assert sorted(tuple(r) for r in found) == [("A", "0", 3, 15.0, 30.0), ("A", "1", 1, None, None)]

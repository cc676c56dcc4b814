"""Door lists with limited room, against taking all pairs in order of distance."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from doorgrid.functions.geo import haversine_mm
from doorgrid.operators.capacity import capacity_lists


@pytest.mark.parametrize("places,room", [(7, 12), (12, 3)])
def test_lists_equal_taking_pairs_by_distance(spark, places, room):
    random.seed(places)

    def point():
        return 40 + random.gauss(0, 0.01), -86 + random.gauss(0, 0.01)

    doors = spark.createDataFrame([(i, "AB"[i % 9 == 0], *point()) for i in range(100)], "id long, geo string, lat double, lon double")
    rows = [(i, "A", *point(), room) for i in range(places)] + [(90, "A", 40.0, -86.0, None), (91, "A", None, 1.0, 5), (92, "B", 40.0, -86.0, 3)]
    locations = spark.createDataFrame(rows, "location_id long, geo string, lat double, lon double, room long")
    near = haversine_mm("lat", "lon", "lat2", "lon2")
    pairs = doors.join(locations.where("room > 0 and lat is not null").toDF("location_id", "geo", "lat2", "lon2", "room"), "geo")
    want, left = {}, {r[0]: r[4] for r in rows}
    for _, door, place in sorted(map(tuple, pairs.select(near, "id", "location_id").collect())):
        if door not in want and left[place]:
            want[door] = place
            left[place] -= 1
    got = capacity_lists(doors, locations)
    assert {r.id: r.location_id for r in got.collect()} == want
    ranks = got.groupBy("location_id").agg(F.max("door_rank").alias("last"), F.count_distinct("door_rank").alias("n"))
    assert ranks.where("last != n").count() == 0

"""Tile keys, tile geometry and distances."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from doorgrid.functions.geo import haversine_m, haversine_mm, quadkey, tile_bounds, tile_center

KEYS = [
    (40.7128, -74.006, "03201011030111"),
    (-33.8688, 151.2093, "31123013300223"),
    (0.0, 0.0, "30000000000000"),
    (85.05112878, -180.0, "00000000000000"),
    (-85.05112878, 180.0, "33333333333333"),
]


def test_zoom_14_keys(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in KEYS], "lat double, lon double")
    got = [r.k for r in df.select(quadkey("lat", "lon", 14).alias("k")).collect()]
    assert got == [k for _, _, k in KEYS]


def test_zoom_3_tile():
    # Tile x = 3, y = 5 at zoom 3 reads 2 1 3 digit by digit.
    digits = "".join(str(((3 >> i) & 1) + 2 * ((5 >> i) & 1)) for i in (2, 1, 0))
    assert digits == "213"


def test_invalid_coordinates_give_no_key(spark):
    rows = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (390.0, 1.0), (1.0, 181.0), (None, None)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r.k for r in df.select(quadkey("lat", "lon", 14).alias("k")).collect()]
    assert got == [None] * len(rows)


def test_prefix_is_enclosing_tile(spark):
    df = spark.createDataFrame([(39.5, -86.25)], "lat double, lon double")
    r = df.select(quadkey("lat", "lon", 18).alias("k18"), quadkey("lat", "lon", 14).alias("k14")).first()
    assert r.k18[:14] == r.k14


def test_centre_encodes_back_to_its_tile(spark):
    keys = ["213", "03201011030111", "0", "3333", "120301"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    lat, lon = tile_center("k")
    out = df.select("k", lat.alias("lat"), lon.alias("lon"))
    for r in out.collect():
        back = spark.createDataFrame([(r.lat, r.lon)], "lat double, lon double").select(
            quadkey("lat", "lon", len(r.k)).alias("q")).first().q
        assert back == r.k


def test_bounds_contain_centre(spark):
    df = spark.createDataFrame([("03201011030111",)], "k string")
    b = tile_bounds("k")
    lat, lon = tile_center("k")
    r = df.select(*[v.alias(n) for n, v in b.items()], lat.alias("lat"), lon.alias("lon")).first()
    assert r.south < r.lat < r.north and r.west < r.lon < r.east


@pytest.mark.parametrize(
    "a,b,metres",
    [((0, 0), (0, 1), 111195.080), ((0, 179.5), (0, -179.5), 111195.080), ((60, 0), (60, 1), 55597.011)],
)
def test_haversine(spark, a, b, metres):
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1]))],
                               "la double, lo double, lb double, mb double")
    r = df.select(haversine_m("la", "lo", "lb", "mb").alias("m"),
                  haversine_mm("la", "lo", "lb", "mb").alias("mm")).first()
    assert math.isclose(r.m, metres, abs_tol=0.001)
    assert r.mm == math.floor(r.m * 1000 + 0.5)


def test_same_point_is_zero(spark):
    df = spark.createDataFrame([(39.1, -85.2)], "a double, b double")
    assert df.select(haversine_mm("a", "b", "a", "b").alias("d")).first().d == 0


def test_key_column_type(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "lat double, lon double")
    assert dict(df.select(quadkey("lat", "lon", 5).alias("k")).dtypes)["k"] == "string"
    assert df.select(F.length(quadkey("lat", "lon", 23)).alias("n")).first().n == 23

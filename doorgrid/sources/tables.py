"""Declared schemas and readers for the input tables.

Reading with a declared schema avoids a schema-inference pass and makes a
changed export fail loudly instead of silently changing types. Readers only
build a lazy scan; column pruning and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

TARGET_FIELDS = [
    ("id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("state", _S),
    ("city", _S),
    ("county", _S),
    ("county_code", _S),
    ("house_district", _S),
    ("zip", _S),
    ("address", _S),
    ("address_latitude", _D),
    ("address_longitude", _D),
    ("support_score", _D),
    ("registration_status", _S),
    ("target_kind", _S),
    ("updated_at", _TS),
]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "targets": _schema(TARGET_FIELDS),
    "person_quadkeys": _schema(
        [("id", _L), ("quadkey", _S), ("geocode_source", _S), ("geocoded_at", _TS)]
    ),
    "target_additions": _schema(TARGET_FIELDS + [("added_at", _TS), ("loaded_at", _TS)]),
    "target_removals": _schema(
        [("id", _L), ("reason", _S), ("removed_at", _TS), ("loaded_at", _TS)]
    ),
    "staging_locations": _schema(
        [
            ("location_id", _L),
            ("county_code", _S),
            ("name", _S),
            ("address", _S),
            ("latitude", _D),
            ("longitude", _D),
            ("capacity", T.IntegerType()),
            ("opens_at", _TS),
        ]
    ),
    "geo_areas": _schema(
        [
            ("county_code", _S),
            ("state_code", _S),
            ("state_name", _S),
            ("county_name", _S),
            ("seat_city", _S),
            ("area_kind", _S),
            ("center_latitude", _D),
            ("center_longitude", _D),
            ("land_area_sq_km", _D),
        ]
    ),
}

TARGET_COLUMNS = [n for n, _ in TARGET_FIELDS]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "targets")


def read_person_quadkeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_quadkeys")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All files delivered for a feed so far: ``<name>*.parquet``, as the streams read them."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}*.parquet"))


def read_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "target_additions")


def read_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "target_removals")


def read_staging_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_locations")


def read_geo_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_areas")

"""Checks on the raw exports before they are cut into turfs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.geo import is_valid_key, quadkey, valid_coordinates
from doorgrid.operators.universe import distinct_targets


def coordinate_issue(lat: str = "address_latitude", lon: str = "address_longitude",
                     geo: str = "county_code") -> F.Column:
    """First problem that keeps a target record out of a clean table, or NULL."""
    return (
        F.when(F.col(lat).isNull() | F.col(lon).isNull(), "missing_coordinates")
        .when(~valid_coordinates(lat, lon), "bad_coordinates")
        .when(F.col(geo).isNull(), "missing_geo")
    )


def flag_targets(targets: DataFrame) -> DataFrame:
    """One row per id, all columns as stored, plus ``issue``."""
    return distinct_targets(targets).withColumn("issue", coordinate_issue())


def flag_keys(keys: DataFrame, min_length: int = 14) -> DataFrame:
    """One row per key id, plus ``key_valid`` (digits 0-3 only, long enough)."""
    return keys.dropDuplicates(["id"]).withColumn("key_valid", is_valid_key("quadkey", min_length))


def key_problems(keys: DataFrame, targets: DataFrame, min_length: int = 14) -> DataFrame:
    """Key rows the cut cannot use or that match no target, with the first problem."""
    ids = targets.select("id").distinct().withColumn("has_target", F.lit(True))
    k = keys.select("id", "quadkey").dropDuplicates(["id"]).join(ids, "id", "left")
    has_target = F.coalesce(F.col("has_target"), F.lit(False))
    problem = (
        F.when(F.col("quadkey").isNull(), "null_key")
        .when(F.col("quadkey").rlike("[^0-3]"), "bad_character")
        .when(F.length("quadkey") < min_length, "too_short")
        .when(~has_target, "no_target")
    )
    return k.select("id", "quadkey", problem.alias("problem"), has_target.alias("has_target")).where(
        F.col("problem").isNotNull()
    )


def duplicate_ids(targets: DataFrame) -> DataFrame:
    """Ids on more than one row of the export, with the number of rows."""
    return (
        targets.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


CHECKS = ["repeated_row", "missing_coordinates", "bad_coordinates", "missing_geo",
          "missing_address", "missing_name"]


def validate_targets(targets: DataFrame) -> DataFrame:
    """Distinct ids failing each check; always one row per check."""
    per_id = targets.groupBy("id").agg(
        (F.count(F.lit(1)) > 1).alias("repeated_row"),
        F.max(F.col("address_latitude").isNull() | F.col("address_longitude").isNull()).alias(
            "missing_coordinates"),
        F.max(
            F.col("address_latitude").isNotNull() & F.col("address_longitude").isNotNull()
            & ~valid_coordinates("address_latitude", "address_longitude")
        ).alias("bad_coordinates"),
        F.max(F.col("county_code").isNull()).alias("missing_geo"),
        F.max(F.col("address").isNull()).alias("missing_address"),
        F.max(F.col("last_name").isNull()).alias("missing_name"),
    )
    counts = per_id.agg(*[F.count_if(F.col(c)).alias(c) for c in CHECKS])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("ids")) for c in CHECKS])
    ).alias("s")
    return counts.select(stacked).select("s.check", F.col("s.ids").cast("long").alias("ids"))


def key_coordinate_mismatch(universe: DataFrame, keys: DataFrame, zoom: int = 14) -> DataFrame:
    """Targets whose stored key disagrees with the key of their own coordinates."""
    computed = quadkey("lat", "lon", zoom)
    u = universe.where(F.col("quadkey").isNotNull()).select(
        "id", F.col("quadkey").alias("stored_key"), computed.alias("computed_key")
    ).where(F.col("computed_key").isNotNull() & (F.col("stored_key") != F.col("computed_key")))
    # Equal prefixes are nested, so counting equal prefixes gives the length
    # of the common prefix.
    common = sum(
        F.when(F.substring("stored_key", 1, n) == F.substring("computed_key", 1, n), 1).otherwise(0)
        for n in range(1, zoom)
    )
    source = keys.select("id", "geocode_source").dropDuplicates(["id"])
    return u.join(source, "id", "left").select(
        "id", "geocode_source", "stored_key", "computed_key", common.cast("int").alias("common_len"),
    )


def unsplittable_addresses(universe: DataFrame, min_targets: int = 20) -> DataFrame:
    """Exact positions holding at least ``min_targets`` targets of one area."""
    return (
        universe.where(F.col("geo").isNotNull() & valid_coordinates("lat", "lon"))
        .groupBy("geo", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("address").alias("addresses"))
        .where(F.col("n") >= min_targets)
    )

"""The turfing universe: one row per target with its area, name, position and key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.geo import is_valid_key, quadkey

ADDRESS_COLUMNS = ["state", "city", "county", "zip", "address"]


def distinct_targets(targets: DataFrame) -> DataFrame:
    """One row per id. Rows sharing an id are copies of each other."""
    return targets.dropDuplicates(["id"])


def usable_keys(keys: DataFrame, max_zoom: int) -> DataFrame:
    """``(id, quadkey)`` for key rows the cut can use, cut to ``max_zoom`` digits.

    A usable key has only the digits 0-3 and at least ``max_zoom`` of them; a
    leading space or a letter makes it unusable. Repeated rows count once.
    """
    return (
        keys.where(is_valid_key("quadkey", max_zoom))
        .select("id", F.substring("quadkey", 1, max_zoom).alias("quadkey"))
        .repartition("id")
        .distinct()
    )


def full_name() -> Column:
    """First name, a space and last name; NULL if either is NULL."""
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name")


def with_quadkey(df: DataFrame, zoom: int = 14, lat: str = "lat", lon: str = "lon",
                 out: str = "quadkey") -> DataFrame:
    """Append the Web Mercator tile key of each row's coordinates.

    Invalid coordinates (NULL, NaN or out of range) give a NULL key.
    """
    return df.withColumn(out, quadkey(lat, lon, zoom))


def build_universe(
    targets: DataFrame,
    keys: DataFrame | None,
    geo: str | Column = "county_code",
    where: Column | None = None,
    max_zoom: int = 14,
    columns: Sequence[str] = ("name", "lat", "lon", *ADDRESS_COLUMNS),
) -> DataFrame:
    """Targets that pass ``where``, with their key cut to ``max_zoom``.

    Returns ``id, geo``, the ``columns`` asked for and ``quadkey``. Ask for few
    columns where few are needed: copies are removed by comparing them all.
    Targets without a usable key keep a NULL key. When ``keys`` is ``None``
    the key is computed from the coordinates instead.
    """
    geo_col = F.col(geo) if isinstance(geo, str) else geo
    # Rows sharing an id are copies, so filtering before removing the copies
    # gives the same rows and shuffles fewer of them. One shuffle by id serves
    # both the copies and the join, and whole rows are compared without a sort.
    base = (targets if where is None else targets.where(where)).select(
        "id",
        geo_col.alias("geo"),
        full_name(),
        F.col("address_latitude").alias("lat"),
        F.col("address_longitude").alias("lon"),
        *ADDRESS_COLUMNS,
    ).select("id", "geo", *columns).repartition("id").distinct()
    if keys is None:
        return with_quadkey(base, max_zoom)
    return base.join(usable_keys(keys, max_zoom), "id", "left")


UNIVERSE_COLUMNS = ["id", "geo", "name", "lat", "lon", "quadkey"]

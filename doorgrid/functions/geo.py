"""Column expressions for map tiles and distances.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage codegen and never leaves the JVM.

Tile keys follow the Web Mercator quadkey scheme: a key of length ``z`` names
one of ``4**z`` square tiles; digit ``i`` is ``x_bit + 2 * y_bit`` of the tile's
column ``x`` and row ``y`` at bit ``z - i``, so each prefix names the enclosing
tile one level up. Distances are great-circle (haversine) distances on a
sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8
# Web Mercator cannot show the poles; latitudes are clamped to this value.
MAX_MERCATOR_LAT = 85.05112878
MIN_TILE_ZOOM = 1
MAX_TILE_ZOOM = 23


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are present, not NaN and within range.

    Spark orders NaN above every number, so the explicit ``isnan`` test keeps
    the rule readable rather than relying on that ordering.
    """
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def quadkey(lat: Column | str, lon: Column | str, zoom: int) -> Column:
    """Tile key of length ``zoom`` for a point, or NULL for invalid coordinates.

    Bits are interleaved without a loop: ``bin(x)`` read as a base-4 number
    spreads the bits of ``x`` over base-4 digits, so ``x4 + 2 * y4`` written in
    base 4 is the key, padded to ``zoom`` digits.
    """
    if not MIN_TILE_ZOOM <= zoom <= MAX_TILE_ZOOM:
        raise ValueError(f"zoom must be in {MIN_TILE_ZOOM}..{MAX_TILE_ZOOM}, got {zoom}")
    lat, lon = _col(lat), _col(lon)
    n = float(2**zoom)
    clamped = (
        F.when(lat > MAX_MERCATOR_LAT, F.lit(MAX_MERCATOR_LAT))
        .when(lat < -MAX_MERCATOR_LAT, F.lit(-MAX_MERCATOR_LAT))
        .otherwise(lat)
    )
    s = F.sin(F.radians(clamped))
    x_raw = F.floor(F.lit(n) * (lon + 180.0) / 360.0)
    y_raw = F.floor(F.lit(n) * (0.5 - F.log((1.0 + s) / (1.0 - s)) / (4.0 * math.pi)))
    top = int(n) - 1
    x = F.when(x_raw < 0, 0).when(x_raw > top, top).otherwise(x_raw)
    y = F.when(y_raw < 0, 0).when(y_raw > top, top).otherwise(y_raw)
    return F.when(valid_coordinates(lat, lon), tile_key(x, y, F.lit(zoom)))


def tile_key(x: Column, y: Column, zoom: Column) -> Column:
    """Key of the tile in column ``x`` and row ``y`` of the map at ``zoom``."""
    x4 = F.conv(F.bin(x), 4, 10).cast("long")
    y4 = F.conv(F.bin(y), 4, 10).cast("long")
    return F.lpad(F.conv((x4 + 2 * y4).cast("string"), 10, 4), zoom, F.lit("0"))


def is_valid_key(key: Column | str, min_length: int) -> Column:
    """True when the key is non-null, only digits 0-3 and at least ``min_length`` long."""
    key = _col(key)
    return F.coalesce(key.rlike(r"^[0-3]+\z") & (F.length(key) >= min_length), F.lit(False))


def tile_x(key: Column | str) -> Column:
    """Column index of the tile a key names (the x bit of each digit)."""
    return F.conv(F.translate(_col(key), "0123", "0101"), 2, 10).cast("long")


def tile_y(key: Column | str) -> Column:
    """Row index of the tile a key names (the y bit of each digit)."""
    return F.conv(F.translate(_col(key), "0123", "0011"), 2, 10).cast("long")


def _mercator_lat(y_fraction: Column) -> Column:
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (1.0 - 2.0 * y_fraction))))


def tile_center(key: Column | str) -> tuple[Column, Column]:
    """(lat, lon) of the centre of the tile a key names."""
    key = _col(key)
    n = F.pow(F.lit(2.0), F.length(key))
    lon = 360.0 * (tile_x(key) + 0.5) / n - 180.0
    lat = _mercator_lat((tile_y(key) + 0.5) / n)
    return lat, lon


def tile_bounds(key: Column | str) -> dict[str, Column]:
    """North, south, east and west edges of the tile a key names, in degrees."""
    key = _col(key)
    n = F.pow(F.lit(2.0), F.length(key))
    x, y = tile_x(key), tile_y(key)
    return {
        "north": _mercator_lat(y / n),
        "south": _mercator_lat((y + 1) / n),
        "east": 360.0 * (x + 1) / n - 180.0,
        "west": 360.0 * x / n - 180.0,
    }


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2.0 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def to_mm(metres: Column) -> Column:
    """Whole millimetres, rounded half up, as a long so ordering is stable."""
    return F.floor(metres * 1000.0 + 0.5).cast("long")


def haversine_mm(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in whole millimetres (rounded half up)."""
    return to_mm(haversine_m(lat1, lon1, lat2, lon2))


def unit_xyz(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres on the sphere used for distances.

    Straight-line (chord) distance between such points orders pairs exactly as
    great-circle distance does and never understates it, with no special case
    at the poles or the antimeridian.
    """
    p, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return (
        EARTH_RADIUS_M * F.cos(p) * F.cos(lam),
        EARTH_RADIUS_M * F.cos(p) * F.sin(lam),
        EARTH_RADIUS_M * F.sin(p),
    )

"""Finding a place, key and area for targets whose own are missing or wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.geo import quadkey, tile_center
from doorgrid.operators.nearest import nearest_k
from doorgrid.sources.storage import stored

REGION_RADIUS_MM = 100_000_000


def repair_universe(universe: DataFrame, keys: DataFrame, areas: DataFrame, max_zoom: int = 14) -> DataFrame:
    """The universe with gaps in place, key and area filled, plus ``place_source``.

    The place is the first of these that lies within 100 km of an area's
    centre: the stored coordinates, the same exchanged ('swapped'), the centre
    of the tile that the geocoder's whole key names ('key'). Without any it is
    NULL ('none'). A missing key comes from the place, a missing area is the
    one with the nearest centre. A key or area that a target has never changes.
    """
    trimmed = F.regexp_replace("quadkey", r"(?U)^\s+|\s+\z", "")
    whole = keys.select("id", trimmed.alias("_whole")).where(
        F.col("_whole").rlike(rf"^[0-3]{{{max_zoom},}}\z")).dropDuplicates(["id"])
    key_lat, key_lon = tile_center("_whole")
    known = stored(universe.join(whole, "id", "left"))

    # Every place that a target may have, in order of preference, goes to the nearest centre once.
    options = F.posexplode(F.array(*(F.struct(lat.alias("lat"), lon.alias("lon"), F.lit(source).alias("source")) for lat, lon, source in (
        (F.col("lat"), F.col("lon"), "stored"), (F.col("lon"), F.col("lat"), "swapped"), (key_lat, key_lon, "key")))))
    tried = known.select("id", options.alias("choice", "place"))
    queries = tried.select(F.lit("").alias("geo"), F.struct("id", "choice").alias("qid"), "place.lat", "place.lon")
    centres = areas.select(F.lit("").alias("geo"), F.col("county_code").alias("cid"), F.col("center_latitude").alias("lat"), F.col("center_longitude").alias("lon"))
    near = nearest_k(queries, centres, 1).where(F.col("dist_mm") <= REGION_RADIUS_MM).select("qid.id", "qid.choice", "cid")
    first = tried.join(near, ["id", "choice"]).groupBy("id").agg(F.min_by(F.struct("place", "cid"), "choice").alias("found"))
    placed = known.drop("_whole").join(first, "id", "left").withColumns({
        "lat": F.col("found.place.lat"), "lon": F.col("found.place.lon"), "place_source": F.coalesce("found.place.source", F.lit("none"))})
    return placed.withColumns({
        "quadkey": F.coalesce("quadkey", quadkey("lat", "lon", max_zoom)),
        "geo": F.coalesce("geo", "found.cid"),
    }).drop("found")

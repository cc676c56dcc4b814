"""What goes to print with the final lists: household lines, walking orders and outlines."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.functions.geo import EARTH_RADIUS_M, haversine_mm, tile_center, valid_coordinates

TURF = ["geo", "final_turf"]
#: Places of a turf that a walk looks through together.
BLOCK_PLACES = 256


def _listed(final: DataFrame) -> DataFrame:
    return final.where(F.col("geo").isNotNull() & F.col("final_turf").isNotNull())


def door_text(address: str) -> Column:
    """An address as compared between neighbours: lower case, single spaces, no note in brackets.

    NULL when nothing is left.
    """
    without_note = F.regexp_replace(address, r"(?s)\(.*", "")
    text = F.trim(F.regexp_replace(F.lower(without_note), r"(?U)\s+", " "))
    return F.when(text != "", text)


def households(final: DataFrame) -> DataFrame:
    """One row per door of a list, with everyone who lives there.

    ``final`` has the final lists and a ``name``. Members of one list with the
    same ``door_text`` share a door; a member without one has a door alone.
    """
    text = door_text("address")
    residents = _listed(final).groupBy(
        *TURF, "final_list_number", text.alias("_text"), F.when(text.isNull(), F.col("id")).alias("_alone")
    ).agg(F.sort_array(F.collect_list(F.struct("id", "name", "address"))).alias("who"))
    return residents.select(
        F.col("who")[0]["id"].alias("door_id"), *TURF, "final_list_number",
        F.col("who")[0]["address"].alias("address"), F.size("who").cast("long").alias("residents"),
        F.col("who.id").alias("ids"), F.col("who.name").alias("names"),
    )


def visiting_order(lat: np.ndarray, lon: np.ndarray, ids: np.ndarray, start: tuple[float, float]) -> np.ndarray:
    """Places in the order of a walk that always goes to the nearest one left, then the smaller id.

    Places lie in blocks with boxes around those not yet visited. A step looks
    only into blocks that begin nearer than the best place found so far.
    """
    strips = math.isqrt(len(ids) // BLOCK_PLACES) + 1
    strip = np.empty(len(ids), np.int64)
    strip[np.argsort(lon, kind="stable")] = np.arange(len(ids)) * strips // len(ids)
    order = np.lexsort((lat, strip))
    at, here = _on_sphere(lat[order], lon[order]), _on_sphere(*start)
    blocks = [at[i : i + BLOCK_PLACES] for i in range(0, len(at), BLOCK_PLACES)]
    low, high = np.array([b.min(0) for b in blocks]), np.array([b.max(0) for b in blocks])
    path, stands = np.empty(len(ids), np.int64), start
    for turn in range(len(path)):
        gaps = np.maximum(np.maximum(low - here, here - high), 0)
        near, reach, found = np.einsum("ij,ij->i", gaps, gaps), math.inf, []
        while near[k := int(near.argmin())] <= reach and near[k] < math.inf:
            near[k] = math.inf
            away = blocks[k] - here
            away = np.einsum("ij,ij->i", away, away)
            closest = float(away.min())
            if closest > reach:  # the box is wider than what is left in it
                left = blocks[k][np.isfinite(away)]
                low[k], high[k] = (left.min(0), left.max(0)) if len(left) else (math.inf, -math.inf)
                continue
            reach = min(reach, (math.sqrt(closest) + 0.002) ** 2)  # 2 mm more, as whole millimetres may tie
            found += [(float(away[i]), k * BLOCK_PLACES + int(i)) for i in np.flatnonzero(away <= reach)]
        options = [order[i] for away, i in found if away <= reach]
        to = options[0] if len(options) == 1 else min(options, key=lambda i: (_millimetres(*stands, lat[i], lon[i]), ids[i]))
        place = next(i for _, i in found if order[i] == to)
        path[turn], stands, here = to, (lat[to], lon[to]), at[place].copy()
        at[place] = math.inf
    return path


def _on_sphere(lat, lon) -> np.ndarray:
    p, l = np.radians(lat), np.radians(lon)
    return EARTH_RADIUS_M * np.stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)], -1)


def _millimetres(lat1: float, lon1: float, lat2: float, lon2: float) -> int:
    p, q, l = math.radians(lat1), math.radians(lat2), math.radians(lon2) - math.radians(lon1)
    a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(l / 2) ** 2
    return math.floor(2 * EARTH_RADIUS_M * math.asin(min(math.sqrt(a), 1)) * 1000 + 0.5)


def _visit(places: pa.Table) -> pa.Table:
    """The places of one turf with their ``turn`` on its walk, from 0."""
    lat, lon, ids = (places.column(c).to_numpy() for c in ("lat", "lon", "first_id"))
    path = visiting_order(lat, lon, ids, (places.column("start_lat")[0].as_py(), places.column("start_lon")[0].as_py()))
    return places.take(pa.array(path)).append_column("turn", pa.array(np.arange(len(path))))


def walk_order(final: DataFrame) -> DataFrame:
    """A visiting order of each list's doors: from the turf's centre always to the nearest next door.

    The walk goes over distinct places, so a crowded building counts as one
    until its doors are numbered by id. Members without valid coordinates come
    last, by id, without a step. Returns the turf, its list number, ``stop``,
    ``id``, ``name``, ``address`` and ``step_mm``.
    """
    members = _listed(final).select(*TURF, "final_list_number", "id", "name", "address", "lat", "lon")
    valid = valid_coordinates("lat", "lon")
    places = members.where(valid).groupBy(*TURF, "lat", "lon").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("doors"))
    start_lat, start_lon = tile_center("final_turf")
    places = places.select(*TURF, "lat", "lon", "first_id", "doors", start_lat.alias("start_lat"), start_lon.alias("start_lon"))
    walks = places.groupBy(*TURF).applyInArrow(
        _visit, "geo string, final_turf string, lat double, lon double, first_id long, doors long, start_lat double, start_lon double, turn long")
    on_walk = Window.partitionBy(*TURF).orderBy("turn")
    step = haversine_mm(F.coalesce(F.lag("lat").over(on_walk), "start_lat"), F.coalesce(F.lag("lon").over(on_walk), "start_lon"), "lat", "lon")
    before = F.sum("doors").over(on_walk.rowsBetween(Window.unboundedPreceding, 0)) - F.col("doors")
    visits = walks.select(*TURF, "lat", "lon", step.alias("step_mm"), before.alias("before"))

    at_place = Window.partitionBy(*TURF, "lat", "lon").orderBy("id")
    found = members.where(valid).withColumn("_n", F.row_number().over(at_place)).join(visits, [*TURF, "lat", "lon"])
    found = found.withColumn("stop", F.col("before") + F.col("_n")).withColumn(
        "step_mm", F.when(F.col("_n") == 1, F.col("step_mm")).otherwise(0))
    in_turf = Window.partitionBy(*TURF).orderBy("id")
    lost = members.where(~valid).withColumn("_n", F.row_number().over(in_turf)).join(
        members.where(valid).groupBy(*TURF).agg(F.count(F.lit(1)).alias("located")), TURF, "left")
    lost = lost.withColumn("stop", F.coalesce("located", F.lit(0)) + F.col("_n")).withColumn(
        "step_mm", F.lit(None).cast("long"))
    columns = [*TURF, "final_list_number", "stop", "id", "name", "address", "step_mm"]
    return found.select(columns).unionByName(lost.select(columns))


def _convex_chain(points: Column) -> Column:
    """The points of one side of a convex outline; ``points`` are sorted along it.

    A new point drops earlier ones that no longer make a left turn. On a convex
    chain those are always the last ones, so one filter finds them.
    """
    def turn(a: Column, b: Column, c: Column) -> Column:
        return (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"])

    def add(kept: Column, p: Column) -> Column:
        left = F.filter(kept, lambda s, i: (i == 0) | (turn(F.get(kept, i - 1), s, p) > 0))
        return F.concat(left, F.array(p))

    return F.aggregate(points, F.array().cast("array<struct<x:bigint,y:bigint>>"), add)


def turf_outlines(final: DataFrame) -> DataFrame:
    """The smallest convex outline around each final turf's located members.

    Corners are whole millionths of a degree, counter-clockwise from the
    westernmost (then southernmost) one. Only the lowest and highest member of
    each column of points can be a corner. So a turf of any number of members
    is gathered as at most two points for each millionth of a degree of its width.
    """
    located = _listed(final).where(valid_coordinates("lat", "lon"))
    x, y = (F.round(F.col(c) * 1e6).cast("long") for c in ("lon", "lat"))
    columns = located.groupBy(*TURF, "final_list_number", x.alias("x")).agg(
        F.min(y).alias("low"), F.max(y).alias("high"), F.count(F.lit(1)).alias("n"))
    sides = columns.groupBy(*TURF, "final_list_number").agg(
        F.sum("n").alias("members"),
        F.sort_array(F.collect_list(F.struct("x", F.col("low").alias("y")))).alias("south"),
        F.sort_array(F.collect_list(F.struct("x", F.col("high").alias("y"))), asc=False).alias("north"),
    )
    corners = F.array_distinct(F.concat(_convex_chain(F.col("south")), _convex_chain(F.col("north"))))
    outline = F.transform(corners, lambda p: F.struct((p["x"] / 1e6).alias("lon"), (p["y"] / 1e6).alias("lat")))
    return sides.select(*TURF, "final_list_number", "members", outline.alias("outline"))


def map_features(outlines: DataFrame) -> DataFrame:
    """Each outline as a line of GeoJSON: a polygon, or a line or point where members span no area."""
    points = F.transform("outline", lambda p: F.array(p["lon"], p["lat"]))
    corners = F.size("outline")
    shape = (
        F.when(corners == 1, F.struct(F.lit("Point").alias("type"), F.to_json(points[0]).alias("at")))
        .when(corners == 2, F.struct(F.lit("LineString").alias("type"), F.to_json(points).alias("at")))
        .otherwise(F.struct(F.lit("Polygon").alias("type"), F.to_json(F.array(F.concat(points, F.array(points[0])))).alias("at")))
    )
    about = F.to_json(F.struct(*TURF, "final_list_number", "members"))
    return outlines.select(F.format_string(
        '{"type":"Feature","properties":%s,"geometry":{"type":"%s","coordinates":%s}}', about, shape["type"], shape["at"]
    ).alias("value"))

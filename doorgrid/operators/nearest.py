"""Exact k-nearest search within an area, through a packed tree of blocks.

Pairing every two records of an area is quadratic, and a fixed search radius
is wrong: a record's nearest eligible neighbour may be hundreds of kilometres
away. ``nearest_k`` returns exactly what the brute-force search would return,
ordered by whole-millimetre haversine distance then candidate id:

1. Points become Earth-centred 3-D coordinates in metres. Straight-line
   (chord) distance never exceeds great-circle distance and orders pairs the
   same way, with no special case at the poles or the antimeridian.
2. Candidates at one exact position tie on distance for every query, so only
   the ``K`` smallest ids per position can ever be chosen; the rest are
   dropped first. Query points at one exact position share one search.
3. The candidates of each area are put in the order of their tile keys, which
   keeps neighbours together, and cut into blocks of equal size. Each block
   has a bounding box. Blocks of blocks have boxes too, up to a short list
   for each area.
4. A query first goes straight down this tree to the block that its own tile key
   falls in. Its K-th distance there bounds the search; a 2 mm margin keeps
   mm-rounded ties.
5. It then goes down again, to every block whose box begins within that distance.
   The far corner of a full box lowers the bound on the way, so a lonely query
   beside a dense place doesn't visit all of it. A top-K window (planned with a
   partial limit) keeps the winners.

Each candidate is stored once, and no join key stands for more than one block,
however large or dense an area is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.functions.arrays import once
from doorgrid.functions.geo import EARTH_RADIUS_M, haversine_mm, quadkey, unit_xyz, valid_coordinates
from doorgrid.sources.storage import stored

#: Candidates in a block (more if K is larger), boxes in a larger one, and boxes that an area may list.
BLOCK_ROWS, FAN_OUT, LISTED = 32, 16, 16
_CURVE_ZOOM = 20
_MARGIN_M = 0.002
_AXES = ("x", "y", "z")
_BOX = ("x0", "x1", "y0", "y1", "z0", "z1")


def _with_xyz(df: DataFrame, prefix: str = "") -> DataFrame:
    return df.select("*", *(c.alias(f"{prefix}{a}") for a, c in zip(_AXES, unit_xyz("lat", "lon"))))


def _curve_key(lat: str, lon: str) -> Column:
    """Place along the map's tiles, in the order of their keys."""
    return F.conv(quadkey(lat, lon, _CURVE_ZOOM), 4, 10).cast("long")


def _in_curve_order(cand: DataFrame) -> DataFrame:
    """``cand`` stored with each row's place ``pos`` among those of its area, from 0, and the area's ``total``.

    Rows are sorted in ranges, so a large area is spread over many tasks. Its
    rows in earlier ranges are then counted and added.
    """
    keyed = cand.withColumn("key", _curve_key("lat", "lon"))
    dealt = stored(
        keyed.repartitionByRange("geo", "key", "lat", "lon").sortWithinPartitions("geo", "key", "lat", "lon", "cid")
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    runs = dealt.groupBy("geo", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("geo").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("geo", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(Window.partitionBy("geo")).alias("total"))
    return dealt.join(runs, ["geo", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _boxes(rows: DataFrame, n: Column, edges: dict[str, Column], *more: Column) -> DataFrame:
    """One box ``geo, node, n, key, x0 ... z1`` around the rows of each node; ``key`` is their first."""
    corners = [(F.min if e.endswith("0") else F.max)(edges[e]).alias(e) for e in _BOX]
    return rows.groupBy("geo", "node").agg(n.alias("n"), F.min("key").alias("key"), *corners, *more)


def _square(c: Column) -> Column:
    return F.pow(c, F.lit(2.0))  # names its argument once, so that it is computed once


def _near(box: Column) -> Column:
    """Squared distance from the query to the nearest point of a box."""
    gaps = (F.greatest(F.lit(0.0), box[f"{a}0"] - F.col(f"q_{a}"), F.col(f"q_{a}") - box[f"{a}1"]) for a in _AXES)
    return reduce(Column.__add__, map(_square, gaps))


def _far(box: Column) -> Column:
    """Squared distance from the query to the farthest corner of a box."""
    reaches = (F.greatest(F.col(f"q_{a}") - box[f"{a}0"], box[f"{a}1"] - F.col(f"q_{a}")) for a in _AXES)
    return reduce(Column.__add__, map(_square, reaches))


def _chord(row: Column) -> Column:
    """Squared distance from the query to a candidate."""
    return reduce(Column.__add__, (_square(row[a] - F.col(f"q_{a}")) for a in _AXES))


def _own(big_k: int) -> Callable[[DataFrame], DataFrame]:
    """Chooses the last box that begins at or before the query's key and holds ``big_k`` rows, or else any that does."""
    def choose(found: DataFrame) -> DataFrame:
        before = F.filter("boxes", lambda b: (b["key"] <= F.col("q_key")) & (b["n"] >= big_k))
        other = F.array_min(F.transform("boxes", lambda b: F.struct(b["n"] < big_k, b["node"].alias("node"))))["node"]
        return found.withColumn("node", F.coalesce(F.array_max(F.transform(before, lambda b: b["node"])), other))
    return choose


def _within(big_k: int) -> Callable[[DataFrame], DataFrame]:
    """Chooses every box that begins within ``bound``, which the far corner of a box with ``big_k`` rows may lower."""
    def choose(found: DataFrame) -> DataFrame:
        def inside(near: Column, bound: Column) -> Column:
            nodes = F.transform(F.filter(near, lambda b: b["near"] <= bound), lambda b: b["box"]["node"])
            return F.struct(bound.alias("bound"), nodes.alias("nodes"))

        def lowered(near: Column) -> Column:
            far = F.array_min(F.transform(near, lambda b: F.when(b["box"]["n"] >= big_k, _far(b["box"]))))
            return once(F.least("bound", _square(F.sqrt(far) + _MARGIN_M)), lambda bound: inside(near, bound))

        near = F.filter(F.transform("boxes", lambda b: F.struct(_near(b).alias("near"), b.alias("box"))), lambda b: b["near"] <= F.col("bound"))
        found = found.withColumn("_in", once(near, lowered)).drop("boxes", "bound")
        return found.select(*(c for c in found.columns if c != "_in"), F.col("_in.bound").alias("bound"), F.explode("_in.nodes").alias("node"))
    return choose


def _down(points: DataFrame, tops: DataFrame, levels: list[DataFrame], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each query with the blocks (``node``) that ``choose`` leads to from its area's ``boxes``."""
    found = choose(points.join(tops, "geo")).drop("boxes")
    for level in reversed(levels):
        found = choose(found.join(level, ["geo", "node"]).drop("node")).drop("boxes")
    return found


def nearest_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    cand_cols: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    fan_out: int = FAN_OUT,
    listed: int = LISTED,
) -> DataFrame:
    """For each query, its ``k`` nearest candidates in the same area.

    ``queries`` has ``geo, qid, lat, lon`` with one row per ``qid``;
    ``candidates`` has ``geo, cid, lat, lon`` and ``cand_cols``. Rows with a
    NULL area or invalid coordinates take no part. With ``exclude_self`` a
    query never gets the candidate whose ``cid`` equals its ``qid``.

    Returns ``qid, geo, rank, cid, dist_mm, *cand_cols`` with ``rank`` 1..k by
    ``(dist_mm, cid)``; fewer rows when the area has fewer candidates.
    """
    if k < 1:
        raise ValueError("k must be positive")
    big_k = k + 1 if exclude_self else k
    size = max(block_rows, big_k)
    usable = F.col("geo").isNotNull() & valid_coordinates("lat", "lon")

    cand = candidates.where(usable).select("geo", "cid", "lat", "lon", *cand_cols)
    by_position = Window.partitionBy("geo", "lat", "lon").orderBy("cid")
    cand = cand.withColumn("_same", F.row_number().over(by_position)).where(F.col("_same") <= big_k).drop("_same")
    cand = _with_xyz(_in_curve_order(cand)).withColumn("node", F.floor(F.col("pos") / size))

    # Blocks with their candidates, then boxes of boxes until every area's list is short.
    rows = F.collect_list(F.struct("cid", "lat", "lon", *_AXES, *cand_cols)).alias("rows")
    blocks = stored(_boxes(cand, F.count(F.lit(1)), {e: F.col(e[0]) for e in _BOX}, F.first("total").alias("total"), rows))
    most = -(-(blocks.agg(F.max("total")).first()[0] or 0) // size)
    boxes, levels = blocks.select("geo", "node", "n", "key", *_BOX), []
    while most > listed:
        inner = boxes.withColumnRenamed("node", "child").withColumn("node", F.floor(F.col("child") / fan_out))
        children = F.collect_list(F.struct(F.col("child").alias("node"), "n", "key", *_BOX)).alias("boxes")
        grouped = stored(_boxes(inner, F.sum("n"), {e: F.col(e) for e in _BOX}, children))
        levels.append(grouped.select("geo", "node", "boxes"))
        boxes, most = grouped.select("geo", "node", "n", "key", *_BOX), -(-most // fan_out)
    tops = boxes.groupBy("geo").agg(F.collect_list(F.struct("node", "n", "key", *_BOX)).alias("boxes"))

    # Few query rows make much work, so they are spread over all partitions however small they are.
    spread = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = queries.where(usable).select("geo", "lat", "lon").repartition(spread, "geo", "lat", "lon").distinct()
    points = _with_xyz(points, "q_").withColumn("q_key", _curve_key("lat", "lon")).withColumnsRenamed({"lat": "q_lat", "lon": "q_lon"})

    leaves = blocks.select("geo", "node", "rows")
    first = _down(points, tops, levels, _own(big_k)).drop("q_key").repartition(spread, "geo", "node").join(leaves, ["geo", "node"])
    kth = F.get(F.sort_array(F.transform("rows", _chord)), F.lit(big_k - 1))
    bound = F.coalesce(_square(F.sqrt(kth) + _MARGIN_M), F.lit(float("inf")))  # few candidates: all count
    bounded = first.withColumn("bound", bound).drop("node", "rows")
    found = _down(bounded, tops, levels, _within(big_k)).repartition(spread, "geo", "node").join(leaves, ["geo", "node"])

    row = F.col("row")
    pairs = found.withColumn("row", F.explode("rows")).where(_chord(row) <= F.col("bound")).select(
        "geo", "q_lat", "q_lon", "row.cid", *(row[c].alias(c) for c in cand_cols),
        haversine_mm("q_lat", "q_lon", row["lat"], row["lon"]).alias("dist_mm"),
    )
    by_point = Window.partitionBy("geo", "q_lat", "q_lon").orderBy("dist_mm", "cid")
    best = pairs.withColumn("_rank", F.row_number().over(by_point)).where(F.col("_rank") <= big_k)

    q = queries.where(usable).select(
        "geo", "qid", F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")
    )
    out = q.join(best, ["geo", "q_lat", "q_lon"])
    if exclude_self:
        out = out.where(F.col("cid") != F.col("qid"))
        by_query = Window.partitionBy("qid").orderBy("dist_mm", "cid")
        out = out.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
    else:
        out = out.withColumnRenamed("_rank", "rank")
    return out.select(
        "qid", "geo", F.col("rank").cast("long").alias("rank"), "cid", "dist_mm", *cand_cols
    )

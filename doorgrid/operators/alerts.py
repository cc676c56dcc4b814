"""When map tiles became dense enough to be split, or no longer so."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.functions.geo import quadkey
from doorgrid.operators.changes import REMOVAL

DIGITS = "0123"


def moves(events: DataFrame, zoom: int = 14) -> DataFrame:
    """``geo, key, at, change``: every time a target came to (1) or left (-1) a finest tile.

    ``events`` are those of ``change_events``. What counts at a time is the
    winner of all events loaded by then, so late ones may change nothing or
    undo a later one. ``at`` is NULL for targets that were exported.
    """
    known = events.groupBy("id", F.col("ev.loaded").alias("at")).agg(F.max("ev").alias("ev"))
    by_arrival = Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first())
    winner = known.select("id", "at", F.max("ev").over(by_arrival.rowsBetween(Window.unboundedPreceding, 0)).alias("ev"))
    key = quadkey("ev.row.address_latitude", "ev.row.address_longitude", zoom)
    cell = F.when((F.col("ev.kind") != REMOVAL) & F.col("ev.row.county_code").isNotNull() & key.isNotNull(),
                  F.struct(F.col("ev.row.county_code").alias("geo"), key.alias("key")))
    now = winner.select("id", "at", cell.alias("now")).withColumn("before", F.lag("now").over(by_arrival))
    changed = now.where(~F.col("now").eqNullSafe(F.col("before")))
    steps = F.array(F.struct(F.col("now").alias("cell"), F.lit(1).alias("change")), F.struct(F.col("before").alias("cell"), F.lit(-1).alias("change")))
    return changed.select("at", F.explode(steps).alias("step")).where("step.cell is not null").select(
        "step.cell.geo", "step.cell.key", "at", "step.change")


def split_alerts(events: DataFrame, split_at: int = 20, min_zoom: int = 9, zoom: int = 14) -> DataFrame:
    """``geo, tile, at, split, fullest``: each change of whether one of a tile's children holds ``split_at`` targets.

    Most tiles are far from the threshold. Those that stay above it even if
    nobody had come, or below it even if nobody had left, are ruled out by their sums;
    only the others are followed through time.
    """
    levels = F.explode(F.sequence(F.lit(min_zoom), F.lit(zoom - 1))).alias("level")
    by_tile = moves(events, zoom).groupBy("geo", "key", "at").agg(
        F.sum("change").alias("change"), F.sum(F.greatest("change", F.lit(0))).alias("came"))
    steps = by_tile.select("*", levels).groupBy(
        "geo", F.expr("substring(key, 1, level)").alias("tile"), F.expr("substring(key, level + 1, 1)").alias("child"), "at"
    ).agg(F.sum("change").alias("change"), F.sum("came").alias("came"))
    at_start = F.when(F.col("at").isNull(), F.col("change")).otherwise(0)
    came = F.when(F.col("at").isNull(), 0).otherwise(F.col("came"))
    sums = steps.groupBy("geo", "tile", "child").agg(
        F.sum(at_start + came).alias("most"), F.sum(F.col("change") - came).alias("least"))
    near = sums.groupBy("geo", "tile").agg(F.max("most").alias("most"), F.max("least").alias("least")).where(
        (F.col("most") >= split_at) & (F.col("least") < split_at)).select("geo", "tile")
    times = steps.join(near, ["geo", "tile"], "left_semi").groupBy("geo", "tile", "at").agg(
        *(F.sum(F.when(F.col("child") == d, F.col("change")).otherwise(0)).alias(f"c{d}") for d in DIGITS))
    order = Window.partitionBy("geo", "tile").orderBy(F.col("at").asc_nulls_first())
    held = times.select("geo", "tile", "at", F.greatest(*(F.sum(f"c{d}").over(order) for d in DIGITS)).alias("fullest"))
    state = held.withColumn("split", F.col("fullest") >= split_at)
    changed = F.col("split") != F.coalesce(F.lag("split").over(order), F.lit(False))
    return state.withColumn("changed", changed).where("changed and at is not null").select("geo", "tile", "at", "split", "fullest")

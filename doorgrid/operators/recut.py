"""Recutting only the areas in which something changed.

No rule of the cut, the merge or the numbering looks beyond an area, so an area
whose targets stayed the same keeps its lists. ``changed_areas`` finds the others
from one digest for each area, and ``list_members`` cuts just these.

``monthly_states`` and ``area_months`` do the same for many months at once. They
follow from when each target changed, without building every month's universe: an
area in a month in which it changed is then cut like an area of its own, so a year of
months takes one run, not twelve. Where areas are large, ``runs_together`` splits the
year, so that disk is needed for a few months at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.functions.geo import quadkey
from doorgrid.operators.changes import ADDITION, REMOVAL, change_events
from doorgrid.operators.cut import assign_turfs
from doorgrid.operators.lists import attach_numbers, number_turfs
from doorgrid.operators.merge import merge_small_turfs, with_turf_sizes
from doorgrid.operators.universe import usable_keys
from doorgrid.params import TurfParams
from doorgrid.sources.storage import stored

#: Targets that are cut in one go, all their months counted. A million of them take about 0.2 GB of disk.
ROWS_TOGETHER = 5_000_000


def area_digests(universe: DataFrame) -> DataFrame:
    """``geo, digest``: equal exactly when an area holds the same rows, in whatever order."""
    row = F.xxhash64(*(part for c in sorted(universe.columns) for part in (F.col(c), F.col(c).isNull())))
    other = F.hash(*sorted(universe.columns)).cast("long")
    return universe.groupBy("geo").agg(F.struct(F.count(F.lit(1)), F.bit_xor(row), F.sum(other)).alias("digest"))


def changed_areas(before: DataFrame, after: DataFrame) -> DataFrame:
    """``geo`` of every area whose rows differ, also if it is in one of the two universes only."""
    old = area_digests(before).withColumnRenamed("digest", "old")
    new = area_digests(after).withColumnsRenamed({"geo": "new_geo", "digest": "new"})
    both = old.join(new, F.col("geo").eqNullSafe(F.col("new_geo")), "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.coalesce("geo", "new_geo").alias("geo"))


def in_areas(rows: DataFrame, areas: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows in the given areas, or with ``left_anti`` those outside; NULL counts as an area."""
    named = areas.select(F.col("geo").alias("_area"))
    return rows.join(named, F.col("geo").eqNullSafe(F.col("_area")), how)


def list_members(universe: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """``universe`` with each member's ``final_turf`` and ``final_list_number`` after cut, merge and numbering."""
    cut = stored(assign_turfs(universe, params))
    merged = stored(merge_small_turfs(with_turf_sizes(cut), params).select(*universe.columns, "final_turf"))
    numbers = number_turfs(merged, "final_turf", params.max_zoom)
    return attach_numbers(merged, numbers, "final_turf", "final_turf_size", "final_list_number")


def monthly_states(targets: DataFrame, keys: DataFrame, additions: DataFrame, removals: DataFrame,
                   runs: DataFrame, last: int, max_zoom: int = 14) -> DataFrame:
    """``id, geo, lat, lon, quadkey`` of every target with the runs ``since`` .. ``until`` in which it stood so.

    ``runs(loaded, run)`` gives the run, from 1 to ``last``, that first knew
    the feed rows of each arrival time. The exported targets were known before.
    """
    events = change_events(targets, additions, removals).join(
        runs.select(F.col("loaded").alias("_loaded"), "run"), F.col("ev.loaded") == F.col("_loaded"), "left")
    known = events.groupBy("id", F.coalesce("run", F.lit(0)).alias("run")).agg(F.max("ev").alias("ev"))
    by_run = Window.partitionBy("id").orderBy("run")
    states = known.select(
        "id", F.greatest("run", F.lit(1)).alias("since"), (F.coalesce(F.lead("run").over(by_run), F.lit(last + 1)) - 1).alias("until"),
        F.max("ev").over(by_run.rowsBetween(Window.unboundedPreceding, 0)).alias("ev"),
    ).where((F.col("since") <= F.col("until")) & (F.col("ev.kind") != REMOVAL))
    placed = states.select(
        "id", "since", "until", F.col("ev.row.county_code").alias("geo"), F.col("ev.row.address_latitude").alias("lat"),
        F.col("ev.row.address_longitude").alias("lon"), (F.col("ev.kind") == ADDITION).alias("_added"),
    )
    key = F.when(F.col("_added"), quadkey("lat", "lon", max_zoom)).otherwise(F.col("quadkey"))
    return placed.join(usable_keys(keys, max_zoom), "id", "left").withColumn("quadkey", key).drop("_added")


def area_months(states: DataFrame, last: int) -> DataFrame:
    """``geo, run, until``: the runs in which an area changed, each up to the one before its next change."""
    starts = states.select("geo", F.explode(F.array(F.col("since"), F.col("until") + 1)).alias("run"))
    starts = starts.where(F.col("geo").isNotNull() & (F.col("run") <= last)).distinct()
    following = F.lead("run").over(Window.partitionBy("geo").orderBy("run"))
    return starts.withColumn("until", F.coalesce(following, F.lit(last + 1)) - 1)


def runs_together(states: DataFrame, months: DataFrame, runs: list[int], most: int) -> list[list[int]]:
    """``runs`` in groups to be cut in one go: as many as hold ``most`` targets in changed areas, or one."""
    held = states.groupBy("geo", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    found = months.select("geo", "run").join(held, "geo").where(F.col("run").between(F.col("since"), F.col("until"))).groupBy("run").agg(F.sum("n").alias("n"))
    sizes = {r["run"]: r["n"] for r in found.collect()}  # one row a run
    groups, held_now = [], 0
    for run in runs:
        held_now += (n := sizes.get(run, 0))
        if not groups or n and held_now > most:
            groups.append([])
            held_now = n
        groups[-1].append(run)
    return groups


def lists_of_runs(states: DataFrame, months: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """``id, run, geo, final_turf, final_list_number`` of the given area months, all cut in one go."""
    wanted = months.groupBy("geo").agg(F.collect_list("run").alias("_runs"))
    inside = F.filter("_runs", lambda r: r.between(F.col("since"), F.col("until")))
    rows = states.join(wanted, "geo").withColumn("run", F.explode(inside))
    area = F.concat(F.col("run"), F.lit("/"), F.col("geo"))
    members = list_members(rows.select(F.struct("run", "id").alias("id"), area.alias("geo"), "lat", "lon", "quadkey"), params)
    ahead = F.length(F.col("id.run").cast("string")) + 2
    return members.where("final_list_number is not null").select(
        "id.id", "id.run", F.substring("geo", ahead, F.length("geo")).alias("geo"), "final_turf",
        F.substring("final_list_number", ahead, F.length("final_list_number")).alias("final_list_number"),
    )


def list_history(lists: DataFrame, months: DataFrame) -> DataFrame:
    """``id, first, last, geo, final_turf, final_list_number``: unbroken series of runs on the same list."""
    held = lists.join(months, ["geo", "run"])
    by_run = Window.partitionBy("id").orderBy("run")
    same = F.struct("geo", "final_turf", "final_list_number")
    begins = ~(F.lag(same).over(by_run).eqNullSafe(same) & (F.lag("until").over(by_run) == F.col("run") - 1))
    series = held.withColumn("_begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("_series", F.sum("_begins").over(by_run))
    return series.groupBy("id", "_series", "geo", "final_turf", "final_list_number").agg(
        F.min("run").alias("first"), F.max("until").alias("last")).drop("_series")

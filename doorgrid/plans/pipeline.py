"""The three-stage turf run: cut, merge and number.

Each stage is a DataFrame function, and ``run_pipeline`` chains them and
stores the three stage tables. Stage two reads the stored stage-one table and
stage three the stored stage-two table, so each stage starts from a short
lineage and a rerun of a later stage does not recompute earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from doorgrid.operators.cut import assign_turfs
from doorgrid.operators.lists import attach_numbers, number_turfs
from doorgrid.operators.merge import merge_small_turfs, with_turf_sizes
from doorgrid.operators.universe import ADDRESS_COLUMNS, build_universe
from doorgrid.params import TurfParams
from doorgrid.sources.storage import checkpoint, read_stored, table_location, write_table

CUT_COLUMNS = ["id", "name", *ADDRESS_COLUMNS, "geo", "lat", "lon", "quadkey", "zoom", "turf"]
ASSIGNMENT_COLUMNS = [
    "id", *ADDRESS_COLUMNS, "lat", "lon", "geo", "quadkey", "zoom", "turf", "list_number",
    "final_turf",
]
FINAL_COLUMNS = ASSIGNMENT_COLUMNS + ["final_turf_size", "final_list_number"]

STAGE_TABLES = ("turf_cut", "turf_assignments", "final_lists")


def cut(universe: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """Stage one: the universe with its chosen zoom and first-stage turf."""
    return assign_turfs(universe, params).select(*CUT_COLUMNS)


def turf_assignments(stage_one: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """Stage two: first-stage turf and list number next to the merged turf."""
    numbers = number_turfs(stage_one, "turf", params.max_zoom)
    sized = with_turf_sizes(stage_one)
    merged = merge_small_turfs(sized, params)
    labelled = attach_numbers(merged, numbers, "turf", "_first_size", "list_number")
    return labelled.select(*ASSIGNMENT_COLUMNS)


def final_lists(stage_two: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """Stage three: recount and renumber the merged turfs."""
    numbers = number_turfs(stage_two, "final_turf", params.max_zoom)
    out = attach_numbers(stage_two, numbers, "final_turf", "final_turf_size", "final_list_number")
    return out.select(*FINAL_COLUMNS)


@dataclass(frozen=True)
class StagePaths:
    cut: str
    assignments: str
    final: str

    @staticmethod
    def under(spark: SparkSession, prefix: str, root: str | None = None) -> StagePaths:
        return StagePaths(
            *(table_location(spark, f"{prefix}{name}", root) for name in STAGE_TABLES)
        )


def run_pipeline(
    spark: SparkSession,
    targets: DataFrame,
    keys: DataFrame | None,
    params: TurfParams = TurfParams(),
    paths: StagePaths | None = None,
    where: Column | None = None,
    geo: str | Column | None = None,
) -> DataFrame:
    """Run cut, merge and numbering and store the three stage tables.

    Parameters are validated before anything is written. Every table is
    written with overwrite, so running again, or again after a stop at any
    point, leaves exactly one copy of each. Returns the stored final lists.
    """
    params.validate()
    paths = paths or StagePaths.under(spark, "")
    universe = build_universe(targets, keys, geo if geo is not None else params.geo,
                              where, params.max_zoom)
    return run_stages(spark, universe, params, paths)


def run_stages(spark: SparkSession, universe: DataFrame, params: TurfParams, paths: StagePaths) -> DataFrame:
    """The three stages over a universe made by the caller; returns the stored final lists."""
    write_table(cut(universe, params), paths.cut)
    write_table(turf_assignments(read_stored(spark, paths.cut), params), paths.assignments)
    write_table(final_lists(read_stored(spark, paths.assignments), params), paths.final)
    return read_stored(spark, paths.final)


def final_lists_from_universe(universe: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """All three stages without stored tables, checkpointing after each stage
    so that no plan carries the whole run."""
    stage_one = checkpoint(cut(universe, params))
    stage_two = checkpoint(turf_assignments(stage_one, params))
    return final_lists(stage_two, params)


"""Jobs compared with their plain DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from doorgrid.plans import jobs
from doorgrid.plans.duckdb_sql import oracle_queries

TABLES = ["targets", "person_quadkeys", "target_additions", "target_removals",
          "staging_locations", "geo_areas"]
CHECKED = ["build_universe", "build_filtered_universe", "with_quadkey", "compute_target_keys",
           "tile_counts", "densest_child", "choose_zoom", "assign_turfs", "cut_turfs",
           "cut_turfs_per_level_thresholds", "number_turfs", "quadtree_cut_by_total",
           "zoom_profile", "zoom_profile_by_geo", "split_threshold_sweep",
           "densest_tiles_per_geo", "turf_tile_bounds", "unsplittable_addresses",
           "launch_points", "launch_points_top_n", "nearest_doors", "walk_list_overlap",
           "walk_list_radius", "launch_walk_lists", "staging_walk_lists",
           "nearest_neighbor_distance", "isolated_targets", "nearest_staging_location",
           "nearest_eligible", "merge_small_turfs", "merge_small_turfs_keep", "merge_moves",
           "turf_centroids", "merge_to_centroids", "merge_method_diff", "turf_assignments",
           "final_lists", "filtered_turf_run", "turfs_by_house_district", "export_lists_by_geo",
           "returf_with_changes", "returf_diff", "turf_size_summary", "turf_size_histogram",
           "small_turf_report", "unlisted_targets", "oversized_turfs", "turf_extents",
           "turf_spread", "geo_coverage", "merge_parameter_sweep", "key_coordinate_mismatch",
           "duplicate_target_report", "invalid_person_quadkeys", "ingest_targets",
           "ingest_person_quadkeys", "validate_targets", "upsert_target_changes"]


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        row = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                row.append(None)
            elif isinstance(v, (bool, np.bool_)):
                row.append(bool(v))
            elif isinstance(v, (int, np.integer)):
                row.append(int(v))
            elif isinstance(v, (float, np.floating)):
                row.append(float(v))
            elif isinstance(v, pd.Timestamp):
                row.append(v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC"))
            elif isinstance(v, dt.date):
                row.append(pd.Timestamp(v).tz_localize("UTC"))
            else:
                row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, "" if isinstance(x, float) else str(x))
                                           for x in r))


def _same_rows(a, b) -> bool:
    """Equal row by row; floats may differ in the last bits (summation order)."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    want = _duck(small_dir).execute(oracle_queries()[name]).df()
    assert sorted(got.columns) == sorted(want.columns)
    cols = list(got.columns)
    assert _same_rows(_rows(got, cols), _rows(want, cols))


@pytest.mark.parametrize("name", ["final_lists", "nearest_doors"])
def test_job_matches_sql_medium(spark, medium_dir, name):
    got = getattr(jobs, name)(spark, medium_dir).toPandas()
    want = _duck(medium_dir).execute(oracle_queries()[name]).df()
    cols = list(got.columns)
    assert _same_rows(_rows(got, cols), _rows(want, cols))

"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads the Parquet tables it needs from
``data_dir`` with their declared schemas, and returns a DataFrame. Jobs that
store tables write them under ``output_root(spark)`` (see
``doorgrid.sources.storage``) and replace whatever an earlier run stored.

Default parameters: zoom 9 to 14, split at 20, turfs below 10 are dissolved
into turfs of 10 to 40, the organising area is ``county_code``, walk lists
hold 40 doors.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.operators import changes, cut, planning, quality, recut, reports, sheets
from doorgrid.operators.best_cut import best_range_cut
from doorgrid.operators.buildings import building_lists as _building_lists
from doorgrid.operators.capacity import capacity_lists
from doorgrid.operators.compact import compact_turfs
from doorgrid.operators.connected import connected_groups
from doorgrid.operators.coverage import covering_order, doors_in_reach
from doorgrid.operators.lists import attach_numbers, number_turfs as _number_turfs
from doorgrid.operators.merge import (
    iterated_merge,
    merge_small_turfs as _merge_small_turfs,
    merge_to_centroids as _merge_to_centroids,
    nearest_eligible as _nearest_eligible,
    turf_centroids as _turf_centroids,
    with_turf_sizes,
)
from doorgrid.operators.nearest import nearest_k
from doorgrid.operators.universe import UNIVERSE_COLUMNS, build_universe as _build_universe
from doorgrid.operators.renumber import keep_numbers
from doorgrid.operators.repair import repair_universe
from doorgrid.operators.universe import distinct_targets, full_name, with_quadkey as _with_quadkey
from doorgrid.functions.dates import utc_month
from doorgrid.functions.geo import haversine_m, valid_coordinates
from doorgrid.params import TurfParams
from doorgrid.plans.pipeline import (
    ASSIGNMENT_COLUMNS,
    CUT_COLUMNS,
    FINAL_COLUMNS,
    STAGE_TABLES,
    StagePaths,
    cut as _cut_stage,
    final_lists as _final_stage,
    run_pipeline,
    run_stages,
    turf_assignments as _assignment_stage,
)
from doorgrid.sources import tables
from doorgrid.sources.storage import (
    data_tag,
    fingerprint,
    is_complete,
    latest_run,
    new_run,
    passing_tables,
    publish,
    published_run,
    read_stored,
    stored,
    table_location,
    work_table,
    write_table,
)

DEFAULT = TurfParams()
WALK_LIST_DOORS = 40


def active_filter() -> F.Column:
    """The usual targeting filter: an active registration (any case, surrounding
    white space ignored) and a support score of at least 50."""
    status = F.regexp_replace("registration_status", r"^\s+|\s+\z", "")
    return (F.lower(status) == "active") & (
        F.col("support_score") >= 50
    )


# ---------------------------------------------------------------- inputs

def _targets(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_targets(spark, d)


def _keys(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_person_quadkeys(spark, d)


def _universe(spark: SparkSession, d: str, params: TurfParams = DEFAULT, where=None,
              **columns) -> DataFrame:
    return _build_universe(_targets(spark, d), _keys(spark, d), params.geo, where, params.max_zoom, **columns)


def _keyed(spark: SparkSession, d: str, params: TurfParams = DEFAULT) -> DataFrame:
    """The universe without names and places, for jobs that work on keys."""
    return _universe(spark, d, params, columns=())


def _placed(spark: SparkSession, d: str) -> DataFrame:
    """The universe without names and addresses."""
    return _universe(spark, d, columns=("lat", "lon"))


def _key(spark: SparkSession, d: str, *extra) -> str:
    names = ("targets", "person_quadkeys")
    return fingerprint(spark, [tables.table_path(d, n) for n in names], *extra)


def _assigned(spark: SparkSession, d: str, params: TurfParams = DEFAULT) -> DataFrame:
    """First-stage turfs, stored once per input, so every later branch of a job
    (sizes, neighbour search, numbering) scans a table instead of re-running
    the cut."""
    return work_table(spark, "assigned", _key(spark, d, params),
                      lambda: cut.assign_turfs(_universe(spark, d, params), params))


def _turfs(spark: SparkSession, d: str) -> DataFrame:
    """First-stage turfs without names and places, stored for jobs that read them several times."""
    return work_table(spark, "turfs", _key(spark, d, DEFAULT), lambda: cut.assign_turfs(_keyed(spark, d)))


def _stored_universe(spark: SparkSession, d: str) -> DataFrame:
    """The universe, stored once per input, for jobs that read it several times."""
    return work_table(spark, "universe", _key(spark, d, DEFAULT),
                      lambda: _universe(spark, d))


def output_name(spark: SparkSession, d: str, name: str) -> str:
    """The stable name of a job's output over the tables in ``d``; see ``storage.published``."""
    return f"{name}-{data_tag(spark, d)}"


def _run_folder(spark: SparkSession, d: str, name: str) -> str:
    """A new folder for this run of a job over the tables in ``d``."""
    return new_run(spark, output_name(spark, d, name))


def _store(spark: SparkSession, d: str, name: str, table: DataFrame) -> DataFrame:
    """Write a job's only table and put it in place of the last run's."""
    run = _run_folder(spark, d, name)
    path = write_table(table, table_location(spark, run))
    publish(spark, run)
    return read_stored(spark, path)


def _stored_run(spark: SparkSession, d: str, name: str, params: TurfParams = DEFAULT,
                where=None, geo=None) -> DataFrame:
    """Run the three stages, storing them under ``name``, and return the final lists."""
    run = _run_folder(spark, d, name)
    return _published_lists(spark, run, lambda paths: run_pipeline(spark, _targets(spark, d), _keys(spark, d), params, paths, where, geo))


def _published_lists(spark: SparkSession, run: str, stages) -> DataFrame:
    """The final lists that ``stages(paths)`` stores, published with the tables of the other stages."""
    lists = stages(StagePaths.under(spark, f"{run}/"))
    publish(spark, run, STAGE_TABLES)
    return lists


def _final(spark: SparkSession, d: str) -> DataFrame:
    """Final lists with default parameters, stored once per input for reports."""
    name = f"work/turf_run-{_key(spark, d, DEFAULT)}"
    run = latest_run(spark, name, "final_lists")
    if run:
        return read_stored(spark, StagePaths.under(spark, f"{run}/").final)
    paths = StagePaths.under(spark, new_run(spark, name) + "/")
    return run_pipeline(spark, _targets(spark, d), _keys(spark, d), DEFAULT, paths)


# ---------------------------------------------------------------- the cut

def build_universe(spark: SparkSession, d: str) -> DataFrame:
    """One row per target: area, full name, coordinates and key cut to zoom 14."""
    return _universe(spark, d).select(*UNIVERSE_COLUMNS)


def build_filtered_universe(spark: SparkSession, d: str) -> DataFrame:
    """The universe of active registrations with a support score of 50 or more."""
    return _universe(spark, d, where=active_filter()).select(*UNIVERSE_COLUMNS)


def tile_counts(spark: SparkSession, d: str) -> DataFrame:
    """Targets per child tile for each parent/child level pair, per area."""
    return cut.tile_counts(_keyed(spark, d))


def densest_child(spark: SparkSession, d: str) -> DataFrame:
    """Per target and level, the largest count among its parent tile's children."""
    return cut.densest_child(_keyed(spark, d))


def choose_zoom(spark: SparkSession, d: str) -> DataFrame:
    """Each target's turf level."""
    return cut.choose_zoom(_keyed(spark, d))


def assign_turfs(spark: SparkSession, d: str) -> DataFrame:
    """Each target's density-adaptive first-stage turf."""
    return cut.assign_turfs(_keyed(spark, d)).select("id", "geo", "quadkey", "zoom", "turf")


def number_turfs(spark: SparkSession, d: str) -> DataFrame:
    """First-stage turf sizes, ranks and list numbers."""
    return _number_turfs(_turfs(spark, d))


def with_quadkey(spark: SparkSession, d: str) -> DataFrame:
    """Zoom-14 tile key of every target computed from its coordinates."""
    t = distinct_targets(_targets(spark, d))
    return _with_quadkey(t, 14, "address_latitude", "address_longitude").select("id", "quadkey")


def zoom_profile(spark: SparkSession, d: str) -> DataFrame:
    """Occupied tiles per zoom 9..14 and how many hold 10 to 20 targets."""
    return cut.zoom_profile(_keyed(spark, d))


def zoom_profile_by_geo(spark: SparkSession, d: str) -> DataFrame:
    """The zoom profile per area."""
    return cut.zoom_profile(_keyed(spark, d), by_geo=True)


def approx_zoom_profile(spark: SparkSession, d: str) -> DataFrame:
    """Zoom profile that skips deduplicating the export and estimates counts."""
    return cut.approx_zoom_profile(_targets(spark, d), _keys(spark, d))


def cut_turfs_per_level_thresholds(spark: SparkSession, d: str) -> DataFrame:
    """First-stage cut with thresholds 40, 30, 25, 20, 15 for levels 10..14."""
    params = DEFAULT.with_(split_at={10: 40, 11: 30, 12: 25, 13: 20, 14: 15})
    return cut.assign_turfs(_keyed(spark, d, params), params).select("id", "geo", "zoom", "turf")


def quadtree_cut_by_total(spark: SparkSession, d: str) -> DataFrame:
    """Plain quadtree cut: split while a tile holds more than 20 targets."""
    return cut.quadtree_cut_by_total(_keyed(spark, d), DEFAULT, 20).select(
        "id", "geo", "zoom", "turf"
    )


def split_threshold_sweep(spark: SparkSession, d: str) -> DataFrame:
    """Turf counts and sizes of the cut for split thresholds 10 to 40."""
    return cut.split_threshold_sweep(_keyed(spark, d), [10, 15, 20, 25, 30, 40], DEFAULT)


def densest_tiles_per_geo(spark: SparkSession, d: str) -> DataFrame:
    """The ten densest zoom-14 tiles of each area."""
    return reports.densest_tiles(_keyed(spark, d), 10)


def turf_tile_bounds(spark: SparkSession, d: str) -> DataFrame:
    """Map edges of each first-stage turf tile."""
    return reports.turf_tile_bounds(cut.assign_turfs(_keyed(spark, d)))


def unsplittable_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Exact positions with 20 or more targets, which no zoom can split."""
    return quality.unsplittable_addresses(_universe(spark, d, columns=("lat", "lon", "address")), 20)


# ---------------------------------------------------------------- the merge

def _sized(spark: SparkSession, d: str, params: TurfParams = DEFAULT) -> DataFrame:
    return with_turf_sizes(_assigned(spark, d, params))


def nearest_eligible(spark: SparkSession, d: str) -> DataFrame:
    """Nearest eligible neighbour of each member of a small turf."""
    return _nearest_eligible(_sized(spark, d))


def _merged(spark: SparkSession, d: str, params: TurfParams = DEFAULT) -> DataFrame:
    return _merge_small_turfs(_sized(spark, d, params), params)


def merge_small_turfs(spark: SparkSession, d: str) -> DataFrame:
    """One-pass merge; members without an eligible neighbour are left unlisted."""
    return _merged(spark, d).select("id", "geo", "turf", "turf_size", "final_turf")


def merge_small_turfs_keep(spark: SparkSession, d: str) -> DataFrame:
    """One-pass merge; members without an eligible neighbour keep their turf."""
    params = DEFAULT.with_(on_no_recipient="keep")
    return _merged(spark, d, params).select("id", "geo", "turf", "turf_size", "final_turf")


def merge_moves(spark: SparkSession, d: str) -> DataFrame:
    """Where each member of a small turf went, via which neighbour, how far."""
    m = _merged(spark, d)
    small = F.col("geo").isNotNull() & F.col("turf").isNotNull() & (
        F.col("turf_size") < DEFAULT.small_below
    )
    return m.where(small).select(
        "id", "geo", F.col("turf").alias("from_turf"), F.col("final_turf").alias("to_turf"),
        "neighbor_id", "dist_mm",
    )


def turf_centroids(spark: SparkSession, d: str) -> DataFrame:
    """Mean position and size of each first-stage turf."""
    return _turf_centroids(_assigned(spark, d))


def merge_to_centroids(spark: SparkSession, d: str) -> DataFrame:
    """Merge to the nearest eligible turf centre instead of the nearest target."""
    return _merge_to_centroids(_sized(spark, d)).select(
        "id", "geo", "turf", "turf_size", "final_turf"
    )


def merge_method_diff(spark: SparkSession, d: str) -> DataFrame:
    """Targets whose merged turf differs between the two merge methods."""
    near = merge_small_turfs(spark, d).select("id", "geo", "turf",
                                              F.col("final_turf").alias("final_turf_nearest"))
    cen = merge_to_centroids(spark, d).select("id", F.col("final_turf").alias("final_turf_centroid"))
    j = near.join(cen, "id")
    return j.where(~F.col("final_turf_nearest").eqNullSafe(F.col("final_turf_centroid")))


def iterated_merge_until_stable(spark: SparkSession, d: str) -> DataFrame:
    """Merge repeatedly on current sizes until nothing moves (at most 10 rounds)."""
    return iterated_merge(_assigned(spark, d), DEFAULT, 10)


def merge_parameter_sweep(spark: SparkSession, d: str) -> DataFrame:
    """Moved, unlisted and oversized results for four merge settings."""
    sized = with_turf_sizes(_assigned(spark, d))
    settings = [(5, 5, 40), (10, 10, 40), (10, 10, 60), (15, 15, 60)]
    parts = []
    for small, rmin, rmax in settings:
        p = DEFAULT.with_(small_below=small, recipient_min=rmin, recipient_max=rmax)
        parts.append(reports.merge_outcome(_merge_small_turfs(sized, p), p))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- the stages

def _stage(spark: SparkSession, d: str, name: str, build) -> DataFrame:
    """Store a stage in a new run folder, named by exactly the inputs and code it comes from."""
    run = new_run(spark, f"stages/{name}-{_key(spark, d, DEFAULT)}")
    path = write_table(build(), table_location(spark, run))
    publish(spark, run)
    return read_stored(spark, path)


def _earlier_stage(spark: SparkSession, d: str, name: str, job) -> DataFrame:
    """The stored table of a stage; ``job`` makes it if there is none for these inputs."""
    run = published_run(spark, f"stages/{name}-{_key(spark, d, DEFAULT)}")
    return read_stored(spark, table_location(spark, run)) if run else job(spark, d)


def cut_turfs(spark: SparkSession, d: str) -> DataFrame:
    """Stage one: store the density-adaptive turf table."""
    return _stage(spark, d, "turf_cut", lambda: _cut_stage(_universe(spark, d))).select(*CUT_COLUMNS)


def merge_turfs(spark: SparkSession, d: str) -> DataFrame:
    """Stage two: read the stored stage-one table, merge, store assignments."""
    stage_one = _earlier_stage(spark, d, "turf_cut", cut_turfs)
    stage_two = _stage(spark, d, "turf_assignments", lambda: _assignment_stage(stage_one))
    return stage_two.select(*ASSIGNMENT_COLUMNS)


def number_final_lists(spark: SparkSession, d: str) -> DataFrame:
    """Stage three: read the stored stage-two table, renumber, store final lists."""
    stage_two = _earlier_stage(spark, d, "turf_assignments", merge_turfs)
    return _stage(spark, d, "final_lists", lambda: _final_stage(stage_two)).select(*FINAL_COLUMNS)


def turf_full_run(spark: SparkSession, d: str) -> DataFrame:
    """Validated cut, merge and numbering, storing the three stage tables."""
    return _stored_run(spark, d, "turf_run").select(*FINAL_COLUMNS)


def turf_assignments(spark: SparkSession, d: str) -> DataFrame:
    """Each target's first-stage turf and list number next to its merged turf."""
    run = _run_folder(spark, d, "turf_assignments_run")
    paths = StagePaths.under(spark, f"{run}/")
    write_table(_cut_stage(_universe(spark, d)), paths.cut)
    write_table(_assignment_stage(read_stored(spark, paths.cut)), paths.assignments)
    publish(spark, run, STAGE_TABLES[:2])
    return read_stored(spark, paths.assignments).select(*ASSIGNMENT_COLUMNS)


def final_lists(spark: SparkSession, d: str) -> DataFrame:
    """The final list table handed to field teams."""
    return _stored_run(spark, d, "turf_run").select(*FINAL_COLUMNS)


def filtered_turf_run(spark: SparkSession, d: str) -> DataFrame:
    """The full run over active targets with a support score of 50 or more."""
    return _stored_run(spark, d, "filtered_turf_run", where=active_filter()).select(*FINAL_COLUMNS)


def turfs_by_house_district(spark: SparkSession, d: str) -> DataFrame:
    """The full run with state house districts as the organising area."""
    return _stored_run(spark, d, "house_district_run", geo="house_district").select(*FINAL_COLUMNS)


def business_turf_run(spark: SparkSession, d: str) -> DataFrame:
    """Turfs of about 10 to 20 businesses, keyed from their own coordinates as deep as zoom 18."""
    params = TurfParams(min_zoom=8, max_zoom=18, split_at=10, small_below=10,
                        recipient_min=10, recipient_max=20)
    businesses = _targets(spark, d).where(F.col("target_kind") == "business")
    run = _run_folder(spark, d, "business_turf_run")
    lists = _published_lists(spark, run, lambda paths: run_pipeline(spark, businesses, None, params, paths))
    names = distinct_targets(businesses).select("id", F.col("last_name").alias("name"))
    return lists.join(names, "id").select("id", "name", *FINAL_COLUMNS[1:])


def repaired_turf_run(spark: SparkSession, d: str) -> DataFrame:
    """The full run after filling missing or wrong places, keys and counties."""
    folder = _run_folder(spark, d, "repaired_turf_run")
    repaired = table_location(spark, f"{folder}/repaired_targets")
    write_table(repair_universe(_universe(spark, d), _keys(spark, d), tables.read_geo_areas(spark, d)), repaired)
    universe = read_stored(spark, repaired)
    lists = _published_lists(spark, folder, lambda paths: run_stages(spark, universe, DEFAULT, paths))
    return lists.join(universe.select("id", "place_source"), "id").select(*FINAL_COLUMNS, "place_source")


def best_range_turf_run(spark: SparkSession, d: str) -> DataFrame:
    """Turfs of the cut into tiles that comes closest to 10 to 20 targets, by key from the coordinates."""
    universe = stored(_build_universe(_targets(spark, d), None, DEFAULT.geo, None, 18, ("name", "address", "lat", "lon")))
    found = stored(best_range_cut(universe, 10, 20, 8, 18))
    numbers = _number_turfs(found.where("turf is not null"), "turf", 18)
    lists = attach_numbers(found, numbers, "turf", "turf_size", "list_number")
    columns = ["id", "name", "address", "geo", "quadkey", F.col("zoom").cast("int").alias("zoom"), "turf", "turf_size", "list_number"]
    return _store(spark, d, "best_range_lists", lists.select(*columns))


def compact_turf_run(spark: SparkSession, d: str) -> DataFrame:
    """Compact turfs of equal size, of the targets within 100 km of their county's centre."""
    centres = tables.read_geo_areas(spark, d).select(F.col("county_code").alias("geo"), "center_latitude", "center_longitude")
    doors = _doors(_placed(spark, d)).join(centres, "geo").where(haversine_m("lat", "lon", "center_latitude", "center_longitude") <= 100_000)
    return _store(spark, d, "compact_turfs", compact_turfs(stored(doors.select("id", "geo", "lat", "lon")), 20))


def connected_turf_run(spark: SparkSession, d: str) -> DataFrame:
    """The full run, but an undersized turf joins a touching one as a whole."""
    first = _assigned(spark, d)
    numbers = stored(_number_turfs(first))
    sizes = numbers.where("geo is not null and turf is not null").select("geo", "turf", F.col("turf_size").alias("n"))
    groups = connected_groups(sizes, DEFAULT.small_below, DEFAULT.recipient_max, DEFAULT.min_zoom)
    merged = attach_numbers(first, numbers, "turf", "_size", "list_number").join(groups, ["geo", "turf"], "left")
    merged = merged.withColumn("final_turf", F.coalesce("final_turf", "turf")).select(*ASSIGNMENT_COLUMNS)
    return _store(spark, d, "connected_lists", _final_stage(stored(merged))).select(*FINAL_COLUMNS)


def export_lists_by_geo(spark: SparkSession, d: str) -> DataFrame:
    """Final lists stored as one folder per area; a rerun replaces those folders."""
    listed = _final(spark, d).where(F.col("final_list_number").isNotNull())
    path = table_location(spark, "exports/lists_by_geo")
    # Folders are named by a copy of the area, so that files keep the column.
    # Rebalancing splits large areas among writers by their size.
    (listed.withColumn("area", F.col("geo")).hint("rebalance", "area").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("area").parquet(path))
    return listed.select(*FINAL_COLUMNS)


# ---------------------------------------------------------------- reports

def turf_size_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.turf_size_summary(_final(spark, d))


def turf_size_histogram(spark: SparkSession, d: str) -> DataFrame:
    return reports.turf_size_histogram(_final(spark, d))


def small_turf_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.small_turf_report(_merged(spark, d), DEFAULT.small_below)


def unlisted_targets(spark: SparkSession, d: str) -> DataFrame:
    return reports.unlisted_targets(_final(spark, d))


def oversized_turfs(spark: SparkSession, d: str) -> DataFrame:
    return reports.oversized_turfs(_final(spark, d), 40)


def turf_extents(spark: SparkSession, d: str) -> DataFrame:
    return reports.turf_extents(_final(spark, d))


def turf_spread(spark: SparkSession, d: str) -> DataFrame:
    return reports.turf_spread(_final(spark, d))


def geo_coverage(spark: SparkSession, d: str) -> DataFrame:
    return reports.geo_coverage(_final(spark, d))


def sample_turf_audit(spark: SparkSession, d: str) -> DataFrame:
    """Three random members of every final turf for quality-check calls."""
    return reports.sample_members(_final(spark, d), 3, seed=secrets.randbits(62))


def approx_turf_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Median and 90th-percentile final turf size per area, estimated."""
    return reports.approx_size_quantiles(_final(spark, d))


# ---------------------------------------------------------------- printed sheets

def _named_lists(spark: SparkSession, d: str) -> DataFrame:
    names = distinct_targets(_targets(spark, d)).select("id", full_name())
    return _final(spark, d).join(names, "id")


def household_lists(spark: SparkSession, d: str) -> DataFrame:
    """One line per household of each final list, with everyone to ask for."""
    return _store(spark, d, "household_lists", sheets.households(_named_lists(spark, d)))


def turf_walk_order(spark: SparkSession, d: str) -> DataFrame:
    """The order in which to visit the doors of each final list."""
    return _store(spark, d, "walk_sheets", sheets.walk_order(_named_lists(spark, d)))


def turf_outlines(spark: SparkSession, d: str) -> DataFrame:
    """Outline of each final turf, also written as a map layer of GeoJSON lines."""
    folder = _run_folder(spark, d, "turf_outlines")
    write_table(sheets.turf_outlines(_final(spark, d)), table_location(spark, f"{folder}/table"))
    outlines = read_stored(spark, table_location(spark, f"{folder}/table"))
    sheets.map_features(outlines).write.text(table_location(spark, f"{folder}/map_layer"))
    publish(spark, folder, ["table"])
    return outlines


# ---------------------------------------------------------------- door lists

def launch_points(spark: SparkSession, d: str) -> DataFrame:
    """Every first-stage turf tile as a ranked starting point."""
    return planning.launch_points(_turfs(spark, d))


def launch_points_top_n(spark: SparkSession, d: str) -> DataFrame:
    """The five densest launch points of each area."""
    return planning.top_launch_points(cut.assign_turfs(_keyed(spark, d)), 5)


def _doors(universe: DataFrame) -> DataFrame:
    return universe.where(valid_coordinates("lat", "lon")).select("id", "geo", "lat", "lon")


def nearest_doors(spark: SparkSession, d: str) -> DataFrame:
    """The 40 doors nearest each launch point of its area."""
    assigned = _assigned(spark, d)
    points = planning.launch_points(assigned)
    return planning.nearest_doors(points, _doors(assigned), WALK_LIST_DOORS).select(
        "geo", "tile", "id", "door_rank", "dist_mm"
    )


def covering_launch_points(spark: SparkSession, d: str) -> DataFrame:
    """Launch points in the order in which each next one reaches the most doors not yet reached."""
    assigned = _assigned(spark, d)
    points = stored(planning.launch_points(assigned))
    reach = planning.nearest_doors(points, _doors(assigned), WALK_LIST_DOORS).join(points.select("geo", "tile", "rank"), ["geo", "tile"])
    plan = covering_order(reach).join(points.select("geo", "tile", "lat", "lon"), ["geo", "tile"])
    return _store(spark, d, "launch_plan", plan.select("geo", "tile", "pick", "new_doors", "reached", "lat", "lon"))


def staging_reach(spark: SparkSession, d: str) -> DataFrame:
    """Doors within a kilometre of each staging location, and those that no other location reaches."""
    places = tables.read_staging_locations(spark, d)
    points = places.select(F.col("location_id").alias("place"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    reach = doors_in_reach(points, _placed(spark, d), 1000)
    return places.join(reach, places["location_id"] == reach["place"]).select("location_id", "county_code", "name", "doors", "only_here")


def building_lists(spark: SparkSession, d: str) -> DataFrame:
    """Large apartment buildings in lists of up to 20 targets, by unit."""
    universe = _universe(spark, d, columns=("lat", "lon", "address"))
    return _store(spark, d, "building_lists", _building_lists(universe, 20, 20))


def approx_nearest_doors(spark: SparkSession, d: str) -> DataFrame:
    """Door lists for all launch points within the stated error.

    The grid search is exact, so it meets any stated tolerance; it already
    avoids pairing each point with every door of its area.
    """
    return nearest_doors(spark, d)


def walk_list_overlap(spark: SparkSession, d: str) -> DataFrame:
    return reports.walk_list_overlap(nearest_doors(spark, d))


def walk_list_radius(spark: SparkSession, d: str) -> DataFrame:
    return reports.walk_list_radius(nearest_doors(spark, d))


def launch_walk_lists(spark: SparkSession, d: str) -> DataFrame:
    """Walk lists of the ten densest points per area, with names and addresses."""
    assigned = _assigned(spark, d)
    points = planning.top_launch_points(assigned, 10)
    doors = planning.nearest_doors(points, _doors(assigned), WALK_LIST_DOORS)
    lists = (
        doors.join(points.select("geo", "tile", F.col("rank").alias("point_rank")), ["geo", "tile"])
        .join(assigned.select("id", "name", "address"), "id")
        .select("geo", "tile", "point_rank", "door_rank", "id", "name", "address", "dist_mm")
    )
    return _store(spark, d, "walk_lists/launch", lists)


def staging_walk_lists(spark: SparkSession, d: str) -> DataFrame:
    """The 40 nearest targets of its county for each staging location."""
    u = _stored_universe(spark, d)
    places = tables.read_staging_locations(spark, d).select(
        F.col("county_code").alias("geo"), "location_id", F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    doors = planning.nearest_doors(places, _doors(u), WALK_LIST_DOORS, ("geo", "location_id"))
    lists = doors.select("location_id", "door_rank", "id", "dist_mm")
    return _store(spark, d, "walk_lists/staging", lists)


def staging_capacity_lists(spark: SparkSession, d: str) -> DataFrame:
    """Door lists of 40 doors for each volunteer that a staging location holds, each door on one list."""
    places = tables.read_staging_locations(spark, d).select(
        "location_id", F.col("county_code").alias("geo"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        (F.col("capacity").cast("long") * WALK_LIST_DOORS).alias("room"),
    )
    lists = capacity_lists(_doors(_stored_universe(spark, d)), places)
    return _store(spark, d, "walk_lists/capacity", lists.select("location_id", "door_rank", "id", "dist_mm"))


def nearest_neighbor_distance(spark: SparkSession, d: str) -> DataFrame:
    """Distance from every located target to its nearest other target of its area."""
    located = _stored_universe(spark, d).where(
        F.col("geo").isNotNull() & valid_coordinates("lat", "lon")
    )
    q = located.select("geo", F.col("id").alias("qid"), "lat", "lon")
    c = located.select("geo", F.col("id").alias("cid"), "lat", "lon")
    return nearest_k(q, c, 1, exclude_self=True).select(
        F.col("qid").alias("id"), "geo", F.col("cid").alias("neighbor_id"), "dist_mm"
    )


def isolated_targets(spark: SparkSession, d: str) -> DataFrame:
    """Located targets with no other target of their area within two kilometres."""
    located = _stored_universe(spark, d).where(
        F.col("geo").isNotNull() & valid_coordinates("lat", "lon")
    ).select("id", "geo")
    nn = nearest_neighbor_distance(spark, d).select("id", "dist_mm")
    return located.join(nn, "id", "left").where(
        F.col("dist_mm").isNull() | (F.col("dist_mm") > 2_000_000)
    ).select("id", "geo", "dist_mm")


# ---------------------------------------------------------------- ingest and checks

def ingest_targets(spark: SparkSession, d: str) -> DataFrame:
    """Deduplicated export with an ``issue`` flag; clean and quarantine tables stored."""
    flagged = quality.flag_targets(_targets(spark, d))
    run = _run_folder(spark, d, "ingest_targets")
    root = table_location(spark, run)
    path = f"{root}/targets_flagged"
    write_table(flagged, path)
    stored = read_stored(spark, path)
    write_table(stored.where(F.col("issue").isNull()).drop("issue"), f"{root}/targets_clean")
    write_table(stored.where(F.col("issue").isNotNull()), f"{root}/targets_quarantine")
    publish(spark, run, ["targets_flagged", "targets_clean", "targets_quarantine"])
    return stored


def ingest_person_quadkeys(spark: SparkSession, d: str) -> DataFrame:
    """Deduplicated key rows with ``key_valid``; key and quarantine tables stored."""
    flagged = quality.flag_keys(_keys(spark, d), 14)
    run = _run_folder(spark, d, "ingest_person_quadkeys")
    root = table_location(spark, run)
    path = f"{root}/person_quadkeys_flagged"
    write_table(flagged, path)
    stored = read_stored(spark, path)
    write_table(stored.where("key_valid").drop("key_valid"), f"{root}/person_quadkeys")
    write_table(stored.where(~F.col("key_valid")), f"{root}/person_quadkeys_quarantine")
    publish(spark, run, ["person_quadkeys_flagged", "person_quadkeys", "person_quadkeys_quarantine"])
    return stored


def compute_target_keys(spark: SparkSession, d: str) -> DataFrame:
    """Zoom-18 keys of every target from its coordinates, stored as a key table."""
    t = distinct_targets(_targets(spark, d))
    keys = _with_quadkey(t, 18, "address_latitude", "address_longitude").select("id", "quadkey")
    return _store(spark, d, "computed_keys", keys)


def invalid_person_quadkeys(spark: SparkSession, d: str) -> DataFrame:
    return quality.key_problems(_keys(spark, d), _targets(spark, d), 14)


def duplicate_target_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_ids(_targets(spark, d))


def validate_targets(spark: SparkSession, d: str) -> DataFrame:
    return quality.validate_targets(_targets(spark, d))


def key_coordinate_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return quality.key_coordinate_mismatch(_placed(spark, d), _keys(spark, d), 14)


# ---------------------------------------------------------------- changes

def upsert_target_changes(spark: SparkSession, d: str) -> DataFrame:
    """Current target table after applying both feeds by event time."""
    cur = changes.upsert_target_changes(
        _targets(spark, d), tables.read_additions(spark, d), tables.read_removals(spark, d)
    )
    return _store(spark, d, "targets_current", cur)


def target_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of every target, to restore the universe of any past day."""
    versions = changes.target_history(_targets(spark, d), tables.read_additions(spark, d), tables.read_removals(spark, d))
    return _store(spark, d, "target_history", versions)


def returf_with_changes(spark: SparkSession, d: str) -> DataFrame:
    """Lists a fresh run gives after applying additions and removals."""
    new_targets, new_keys = changes.apply_changes(
        _targets(spark, d), _keys(spark, d), tables.read_additions(spark, d),
        tables.read_removals(spark, d), DEFAULT.max_zoom,
    )
    run = _run_folder(spark, d, "returf")
    lists = _published_lists(spark, run, lambda paths: run_pipeline(spark, new_targets, new_keys, DEFAULT, paths))
    return lists.select(*FINAL_COLUMNS)


def returf_changed_areas(spark: SparkSession, d: str) -> DataFrame:
    """The lists of ``returf_with_changes``, of which only areas with changes are cut again.

    The other areas keep their stored lists. What is written are the lists of changed areas.
    """
    before = _final(spark, d)
    new_targets, new_keys = changes.apply_changes(
        _targets(spark, d), _keys(spark, d), tables.read_additions(spark, d), tables.read_removals(spark, d), DEFAULT.max_zoom)
    universe = stored(_build_universe(new_targets, new_keys, DEFAULT.geo, None, DEFAULT.max_zoom))
    changed = stored(recut.changed_areas(_universe(spark, d), universe))
    run = _run_folder(spark, d, "returf_changed_areas")
    again = _published_lists(spark, run, lambda paths: run_stages(spark, recut.in_areas(universe, changed), DEFAULT, paths))
    return again.select(*FINAL_COLUMNS).unionByName(recut.in_areas(before, changed, "left_anti").select(*FINAL_COLUMNS))


def monthly_returf(spark: SparkSession, d: str) -> DataFrame:
    """Which list every target was on in which months, recut after each month's changes.

    A month's lists are stored once and hold only the areas that changed in it.
    Months are cut again from the first one on for which more feed rows have arrived
    than when it was stored.
    """
    additions, removals = tables.read_additions(spark, d), tables.read_removals(spark, d)
    arrivals = stored(additions.select("loaded_at").union(removals.select("loaded_at")).groupBy("loaded_at").agg(F.count("*").alias("n"))
                      .select(F.col("loaded_at").alias("loaded"), utc_month("loaded_at").alias("month"), "n"))
    months = arrivals.groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").collect()  # one row a month
    name = f"monthly_lists-{_key(spark, d, DEFAULT)}"
    folder = table_location(spark, name)
    known = [f"{folder}/month={m['month']}/rows={m['n']}" for m in months]
    done = next((i for i, path in enumerate(known) if not is_complete(spark, path)), len(known))
    runs = arrivals.join(F.broadcast(spark.createDataFrame([(m["month"], i) for i, m in enumerate(months, 1)], "month date, run int")), "month")
    states = stored(recut.monthly_states(_targets(spark, d), _keys(spark, d), additions, removals, runs, len(months), DEFAULT.max_zoom))
    changed = stored(recut.area_months(states, len(months)))
    missing = list(range(done + 1, len(months) + 1))
    for together in recut.runs_together(states, changed, missing, recut.ROWS_TOGETHER) if missing else []:
        with passing_tables():
            lists = recut.lists_of_runs(states, changed.where(F.col("run").isin(together)), DEFAULT)
            lists = stored(lists) if len(together) > 1 else lists
            for run in together:
                write_table(lists.where(F.col("run") == run), known[run - 1])
    empty = spark.createDataFrame([], "id long, run int, geo string, final_turf string, final_list_number string")
    lists = reduce(DataFrame.unionByName, (read_stored(spark, path) for path in known), empty)
    dates = F.array(*(F.lit(m["month"]) for m in months)) if months else F.array().cast("array<date>")
    history = recut.list_history(lists, changed).select(
        "id", F.get(dates, F.col("first") - 1).alias("from_month"), F.get(dates, F.col("last") - 1).alias("to_month"),
        "geo", "final_turf", "final_list_number")
    return _store(spark, d, "list_history", history)


def returf_keep_numbers(spark: SparkSession, d: str) -> DataFrame:
    """The recut lists, numbered so that a list which continues an old one keeps its number."""
    lists = keep_numbers(_final(spark, d), returf_with_changes(spark, d), DEFAULT.max_zoom)
    return _store(spark, d, "returf_numbers", lists)


def returf_diff(spark: SparkSession, d: str) -> DataFrame:
    """Targets added, removed, moved or relabelled by the recut."""
    return changes.list_changes(_final(spark, d), returf_with_changes(spark, d))


def split_oversized_turfs(spark: SparkSession, d: str) -> DataFrame:
    """Final turfs above 40 split into child tiles using the geocoder's deeper keys."""
    from doorgrid.operators.refine import split_oversized
    return split_oversized(_final(spark, d), _keys(spark, d), 40)


def balance_turfs_to_range(spark: SparkSession, d: str) -> DataFrame:
    """Turfs of 10 to 20 targets; only an area with fewer than 10 has a smaller one."""
    from doorgrid.operators.refine import balance_turfs
    return balance_turfs(_keyed(spark, d), _keys(spark, d), 20)


def nearest_staging_location(spark: SparkSession, d: str) -> DataFrame:
    """For each located target, the nearest staging location of its county.

    Assigns every door to the team that leaves from the closest place. Ties go
    to the smaller location id; targets in a county without a located staging
    place get no row.
    """
    u = _stored_universe(spark, d)
    targets = u.where(F.col("geo").isNotNull() & valid_coordinates("lat", "lon")).select(
        "geo", F.col("id").alias("qid"), "lat", "lon"
    )
    places = tables.read_staging_locations(spark, d).select(
        F.col("county_code").alias("geo"), F.col("location_id").alias("cid"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
    )
    return nearest_k(targets, places, 1).select(
        F.col("qid").alias("id"), "geo", F.col("cid").alias("location_id"), "dist_mm"
    )

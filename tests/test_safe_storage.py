"""Jobs that run side by side, over other folders, or again, never disturb each other's tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from doorgrid.functions.geo import is_valid_key
from doorgrid.operators.quality import key_problems
from doorgrid.plans import jobs
from doorgrid.plans.pipeline import STAGE_TABLES
from doorgrid.sources.storage import new_run, publish, published, published_run, table_location, view_name, write_table
from doorgrid.streaming.feeds import utc_date


def test_stage_jobs_run_at_once(spark, small_dir, medium_dir):
    first = jobs.turf_full_run(spark, small_dir)
    stages = (jobs.cut_turfs, jobs.merge_turfs, jobs.number_final_lists)
    with ThreadPoolExecutor(3) as pool:
        _, _, final = pool.map(lambda job: job(spark, small_dir), stages)
        jobs.cut_turfs(spark, medium_dir)
    assert final.exceptAll(first).count() == 0 and final.count() == first.count()
    again = jobs.turf_full_run(spark, small_dir)
    assert again.count() == first.count() == first.select("id").distinct().count()


def test_business_run_covers_every_business(spark, small_dir):
    lists = jobs.business_turf_run(spark, small_dir)
    targets = spark.read.parquet(f"{small_dir}/targets.parquet").where("target_kind = 'business'")
    assert lists.count() == targets.select("id").distinct().count()
    assert lists.where("zoom not between 8 and 18 or turf != substring(quadkey, 1, zoom)").count() == 0


def test_day_is_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("select timestamp_micros(1767225600000000 - 1) as t")  # just before 2026 in UTC
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == date(2025, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_odd_keys_and_statuses(spark):
    keys = spark.createDataFrame([(1, "01230123012301\n"), (2, ""), (3, "01230123012301")], "id long, quadkey string")
    assert [r[0] for r in keys.orderBy("id").select(is_valid_key("quadkey", 14)).collect()] == [False, False, True]
    found = {r["id"]: r["problem"] for r in key_problems(keys, keys.select("id")).collect()}
    assert found == {1: "bad_character", 2: "too_short"}
    people = spark.createDataFrame([("active\t", 60.0), (" ACTIVE", 50.0), ("inactive", 90.0)], "registration_status string, support_score double")
    assert people.where(jobs.active_filter()).count() == 2


@pytest.mark.parametrize("job, name, tables", [
    (jobs.compute_target_keys, "computed_keys", [""]),
    (jobs.turf_full_run, "turf_run", STAGE_TABLES),
    (jobs.ingest_targets, "ingest_targets", ["targets_flagged", "targets_clean", "targets_quarantine"]),
    (jobs.upsert_target_changes, "targets_current", [""]),
])
def test_a_rerun_replaces_what_readers_find(spark, small_dir, job, name, tables):
    name = jobs.output_name(spark, small_dir, name)
    before = job(spark, small_dir)
    rows = before.count()
    job(spark, small_dir)
    now = published_run(spark, name)
    broken = new_run(spark, name)  # a run that stopped halfway
    write_table(before.limit(1), table_location(spark, f"{broken}/{tables[0]}"))
    assert published_run(spark, name) == now and before.count() == rows
    for table in tables:
        found = published(spark, name, table)
        assert found.exceptAll(spark.table(view_name(name, table))).isEmpty()
        assert found.count() == spark.table(view_name(name, table)).count() == found.select("id").distinct().count()


def test_only_whole_runs_are_published(spark):
    run = new_run(spark, "halfway")
    write_table(spark.range(3), table_location(spark, f"{run}/a"))
    with pytest.raises(ValueError, match="b"):
        publish(spark, run, ["a", "b"])
    with pytest.raises(ValueError, match="nothing published"):
        published(spark, "halfway")

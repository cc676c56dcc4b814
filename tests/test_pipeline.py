"""Stored stages: validation before writing, reruns replace, stages agree."""

from __future__ import annotations

import os

import pytest

from doorgrid.params import TurfParams
from doorgrid.plans import jobs
from doorgrid.plans.pipeline import StagePaths, run_pipeline
from doorgrid.sources.tables import read_person_quadkeys, read_targets


@pytest.mark.parametrize("bad", [dict(min_zoom=14, max_zoom=9), dict(max_zoom=24),
                                 dict(recipient_min=50, recipient_max=40), dict(split_at=0),
                                 dict(split_at={10: 5})])
def test_invalid_parameters_are_rejected(bad):
    with pytest.raises(ValueError):
        TurfParams(**bad)


def test_rerun_leaves_one_copy(spark, small_dir, tmp_path):
    paths = StagePaths(*(str(tmp_path / n) for n in ("cut", "assign", "final")))
    t, k = read_targets(spark, small_dir), read_person_quadkeys(spark, small_dir)
    first = run_pipeline(spark, t, k, TurfParams(), paths).collect()
    second = run_pipeline(spark, t, k, TurfParams(), paths)
    assert second.count() == len(first) == second.select("id").distinct().count()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second.collect()))
    for p in (paths.cut, paths.assignments, paths.final):
        assert os.path.exists(os.path.join(p, "_SUCCESS"))


def test_stage_jobs_agree_with_full_run(spark, small_dir):
    full = jobs.turf_full_run(spark, small_dir)
    staged = jobs.number_final_lists(spark, small_dir)
    assert full.exceptAll(staged).count() == 0 and staged.exceptAll(full).count() == 0


def test_house_district_labels(spark, small_dir):
    out = jobs.turfs_by_house_district(spark, small_dir)
    labels = [r.final_list_number for r in out.where("final_list_number is not null").limit(5).collect()]
    assert all(lbl.startswith("HD-") for lbl in labels)


def test_filtered_run_uses_only_filtered_ids(spark, small_dir):
    out = jobs.filtered_turf_run(spark, small_dir)
    filtered = jobs.build_filtered_universe(spark, small_dir)
    assert out.select("id").exceptAll(filtered.select("id")).count() == 0
    assert out.count() == filtered.count()


def test_export_rerun_replaces_area_folders(spark, small_dir):
    first = jobs.export_lists_by_geo(spark, small_dir).count()
    jobs.export_lists_by_geo(spark, small_dir)
    root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "doorgrid", "exports",
                        "lists_by_geo")
    stored = spark.read.parquet(root)
    assert stored.count() == first
    assert stored.select("id").distinct().count() == first

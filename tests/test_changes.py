"""Applying additions and removals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from doorgrid.operators import changes
from doorgrid.params import TurfParams
from doorgrid.plans import jobs
from doorgrid.plans.pipeline import final_lists_from_universe
from doorgrid.operators.universe import build_universe
from doorgrid.sources.tables import SCHEMAS, TARGET_COLUMNS


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def _target(i: int, city: str, updated: dt.datetime) -> dict:
    row = {c: None for c in TARGET_COLUMNS}
    row.update(id=i, city=city, target_kind="person", updated_at=updated)
    return row


def test_latest_event_wins(spark):
    targets = spark.createDataFrame([_target(1, "base", _t(1)), _target(2, "base", _t(1)),
                                     _target(3, "base", _t(5))], SCHEMAS["targets"])
    add = [dict(_target(1, "added", _t(2)), added_at=_t(2), loaded_at=_t(3)),
           dict(_target(2, "early", _t(1)), added_at=_t(1), loaded_at=_t(2)),
           dict(_target(3, "old", _t(4)), added_at=_t(4), loaded_at=_t(9)),
           dict(_target(4, "new", _t(3)), added_at=_t(3), loaded_at=_t(3)),
           dict(_target(4, "new", _t(3)), added_at=_t(3), loaded_at=_t(3))]
    additions = spark.createDataFrame(add, SCHEMAS["target_additions"])
    removals = spark.createDataFrame(
        [(1, "moved", _t(2), _t(4)), (9, "moved", _t(1), _t(1))], SCHEMAS["target_removals"])
    out = {r.id: r.city for r in changes.upsert_target_changes(targets, additions, removals).collect()}
    # 1: removal ties with the addition and wins; 2: the addition ties with the
    # exported row and wins; 3: the exported row is later; 4: added once; 9: unknown.
    assert out == {2: "early", 3: "base", 4: "new"}


def test_returf_equals_fresh_run(spark, small_dir):
    from doorgrid.sources import tables
    t, k = tables.read_targets(spark, small_dir), tables.read_person_quadkeys(spark, small_dir)
    a, r = tables.read_additions(spark, small_dir), tables.read_removals(spark, small_dir)
    new_t, new_k = changes.apply_changes(t, k, a, r)
    fresh = final_lists_from_universe(build_universe(new_t, new_k), TurfParams())
    recut = jobs.returf_with_changes(spark, small_dir)
    assert fresh.exceptAll(recut).count() == 0 and recut.exceptAll(fresh).count() == 0
    removed_only = r.select("id").distinct().join(a.select("id"), "id", "left_anti")
    assert recut.join(removed_only, "id").count() == 0
    assert a.select("id").distinct().join(recut, "id", "left_anti").count() == 0


def test_diff_marks_added_and_removed(spark, small_dir):
    diff = jobs.returf_diff(spark, small_dir)
    kinds = {r.change for r in diff.select("change").distinct().collect()}
    assert {"added", "removed"} <= kinds <= {"added", "removed", "moved", "relabelled"}
    assert diff.where(F.col("change") == "added").where("geo_before is not null").count() == 0

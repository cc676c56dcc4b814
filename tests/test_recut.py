"""Recutting only what changed, month by month, and alerts, against runs over everything."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from urllib.parse import urlparse

from pyspark.sql import functions as F

from doorgrid.functions.dates import utc_month
from doorgrid.functions.geo import quadkey
from doorgrid.operators import changes, recut
from doorgrid.operators.alerts import split_alerts
from doorgrid.operators.universe import build_universe, usable_keys
from doorgrid.plans import jobs
from doorgrid.plans.pipeline import final_lists_from_universe
from doorgrid.sources import tables
from doorgrid.sources.storage import passing_tables, published, stored
from doorgrid.streaming import feeds


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_change_in_one_area_recuts_that_area(spark):
    rows = [(i, "ab"[i % 2], float(i)) for i in range(20)] + [(50, None, 1.0)]
    before = spark.createDataFrame(rows, "id long, geo string, lat double")
    assert recut.changed_areas(before, before.repartition(5)).isEmpty()
    for changed in ([*rows[:3], (3, "b", 9.9), *rows[4:]], [r for r in rows if r[0] != 3], [*rows, (60, "b", 3.0)], [*rows, (3, "b", 3.0)]):
        after = spark.createDataFrame(changed, before.schema)
        assert [r["geo"] for r in recut.changed_areas(before, after).collect()] == ["b"]
    assert [r["geo"] for r in recut.changed_areas(before, before.where("geo is not null")).collect()] == [None]
    moved = before.withColumn("geo", F.when(F.col("id") == 3, "c").otherwise(F.col("geo")))
    assert {r["geo"] for r in recut.changed_areas(before, moved).collect()} == {"b", "c"}


def test_recut_of_changed_areas_equals_a_full_run(spark, small_dir):
    found = jobs.returf_changed_areas(spark, small_dir)
    assert _same(found, jobs.returf_with_changes(spark, small_dir))
    written = published(spark, jobs.output_name(spark, small_dir, "returf_changed_areas"), "final_lists")
    assert 0 < written.count() < found.count()


def test_months_equal_full_runs(spark, small_dir):
    history = jobs.monthly_returf(spark, small_dir)
    assert _same(jobs.monthly_returf(spark, small_dir), history)
    targets, keys = tables.read_targets(spark, small_dir), tables.read_person_quadkeys(spark, small_dir)
    feeds_ = tables.read_additions(spark, small_dir), tables.read_removals(spark, small_dir)
    months = sorted({r[0] for feed in feeds_ for r in feed.select(utc_month("loaded_at")).distinct().collect()})
    for month in (months[0], months[4], months[-1]):
        known = (feed.where(utc_month("loaded_at") <= F.lit(month)) for feed in feeds_)
        latest = changes.latest_events(changes.change_events(targets, *known))
        current, added = changes.current_rows(latest), latest.where(F.col("ev.kind") == changes.ADDITION).select("id")
        own = current.join(added, "id", "left_semi").select("id", quadkey("address_latitude", "address_longitude", 14).alias("quadkey"))
        lists = final_lists_from_universe(build_universe(current, usable_keys(keys, 14).join(added, "id", "left_anti").unionByName(own.dropna())))
        want = lists.where("final_list_number is not null").select("id", "geo", "final_turf", "final_list_number")
        assert _same(history.where(F.lit(month).between(F.col("from_month"), F.col("to_month"))).select(want.columns), want)
    series = defaultdict(list)
    for r in history.collect():
        series[r["id"]].append(r)
    for rows in series.values():
        rows.sort(key=lambda r: r["from_month"])
        for a, b in zip(rows, rows[1:]):
            assert a["to_month"] < b["from_month"]
            assert a[3:] != b[3:] or months.index(b["from_month"]) > months.index(a["to_month"]) + 1


def test_months_are_cut_in_groups_that_bound_the_disk(spark, small_dir, monkeypatch):
    rows = [(i, "ab"[i % 2], 1, 4) for i in range(10)] + [(20, "a", 3, 4), (21, None, 2, 4)]
    states = spark.createDataFrame(rows, "id long, geo string, since int, until int")
    changed = recut.area_months(states, 4)  # a and b in run 1, a in run 3
    assert recut.runs_together(states, changed, [1, 2, 3, 4], 16) == [[1, 2, 3, 4]]
    assert recut.runs_together(states, changed, [1, 2, 3, 4], 15) == [[1, 2], [3, 4]]
    assert recut.runs_together(states, changed, [1, 3], 1) == [[1], [3]]
    together = jobs.monthly_returf(spark, small_dir)
    monkeypatch.setattr(recut, "ROWS_TOGETHER", 3000)
    monkeypatch.setattr(jobs, "_key", lambda *_: "anew")
    assert _same(jobs.monthly_returf(spark, small_dir), together)


def test_passing_tables_go_with_their_block(spark):
    kept = stored(spark.range(3))
    with passing_tables():
        inner = stored(spark.range(5).repartition(2))
        assert inner.count() == 5
        files = inner.inputFiles()
    assert kept.count() == 3 and files and not any(os.path.exists(urlparse(f).path) for f in files)


def _plain_alerts(targets, additions, removals, split_at):
    """Replays every loading time and counts all tiles anew."""
    def events(upto):
        for r in targets:
            yield r["id"], ((r["updated_at"], 0, datetime.min), r)
        for r in additions:
            if r["loaded_at"] <= upto:
                yield r["id"], ((r["added_at"], 1, r["loaded_at"]), r)
        for r in removals:
            if r["loaded_at"] <= upto:
                yield r["id"], ((r["removed_at"], 2, r["loaded_at"]), None)

    def tiles(upto):
        best = {}
        for i, event in events(upto):
            if i not in best or event[0] > best[i][0]:
                best[i] = event
        counts = Counter((r["county_code"], r["key"]) for _, r in best.values() if r and r["county_code"] and r["key"])
        full = Counter()
        for (geo, key), n in counts.items():
            for z in range(10, 15):
                full[geo, key[:z]] += n
        fullest = Counter()
        for (geo, child), n in full.items():
            fullest[geo, child[:-1]] = max(fullest[geo, child[:-1]], n)
        return fullest

    out, state = [], tiles(datetime.min)
    for at in sorted({r["loaded_at"] for r in (*additions, *removals)}):
        now = tiles(at)
        for place in {*state, *now}:
            if (state[place] >= split_at) != (now[place] >= split_at):
                out.append((*place, at, now[place] >= split_at, now[place]))
        state = now
    return sorted(out)


def test_alerts_equal_counting_anew_at_every_time(spark, small_dir):
    key = quadkey("address_latitude", "address_longitude", 14).alias("key")
    read = [tables.read_targets(spark, small_dir), tables.read_additions(spark, small_dir), tables.read_removals(spark, small_dir)]
    rows = [read[0].select("*", key).collect(), read[1].select("*", key).collect(), read[2].collect()]
    for split_at in (3, 20):
        found = split_alerts(changes.change_events(*read), split_at)
        want = _plain_alerts(*rows, split_at)
        assert sorted(map(tuple, found.collect())) == want and want
    again = [feeds.stream_split_alerts(spark, small_dir) for _ in range(2)]
    assert sorted(map(tuple, again[0].collect())) == sorted(map(tuple, again[1].collect())) == want


def test_alerts_of_late_and_repeated_rows(spark):
    start = datetime(2026, 1, 1)
    schema = tables.SCHEMAS["target_additions"]

    def target(i, day, loaded):
        values = {"id": i, "county_code": "g", "address_latitude": 39.0, "address_longitude": -86.0, "target_kind": "person",
                  "updated_at": start, "added_at": start + timedelta(day), "loaded_at": start + timedelta(loaded)}
        return tuple(values.get(f.name) for f in schema)

    additions = spark.createDataFrame([target(1, 1, 1), target(2, 2, 2), target(2, 2, 2), target(1, 3, 9)], schema)
    removals = spark.createDataFrame([(1, None, start + timedelta(2.5), start + timedelta(5))] * 2, tables.SCHEMAS["target_removals"])
    exported = spark.createDataFrame([], tables.SCHEMAS["targets"])
    found = split_alerts(changes.change_events(exported, additions, removals), 2, 13, 14).orderBy("at").collect()
    assert [(r["at"], r["split"], r["fullest"]) for r in found] == [
        (start + timedelta(2), True, 2), (start + timedelta(5), False, 1), (start + timedelta(9), True, 2)]

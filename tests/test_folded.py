"""The stored target table: merges, restarts, deliveries and joins by id."""

from __future__ import annotations

from pyspark.sql import functions as F

from doorgrid.operators import changes
from doorgrid.sources import tables
from doorgrid.sources.folded import FoldedTable
from doorgrid.sources.storage import data_tag
from doorgrid.streaming import feeds


def _table(spark, tmp_path, rows, **sizes):
    return FoldedTable(spark, f"t_{tmp_path.name}", str(tmp_path / "table"), lambda: _events(spark, rows), **sizes)


def _events(spark, rows):
    return spark.createDataFrame(rows, "id long, t long, value string").select("id", F.struct("t", "value").alias("ev"))


def _found(table):
    return {r["id"]: tuple(r["ev"]) for r in table.rows().collect()}


def test_merges_keep_the_latest_and_touch_only_their_parts(spark, tmp_path):
    table = _table(spark, tmp_path, [(i, 1, "a") for i in range(200)], parts=16)
    times = {f: f.stat().st_mtime_ns for f in (tmp_path / "table").rglob("*.parquet")}
    new = _events(spark, [(3, 2, "b"), (3, 2, "b"), (3, 0, "late")])
    table.merge(new)
    table.merge(new)
    assert _found(table) == {**{i: (1, "a") for i in range(200)}, 3: (2, "b")}
    left = {f: f.stat().st_mtime_ns for f in (tmp_path / "table").rglob("*.parquet")}
    changed = {f.parent.name for f in left if times.get(f) != left[f]}
    assert len(changed) == 1 and len({f.parent for f in left}) == 16


def test_joins_by_id_read_the_table_without_a_shuffle(spark, tmp_path):
    table = _table(spark, tmp_path, [(i, 1, "a") for i in range(50)])
    joined = table.rows().hint("merge").join(spark.range(50), "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and joined.count() == 50


def test_events_are_shuffled_once_on_their_way_to_the_buckets(spark, tmp_path):
    rows = [(i % 50, i, "a") for i in range(200)]
    dealt = _table(spark, tmp_path, rows)._dealt(_events(spark, rows))
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r["id"]: r["ev"]["t"] for r in dealt.collect()} == {i: 150 + i for i in range(50)}


def test_a_broken_merge_is_made_good(spark, tmp_path):
    table = _table(spark, tmp_path, [(1, 1, "a"), (2, 1, "a")])
    spark.sql(f"DROP TABLE {table.name}")  # as in a new session; the files stay
    assert _found(_table(spark, tmp_path, [])) == {1: (1, "a"), 2: (1, "a")}
    (tmp_path / "table_merging").touch()
    assert _found(_table(spark, tmp_path, [(1, 5, "c")])) == {1: (5, "c")}


def test_deliveries_with_restarts_between_equal_one_batch(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    additions, removals = tables.read_additions(spark, small_dir), tables.read_removals(spark, small_dir)
    tables.read_targets(spark, small_dir).write.parquet(f"{data}/targets.parquet")
    for part in range(3):
        for name, feed in (("target_additions", additions), ("target_removals", removals)):
            feed.where(F.pmod(F.xxhash64("id", "loaded_at"), F.lit(3)) == part).coalesce(1).write.parquet(f"{tmp_path}/{name}-{part}")
            (file,) = (tmp_path / f"{name}-{part}").glob("*.parquet")
            file.rename(data / f"{name}_{part}.parquet")
        streamed = feeds.stream_upsert_target_changes(spark, str(data))
        spark.sql(f"DROP TABLE doorgrid.upsert_targets_{data_tag(spark, str(data))}")
    streamed = feeds.stream_upsert_target_changes(spark, str(data))
    want = changes.upsert_target_changes(tables.read_targets(spark, small_dir), additions, removals)
    assert streamed.exceptAll(want).isEmpty() and want.exceptAll(streamed).isEmpty()

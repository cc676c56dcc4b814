"""Streaming jobs end equal to their batch counterparts and survive restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from doorgrid.functions.geo import quadkey
from doorgrid.plans import jobs
from doorgrid.streaming import feeds


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_upsert_equals_batch_and_restarts(spark, small_dir):
    streamed = feeds.stream_upsert_target_changes(spark, small_dir)
    batch = jobs.upsert_target_changes(spark, small_dir)
    assert _same(streamed, batch)
    again = feeds.stream_upsert_target_changes(spark, small_dir)
    assert _same(again, batch)


def test_stream_counts_equal_batch(spark, small_dir):
    current = jobs.upsert_target_changes(spark, small_dir)
    tiles = current.select(F.col("county_code").alias("geo"),
                           quadkey("address_latitude", "address_longitude", 14).alias("tile"),
                           "id").where("geo is not null and tile is not null")
    want = tiles.groupBy("geo", "tile").agg(F.count_distinct("id").alias("n"))
    assert _same(feeds.stream_tile_counts(spark, small_dir), want)
    active = current.groupBy("county_code").agg(F.count_distinct("id").alias("active"))
    assert _same(feeds.stream_active_targets_per_geo(spark, small_dir), active)


def test_stream_keys_and_daily_counts(spark, small_dir):
    keys = feeds.stream_key_new_targets(spark, small_dir)
    assert keys.count() == keys.select("id", "added_at").distinct().count()
    daily = feeds.stream_additions_per_geo_day(spark, small_dir)
    total = daily.agg(F.sum("additions")).first()[0]
    assert total == keys.count()


def test_stream_assignment_uses_existing_turfs(spark, small_dir):
    placed = feeds.stream_assign_new_targets(spark, small_dir)
    turfs = jobs.number_turfs(spark, small_dir).where("geo is not null and turf is not null")
    matched = placed.where("turf is not null").join(turfs, ["geo", "turf"])
    assert matched.where(~F.col("quadkey").startswith(F.col("turf"))).count() == 0
    assert matched.count() == placed.where("turf is not null").count()

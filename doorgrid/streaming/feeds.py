"""Structured Streaming jobs over the addition and removal feeds.

Feeds are read with ``readStream`` from every file whose name starts with the
feed's name (``target_additions*.parquet``), so new delivery files are picked
up as they land. Each job keeps its progress in a checkpoint folder next to
its output and runs with ``trigger(availableNow=True)``: it processes all
rows that have arrived, stops, and resumes where it left off when started
again, without duplicates or losses.

Upserts rely on one property: the winning event of an id is the maximum of
its events under a fixed order (event time, then removal over addition over
the exported row, then arrival). A maximum is idempotent and does not depend
on arrival order, so late rows and repeated deliveries need no special path.

* A streaming aggregation keeps the running maximum of feed events per id in
  the state store. Each micro-batch emits the ids whose maximum changed.
* ``foreachBatch`` keeps those rows as a journal, one folder for each batch, and merges
  them into the stored target table, of which it rewrites only the parts they touch.
  A replayed batch writes and merges the same rows again, which changes nothing.
* Counts that depend on the current table are maintained with it: for the ids a
  batch changed, the contribution of their stored winner is subtracted and that of
  the new winner added, giving a new version of the counts table per batch.
  Removals therefore lower counts when they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.functions.dates import utc_date
from doorgrid.functions.geo import quadkey
from doorgrid.operators import changes
from doorgrid.operators.alerts import split_alerts
from doorgrid.operators.cut import assign_turfs
from doorgrid.operators.lists import number_turfs
from doorgrid.operators.universe import build_universe
from doorgrid.sources import tables
from doorgrid.sources.folded import FoldedTable
from doorgrid.sources.storage import data_tag, fingerprint, is_complete, output_root, read_stored, write_table

LATE_AFTER = "INTERVAL 24 HOURS"


def feed_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A feed table read as a stream of files named ``<name>*.parquet``."""
    return spark.readStream.schema(tables.SCHEMAS[name]).parquet(
        os.path.join(data_dir, f"{name}*.parquet")
    )


def stream_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output and checkpoint folder of one streaming job over one input folder."""
    return os.path.join(output_root(spark), "streams", f"{job}-{data_tag(spark, data_dir)}")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- upserts

def _feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    adds = feed_stream(spark, data_dir, "target_additions")
    rems = feed_stream(spark, data_dir, "target_removals")
    return changes.change_events(None, adds, rems)


def _known_events(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """The exported targets as events, copies included, and all feed rows in the journal."""
    base = changes.change_events(
        tables.read_targets(spark, data_dir),
        spark.createDataFrame([], tables.SCHEMAS["target_additions"]),
        spark.createDataFrame([], tables.SCHEMAS["target_removals"]),
    )
    return base.unionByName(read_stored(spark, log).select("id", "ev")) if _any_batches(spark, log) else base


CountSpec = tuple[str, list]


def _maintain(spark: SparkSession, data_dir: str, job: str, counts: list[CountSpec]) -> tuple[str, FoldedTable]:
    """Run the upsert stream; keep the stored target table and the given count tables current.

    ``counts`` lists ``(name, [Column, ...])``: for each, a table of distinct
    current ids per value of the columns (computed from a target row) is
    versioned per batch under ``<folder>/<name>/v=<batch>``.
    """
    folder = stream_folder(spark, job, data_dir)
    log = os.path.join(folder, "log")
    table = FoldedTable(spark, f"{job}_{data_tag(spark, data_dir)}", os.path.join(folder, "targets"),
                        lambda: _known_events(spark, data_dir, log))

    def count_rows(latest: DataFrame, cols: list) -> DataFrame:
        rows = changes.current_rows(latest)
        keyed = rows.select(*[c.alias(f"k{i}") for i, c in enumerate(cols)])
        return keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n"))

    for name, cols in counts:
        start = os.path.join(folder, name, "start")
        if not is_complete(spark, start):
            write_table(count_rows(table.rows(), cols), start)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = write_table(batch.select("id", "ev"), os.path.join(log, f"batch={batch_id}"))
        events = read_stored(spark, part)  # so that the stream's own work is done once
        for name, cols in counts:
            version = os.path.join(folder, name, f"v={batch_id}")
            if is_complete(spark, version):
                continue  # a replay: the table may hold this batch by now
            before = table.touched(events)
            delta = count_rows(changes.latest_events(before.unionByName(events)), cols).unionByName(
                count_rows(before, cols).withColumn("n", -F.col("n"))
            )
            keys = [c for c in delta.columns if c != "n"]
            prev = read_stored(spark, _latest_version(spark, os.path.join(folder, name), batch_id))
            write_table(prev.unionByName(delta).groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0), version)
        table.merge(events)

    stream = _feed_events(spark, data_dir).groupBy("id").agg(F.max("ev").alias("ev"))
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(folder, "_checkpoint"))
        .foreachBatch(on_batch)
    )
    _run(writer)
    return folder, table


def _latest_version(spark: SparkSession, table: str, below: int | None = None) -> str:
    """Newest complete version folder of a count table (``start`` if none)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and is_complete(spark, status.getPath().toString()):
                v = int(name[2:])
                if (below is None or v < below) and (best is None or v > best):
                    best = v
    return os.path.join(table, "start" if best is None else f"v={best}")


def stream_upsert_target_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds to the stored target table as they arrive."""
    _, table = _maintain(spark, data_dir, "upsert_targets", [])
    return changes.current_rows(table.rows())


def _geo_tile() -> list:
    return [F.col("county_code"), quadkey("address_latitude", "address_longitude", 14)]


def stream_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoom-14 tile counts per county of the live target table."""
    folder, _ = _maintain(spark, data_dir, "tile_counts", [("counts", _geo_tile())])
    counts = read_stored(spark, _latest_version(spark, os.path.join(folder, "counts")))
    return counts.where(F.col("k0").isNotNull() & F.col("k1").isNotNull()).select(
        F.col("k0").alias("geo"), F.col("k1").alias("tile"), F.col("n").cast("long").alias("n")
    )


def stream_active_targets_per_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live number of targets per county (NULL county included)."""
    folder, _ = _maintain(spark, data_dir, "active_targets", [("counts", [F.col("county_code")])])
    counts = read_stored(spark, _latest_version(spark, os.path.join(folder, "counts")))
    return counts.select(F.col("k0").alias("county_code"), F.col("n").cast("long").alias("active"))


def stream_split_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the feeds made map tiles dense enough to be split, or no longer so.

    The stream adds every feed row to a journal exactly once. Alerts follow
    from the times at which rows were loaded, so it doesn't matter how they came in
    batches, or in which order.
    """
    folder = stream_folder(spark, "split_alerts", data_dir)
    journal = os.path.join(folder, "journal")
    _run(_feed_events(spark, data_dir).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(folder, "_checkpoint")).option("path", journal))
    return split_alerts(_known_events(spark, data_dir, journal))


# ---------------------------------------------------------------- per-event jobs

def _new_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additions as a stream, each (id, added_at) once however often delivered."""
    return feed_stream(spark, data_dir, "target_additions").dropDuplicates(["id", "added_at"])


def stream_key_new_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a zoom-18 key for each newly added target to the key table."""
    folder = stream_folder(spark, "key_new_targets", data_dir)
    out = os.path.join(folder, "keys")
    keyed = _new_additions(spark, data_dir).select(
        "id", "added_at", "loaded_at",
        quadkey("address_latitude", "address_longitude", 18).alias("quadkey"),
    )
    writer = (
        keyed.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(folder, "_checkpoint"))
        .option("path", out)
    )
    _run(writer)
    return spark.read.parquet(out)


def stream_assign_new_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place each arriving target into the current first-stage turf containing it."""
    folder = stream_folder(spark, "assign_new_targets", data_dir)
    # The turfs in force for the current tables; a change to them gives a new
    # snapshot folder.
    inputs = [tables.table_path(data_dir, n) for n in ("targets", "person_quadkeys")]
    turfs_path = os.path.join(folder, f"current_turfs-{fingerprint(spark, inputs)}")
    if not is_complete(spark, turfs_path):
        u = build_universe(tables.read_targets(spark, data_dir),
                           tables.read_person_quadkeys(spark, data_dir))
        numbers = number_turfs(assign_turfs(u)).where(
            F.col("geo").isNotNull() & F.col("turf").isNotNull()
        )
        write_table(numbers.select("geo", "turf", "list_number"), turfs_path)
    out = os.path.join(folder, "assigned")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        turfs = read_stored(spark, turfs_path)
        arrivals = batch.select(
            "id", "added_at", F.col("county_code").alias("geo"),
            quadkey("address_latitude", "address_longitude", 14).alias("quadkey"),
        )
        prefixes = arrivals.where(F.col("geo").isNotNull() & F.col("quadkey").isNotNull()).select(
            "id", "added_at", "geo",
            F.explode(F.sequence(F.lit(1), F.length("quadkey"))).alias("_len"), "quadkey",
        ).select("id", "added_at", "geo", F.expr("substring(quadkey, 1, _len)").alias("turf"))
        found = prefixes.join(turfs, ["geo", "turf"]).groupBy("id", "added_at").agg(
            F.min(F.struct("turf", "list_number")).alias("m")
        )
        placed = arrivals.join(found, ["id", "added_at"], "left").select(
            "id", "added_at", "geo", "quadkey", F.col("m.turf").alias("turf"),
            F.col("m.list_number").alias("list_number"),
        )
        write_table(placed, os.path.join(out, f"batch={batch_id}"))

    writer = (
        _new_additions(spark, data_dir).writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(folder, "_checkpoint"))
        .foreachBatch(on_batch)
    )
    _run(writer)
    if not _any_batches(spark, out):
        return spark.createDataFrame([], "id bigint, added_at timestamp, geo string, "
                                         "quadkey string, turf string, list_number string")
    return spark.read.parquet(out).drop("batch")


def _any_batches(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def stream_additions_per_geo_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New targets per county and event day, and how many arrived over a day late."""
    folder = stream_folder(spark, "additions_per_day", data_dir)
    out = os.path.join(folder, "daily")
    late = F.col("loaded_at") > F.col("added_at") + F.expr(LATE_AFTER)
    daily = _new_additions(spark, data_dir).groupBy(
        "county_code", utc_date("added_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("additions"), F.count_if(late).alias("late"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out)

    writer = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(folder, "_checkpoint"))
        .foreachBatch(on_batch)
    )
    _run(writer)
    return spark.read.parquet(out).select(
        "county_code", "day", F.col("additions").cast("long"), F.col("late").cast("long")
    )

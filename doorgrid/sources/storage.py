"""Where jobs store tables and checkpoints.

Jobs write each run's tables to a folder of its own and then publish the run:
from that moment its tables, and only they, stand under their stable names. A run
that breaks before is never seen, and a frame opened on an earlier run stays
readable. Files of earlier runs stay until they are removed by hand. Iterative jobs
cut their lineage with reliable ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from importlib import resources
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.doorgrid.output.dir"
#: Database with a view of every published table.
DATABASE = "doorgrid"
_MARK = "_PUBLISHED"
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Tables that ``stored`` wrote since the innermost ``passing_tables`` began, with their file systems.
_passing: ContextVar[list | None] = ContextVar("passing", default=None)


def _session(df_or_spark) -> SparkSession:
    return df_or_spark if isinstance(df_or_spark, SparkSession) else df_or_spark.sparkSession


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables.

    ``spark.doorgrid.output.dir`` when set, otherwise a ``doorgrid`` folder in
    the session's warehouse (``spark.sql.warehouse.dir``), which a cluster
    places on shared storage.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "doorgrid")


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return os.path.join(root or output_root(spark), name)


def data_tag(spark: SparkSession, data_dir: str) -> str:
    """Short name for an input folder, the same however its path is written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hashlib.sha1(path.getFileSystem(conf).makeQualified(path).toString().encode()).hexdigest()[:12]


def new_run(spark: SparkSession, name: str) -> str:
    """Prefix of a folder for one run of the job ``name``, relative to the output root.

    Every run writes to a folder of its own, so it can't disturb another one
    that still reads an earlier run's tables. Names sort by time.
    """
    return f"{name}/{time.time_ns():020d}-{uuid4().hex[:8]}"


def _runs(spark: SparkSession, name: str) -> list[str]:
    """All runs of ``name``, newest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_location(spark, name))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return [f"{name}/{run}" for run in sorted(runs, reverse=True)]


def latest_run(spark: SparkSession, name: str, table: str = "") -> str | None:
    """The newest run of ``name`` whose ``table`` is complete, as ``new_run`` names it."""
    return next((run for run in _runs(spark, name) if is_complete(spark, table_location(spark, os.path.join(run, table)))), None)


def publish(spark: SparkSession, run: str, tables: Sequence[str] = ("",)) -> None:
    """Put the finished ``tables`` of ``run`` in place of those of earlier runs.

    One marker file makes the switch for all tables at once. Where the session's
    catalog lasts, each table can also be read as the view ``view_name`` gives.
    """
    missing = [t for t in tables if not is_complete(spark, table_location(spark, os.path.join(run, t)))]
    if missing:
        raise ValueError(f"not completely written: {missing}")
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_location(spark, run), _MARK)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for table in tables:
        path = table_location(spark, os.path.join(run, table))
        spark.sql(f"CREATE OR REPLACE VIEW {view_name(os.path.dirname(run), table)} AS SELECT * FROM parquet.`{path}`")


def view_name(name: str, table: str = "") -> str:
    """The view under which a published table of the job ``name`` is found."""
    return f"{DATABASE}." + re.sub(r"\W+", "_", f"{name} {table}".strip())


def published_run(spark: SparkSession, name: str) -> str | None:
    """The run of ``name`` whose tables are in force, as ``new_run`` names it."""
    return next((run for run in _runs(spark, name) if _exists(spark, table_location(spark, run), _MARK)), None)


def published(spark: SparkSession, name: str, table: str = "") -> DataFrame:
    """The table of the job ``name`` as last published."""
    run = published_run(spark, name)
    if run is None:
        raise ValueError(f"nothing published as {name}")
    return read_stored(spark, table_location(spark, os.path.join(run, table)))


@cache
def code_version() -> str:
    """Changes with the code that makes turfs, so that a corrected rule never reads tables made by the old one."""
    digest = hashlib.sha1()
    for part in ("functions", "operators", "plans"):
        for file in sorted(resources.files("doorgrid").joinpath(part).iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(file.read_bytes())
    return digest.hexdigest()[:12]


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Frees the disk of a write's shuffles as soon as it ends: its table is read from then on."""
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` at ``path``, replacing whatever an earlier run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _shuffles_dropped(df.sparkSession):
        writer.parquet(path)
    return path


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable checkpoints go to ``spark.checkpoint.dir``.

    When the session names no folder, a ``_checkpoints`` folder next to the
    job's stored tables is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(
        output_root(spark), "_checkpoints"
    )
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage."""
    ensure_checkpoint_dir(_session(df))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table next to the checkpoints and read it back.

    Like a checkpoint this cuts the lineage, but later plans know the table's
    size and read only the columns they need. It goes when the application ends.
    """
    spark = _session(df)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ensure_checkpoint_dir(spark), f"table-{uuid4().hex}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(path)
    if (made := _passing.get()) is not None:
        made.append((files, path))
    with _shuffles_dropped(spark):
        df.write.parquet(path.toString())
    return spark.read.schema(df.schema).parquet(path.toString())


@contextmanager
def passing_tables() -> Iterator[None]:
    """What ``stored`` writes inside this block goes when the block ends, so that a job of many steps needs room for one."""
    made: list = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for files, path in made:
            files.delete(path, True)


def fingerprint(spark: SparkSession, paths: list[str], *extra) -> str:
    """Short hash of input locations (size, file count and modification time),
    any extra values and the code version, naming tables derived from exactly those."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        summary = fs.getContentSummary(path)
        parts.append((p, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
    return hashlib.sha1(repr((parts, extra, code_version())).encode()).hexdigest()[:16]


def _exists(spark: SparkSession, folder: str, name: str) -> bool:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written at ``path``."""
    return _exists(spark, path, "_SUCCESS")


def work_table(spark: SparkSession, name: str, key: str, build) -> DataFrame:
    """A derived table stored once per input fingerprint ``key``.

    ``build()`` returns the DataFrame to store. A complete table for the same
    key is read instead of rebuilt. Jobs that start together each write their
    own, so frames already reading one stay valid. Writing it cuts the lineage
    of everything built on top.
    """
    folder = f"work/{name}-{key}"
    run = latest_run(spark, folder)
    if run is None:
        run = new_run(spark, folder)
        write_table(build(), table_location(spark, run))
    return read_stored(spark, table_location(spark, run))

"""A stored table with one winning event for each id, kept current by merging new events into it.

The table lies in the catalog, bucketed by id, so joins by id read it without a
shuffle. It is also cut into parts by id, and a merge rewrites only the parts that new
events touch. The winning event is a maximum, so merging the same events again changes
nothing. A mark stands while parts are being replaced; if a merge broke there, the
table is made anew from all events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.sources.storage import DATABASE, stored

#: Buckets by id, and parts that a merge rewrites as a whole. Large tables take more of both.
BUCKETS, PARTS = 8, 8


class FoldedTable:
    """The table ``name`` at ``path`` with ``id, ev``; ``everything()`` gives all events known without it."""

    def __init__(self, spark: SparkSession, name: str, path: str, everything: Callable[[], DataFrame],
                 buckets: int = BUCKETS, parts: int = PARTS):
        self.spark, self.name, self.path = spark, f"{DATABASE}.{name}", path
        self.buckets, self.parts = buckets, parts
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._mark = hadoop(f"{path}_merging")
        self._fs = self._mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        whole = self._fs.exists(hadoop(path, "_SUCCESS")) and not self._fs.exists(self._mark)
        if not whole:
            self._create(everything())
        elif not spark.catalog.tableExists(self.name):
            columns = spark.read.parquet(path).drop("part").schema
            fields = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
            spark.sql(f"CREATE TABLE {self.name} ({fields}, part INT) USING parquet PARTITIONED BY (part) "
                      f"CLUSTERED BY (id) SORTED BY (id) INTO {buckets} BUCKETS LOCATION '{path}'")
            spark.catalog.recoverPartitions(self.name)

    def _dealt(self, events: DataFrame) -> DataFrame:
        # Dealt to the buckets first, all events of an id are together: one shuffle serves both.
        winners = events.repartition(self.buckets, "id").groupBy("id").agg(F.max("ev").alias("ev"))
        return winners.select("id", "ev", self._part().alias("part"))

    def _part(self) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.parts)).cast("int")

    def _create(self, events: DataFrame) -> None:
        self._fs.create(self._mark, True).close()
        writer = self._dealt(events).write.mode("overwrite").partitionBy("part").bucketBy(self.buckets, "id").sortBy("id")
        writer.option("path", self.path).saveAsTable(self.name, format="parquet")
        self._fs.delete(self._mark, False)

    def rows(self) -> DataFrame:
        """``id, ev`` of every id."""
        return self.spark.table(self.name).select("id", "ev")

    def touched(self, events: DataFrame) -> DataFrame:
        """The stored rows of the ids in ``events``; only their parts are read."""
        return self._parts_of(events).select("id", "ev").join(events.select("id").distinct(), "id", "left_semi")

    def _parts_of(self, events: DataFrame) -> DataFrame:
        parts = [r[0] for r in events.select(self._part()).distinct().collect()]  # no more than there are parts
        return self.spark.table(self.name).where(F.col("part").isin(parts))

    def merge(self, events: DataFrame) -> None:
        """Let ``events(id, ev)`` compete with the stored ones, and rewrite the parts they fall into."""
        events = events.select("id", "ev")
        merged = stored(self._dealt(self._parts_of(events).select("id", "ev").unionByName(events)))
        before = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self._fs.create(self._mark, True).close()
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            merged.repartition(self.buckets, "id").write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
        self._fs.delete(self._mark, False)
        self.spark.catalog.refreshTable(self.name)

"""Versioned tables on plain Parquet.

A table is a folder of complete versions ``v<sortable id>/``; a write never
touches a path being read, and readers take the newest version that finished
(has ``_SUCCESS``). Appends go to day-partitioned folders so a new run adds
files without rewriting stored ones.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return fs.exists(p)


class VersionedTable:
    """A table whose every write is a new immutable version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        return [v for v in list_dirs(self.spark, self.root)
                if v.startswith("v") and exists(self.spark, f"{self.root}/{v}/_SUCCESS")]

    def latest_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/{v[-1]}" if v else None

    def read(self) -> DataFrame | None:
        p = self.latest_path()
        return self.spark.read.parquet(p) if p else None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = f"{self.root}/v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path


class AppendTable:
    """An append-only table partitioned by one or more columns (a day, for snapshots)."""

    def __init__(self, spark: SparkSession, root: str, *partition_cols: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_cols = partition_cols

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(*self.partition_cols).parquet(self.root)

    def replace(self, df: DataFrame) -> None:
        """Like ``append``, but rows of ``df`` take the place of those stored under the same partition values."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_cols).parquet(self.root))

    def read(self, schema=None) -> DataFrame | None:
        """All rows, or None as long as none was stored."""
        if not any("=" in d for d in list_dirs(self.spark, self.root)):
            return None
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.root)


class StreamState:
    """A table that a stream's batches keep current, in parts of which a batch rewrites only those it touches.

    Each part, a value of the column ``part``, has two slots. A batch reads the newest slot that an earlier batch
    wrote and writes to the other one. So a batch that is replayed after a crash finds the same rows again, and what
    it wrote in its first attempt is replaced. ``schema`` names the columns, the part among them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, part: str):
        self.spark, self.part = spark, part
        self.table = AppendTable(spark, root, part, "slot")
        self.empty = spark.createDataFrame([], schema)
        self.schema = f"{schema}, written_by long, slot int"

    def _newest(self, stored: DataFrame) -> tuple[DataFrame, dict]:
        slots = dict(stored.groupBy(self.part).agg(F.max(F.struct("written_by", "slot")).alias("m"))
                     .select(self.part, "m.slot").collect())
        in_slot = [(F.col("slot") == k) & F.col(self.part).isin([p for p, s in slots.items() if s == k]) for k in (0, 1)]
        return stored.where(in_slot[0] | in_slot[1]).select(self.empty.columns), slots

    def read(self) -> DataFrame:
        stored = self.table.read(self.schema)
        return self.empty if stored is None else self._newest(stored)[0]

    def update(self, batch_id: int, touched: list, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replaces the rows of the parts ``touched`` by what ``change`` makes of those that earlier batches left."""
        stored = self.table.read(self.schema)
        before, slots = self.empty, {}
        if stored is not None:
            before, slots = self._newest(stored.where(F.col(self.part).isin(touched) & (F.col("written_by") < batch_id)))
        second = F.col(self.part).isin([p for p, s in slots.items() if s == 0])
        self.table.replace(change(before).withColumns({"written_by": F.lit(batch_id).cast("long"), "slot": second.cast("int")})
                           .repartition(self.part))

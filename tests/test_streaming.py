"""Streams against batch: same final tables across stops and restarts."""

import hashlib
import os
from datetime import datetime

from pyspark.sql import functions as F
from gamepulse.sources.store import StreamState


def _split_by_run(df, folder):
    """Writes each run's pages as one file, in completion order; returns the part names."""
    order = (df.where(F.col("feed") == "complete").groupBy("run_id").agg(F.min("fetched_at").alias("t"))
             .orderBy("t", "run_id").collect())
    names = []
    for i, r in enumerate(order):
        df.where(F.col("run_id") == r.run_id).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        names.append(f"part{i}")
    return names


def _copy_parts(spark, src, dst, names):
    for n in names:
        spark.read.parquet(f"{src}/{n}").write.mode("overwrite").parquet(f"{dst}/{n}.parquet")


def _streamed(spark, folder, batches, schema, start):
    """Starts a stream for each batch, one after the other, over all that has landed so far."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / str(i)))
        q, result = start(spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(str(folder)))
        q.awaitTermination()
    return result


def test_state_replaces_only_touched_parts_and_survives_a_replay(spark, tmp_path):
    state = StreamState(spark, str(tmp_path / "state"), "k int, n int, part int", "part")
    add = lambda rows: lambda before: before.unionByName(spark.createDataFrame(rows, "k int, n int, part int")).groupBy("k", "part").agg(
        F.sum("n").cast("int").alias("n"))
    files = lambda part: {p for p in (tmp_path / "state" / f"part={part}").rglob("*.parquet")}
    state.update(0, [1, 2], add([(1, 1, 1), (2, 1, 2)]))
    before = files(2)
    for _ in range(2):  # the second is the replay
        state.update(1, [1], add([(1, 10, 1), (3, 5, 1)]))
    state.update(2, [1, 3], add([(1, 100, 1), (4, 4, 3)]))
    assert {(r.part, r.k): r.n for r in state.read().collect()} == {(1, 1): 111, (1, 3): 5, (2, 2): 1, (3, 4): 4}
    assert files(2) == before

"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution with
# skew-join splitting, and Arrow batches small enough for image rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(master: str | None = None, app: str = "gamepulse", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above, wherever the cluster's configuration leaves them unset.

    ``master`` starts a session of its own without web page; without it, the configured cluster is used.
    ``shuffle_partitions`` and ``extra`` are the caller's own choice and always apply.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master).config("spark.ui.enabled", "false")
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    given = spark.conf.getAll
    for k, v in RECOMMENDED_CONF.items():
        if k not in given:
            spark.conf.set(k, v)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written table versions.

    It is the cluster's ``spark.checkpoint.dir``. Only when that setting is
    unset, on a single machine, a fresh local folder is chosen and recorded.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        d = tempfile.mkdtemp(prefix="gamepulse-")
        spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder of its own under the work folder, for one job's outputs."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

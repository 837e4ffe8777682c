"""Archiving the snapshot history: a slim table by day, and each image once.

Snapshots repeat an image's bytes until the game changes it. The archive keeps hashes in the history and the bytes in
a table of their own, so a reader of counters never touches images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.session import new_run_folder
from gamepulse.sources.store import AppendTable
from gamepulse.sources.tables import Tables

COUNTERS = ["game_id", "snapshot_time", "playing", "visits", "favorites", "likes", "dislikes"]
HASHES = {"icon_hash": "icon_data", "thumbnail_hash": "thumbnail_data"}


def archive(snapshots: DataFrame, root: str) -> tuple[AppendTable, AppendTable]:
    """Writes the history and the images under ``root``; returns both tables.

    Rows that are equal in all columns, images included, are kept once. Days that ``snapshots`` has rows of are
    rewritten, and only images that aren't stored yet are added, so a rerun changes nothing. Images are written first:
    a history row never names an image that isn't there.
    """
    spark = snapshots.sparkSession
    history, images = AppendTable(spark, f"{root}/history", "day"), AppendTable(spark, f"{root}/images", "prefix")
    hashed = snapshots.select(*COUNTERS, *(F.md5(c).alias(h) for h, c in HASHES.items()))
    parts = [snapshots.where(F.col(c).isNotNull()).select(F.md5(c).alias("image_hash"), F.col(c).alias("content")) for c in HASHES.values()]
    found = parts[0].unionByName(parts[1]).groupBy("image_hash").agg(F.any_value("content").alias("content"))
    stored = images.read()
    if stored is not None:
        found = found.join(stored.select("image_hash"), "image_hash", "left_anti")
    images.append(found.withColumn("prefix", F.concat(F.lit("x"), F.substring("image_hash", 1, 1))).repartition("prefix"))
    history.replace(hashed.distinct().withColumn("day", F.to_date("snapshot_time")).repartition("day"))
    return history, images


def missing_images(history: DataFrame, images: DataFrame) -> DataFrame:
    """Hashes of the history that have no image."""
    named = history.select(F.explode(F.array(*HASHES)).alias("image_hash")).where("image_hash is not null").distinct()
    return named.join(images, "image_hash", "left_anti")


def archive_snapshots(spark: SparkSession, data_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Archives all stored snapshots, checks that every image is there, and returns the slim history."""
    history, images = archive(Tables(spark, data_dir).snapshots, warehouse or new_run_folder(spark, "archive"))
    kept = history.read().select(*COUNTERS, *HASHES)
    if not missing_images(kept, images.read()).isEmpty():
        raise RuntimeError("the archive lacks images that its history names")
    return kept


ARCHIVE_SNAPSHOTS_SQL = """
SELECT game_id, snapshot_time, playing, visits, favorites, likes, dislikes, md5(icon_data) AS icon_hash, md5(thumbnail_data) AS thumbnail_hash
FROM (SELECT DISTINCT * FROM snapshots)
"""

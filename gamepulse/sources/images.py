"""Decoding image bytes: usual PNGs in place, all others with Spark's image source, which reads images from files."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import new_run_folder
from gamepulse.sources.store import filesystem

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DECODED = "image_hash string, file_size int, width int, height int, channels int, data binary"
NO_IMAGE = (-1, -1, -1, b"")
PNG = b"\x89PNG\r\n\x1a\n"
OTHER_FORMATS = b"\xff\xd8", b"GIF", b"BM", b"II", b"MM", b"\0\0"  # JPEG, GIF, BMP, TIFF, WBMP
USUAL_PNG = {b"\x08\x02\0\0\0": 3, b"\x08\x06\0\0\0": 4}  # 8 bits a channel, not interlaced: channels


def unfiltered(kinds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Undoes PNG's row filters: ``rows`` (height, width, channels) hold differences to a guess from known neighbours.

    All pixels of a diagonal have their left, upper and upper left neighbours on earlier diagonals, so they are done at once.
    """
    if not kinds.any():
        return rows
    h, w, channels = rows.shape
    out = np.zeros((h + 1, w + 1, channels), np.int16)
    for d in range(h + w - 1):
        y = np.arange(max(0, d - w + 1), min(h, d + 1))
        x = d - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y, None], [0, left, up, (left + up) // 2, nearest])
        out[y + 1, x + 1] = (rows[y, x] + guess) & 255
    return out[1:, 1:].astype(np.uint8)


def read_png(content: bytes) -> tuple[int, int, int, bytes] | None:
    """Width, height, channels and pixels of a usual PNG, ``NO_IMAGE`` for what can't be read; None for other images."""
    if content[:8] != PNG:
        return None if content.startswith(OTHER_FORMATS) else NO_IMAGE
    if content[12:16] != b"IHDR" or len(content) < 33:
        return NO_IMAGE
    if (channels := USUAL_PNG.get(content[24:29])) is None:
        return None
    width, height = int.from_bytes(content[16:20], "big"), int.from_bytes(content[20:24], "big")
    packed, at, kind = [], 8, b""
    while at + 8 <= len(content) and kind != b"IEND":
        size, kind = int.from_bytes(content[at:at + 4], "big"), content[at + 4:at + 8]
        if kind in (b"tRNS", b"iCCP"):
            return None
        if kind == b"IDAT":
            packed.append(content[at + 8:at + 8 + size])
        at += 12 + size
    line = width * channels + 1
    try:
        raw = zlib.decompressobj().decompress(b"".join(packed), line * height)
    except (zlib.error, OverflowError):
        return NO_IMAGE
    if not width * height or len(raw) < line * height:
        return NO_IMAGE
    lines = np.frombuffer(raw, np.uint8).reshape(height, line)
    if lines[:, 0].max() > 4:
        return NO_IMAGE
    rgb = unfiltered(lines[:, 0], lines[:, 1:].reshape(height, width, channels))
    return width, height, channels, rgb[:, :, [2, 1, 0, 3][:channels]].tobytes()


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 100):  # decoded images are much larger than their files
            rows = []
            for name, content in batch.iloc[start:start + 100].itertuples(index=False):
                found = read_png(content)
                rows.append((name, len(content), *(found or (None, None, None, None)), None if found else content))
            yield pd.DataFrame(rows, columns=["image_hash", "file_size", "width", "height", "channels", "data", "content"])


def decoded_images(assets: DataFrame) -> DataFrame:
    """Decodes ``(image_hash, content)`` into ``(image_hash, file_size, width, height, channels, data)``.

    ``data`` holds the pixels row by row, each as one grey byte or as blue, green, red and perhaps alpha. Bytes that are
    no image give width and height -1. The work is done at once and stored under the work folder, so that an image is
    decoded once however often its pixels are read.
    """
    spark = assets.sparkSession
    folder = new_run_folder(spark, "images")
    # Images are few bytes but much work: spread them, as adaptive execution would pack them into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (assets.select("image_hash", "content").repartition(tasks).mapInPandas(_read, f"{DECODED}, content binary")
     .write.parquet(f"{folder}/read"))
    read = spark.read.parquet(f"{folder}/read")
    others = read.where(F.col("content").isNotNull()).select("image_hash", "content")
    read = read.where(F.col("content").isNull()).drop("content")
    return read if others.isEmpty() else read.unionByName(_decoded_files(others, folder, tasks))


def _decoded_files(assets: DataFrame, folder: str, tasks: int) -> DataFrame:
    """Decodes images of any format that Spark's image source reads, each from a file named by hash and size."""
    spark = assets.sparkSession
    (assets.select(F.concat_ws("-", "image_hash", F.length("content")).alias("key"), F.col("content").cast("string").alias("value"))
     .repartition(tasks).write.partitionBy("key").text(f"{folder}/files"))
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, tasks)  # the default is a task for each folder
    try:
        files = spark.read.format("image").option("recursiveFileLookup", True).load(f"{folder}/files")
    finally:
        spark.conf.set(LISTING_TASKS, before)
    key = F.split(F.regexp_extract("image.origin", "key=([^/]+)/", 1), "-")
    (files.select(key[0].alias("image_hash"), key[1].cast("int").alias("file_size"), "image.width", "image.height",
                  F.col("image.nChannels").alias("channels"), "image.data").write.parquet(f"{folder}/decoded"))
    fs, made = filesystem(spark, f"{folder}/files")
    fs.delete(made, True)  # one small file an image, all of them written above
    return spark.read.parquet(f"{folder}/decoded")

"""Artwork assets: hashing, the distinct-asset table, per-image features and styles.

Snapshots repeat an image's bytes until the game changes it, so images are
hashed map-side (MD5 of the bytes) and reduced to one row per distinct hash
before anything heavy happens; partial aggregation ships at most one copy of
each image per map task. Each distinct image is decoded once, by Spark's image
source; most measures are aggregates over its pixels (``operators/pixels.py``),
and the style rules are JVM-side ``when`` chains over the measured columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import imaging
from gamepulse.functions.timefn import ts_lit
from gamepulse.operators import pixels
from gamepulse.session import work_dir
from gamepulse.sources.images import decoded_images

ASSET_TYPES = {"icon": "icon_data", "thumbnail": "thumbnail_data"}


def content_hash(col: Column) -> Column:
    """Lower-case MD5 hex of the bytes; NULL for NULL or empty bytes."""
    return F.when(F.length(col) > 0, F.md5(col))


def asset_rows(snapshots: DataFrame) -> DataFrame:
    """One row per non-empty artwork of each snapshot, tagged with its type."""
    parts = [snapshots.where(F.length(c) > 0).select("game_id", "snapshot_time", F.lit(t).alias("asset_type"),
                                                     F.md5(c).alias("image_hash"))
             for t, c in ASSET_TYPES.items()]
    return parts[0].unionByName(parts[1])


def asset_table(snapshots: DataFrame) -> DataFrame:
    """Distinct non-empty artwork bytes: ``(image_hash, content)``."""
    parts = [snapshots.where(F.length(c) > 0).select(F.md5(c).alias("image_hash"), F.col(c).alias("content"))
             for c in ASSET_TYPES.values()]
    # The first step finds copies by hashing; the aggregate alone would sort the bytes of every snapshot.
    return parts[0].unionByName(parts[1]).distinct().groupBy("image_hash").agg(F.any_value("content").alias("content"))


def content_hashes(snapshots: DataFrame) -> DataFrame:
    parts = [snapshots.where(F.length(c) > 0).select(F.md5(c).alias("image_hash"),
                                                     F.length(c).cast("int").alias("byte_size"))
             for c in ASSET_TYPES.values()]
    return parts[0].unionByName(parts[1]).groupBy("image_hash").agg(F.first("byte_size").alias("byte_size"))


def shape_measures(images: DataFrame) -> DataFrame:
    """Share of edge pixels, number of text-like regions and five main colours of each decodable image."""

    def run(batches):
        for batch in batches:
            for names, rgb in imaging.stacks(batch, 100_000):
                grey = imaging.grey(rgb).astype(np.float32)  # whole numbers, exact in half the memory
                colors = imaging.dominant_colors(rgb.reshape(len(rgb), -1, 3), names)
                yield pd.DataFrame({"image_hash": names, "edge_density": imaging.canny(grey).mean(axis=(1, 2)),
                                    "text_regions": imaging.text_regions(grey),
                                    "dominant_colors": [[dict(zip("rgb", c)) for c in five] for five in colors.tolist()]})

    return images.where("width > 0").select("image_hash", "width", "height", "channels", "data").mapInPandas(
        run, "image_hash string, edge_density double, text_regions int, dominant_colors array<struct<r:double,g:double,b:double>>")


def measure_assets(images: DataFrame) -> DataFrame:
    """All measures of each image, computed at once; one that can't be decoded gets defaults."""
    work_dir(images.sparkSession)
    grey = F.struct(*(F.lit(128.0).alias(c) for c in "rgb"))
    return (pixels.geometry(images).join(pixels.pixel_measures(images), "image_hash", "left")
            .join(shape_measures(images), "image_hash", "left")
            .fillna(pixels.DEFAULTS | {"edge_density": 0.0, "text_regions": 0})
            .withColumn("dominant_colors", F.coalesce("dominant_colors", F.array(*[grey] * 5))).checkpoint())


def with_faces(features: DataFrame, faces: DataFrame | None = None) -> DataFrame:
    """Attach ``face_count`` from an optional ``(image_hash, face_count)`` input; 0 without one."""
    if faces is None:
        return features.withColumn("face_count", F.lit(0)).withColumn("has_faces", F.lit(False))
    f = faces.select("image_hash", F.col("face_count").cast("int"))
    return (features.join(f, "image_hash", "left")
            .withColumn("face_count", F.coalesce("face_count", F.lit(0)))
            .withColumn("has_faces", F.col("face_count") > 0))


def art_style(decoded="decoded", brightness="rgb_brightness", saturation="model_saturation_mean",
              edges="edge_density", texture="texture_variance", faces="face_count") -> Column:
    """Model-profile style: first matching rule wins; undecodable images are 'none'."""
    b, s, e, t, f = (F.col(c) for c in (brightness, saturation, edges, texture, faces))
    return (F.when(~F.col(decoded), F.lit("none"))
            .when((b > 200) & (s > 70), F.when(e > 0.2, "vibrant_detailed").otherwise("bright_clean"))
            .when((b > 160) & (s > 50), F.when(f > 0, "character_focused")
                  .when(e > 0.15, "cartoon_dynamic").otherwise("cartoon_simple"))
            .when(b < 80, F.when(s > 40, "dark_colorful").otherwise("dark_minimal"))
            .when(s < 25, F.when(t > 1500, "realistic_detailed").otherwise("realistic_simple"))
            .when(e > 0.25, "complex_busy")
            .otherwise("balanced_standard"))


def visual_style(brightness_scale: float = 1.0) -> Column:
    """Trend-profile style: first matching rule wins; undecodable images are 'none'.

    Brightness is the mean HSV value (0-100) times ``brightness_scale``; the
    thresholds are the historical ones, so 2.55 puts brightness on 0-255.
    """
    b = F.col("brightness_mean") * F.lit(brightness_scale)
    s, e, t = F.col("saturation_mean"), F.col("edge_density"), F.col("texture_variance")
    face, text = F.col("has_faces"), F.col("text_regions") > 2
    return (F.when(~F.col("decoded"), F.lit("none"))
            .when(face & (s > 60) & (b > 150) & (F.col("symmetry_score") > 0.7), "emoji_character")
            .when((F.col("color_diversity") < 0.1) & (e < 0.1) & (t < 1000), "minimalist_clean")
            .when((s > 80) & (b > 70), "neon_vibrant")
            .when(face & (e > 0.15), "character_rich")
            .when(text & (e > 0.2), "text_heavy")
            .when(b > 180, F.when(s > 60, "bright_saturated").otherwise("bright_pastel"))
            .when(b < 80, F.when(s > 40, "dark_vibrant").otherwise("dark_monochrome"))
            .when(t > 2000, "detailed_complex")
            .when(F.col("central_focus") > 1.5, "centered_focus")
            .otherwise("balanced_standard"))


def asset_confidence(style: Column) -> Column:
    """0.5 plus quality and detection bonuses, capped at 1; undecodable images score 0."""
    score = (F.lit(0.5)
             + F.when(F.col("file_size") > 1000, 0.1).otherwise(0.0)
             + F.when(F.col("total_pixels") > 10000, 0.1).otherwise(0.0)
             + F.when(F.col("color_diversity") > 0, 0.1).otherwise(0.0)
             + F.when(F.col("texture_variance") > 0, 0.1).otherwise(0.0)
             + F.when(style != "unknown", 0.2).otherwise(0.0))
    return F.when(F.col("decoded"), F.least(score, F.lit(1.0))).otherwise(F.lit(0.0))


def image_profiles(features: DataFrame, *, brightness_scale: float = 1.0) -> DataFrame:
    """Features plus text detection, both style labels and the confidence score."""
    f = features.withColumn("text_detected", F.col("text_regions") > 2)
    f = f.withColumn("visual_style", visual_style(brightness_scale))
    f = f.withColumn("art_style", art_style())
    return f.withColumn("confidence_score", asset_confidence(F.col("visual_style")))


def trend_profile(p: DataFrame) -> DataFrame:
    """The 45-field trend profile, keyed by image_hash."""
    dc = [F.col("dominant_colors")[i][ch].alias(f"dominant_color_{i}_{ch}") for i in range(5) for ch in "rgb"]
    return p.select(
        "image_hash", "width", "height", "aspect_ratio", "total_pixels", "file_size", "red_mean", "green_mean",
        "blue_mean", "red_std", "green_std", "blue_std", "hue_mean", "saturation_mean", "brightness_mean",
        "hue_std", "saturation_std", "brightness_std", "color_diversity", "edge_density", "texture_variance",
        F.col("contrast_grey").alias("contrast"), F.col("brightness_grey").alias("overall_brightness"),
        "text_detected", "face_count", "has_faces", "text_regions", "central_focus", "symmetry_score",
        "visual_style", "confidence_score", *dc)


def model_profile(p: DataFrame) -> DataFrame:
    """The 18-field model profile, keyed by image_hash."""
    return p.select(
        "image_hash", F.col("width").alias("img_width"), F.col("height").alias("img_height"),
        F.col("aspect_ratio").alias("img_aspect_ratio"),
        F.when(F.col("decoded"), F.col("file_size")).otherwise(0).alias("img_size_bytes"),
        F.col("red_mean").alias("avg_red"), F.col("green_mean").alias("avg_green"),
        F.col("blue_mean").alias("avg_blue"), F.col("model_hue_mean").alias("avg_hue"),
        F.col("model_saturation_mean").alias("avg_saturation"),
        F.col("model_brightness_mean").alias("avg_brightness"),
        F.col("model_color_variance").alias("color_variance"), F.col("rgb_brightness").alias("brightness"),
        F.col("rgb_contrast").alias("contrast"), "edge_density",
        F.col("texture_variance").alias("texture_complexity"), "art_style", "has_faces", "face_count")


def profiled_assets(snapshots: DataFrame, *, hashes: DataFrame | None = None, faces: DataFrame | None = None,
                    brightness_scale: float = 1.0) -> DataFrame:
    """Measured and labelled distinct artworks (optionally only the given hashes)."""
    assets = asset_table(snapshots)
    if hashes is not None:
        assets = assets.join(hashes.select("image_hash").distinct(), "image_hash", "left_semi")
    return image_profiles(with_faces(measure_assets(decoded_images(assets)), faces), brightness_scale=brightness_scale)


def latest_assets(snapshots: DataFrame, *, as_of=None) -> DataFrame:
    """Each game's newest snapshot with an icon or a thumbnail, both hashes from that row.

    Ties on time go to the larger icon hash (then thumbnail hash). Computed as
    a grouped max of a struct, so it aggregates map-side.
    """
    s = snapshots.where((F.col("snapshot_time") <= ts_lit(as_of))
                        & (F.col("icon_data").isNotNull() | F.col("thumbnail_data").isNotNull()))
    s = s.select("game_id", F.struct(F.col("snapshot_time"), content_hash(F.col("icon_data")).alias("icon_hash"),
                                     content_hash(F.col("thumbnail_data")).alias("thumbnail_hash")).alias("r"))
    return s.groupBy("game_id").agg(F.max("r").alias("r")).select(
        "game_id", "r.snapshot_time", "r.icon_hash", "r.thumbnail_hash")

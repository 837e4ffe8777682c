"""Entry points for artwork assets, image features and artwork changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import assets as A
from gamepulse.operators import changes as CH
from gamepulse.operators import keywords as K
from gamepulse.operators import pixels as P
from gamepulse.session import new_run_folder
from gamepulse.sources.images import decoded_images
from gamepulse.sources.store import VersionedTable
from gamepulse.sources.tables import Tables


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.content_hashes(Tables(spark, data_dir).snapshots)


def asset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.asset_rows(Tables(spark, data_dir).snapshots)


def latest_assets(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return A.latest_assets(Tables(spark, data_dir).snapshots, as_of=as_of)


def profiles(spark: SparkSession, data_dir: str, *, brightness_scale: float = 1.0) -> DataFrame:
    """Measured and labelled distinct artworks of the snapshots."""
    return A.profiled_assets(Tables(spark, data_dir).snapshots, brightness_scale=brightness_scale)


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_images(A.asset_table(Tables(spark, data_dir).snapshots))


def _pixel_measures(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Measures of every image's pixels, with the defaults of images that can't be decoded."""
    images = _images(spark, data_dir)
    found = images.select("image_hash").join(P.pixel_measures(images), "image_hash", "left")
    return found.fillna(P.DEFAULTS).select("image_hash", *columns)


def asset_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width, height, aspect ratio, pixels and bytes of each distinct artwork."""
    return P.geometry(_images(spark, data_dir)).select("image_hash", "width", "height", "aspect_ratio", "total_pixels",
                                                       "file_size", "decoded")


def rgb_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of each artwork's red, green and blue."""
    found = _pixel_measures(spark, data_dir, "red_mean", "green_mean", "blue_mean", "red_std", "green_std", "blue_std",
                            "rgb_brightness", "rgb_contrast")
    return found.withColumnsRenamed({"rgb_brightness": "brightness", "rgb_contrast": "contrast"})


def hsv_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of hue, saturation and value over every 50th pixel of each artwork."""
    return _pixel_measures(spark, data_dir, "hue_mean", "saturation_mean", "brightness_mean", "hue_std", "saturation_std",
                           "brightness_std", "color_variance")


def color_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct colours of each artwork for each of its pixels."""
    return _pixel_measures(spark, data_dir, "color_diversity")


def texture_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey level, its deviation, and how much pixels differ from their neighbours."""
    return _pixel_measures(spark, data_dir, "brightness_grey", "contrast_grey", "texture_variance")


def composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each artwork's contrast lies in its centre, and how alike its left and right halves are."""
    return _pixel_measures(spark, data_dir, "central_focus", "symmetry_score")


def dominant_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(spark, data_dir).select("image_hash", "dominant_colors")


def edge_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(spark, data_dir).select("image_hash", "edge_density")


def text_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(spark, data_dir).select("image_hash", "text_regions", "text_detected")


def art_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(spark, data_dir).select("image_hash", "art_style")


def visual_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(spark, data_dir).select("image_hash", "visual_style")


def asset_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(spark, data_dir).select("image_hash", "confidence_score")


def image_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both profiles side by side: trend fields, then the model fields prefixed ``model_``."""
    p = profiles(spark, data_dir)
    m = A.model_profile(p)
    m = m.select("image_hash", *[F.col(c).alias(f"model_{c}") for c in m.columns if c != "image_hash"])
    return A.trend_profile(p).join(m, "image_hash", "inner")


def detect_asset_changes(spark: SparkSession, data_dir: str, *, as_of=None, history: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return CH.detect_asset_changes(t.snapshots, t.artwork_changes, as_of=as_of, history=history)


def pending_changes(spark: SparkSession, data_dir: str, *, as_of=None, limit: int | None = 50) -> DataFrame:
    return CH.pending_changes(Tables(spark, data_dir).artwork_changes, as_of=as_of, limit=limit)


def change_impact(spark: SparkSession, data_dir: str, *, as_of=None, limit: int | None = 50) -> DataFrame:
    t = Tables(spark, data_dir)
    return CH.change_impact(CH.pending_changes(t.artwork_changes, as_of=as_of, limit=limit), t.snapshots,
                            as_of=as_of)


def change_impact_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.change_impact_by_size(Tables(spark, data_dir).artwork_changes)


def artwork_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.artwork_visits(Tables(spark, data_dir).snapshots)


def merge_change_log(spark: SparkSession, data_dir: str, *, as_of=None, table_root: str | None = None) -> DataFrame:
    """Append detected changes and fill scored impacts; written as a new log version."""
    t = Tables(spark, data_dir)
    log = t.artwork_changes
    table = VersionedTable(spark, table_root or f"{new_run_folder(spark, 'changes')}/artwork_changes")
    base = table.read() if table.versions() else log
    merged = CH.merge_change_log(
        base, CH.detect_asset_changes(t.snapshots, base, as_of=as_of),
        CH.change_impact(CH.pending_changes(base, as_of=as_of), t.snapshots, as_of=as_of), as_of=as_of)
    table.write(merged)
    return table.read().select("game_id", "change_type", "change_date", "new_image_hash", "performance_impact")


def change_features(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return CH.change_features(t.games, t.artwork_changes, as_of=as_of)


def impact_by_style(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return CH.impact_by_style(Tables(spark, data_dir).artwork_changes, as_of=as_of)


def insight_summary(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    kw = t.keyword_scores
    return CH.insight_summary(t.artwork_changes, kw, K.active_keywords(kw), as_of=as_of)


AS_OF_SQL = "TIMESTAMP '2025-05-01 00:00:00'"

CONTENT_HASH_SQL = """
SELECT md5(b) AS image_hash, min(octet_length(b))::INT AS byte_size FROM (
  SELECT icon_data AS b FROM snapshots UNION ALL SELECT thumbnail_data FROM snapshots)
WHERE octet_length(b) > 0 GROUP BY 1
"""

ASSET_ROWS_SQL = """
SELECT game_id, snapshot_time, 'icon' AS asset_type, md5(icon_data) AS image_hash FROM snapshots
WHERE octet_length(icon_data) > 0
UNION ALL
SELECT game_id, snapshot_time, 'thumbnail', md5(thumbnail_data) FROM snapshots WHERE octet_length(thumbnail_data) > 0
"""

LATEST_ASSETS_SQL = f"""
WITH s AS (
  SELECT game_id, snapshot_time,
         CASE WHEN octet_length(icon_data) > 0 THEN md5(icon_data) END AS icon_hash,
         CASE WHEN octet_length(thumbnail_data) > 0 THEN md5(thumbnail_data) END AS thumbnail_hash
  FROM snapshots
  WHERE snapshot_time <= {AS_OF_SQL} AND (icon_data IS NOT NULL OR thumbnail_data IS NOT NULL))
SELECT game_id, snapshot_time, icon_hash, thumbnail_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY snapshot_time DESC, icon_hash DESC NULLS LAST,
                                thumbnail_hash DESC NULLS LAST) AS rn FROM s)
WHERE rn = 1
"""

PENDING_CHANGES_SQL = f"""
SELECT DISTINCT game_id, change_type, change_date, new_image_hash FROM artwork_changes
WHERE performance_impact IS NULL AND change_date < {AS_OF_SQL} - INTERVAL 7 DAY
ORDER BY change_date DESC, game_id, change_type LIMIT 50
"""

CHANGE_IMPACT_SQL = f"""
WITH p AS (SELECT DISTINCT game_id, change_type, change_date FROM ({PENDING_CHANGES_SQL})),
m AS (
  SELECT p.game_id, p.change_type, p.change_date,
    coalesce(avg(s.playing) FILTER (WHERE s.snapshot_time BETWEEN p.change_date - INTERVAL 14 DAY
                                    AND p.change_date - INTERVAL 7 DAY), 0) AS players_before_7d,
    coalesce(avg(s.playing) FILTER (WHERE s.snapshot_time BETWEEN p.change_date + INTERVAL 1 DAY
                                    AND p.change_date + INTERVAL 8 DAY), 0) AS players_after_7d,
    coalesce(avg(s.playing) FILTER (WHERE s.snapshot_time BETWEEN p.change_date - INTERVAL 60 DAY
                                    AND p.change_date - INTERVAL 30 DAY), 0) AS players_before_30d,
    coalesce(avg(s.playing) FILTER (WHERE s.snapshot_time BETWEEN p.change_date + INTERVAL 1 DAY
                                    AND p.change_date + INTERVAL 31 DAY), 0) AS players_after_30d
  FROM p LEFT JOIN snapshots s ON s.game_id = p.game_id AND s.snapshot_time <= {AS_OF_SQL}
  GROUP BY 1, 2, 3)
SELECT *,
  0.7 * CASE WHEN players_before_7d <> 0 THEN players_after_7d / players_before_7d - 1 ELSE 0 END
  + 0.3 * CASE WHEN players_before_30d <> 0 THEN players_after_30d / players_before_30d - 1 ELSE 0 END
    AS performance_impact,
  {AS_OF_SQL} >= change_date + INTERVAL 31 DAY AS window_complete
FROM m
"""

CHANGE_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM artwork_changes WHERE change_date <= {AS_OF_SQL}),
p AS (
  SELECT game_id, count(*) AS total_image_changes,
         count(*) FILTER (WHERE change_date > {AS_OF_SQL} - INTERVAL 30 DAY) AS recent_image_changes,
         avg(performance_impact) AS avg_image_impact,
         count(*) FILTER (WHERE performance_impact > 0) AS positive_image_changes,
         count(*) FILTER (WHERE change_type = 'icon') AS icon_changes,
         count(*) FILTER (WHERE change_type = 'thumbnail') AS thumbnail_changes,
         max(change_date) AS last_change
  FROM d GROUP BY game_id)
SELECT g.id AS game_id, coalesce(total_image_changes, 0) AS total_image_changes,
       coalesce(recent_image_changes, 0) AS recent_image_changes,
       coalesce(avg_image_impact, 0.0) AS avg_image_impact,
       coalesce(positive_image_changes, 0) AS positive_image_changes,
       coalesce(icon_changes, 0) AS icon_changes, coalesce(thumbnail_changes, 0) AS thumbnail_changes,
       coalesce(CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(last_change)) / 86400000000) AS BIGINT), 999)
         AS days_since_last_change
FROM games g LEFT JOIN p ON p.game_id = g.id
"""

IMPACT_BY_STYLE_SQL = f"""
SELECT change_type, new_art_style, avg(performance_impact) AS avg_impact, count(*) AS change_count
FROM (SELECT DISTINCT * FROM artwork_changes) d
WHERE performance_impact IS NOT NULL AND change_date > {AS_OF_SQL} - INTERVAL 30 DAY AND change_date <= {AS_OF_SQL}
GROUP BY change_type, new_art_style HAVING count(*) >= 2
ORDER BY avg_impact DESC, change_type, new_art_style NULLS FIRST LIMIT 10
"""

INSIGHT_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM artwork_changes
           WHERE performance_impact > 0.1 AND change_date > {AS_OF_SQL} - INTERVAL 60 DAY
             AND change_date <= {AS_OF_SQL})
SELECT (SELECT count(*) FROM d) AS positive_changes, (SELECT avg(performance_impact) FROM d) AS avg_positive_impact,
       (SELECT count(*) FROM keyword_scores WHERE success_correlation > 1.5) AS high_lift_keywords,
       (SELECT count(*) FROM keyword_scores WHERE popularity_score > 0.01 OR success_correlation > 1.1)
         AS active_keywords
"""

CHANGE_IMPACT_BY_SIZE_SQL = """
SELECT change_type, CASE WHEN p >= 10000 THEN 10000 WHEN p >= 1000 THEN 1000 WHEN p >= 100 THEN 100 WHEN p >= 10 THEN 10
                         WHEN p >= 1 THEN 1 ELSE 0 END AS size_from, count(*) AS change_count, avg(i) AS avg_impact,
       quantile_cont(i, 0.5) AS median_impact, count(*) FILTER (WHERE i > 0) AS positive_changes
FROM (SELECT change_type, players_before_7d AS p, performance_impact AS i FROM (SELECT DISTINCT * FROM artwork_changes))
WHERE isfinite(p) AND isfinite(i) GROUP BY ALL
"""

ARTWORK_VISITS_SQL = """
WITH a AS (
  SELECT game_id, 'icon' AS asset_type, snapshot_time AS t, visits AS v, md5(icon_data) AS h FROM snapshots WHERE octet_length(icon_data) > 0
  UNION ALL
  SELECT game_id, 'thumbnail', snapshot_time, visits, md5(thumbnail_data) FROM snapshots WHERE octet_length(thumbnail_data) > 0),
b AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY game_id, asset_type, t ORDER BY v DESC, h DESC) = 1),
c AS (SELECT *, lag(h) OVER w AS h0, lag(v) OVER w AS v0, lag(t) OVER w AS t0 FROM b WINDOW w AS (PARTITION BY game_id, asset_type ORDER BY t)),
d AS (SELECT game_id, asset_type, h AS image_hash, sum(epoch_us(t) - epoch_us(t0)) / 86400000000 AS days_shown, sum(v - v0)::BIGINT AS visits_gained
      FROM c WHERE h = h0 GROUP BY ALL)
SELECT *, visits_gained / days_shown AS visits_per_day,
       row_number() OVER (PARTITION BY game_id, asset_type ORDER BY visits_gained / days_shown DESC, image_hash) = 1 AS best
FROM d
"""

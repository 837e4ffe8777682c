"""The visual-trend job: cohort -> scores -> artwork features -> style ranking -> report.

Only the cohort's newest artworks are decoded (a semi-join on their hashes
before the image pass), and the per-style table is computed once and reused by
every part of the report.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.timefn import ts_lit
from gamepulse.operators import assets as A
from gamepulse.operators import styles as S
from gamepulse.session import new_run_folder, work_dir
from gamepulse.sources.store import AppendTable
from gamepulse.sources.tables import Tables


class VisualTrendJob:
    """One visual analysis run over a data folder at ``as_of``."""

    def __init__(self, spark: SparkSession, data_dir: str, *, as_of=None, days: int = 30, limit: int | None = None,
                 min_snapshots: int = 5, brightness_scale: float = 1.0):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.as_of, self.days, self.brightness_scale = as_of, days, brightness_scale
        self.cohort = S.visual_cohort(self.t.games, self.t.snapshots, as_of=as_of, days=days, limit=limit,
                                      min_snapshots=min_snapshots)
        self.scored = S.performance_score(self.cohort)
        hashes = (self.scored.select(F.col("icon_hash").alias("image_hash"))
                  .unionByName(self.scored.select(F.col("thumbnail_hash").alias("image_hash")))
                  .where(F.col("image_hash").isNotNull()))
        self.profiles = A.profiled_assets(self.t.snapshots, hashes=hashes, brightness_scale=brightness_scale)
        self._perf = None

    def performance(self) -> DataFrame:
        if self._perf is None:
            work_dir(self.spark)
            self._perf = S.style_performance(S.style_rows(self.scored, self.profiles).checkpoint()).checkpoint()
        return self._perf

    def report(self) -> DataFrame:
        """One nested report row."""
        perf = self.performance()
        top = S.top_styles(perf)
        counts = perf.groupBy().agg(
            F.sum(F.when(F.col("asset_type") == "icon", F.col("game_count")).otherwise(0)).alias("icons"),
            F.sum(F.when(F.col("asset_type") == "thumbnail", F.col("game_count")).otherwise(0)).alias("thumbs"))

        def styles_of(kind):
            cols = [c for c in top.columns if c != "asset_type"]
            return top.where(F.col("asset_type") == kind).agg(
                F.sort_array(F.collect_list(F.struct(*cols))).alias(f"top_{kind}_styles"))

        recs = S.style_recommendations(perf).agg(
            F.sort_array(F.collect_list(F.struct(*S.style_recommendations(perf).columns))).alias("visual_recommendations"))
        trend = S.trending_characteristics(perf, brightness_scale=self.brightness_scale)
        conf = S.confidence_metrics(perf)
        row = (self.cohort.agg(F.count(F.lit(1)).alias("total_games_analyzed"))
               .crossJoin(counts).crossJoin(styles_of("icon")).crossJoin(styles_of("thumbnail"))
               .crossJoin(recs)
               .crossJoin(trend.select(F.struct(*trend.columns).alias("trending_characteristics")))
               .crossJoin(conf.select(F.struct(*conf.columns).alias("confidence_metrics"))))
        return row.select(
            ts_lit(self.as_of).alias("analysis_date"), F.lit(self.days).alias("analysis_period_days"),
            "total_games_analyzed", F.coalesce("icons", F.lit(0)).cast("bigint").alias("total_icons_analyzed"),
            F.coalesce("thumbs", F.lit(0)).cast("bigint").alias("total_thumbnails_analyzed"),
            "top_icon_styles", "top_thumbnail_styles", "visual_recommendations", "trending_characteristics",
            "confidence_metrics")

    def log_run(self, report: DataFrame, root: str, seconds: float) -> DataFrame:
        """Append the run's totals to the analysis metadata table."""
        meta = report.select(
            "analysis_date", F.lit("visual_trends").alias("analysis_type"),
            F.struct(F.lit(self.days).alias("days_back"),
                     F.lit(self.brightness_scale).alias("brightness_scale")).alias("parameters"),
            F.struct("total_games_analyzed", "total_icons_analyzed", "total_thumbnails_analyzed").alias(
                "results_summary"),
            F.lit(float(seconds)).alias("execution_time_seconds"), F.lit(True).alias("success"),
            F.lit(None).cast("string").alias("error_message"))
        AppendTable(self.spark, f"{root}/analysis_metadata", "analysis_type").append(meta)
        return meta


def export_reports(report: DataFrame, perf: DataFrame, folder: str) -> dict[str, str]:
    """Write the nested report as JSON and the per-style table as CSV, one folder per asset type."""
    paths = {"report": f"{folder}/report_json", "styles": f"{folder}/styles_csv"}
    report.coalesce(1).write.mode("overwrite").json(paths["report"])
    perf.write.mode("overwrite").partitionBy("asset_type").option("header", True).csv(paths["styles"])
    return paths


def _job(spark, data_dir, **kw) -> VisualTrendJob:
    return VisualTrendJob(spark, data_dir, **kw)


def visual_cohort(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _job(spark, data_dir, as_of=as_of, limit=1000).cohort.select(
        "game_id", "avg_playing", "avg_visits", "like_ratio", "snapshot_count", "last_seen")


def performance_score(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _job(spark, data_dir, as_of=as_of, limit=1000).scored.select("game_id", "performance_score")


def style_performance(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _job(spark, data_dir, as_of=as_of).performance()


def top_styles(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return S.top_styles(_job(spark, data_dir, as_of=as_of).performance())


def style_recommendations(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return S.style_recommendations(_job(spark, data_dir, as_of=as_of).performance())


def trending_characteristics(spark: SparkSession, data_dir: str, *, as_of=None,
                             brightness_scale: float = 1.0) -> DataFrame:
    job = _job(spark, data_dir, as_of=as_of, brightness_scale=brightness_scale)
    return S.trending_characteristics(job.performance(), brightness_scale=brightness_scale)


def confidence_metrics(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return S.confidence_metrics(_job(spark, data_dir, as_of=as_of).performance())


def trend_report(spark: SparkSession, data_dir: str, *, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The nested report row; the run is also appended to the analysis metadata."""
    start = time.time()
    job = _job(spark, data_dir, as_of=as_of)
    rep = job.report().checkpoint()
    job.log_run(rep, warehouse or new_run_folder(spark, "visual"), time.time() - start)
    return rep


def visual_trend_report(spark: SparkSession, data_dir: str, *, as_of=None, out: str | None = None) -> DataFrame:
    """Whole visual job: report, run metadata and exports; returns the report row."""
    start = time.time()
    root = out or new_run_folder(spark, "visual")
    job = _job(spark, data_dir, as_of=as_of)
    rep = job.report().checkpoint()
    export_reports(rep, job.performance(), f"{root}/exports")
    job.log_run(rep, root, time.time() - start)
    return rep


def export_reports_query(spark: SparkSession, data_dir: str, *, as_of=None, out: str | None = None) -> DataFrame:
    """Export the report and style table, then read the style CSV back."""
    root = out or new_run_folder(spark, "export")
    job = _job(spark, data_dir, as_of=as_of)
    paths = export_reports(job.report(), job.performance(), root)
    return spark.read.option("header", True).option("inferSchema", True).csv(paths["styles"])


def face_effect(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Whether games do better with a face on their artwork."""
    t = Tables(spark, data_dir)
    return S.face_effect(t.games, t.snapshots, t.artwork_faces, as_of=as_of)


def style_share_trend(spark: SparkSession, data_dir: str, *, as_of=None, limit: int = 500) -> DataFrame:
    """Which styles the most played games use, week by week."""
    t = Tables(spark, data_dir)
    return S.style_share_trend(t.games, t.snapshots, t.artwork_faces, as_of=as_of, limit=limit)


AS_OF_SQL = "TIMESTAMP '2025-05-01 00:00:00'"

VISUAL_COHORT_SQL = f"""
WITH a AS (
  SELECT game_id, avg(playing) AS avg_playing, avg(visits) AS avg_visits,
         avg(CASE WHEN likes + dislikes > 0 THEN likes / (likes + dislikes)::DOUBLE END) AS like_ratio,
         count(*) AS snapshot_count, max(snapshot_time) AS last_seen
  FROM snapshots
  WHERE snapshot_time > {AS_OF_SQL} - INTERVAL 30 DAY AND snapshot_time <= {AS_OF_SQL}
    AND (icon_data IS NOT NULL OR thumbnail_data IS NOT NULL) AND game_id IN (SELECT id FROM games)
  GROUP BY game_id ORDER BY game_id LIMIT 1000)
SELECT * FROM a WHERE snapshot_count >= 5
"""

PERFORMANCE_SCORE_SQL = f"""
WITH c AS ({VISUAL_COHORT_SQL}),
s AS (SELECT game_id, (least(avg_playing / 1000, 10) + least(avg_visits / 1e6, 10)
        + 10 * CASE WHEN like_ratio IS NULL OR like_ratio = 0 THEN 0.5 ELSE like_ratio END) / 3 AS performance_score
      FROM c)
SELECT * FROM s WHERE performance_score >= 1.0
"""

FACE_EFFECT_SQL = f"""
WITH w AS (SELECT * FROM snapshots WHERE snapshot_time > {AS_OF_SQL} - INTERVAL 30 DAY AND snapshot_time <= {AS_OF_SQL}),
c AS (SELECT game_id, avg(playing) AS avg_playing, avg(CASE WHEN likes + dislikes > 0 THEN likes / (likes + dislikes)::DOUBLE END) AS r
      FROM w WHERE (icon_data IS NOT NULL OR thumbnail_data IS NOT NULL) AND game_id IN (SELECT id FROM games)
      GROUP BY game_id HAVING count(*) >= 5),
a AS (SELECT game_id, 'icon' AS asset_type, snapshot_time, md5(icon_data) AS h FROM w WHERE octet_length(icon_data) > 0
      UNION ALL SELECT game_id, 'thumbnail', snapshot_time, md5(thumbnail_data) FROM w WHERE octet_length(thumbnail_data) > 0),
n AS (SELECT game_id, asset_type, h FROM a QUALIFY row_number() OVER (PARTITION BY game_id, asset_type ORDER BY snapshot_time DESC, h DESC) = 1)
SELECT asset_type, h IN (SELECT image_hash FROM artwork_faces WHERE face_count > 0) AS has_face, count(*) AS game_count,
       avg(avg_playing) AS avg_playing, quantile_cont(avg_playing, 0.5) AS median_playing,
       avg(CASE WHEN r > 0 THEN r ELSE 0.5 END) AS like_ratio
FROM n JOIN c USING (game_id) GROUP BY ALL
"""

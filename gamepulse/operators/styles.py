"""Visual trends: the artwork cohort, performance scores and style rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.stats import grouped_quantile, row_like_ratio
from gamepulse.functions.timefn import elapsed_micros, trailing, ts_lit
from gamepulse.operators.assets import asset_rows, content_hash, profiled_assets
from gamepulse.operators.catalog import in_catalog
from gamepulse.session import work_dir

STYLE_KEY = ["asset_type", "visual_style"]


def visual_cohort(games: DataFrame, snapshots: DataFrame, *, as_of=None, days: int = 30, limit: int | None = 1000,
                  min_snapshots: int = 5) -> DataFrame:
    """Catalog games with artwork in the window: means, count, last time and newest hashes.

    The ``limit`` smallest game ids are taken first, then ``min_snapshots`` applies.
    """
    s = snapshots.where(trailing(F.col("snapshot_time"), as_of, days)
                        & (F.col("icon_data").isNotNull() | F.col("thumbnail_data").isNotNull()))
    newest = F.struct("snapshot_time", content_hash(F.col("icon_data")).alias("icon_hash"),
                      content_hash(F.col("thumbnail_data")).alias("thumbnail_hash"))
    per = s.groupBy("game_id").agg(
        F.avg("playing").alias("avg_playing"), F.avg("visits").alias("avg_visits"),
        F.avg(row_like_ratio()).alias("like_ratio"), F.count(F.lit(1)).alias("snapshot_count"),
        F.max("snapshot_time").alias("last_seen"), F.max(newest).alias("__n"))
    per = in_catalog(per, games)
    if limit is not None:
        per = per.orderBy("game_id").limit(limit)
    return per.where(F.col("snapshot_count") >= min_snapshots).select(
        "game_id", "avg_playing", "avg_visits", "like_ratio", "snapshot_count", "last_seen",
        F.col("__n.icon_hash").alias("icon_hash"), F.col("__n.thumbnail_hash").alias("thumbnail_hash"))


def performance_score(cohort: DataFrame, *, min_score: float = 1.0) -> DataFrame:
    """(min(players/1000, 10) + min(visits/1e6, 10) + 10 * like ratio) / 3; a 0 or missing ratio reads as 0.5."""
    lr = F.when(F.col("like_ratio").isNull() | (F.col("like_ratio") == 0) | F.isnan("like_ratio"), F.lit(0.5)) \
        .otherwise(F.col("like_ratio"))
    score = (F.least(F.col("avg_playing") / 1000, F.lit(10.0)) + F.least(F.col("avg_visits") / 1e6, F.lit(10.0))
             + 10 * lr) / 3
    return cohort.withColumn("performance_score", score).where(F.col("performance_score") >= min_score)


def style_rows(scored: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per scored game and asset type, with the newest artwork's trend features."""
    parts = [scored.where(F.col(f"{t}_hash").isNotNull()).select(
        F.lit(t).alias("asset_type"), "game_id", "performance_score", "avg_playing", "like_ratio",
        F.col(f"{t}_hash").alias("image_hash")) for t in ("icon", "thumbnail")]
    p = profiles.select("image_hash", "visual_style", "saturation_mean", "brightness_mean", "edge_density",
                        "has_faces", "confidence_score")
    return parts[0].unionByName(parts[1]).join(p, "image_hash", "inner")


def style_performance(rows: DataFrame) -> DataFrame:
    """Per asset type and style: counts, score spread, players and image means, and a trend score.

    Means are rounded to 3 places before the trend score is formed. ``rows`` is read several times, so it should be
    stored rather than measured anew.
    """
    def r3(c):
        return F.bround(c, 3)

    g = rows.groupBy(*STYLE_KEY).agg(
        F.count(F.lit(1)).alias("game_count"),
        r3(F.avg("performance_score")).alias("performance_score_mean"),
        r3(F.stddev_samp("performance_score")).alias("performance_score_std"),
        r3(F.avg("avg_playing")).alias("avg_playing_mean"),
        r3(F.avg("like_ratio")).alias("like_ratio_mean"),
        r3(F.avg("saturation_mean")).alias("saturation_mean"),
        r3(F.avg("brightness_mean")).alias("brightness_mean"),
        r3(F.avg("edge_density")).alias("edge_density_mean"),
        r3(F.avg(F.col("has_faces").cast("double"))).alias("has_faces_mean"),
        r3(F.avg("confidence_score")).alias("confidence_score_mean"))
    trend = (0.4 * F.col("performance_score_mean") + 0.3 * F.col("avg_playing_mean") / 100
             + 0.3 * 10 * F.coalesce(F.col("like_ratio_mean"), F.lit(0.0)))
    names = g.columns
    names.insert(names.index("avg_playing_mean") + 1, "avg_playing_median")
    median = grouped_quantile(rows, STYLE_KEY, "avg_playing", 0.5, "median").withColumn("avg_playing_median", r3("median"))
    return (g.join(median, STYLE_KEY, "left").select(*names).withColumn("trend_score", trend)
            .orderBy(F.desc("trend_score"), *STYLE_KEY))


def top_styles(perf: DataFrame, *, limit: int = 10) -> DataFrame:
    """The best styles per asset type by trend score, rounded for display."""
    w = Window.partitionBy("asset_type").orderBy(F.desc("trend_score"), F.asc("visual_style"))
    ranked = perf.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select(
        "asset_type", "rank", F.col("visual_style").alias("style"),
        F.bround("performance_score_mean", 2).alias("performance_score"), "game_count",
        F.bround("avg_playing_mean", 0).alias("avg_players"), F.bround("like_ratio_mean", 3).alias("like_ratio"),
        F.bround("confidence_score_mean", 2).alias("confidence"), F.bround("brightness_mean", 1).alias("brightness"),
        F.bround("saturation_mean", 1).alias("saturation"),
        F.bround(F.col("has_faces_mean") * 100, 1).alias("face_percentage"),
        F.bround("edge_density_mean", 3).alias("edge_density"), F.bround("trend_score", 3).alias("trend_score"))


def style_recommendations(perf: DataFrame, *, face_share: float = 0.5) -> DataFrame:
    """The best style per asset type, with the targets it implies."""
    values = F.struct(*[c for c in perf.columns if c != "asset_type"])
    best = perf.groupBy("asset_type").agg(F.max_by(values, F.struct("trend_score", "visual_style")).alias("b"))
    def b(c):
        return F.col(f"b.{c}")

    return best.select(
        "asset_type",
        F.initcap(F.replace(b("visual_style"), F.lit("_"), F.lit(" "))).alias("recommended_style"),
        F.bround(b("performance_score_mean"), 2).alias("performance_score"), b("game_count").alias("game_count"),
        F.bround(b("confidence_score_mean"), 2).alias("confidence"),
        F.bround(b("brightness_mean"), 1).alias("target_brightness"),
        F.bround(b("saturation_mean"), 1).alias("target_saturation"),
        F.bround(b("edge_density_mean"), 3).alias("target_edge_density"),
        (b("has_faces_mean") > face_share).alias("use_faces"),
        F.format_string("Use %s %s artwork", F.initcap(F.replace(b("visual_style"), F.lit("_"), F.lit(" "))),
                        F.col("asset_type")).alias("recommendation"))


def trending_characteristics(perf: DataFrame, *, min_trend: float = 5.0, brightness_scale: float = 1.0) -> DataFrame:
    """Unweighted means over strong styles of both types, with level labels."""
    t = perf.where(F.col("trend_score") > min_trend)
    a = t.agg(F.count(F.lit(1)).alias("styles"), F.avg("brightness_mean").alias("avg_brightness"),
              F.avg("saturation_mean").alias("avg_saturation"), F.avg("has_faces_mean").alias("face_share"),
              F.avg("edge_density_mean").alias("avg_edge_density"))
    b = F.col("avg_brightness") * F.lit(brightness_scale)
    return a.select(
        "styles", "avg_brightness", "avg_saturation", "face_share", "avg_edge_density",
        F.when(b > 150, "high").when(b > 100, "medium").otherwise("low").alias("brightness_level"),
        F.when(F.col("avg_saturation") > 60, "high").when(F.col("avg_saturation") > 30, "medium")
        .otherwise("low").alias("saturation_level"),
        F.coalesce(F.col("face_share") > 0.4, F.lit(False)).alias("faces_trending"),
        F.coalesce(F.col("avg_edge_density") > 0.15, F.lit(False)).alias("complexity_trending"))


def confidence_metrics(perf: DataFrame, *, full_sample: int = 100) -> DataFrame:
    """Feature, sample and overall confidence of a style ranking (0 with no styles)."""
    a = perf.agg(F.count(F.lit(1)).alias("n"), F.avg("confidence_score_mean").alias("f"),
                 F.sum("game_count").alias("c"))
    feature = F.coalesce(F.col("f"), F.lit(0.0))
    sample = F.least(F.lit(1.0), F.coalesce(F.col("c"), F.lit(0)) / full_sample)
    return a.select(
        F.bround(feature, 3).alias("feature_confidence"), F.bround(sample, 3).alias("sample_confidence"),
        F.when(F.col("n") > 0, F.bround((feature + sample) / 2, 3)).otherwise(F.lit(0.0)).alias("overall_confidence"),
        F.col("n").alias("styles"))


def face_effect(games: DataFrame, snapshots: DataFrame, faces: DataFrame, *, as_of=None, days: int = 30) -> DataFrame:
    """Players and like ratios of games whose newest artwork shows a face, against those of the others.

    One row per asset type and ``has_face``. Games and their means are those of ``visual_cohort`` without limit; a like
    ratio of 0 or none reads as 0.5. An image has a face if any row of ``faces`` counts one.
    """
    work_dir(games.sparkSession)
    cohort = visual_cohort(games, snapshots, as_of=as_of, days=days, limit=None)
    shown = (asset_rows(snapshots.where(trailing(F.col("snapshot_time"), as_of, days))).groupBy("game_id", "asset_type")
             .agg(F.max(F.struct("snapshot_time", "image_hash")).alias("newest")).withColumn("image_hash", F.col("newest.image_hash")))
    ratio = F.when(F.col("like_ratio") > 0, F.col("like_ratio")).otherwise(0.5)
    with_face = faces.where("face_count > 0").select("image_hash", F.lit(True).alias("face")).distinct()
    rows = (shown.join(cohort, "game_id").join(with_face, "image_hash", "left")
            .select("asset_type", F.coalesce("face", F.lit(False)).alias("has_face"), "avg_playing", ratio.alias("like_ratio")).checkpoint())
    key = ["asset_type", "has_face"]
    means = rows.groupBy(*key).agg(F.count("*").alias("game_count"), F.avg("avg_playing").alias("avg_playing"), F.avg("like_ratio").alias("like_ratio"))
    return means.join(grouped_quantile(rows, key, "avg_playing", 0.5, "median_playing"), key).select(
        *key, "game_count", "avg_playing", "median_playing", "like_ratio")


def style_share_trend(games: DataFrame, snapshots: DataFrame, faces: DataFrame, *, as_of=None, limit: int = 500,
                      min_snapshots: int = 2) -> DataFrame:
    """Per week and asset type, the share of each visual style among the ``limit`` most played games' newest artwork.

    Weeks end at ``as_of`` and every 7 days before it, back to the first snapshot. All weeks are ranked together.
    """
    work_dir(games.sparkSession)
    week = F.floor(elapsed_micros(F.col("snapshot_time"), ts_lit(as_of)) / (7 * 86_400_000_000))
    past = snapshots.where(F.col("snapshot_time") <= ts_lit(as_of))
    played = past.groupBy(week.alias("week"), "game_id").agg(F.avg("playing").alias("avg_playing"), F.count("*").alias("n")).where(F.col("n") >= min_snapshots)
    best = Window.partitionBy("week").orderBy(F.desc("avg_playing"), "game_id")
    leaders = in_catalog(played, games).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select("week", "game_id")
    shown = (asset_rows(past).groupBy(week.alias("week"), "game_id", "asset_type").agg(F.max(F.struct("snapshot_time", "image_hash")).alias("newest"))
             .join(leaders, ["week", "game_id"]).select("week", "asset_type", F.col("newest.image_hash").alias("image_hash")).checkpoint())
    counted = faces.groupBy("image_hash").agg(F.max("face_count").alias("face_count"))
    styles = profiled_assets(past, hashes=shown, faces=counted).select("image_hash", "visual_style")
    per_style = shown.join(styles, "image_hash").groupBy("week", "asset_type", "visual_style").agg(F.count("*").alias("n"))
    shares = F.map_from_entries(F.sort_array(F.collect_list(F.struct("visual_style", "n"))))
    return per_style.groupBy("week", "asset_type").agg(F.sum("n").alias("game_count"), shares.alias("counts")).select(
        (ts_lit(as_of) - F.make_dt_interval(F.col("week").cast("int") * 7)).alias("week_end"), "asset_type", "game_count",
        F.transform_values("counts", lambda _, n: n / F.col("game_count")).alias("style_shares"))

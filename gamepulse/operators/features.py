"""The per-game feature table (81 features plus labels) for the success models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators import assets as A
from gamepulse.operators import catalog as C
from gamepulse.operators import changes as CH
from gamepulse.operators import text_features as X
from gamepulse.operators.series import SERIES_DEFAULTS, series_features

LIFETIME = ["avg_playing", "max_playing", "avg_visits", "max_visits", "avg_favorites", "avg_likes", "avg_dislikes",
            "snapshot_count", "data_span_days", "data_density", "like_ratio", "engagement_rate"]
TEXT = ["text_length", "word_count", "char_count", "avg_word_length", "reading_ease", "reading_grade",
        "dynamic_keyword_count", "high_value_keyword_count", "excitement_words", "exclamation_count",
        "question_count", "caps_ratio", "trending_keyword_count"]
IMAGE = ["img_width", "img_height", "img_aspect_ratio", "img_size_bytes", "avg_red", "avg_green", "avg_blue",
         "avg_hue", "avg_saturation", "avg_brightness", "color_variance", "brightness", "contrast", "edge_density",
         "texture_complexity", "art_style", "has_faces", "face_count"]
IMAGE_DEFAULTS = {"img_aspect_ratio": 1.0, "avg_red": 128.0, "avg_green": 128.0, "avg_blue": 128.0,
                  "avg_brightness": 50.0, "brightness": 128.0, "art_style": "none", "has_faces": False}
SERIES = ["playing_growth", "visits_growth", "favorites_growth", "playing_volatility", "visits_volatility",
          "playing_trend", "visits_trend", "favorites_trend", "playing_acceleration", "playing_consistency",
          "recent_peak", "recent_avg", "engagement_trend"]
# Series columns that replace the lifetime ones of the same name.
SERIES_OVERRIDES = ["avg_playing", "max_playing", "avg_visits", "max_visits", "like_ratio", "engagement_rate"]
CHANGES = ["total_image_changes", "recent_image_changes", "avg_image_impact", "positive_image_changes",
           "icon_changes", "thumbnail_changes", "days_since_last_change"]
LABELS = ["is_popular", "has_growth", "high_engagement", "success_score", "is_successful"]
CATEGORICAL = ["icon_art_style", "thumb_art_style"]
FEATURE_COLUMNS = LIFETIME + TEXT + [f"icon_{c}" for c in IMAGE] + [f"thumb_{c}" for c in IMAGE] + SERIES + CHANGES


def _image_side(la: DataFrame, profiles: DataFrame, kind: str, prefix: str) -> DataFrame:
    m = A.model_profile(profiles)
    cols = [F.col(c).alias(f"{prefix}{c}") for c in IMAGE]
    j = la.select("game_id", F.col(f"{kind}_hash").alias("image_hash")).join(m, "image_hash", "left")
    return j.select("game_id", *cols)


def image_features(snapshots: DataFrame, *, as_of=None, faces: DataFrame | None = None) -> DataFrame:
    """Model-profile features of each game's newest icon and thumbnail."""
    la = A.latest_assets(snapshots, as_of=as_of)
    hashes = la.select(F.col("icon_hash").alias("image_hash")).unionByName(
        la.select(F.col("thumbnail_hash").alias("image_hash"))).where(F.col("image_hash").isNotNull())
    prof = A.profiled_assets(snapshots, hashes=hashes, faces=faces)
    return _image_side(la, prof, "icon", "icon_").join(_image_side(la, prof, "thumbnail", "thumb_"), "game_id", "outer")


def feature_table(games: DataFrame, snapshots: DataFrame, changes: DataFrame, keyword_lists: dict[str, DataFrame], *,
                  as_of=None, min_snapshots: int = 5, faces: DataFrame | None = None) -> DataFrame:
    """One row per game with ``min_snapshots`` snapshots: 81 features, labels and identifiers.

    The 30-day series replaces six lifetime columns; the lifetime mean of
    players is kept as ``lifetime_avg_playing`` for the popularity label.
    """
    stats = C.lifetime_stats(games, snapshots, as_of=as_of, min_snapshots=min_snapshots)
    series = series_features(snapshots, as_of=as_of)
    labels = C.success_labels(stats, series, C.adaptive_thresholds(stats))
    text = (X.text_stats(games).join(X.readability(games), "game_id")
            .join(X.text_emphasis(games), "game_id").join(X.lexicon_hits(games, keyword_lists), "game_id"))
    ch = CH.change_features(games, changes, as_of=as_of)
    img = image_features(snapshots, as_of=as_of, faces=faces)
    base = stats.select("game_id", F.col("avg_playing").alias("lifetime_avg_playing"),
                        *[c for c in LIFETIME if c not in SERIES_OVERRIDES])
    s = series.select("game_id", *SERIES, *SERIES_OVERRIDES)
    j = (base.join(s, "game_id", "left").join(text, "game_id", "left").join(img, "game_id", "left")
         .join(ch, "game_id", "left").join(labels, "game_id", "left")
         .join(games.select(F.col("id").alias("game_id"), F.col("name").alias("game_name")), "game_id", "left"))
    out = []
    for c in LIFETIME:
        if c in SERIES_OVERRIDES:
            out.append(F.coalesce(F.col(c), F.lit(SERIES_DEFAULTS[c])).cast("double").alias(c))
        else:
            out.append(F.col(c).cast("double").alias(c))
    out += [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in TEXT]
    for p in ("icon_", "thumb_"):
        for c in IMAGE:
            d = IMAGE_DEFAULTS.get(c, 0.0)
            if c == "art_style":
                out.append(F.coalesce(F.col(p + c), F.lit(d)).alias(p + c))
            elif c == "has_faces":
                out.append(F.coalesce(F.col(p + c), F.lit(False)).cast("double").alias(p + c))
            else:
                out.append(F.coalesce(F.col(p + c).cast("double"), F.lit(float(d))).alias(p + c))
    out += [F.coalesce(F.col(c), F.lit(SERIES_DEFAULTS[c])).cast("double").alias(c) for c in SERIES]
    out += [F.col(c).cast("double").alias(c) for c in CHANGES]
    return j.select("game_id", "game_name", "lifetime_avg_playing", *out, *LABELS)


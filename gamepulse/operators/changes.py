"""Artwork change detection, impact scoring and the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.stats import grouped_quantile
from gamepulse.functions.timefn import MICROS_PER_DAY, elapsed_micros, minus_days, plus_days, ts_lit, whole_days
from gamepulse.operators.assets import ASSET_TYPES, latest_assets, profiled_assets

LOG_COLUMNS = ["game_id", "change_date", "change_type", "old_image_hash", "new_image_hash", "old_art_style",
               "new_art_style", "players_before_7d", "players_after_7d", "players_before_30d", "players_after_30d",
               "performance_impact", "created_at"]
SERIES_KEY = ["game_id", "change_type"]
CHANGE_KEY = ["game_id", "change_type", "change_date"]
MEANS = ["players_before_7d", "players_after_7d", "players_before_30d", "players_after_30d"]


def _latest_by_type(snapshots: DataFrame, as_of=None) -> DataFrame:
    la = latest_assets(snapshots, as_of=as_of)
    parts = [la.where(F.col(f"{t}_hash").isNotNull())
             .select("game_id", F.lit(t).alias("change_type"), F.col(f"{t}_hash").alias("new_image_hash"))
             for t in ASSET_TYPES]
    return parts[0].unionByName(parts[1])


def artwork_hashes(snapshots: DataFrame) -> DataFrame:
    """``game_id, change_type, snapshot_time, image_hash`` of every artwork with bytes."""
    parts = [snapshots.where(F.length(c) > 0)
             .select("game_id", F.lit(t).alias("change_type"), "snapshot_time", F.md5(c).alias("image_hash"))
             for t, c in ASSET_TYPES.items()]
    return parts[0].unionByName(parts[1])


def transitions(snapshots: DataFrame, *, as_of=None, bucket: str = "hour") -> DataFrame:
    """Every artwork transition in each game's series (the first sighting included)."""
    return hash_changes(artwork_hashes(snapshots.where(F.col("snapshot_time") <= ts_lit(as_of))), bucket=bucket)


def hash_changes(hashes: DataFrame, *, before: DataFrame | None = None, bucket: str = "hour") -> DataFrame:
    """The rows of ``artwork_hashes`` whose hash differs from the previous one of their game and type.

    Rows are ordered by time, then hash. The previous hash is found in two
    levels so a game's rows are never sorted whole in one task: inside
    ``(game, type, time bucket)`` with ``lag``, and for a bucket's first row
    from the last row of the game's previous bucket. ``before`` gives the
    ``last_hash`` of series that began before these rows.
    """
    rows = hashes.withColumn("__b", F.date_trunc(bucket, "snapshot_time"))
    w1 = Window.partitionBy(*SERIES_KEY, "__b").orderBy("snapshot_time", "image_hash")
    rows = rows.withColumn("__prev", F.lag("image_hash").over(w1))
    last = rows.groupBy(*SERIES_KEY, "__b").agg(F.max(F.struct("snapshot_time", "image_hash")).alias("__last"))
    w2 = Window.partitionBy(*SERIES_KEY).orderBy("__b")
    last = last.withColumn("__prev_bucket", F.lag(F.col("__last.image_hash")).over(w2)).drop("__last")
    if before is not None:
        last = (last.join(before.select(*SERIES_KEY, "last_hash"), SERIES_KEY, "left")
                .withColumn("__prev_bucket", F.coalesce("__prev_bucket", "last_hash")).drop("last_hash"))
    j = rows.join(last, [*SERIES_KEY, "__b"], "inner")
    return (j.withColumn("old_image_hash", F.coalesce("__prev", "__prev_bucket"))
            .where(F.col("old_image_hash").isNull() | (F.col("old_image_hash") != F.col("image_hash")))
            .select("game_id", "change_type", F.col("snapshot_time").alias("change_date"), "old_image_hash",
                    F.col("image_hash").alias("new_image_hash")))


def _with_art_style(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    styles = profiled_assets(snapshots, hashes=changes.select(F.col("new_image_hash").alias("image_hash")))
    s = styles.select(F.col("image_hash").alias("new_image_hash"), F.col("art_style").alias("new_art_style"))
    return changes.join(s, "new_image_hash", "left").select(
        "game_id", "change_type", "change_date", "old_image_hash", "new_image_hash", "new_art_style")


def detect_asset_changes(snapshots: DataFrame, log: DataFrame, *, as_of=None, history: bool = False) -> DataFrame:
    """New artwork changes, each with the model-profile style of the new image.

    Default mode compares each game's latest hashes with the newest logged hash
    of that game and type, and stamps changes with ``as_of``. ``history=True``
    returns every transition of the snapshot series instead.
    """
    if history:
        return _with_art_style(transitions(snapshots, as_of=as_of), snapshots)
    a = ts_lit(as_of)
    newest = (log.where(F.col("change_date") <= a)
              .groupBy("game_id", "change_type")
              .agg(F.max(F.struct("change_date", "created_at", "new_image_hash")).alias("__n"))
              .select("game_id", "change_type", F.col("__n.new_image_hash").alias("old_image_hash")))
    cur = _latest_by_type(snapshots, as_of)
    j = cur.join(newest, ["game_id", "change_type"], "left")
    changed = j.where(F.col("old_image_hash").isNull() | (F.col("old_image_hash") != F.col("new_image_hash")))
    return _with_art_style(changed.withColumn("change_date", a), snapshots)


def pending_changes(log: DataFrame, *, as_of=None, min_age_days: int = 7, limit: int | None = 50) -> DataFrame:
    """Unscored changes older than ``min_age_days``, newest first."""
    d = (log.where(F.col("performance_impact").isNull()
                   & (F.col("change_date") < minus_days(ts_lit(as_of), min_age_days)))
         .select("game_id", "change_type", "change_date", "new_image_hash").distinct()
         .orderBy(F.desc("change_date"), F.asc("game_id"), F.asc("change_type")))
    return d.limit(limit) if limit is not None else d


def change_impact(pending: DataFrame, snapshots: DataFrame, *, as_of=None) -> DataFrame:
    """Mean players before and after each change, and the weighted impact.

    Windows, inclusive, in days from the change: [-14, -7] and [+1, +8] for the
    7-day pair, [-60, -30] and [+1, +31] for the 30-day pair; an empty window
    is 0. This is a range join: each change is expanded to the calendar days its
    windows span and equi-joined to the snapshots on (game, day), which also
    spreads a busy game over many join keys.
    """
    a = ts_lit(as_of)
    p = pending.select(*CHANGE_KEY).distinct()
    t = F.col("change_date")
    days = p.withColumn("day", F.explode(F.sequence(F.to_date(minus_days(t, 60)), F.to_date(plus_days(t, 31)))))
    s = (snapshots.where(F.col("snapshot_time") <= a)
         .select("game_id", "snapshot_time", "playing", F.to_date("snapshot_time").alias("day")))
    j = days.join(s, ["game_id", "day"], "inner")
    st = F.col("snapshot_time")

    def window(lo, hi):
        return F.avg(F.when((st >= plus_days(t, lo)) & (st <= plus_days(t, hi)), F.col("playing")))

    agg = j.groupBy(*CHANGE_KEY).agg(
        window(-14, -7).alias("players_before_7d"), window(1, 8).alias("players_after_7d"),
        window(-60, -30).alias("players_before_30d"), window(1, 31).alias("players_after_30d"))
    out = p.join(agg, CHANGE_KEY, "left").select(
        *CHANGE_KEY, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MEANS])

    def rel(after, before):
        return F.when(F.col(before) != 0, F.col(after) / F.col(before) - 1).otherwise(F.lit(0.0))

    return out.select(
        *CHANGE_KEY, *MEANS,
        (0.7 * rel("players_after_7d", "players_before_7d") + 0.3 * rel("players_after_30d", "players_before_30d"))
        .alias("performance_impact"),
        (a >= plus_days(t, 31)).alias("window_complete"))


def merge_change_log(log: DataFrame, detected: DataFrame, impacts: DataFrame, *, as_of=None) -> DataFrame:
    """The new change log: distinct stored rows, new changes appended, scores filled in."""
    stored = log.select(*LOG_COLUMNS).distinct()
    fresh = (detected.join(stored.select(*CHANGE_KEY), CHANGE_KEY, "left_anti")
             .select("game_id", "change_date", "change_type", "old_image_hash", "new_image_hash",
                     F.lit(None).cast("string").alias("old_art_style"), "new_art_style",
                     *[F.lit(0.0).alias(c) for c in MEANS], F.lit(None).cast("double").alias("performance_impact"),
                     ts_lit(as_of).alias("created_at")))
    merged = stored.unionByName(fresh)
    sc = impacts.select(*CHANGE_KEY, *[F.col(c).alias(f"__{c}") for c in MEANS + ["performance_impact"]],
                        F.lit(True).alias("__hit"))
    j = merged.join(sc, CHANGE_KEY, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    return j.select(*[F.when(hit, F.col(f"__{c}")).otherwise(F.col(c)).alias(c)
                      if c in MEANS + ["performance_impact"] else F.col(c) for c in LOG_COLUMNS])


def change_features(games: DataFrame, log: DataFrame, *, as_of=None, recent_days: int = 30) -> DataFrame:
    """Seven features of each catalog game's artwork change history."""
    a = ts_lit(as_of)
    d = log.where(F.col("change_date") <= a).select(*LOG_COLUMNS).distinct()
    per = d.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("total_image_changes"),
        F.count_if(F.col("change_date") > minus_days(a, recent_days)).alias("recent_image_changes"),
        F.avg("performance_impact").alias("avg_image_impact"),
        F.count_if(F.col("performance_impact") > 0).alias("positive_image_changes"),
        F.count_if(F.col("change_type") == "icon").alias("icon_changes"),
        F.count_if(F.col("change_type") == "thumbnail").alias("thumbnail_changes"),
        F.max("change_date").alias("last_change"))
    g = games.select(F.col("id").alias("game_id")).join(per, "game_id", "left")
    counts = ["total_image_changes", "recent_image_changes", "positive_image_changes", "icon_changes",
              "thumbnail_changes"]
    return g.select(
        "game_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[:2]],
        F.coalesce("avg_image_impact", F.lit(0.0)).alias("avg_image_impact"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[2:]],
        F.coalesce(whole_days(F.col("last_change"), a), F.lit(999)).cast("bigint").alias("days_since_last_change"))


def impact_by_style(log: DataFrame, *, as_of=None, days: int = 30, min_changes: int = 2,
                    limit: int | None = 10) -> DataFrame:
    a = ts_lit(as_of)
    d = (log.select(*LOG_COLUMNS).distinct()
         .where(F.col("performance_impact").isNotNull() & (F.col("change_date") > minus_days(a, days))
                & (F.col("change_date") <= a)))
    g = (d.groupBy("change_type", "new_art_style")
         .agg(F.avg("performance_impact").alias("avg_impact"), F.count(F.lit(1)).alias("change_count"))
         .where(F.col("change_count") >= min_changes)
         .orderBy(F.desc("avg_impact"), F.asc("change_type"), F.asc_nulls_first("new_art_style")))
    return g.limit(limit) if limit is not None else g


def insight_summary(log: DataFrame, keywords: DataFrame, active: DataFrame, *, as_of=None, days: int = 60,
                    strong: float = 0.1, high_lift: float = 1.5) -> DataFrame:
    a = ts_lit(as_of)
    d = (log.select(*LOG_COLUMNS).distinct()
         .where((F.col("performance_impact") > strong) & (F.col("change_date") > minus_days(a, days))
                & (F.col("change_date") <= a)))
    c = d.agg(F.count(F.lit(1)).alias("positive_changes"), F.avg("performance_impact").alias("avg_positive_impact"))
    k = keywords.agg(F.count_if(F.col("success_correlation") > high_lift).alias("high_lift_keywords"))
    n = active.agg(F.count(F.lit(1)).alias("active_keywords"))
    return c.crossJoin(k).crossJoin(n)


SIZE_BANDS = [0, 1, 10, 100, 1000, 10_000]  # lower ends, in mean players before a change


def change_impact_by_size(log: DataFrame) -> DataFrame:
    """Impact of scored changes per change type and size band of the game, so that small and large games are compared
    fairly. Repeated log rows count once; changes without a finite impact or size are left out."""
    def finite(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    size = F.lit(SIZE_BANDS[0])
    for least in SIZE_BANDS[1:]:
        size = F.when(F.col("players_before_7d") >= least, least).otherwise(size)
    rows = log.distinct().where(finite("performance_impact") & finite("players_before_7d")).select(
        "change_type", size.cast("bigint").alias("size_from"), "performance_impact")
    key = ["change_type", "size_from"]
    counts = rows.groupBy(*key).agg(F.count("*").alias("change_count"), F.avg("performance_impact").alias("avg_impact"),
                                    F.count_if(F.col("performance_impact") > 0).alias("positive_changes"))
    return counts.join(grouped_quantile(rows, key, "performance_impact", 0.5, "median_impact"), key).select(
        *key, "change_count", "avg_impact", "median_impact", "positive_changes")


def artwork_visits(snapshots: DataFrame) -> DataFrame:
    """Visits a day that each artwork brought its game while it was shown, and which of them did best.

    Two snapshots in a row with the same image make a stretch that showed it. Of several snapshots at one time the one
    with most visits counts, then the larger hash. Neighbours are found day by day, and days are linked by their first
    and last snapshots, so a game with very many snapshots isn't sorted in one task.
    """
    series = ["game_id", "asset_type"]
    shown = [snapshots.where(F.length(c) > 0).select("game_id", F.lit(t).alias("asset_type"), "snapshot_time", "visits", F.md5(c).alias("image_hash"))
             for t, c in ASSET_TYPES.items()]
    at = F.struct("snapshot_time", "visits", "image_hash")
    rows = (shown[0].unionByName(shown[1]).groupBy(*series, "snapshot_time").agg(F.max(F.struct("visits", "image_hash")).alias("m"))
            .select(*series, "snapshot_time", "m.*").select(*series, F.to_date("snapshot_time").alias("day"), at.alias("at")))
    inside = rows.withColumn("before", F.lag("at").over(Window.partitionBy(*series, "day").orderBy("at")))
    days = rows.groupBy(*series, "day").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    between = days.withColumn("before", F.lag("last").over(Window.partitionBy(*series).orderBy("day"))).drop("last")
    found = (inside.unionByName(between).where(F.col("at.image_hash") == F.col("before.image_hash"))
             .groupBy(*series, F.col("at.image_hash").alias("image_hash")).agg(
                 (F.sum(elapsed_micros(F.col("before.snapshot_time"), F.col("at.snapshot_time"))) / MICROS_PER_DAY).alias("days_shown"),
                 F.sum(F.col("at.visits") - F.col("before.visits")).alias("visits_gained"))
             .withColumn("visits_per_day", F.col("visits_gained") / F.col("days_shown")))
    best = Window.partitionBy(*series).orderBy(F.desc("visits_per_day"), "image_hash")
    return found.withColumn("best", F.row_number().over(best) == 1)

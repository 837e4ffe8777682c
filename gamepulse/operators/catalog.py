"""Catalog-level metrics over the snapshot history.

Per-game aggregates are computed on the snapshots first and joined to the
catalog afterwards: partial aggregation collapses each game's rows map-side,
so a game holding a large share of all rows never lands whole in one task, and
the join runs on one row per game instead of one row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.stats import exact_quantile, row_like_ratio, votes
from gamepulse.functions.timefn import elapsed_micros, trailing, ts_lit, whole_days

SNAPSHOT_COUNTERS = ["playing", "visits", "favorites", "likes", "dislikes"]


def catalog_ids(games: DataFrame) -> DataFrame:
    return games.select(F.col("id").alias("game_id"))


def in_catalog(per_game: DataFrame, games: DataFrame) -> DataFrame:
    """Keep rows whose game_id is in the catalog (ids are unique there)."""
    return per_game.join(catalog_ids(games), "game_id", "left_semi")


def game_snapshots(games: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshots of catalog games with the game's name and description."""
    g = games.select(F.col("id").alias("game_id"), "name", "description")
    s = snapshots.select("game_id", "snapshot_time", *SNAPSHOT_COUNTERS)
    return s.join(g, "game_id", "inner").select(
        "game_id", "name", "description", "snapshot_time", *SNAPSHOT_COUNTERS)


def recent_snapshots(snapshots: DataFrame, *, as_of=None, days: int = 7) -> DataFrame:
    """Rows with ``as_of - days < snapshot_time <= as_of``; repeats stay."""
    return snapshots.where(trailing(F.col("snapshot_time"), as_of, days)).select(
        "game_id", "snapshot_time", *SNAPSHOT_COUNTERS)


def top_k(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered


def lifetime_stats(games: DataFrame, snapshots: DataFrame, *, as_of=None, min_snapshots: int = 5) -> DataFrame:
    """Per catalog game over all time up to ``as_of``; needs ``min_snapshots`` rows."""
    s = snapshots.where(F.col("snapshot_time") <= ts_lit(as_of))
    agg = s.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.min("snapshot_time").alias("first_seen"),
        F.max("snapshot_time").alias("last_seen"),
        F.avg("playing").alias("avg_playing"),
        F.max("playing").alias("max_playing"),
        F.avg("visits").alias("avg_visits"),
        F.max("visits").alias("max_visits"),
        F.avg("favorites").alias("avg_favorites"),
        F.avg("likes").alias("avg_likes"),
        F.avg("dislikes").alias("avg_dislikes"),
    ).where(F.col("snapshot_count") >= min_snapshots)
    agg = in_catalog(agg, games)
    span = whole_days(F.col("first_seen"), F.col("last_seen"))
    v = F.col("avg_likes") + F.col("avg_dislikes")
    return agg.select(
        "game_id", "snapshot_count", "first_seen", "last_seen", "avg_playing", "max_playing",
        "avg_visits", "max_visits", "avg_favorites", "avg_likes", "avg_dislikes",
        span.alias("data_span_days"),
        (F.col("snapshot_count") / F.greatest(span, F.lit(1))).cast("double").alias("data_density"),
        F.when(v > 0, F.col("avg_likes") / v).otherwise(F.lit(0.5)).alias("like_ratio"),
        F.when(F.col("avg_visits") != 0, v / F.col("avg_visits")).otherwise(F.lit(0.0)).alias("engagement_rate"),
    )


def recent_leaders(games: DataFrame, snapshots: DataFrame, *, as_of=None, days: int = 7,
                   min_snapshots: int = 2, limit: int | None = 500) -> DataFrame:
    """Top catalog games by mean players over the trailing window.

    The per-row like ratio counts a row without votes as 0.5.
    """
    s = recent_snapshots(snapshots, as_of=as_of, days=days)
    agg = s.groupBy("game_id").agg(
        F.avg("playing").alias("avg_playing"),
        F.avg("visits").alias("avg_visits"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.avg(row_like_ratio(voteless=0.5)).alias("like_ratio"),
    ).where(F.col("snapshot_count") >= min_snapshots)
    agg = in_catalog(agg, games)
    return top_k(agg, [F.desc("avg_playing"), F.asc("game_id")], limit)


def sanitize_numeric(df: DataFrame, *, keys=("game_id",), mode: str = "default",
                     clip: float = 1e6) -> DataFrame:
    """Make numeric columns finite.

    Default mode, per non-key numeric column and in order: +inf -> clip,
    -inf -> -clip; NULL and NaN -> the column's exact median of the remaining
    values (0 if none); then clip to [-clip, clip]. Mode ``metrics`` turns every
    non-finite or NULL value into 0. Row count and column order are unchanged.
    """
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    dtypes = dict(df.dtypes)
    cols = [c for c in df.columns if c not in keys and (dtypes[c] in numeric or dtypes[c].startswith("decimal"))]
    if not cols:
        return df

    def finite_or_null(c):
        x = F.col(c).cast("double")
        x = F.when(x == float("inf"), F.lit(clip)).when(x == float("-inf"), F.lit(-clip)).otherwise(x)
        return F.nanvl(x, F.lit(None).cast("double"))

    if mode == "metrics":
        out = []
        for c in df.columns:
            if c in cols:
                x = F.col(c).cast("double")
                bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
                out.append(F.when(bad, F.lit(0.0)).otherwise(x).cast(dtypes[c]).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    staged = df.select(*[finite_or_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])
    medians = staged.agg(*[exact_quantile(c, 0.5).alias(f"__median_{c}") for c in cols])
    joined = staged.crossJoin(F.broadcast(medians))
    out = []
    for c in df.columns:
        if c in cols:
            filled = F.coalesce(F.col(c), F.col(f"__median_{c}"), F.lit(0.0))
            clipped = F.least(F.greatest(filled, F.lit(-clip)), F.lit(clip))
            out.append(clipped.cast(dtypes[c]).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def quick_success(leaders: DataFrame, *, quantile: float = 0.7, like_threshold: float = 0.7) -> DataFrame:
    """Share of recent leaders above the players quantile or the like-ratio bar."""
    clean = sanitize_numeric(leaders)
    q = clean.agg(exact_quantile("avg_playing", quantile).alias("playing_q70"))
    flagged = clean.crossJoin(F.broadcast(q)).select(
        ((F.col("avg_playing") > F.col("playing_q70")) | (F.col("like_ratio") > like_threshold)).alias("ok"),
        "playing_q70")
    return flagged.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.col("ok")).alias("successful"),
        F.first("playing_q70", ignorenulls=True).alias("playing_q70"),
    ).select(
        "total_games", "successful",
        F.when(F.col("total_games") > 0, F.col("successful") / F.col("total_games")).otherwise(F.lit(0.0))
        .alias("success_rate"),
        F.col("playing_q70").cast("double").alias("playing_q70"),
    )


def game_text(name="name", description="description"):
    """A game's text: name, a blank, then the description (NULL as '')."""
    return F.concat(F.coalesce(F.col(name), F.lit("")), F.lit(" "), F.coalesce(F.col(description), F.lit("")))


def popular_cohort(games: DataFrame, snapshots: DataFrame, *, as_of=None, days: int = 30,
                   min_snapshots: int = 5, limit: int | None = 500, quantile: float = 0.7) -> DataFrame:
    """The most played catalog games of the trailing window, marked successful or not.

    The like ratio averages only rows that have votes (NULL if none).
    """
    s = recent_snapshots(snapshots, as_of=as_of, days=days)
    agg = s.groupBy("game_id").agg(
        F.avg("playing").alias("avg_playing"),
        F.count(F.lit(1)).alias("n"),
        F.avg(row_like_ratio()).alias("like_ratio"),
    ).where(F.col("n") >= min_snapshots)
    agg = in_catalog(agg, games)
    cohort = top_k(agg, [F.desc("avg_playing"), F.asc("game_id")], limit)
    q = cohort.agg(exact_quantile("avg_playing", quantile).alias("q"))
    g = games.select(F.col("id").alias("game_id"), game_text().alias("text"))
    return (cohort.crossJoin(F.broadcast(q)).join(g, "game_id", "inner")
            .select("game_id", "text", "avg_playing", "like_ratio",
                    (F.col("avg_playing") >= F.col("q")).alias("successful")))


def adaptive_thresholds(stats: DataFrame, *, quantile: float = 0.6, playing_floor: float = 50.0,
                        growth: float = 1.2, engagement_floor: float = 0.7) -> DataFrame:
    """Success thresholds from lifetime statistics (one row)."""
    a = stats.agg(exact_quantile("avg_playing", quantile).alias("q"),
                  F.sum("avg_likes").alias("l"), F.sum("avg_dislikes").alias("d"))
    eng = F.coalesce(F.col("l") / F.greatest(F.col("l") + F.col("d"), F.lit(1.0)), F.lit(0.0))
    return a.select(
        F.greatest(F.coalesce(F.col("q"), F.lit(playing_floor)), F.lit(playing_floor)).cast("double")
        .alias("playing_threshold"),
        F.lit(float(growth)).alias("growth_threshold"),
        F.greatest(eng, F.lit(engagement_floor)).cast("double").alias("engagement_threshold"),
    )


def asset_leader_quantiles(snapshots: DataFrame, *, as_of=None, days: int = 3, limit: int | None = 100) -> DataFrame:
    """Quantiles of mean players among the top recent games that carry artwork."""
    has_art = (F.coalesce(F.length("icon_data"), F.lit(0)) > 0) | (F.coalesce(F.length("thumbnail_data"), F.lit(0)) > 0)
    s = snapshots.where(trailing(F.col("snapshot_time"), as_of, days) & has_art)
    per = s.groupBy("game_id").agg(F.avg("playing").alias("avg_playing"))
    top = top_k(per, [F.desc("avg_playing"), F.asc("game_id")], limit)
    return top.agg(
        F.count(F.lit(1)).alias("games"),
        exact_quantile("avg_playing", 0.8).cast("double").alias("playing_q80"),
        exact_quantile("avg_playing", 0.7).cast("double").alias("playing_q70"),
    )


def success_labels(stats: DataFrame, series: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Label lifetime-stats games by players, growth and like-ratio thresholds."""
    s = series.select("game_id", F.col("playing_growth").alias("g"), F.col("like_ratio").alias("lr"))
    j = (stats.select("game_id", "avg_playing").join(s, "game_id", "left")
         .crossJoin(F.broadcast(thresholds)))
    pop = F.col("avg_playing") >= F.col("playing_threshold")
    grow = F.coalesce(F.col("g"), F.lit(1.0)) >= F.col("growth_threshold")
    eng = F.coalesce(F.col("lr"), F.lit(0.5)) >= F.col("engagement_threshold")
    score = pop.cast("int") + grow.cast("int") + eng.cast("int")
    return j.select("game_id", pop.alias("is_popular"), grow.alias("has_growth"),
                    eng.alias("high_engagement"), score.alias("success_score"),
                    (score >= 2).alias("is_successful"))


def label_counts(labels: DataFrame) -> DataFrame:
    return labels.groupBy("is_successful").agg(F.count(F.lit(1)).alias("games"))


def latest_training(training_runs: DataFrame, *, as_of=None) -> DataFrame:
    """The most recent training record at or before ``as_of``."""
    a = ts_lit(as_of)
    t = training_runs.where(F.col("training_date") <= a)
    return (t.orderBy(F.desc("training_date"), F.desc_nulls_last("model_version")).limit(1)
            .select("training_date", "total_games", "successful_games", "model_accuracy", "model_version",
                    whole_days(F.col("training_date"), a).alias("days_since")))


def retrain_decision(snapshots: DataFrame, training_runs: DataFrame, *, as_of=None, min_snapshots: int = 5,
                     new_games_needed: int = 10, min_games: int = 30, max_age_days: int = 7) -> DataFrame:
    """Whether the success models are due for retraining (one row)."""
    a = ts_lit(as_of)
    last = training_runs.where(F.col("training_date") <= a).agg(F.max("training_date").alias("last_training"))
    s = snapshots.where(F.col("snapshot_time") <= a).select("game_id", "snapshot_time").crossJoin(F.broadcast(last))
    per = s.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("last_training").isNull() | (F.col("snapshot_time") > F.col("last_training"))).alias("n_new"))
    counts = per.agg(F.count_if(F.col("n_new") >= min_snapshots).alias("new_games"),
                     F.count_if(F.col("n_all") >= min_snapshots).alias("total_games"))
    j = counts.crossJoin(last)
    age_ok = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("last_training"), a)
                        >= F.lit(max_age_days * 86_400_000_000), F.lit(False))
    retrain = ((F.col("new_games") >= new_games_needed)
               | (F.col("last_training").isNull() & (F.col("total_games") >= min_games))
               | age_ok)
    return j.select(F.coalesce("new_games", F.lit(0)).cast("bigint").alias("new_games"),
                    F.coalesce("total_games", F.lit(0)).cast("bigint").alias("total_games"),
                    "last_training", F.coalesce(retrain, F.lit(False)).alias("retrain"))


def creator_scoreboard(listed: DataFrame, leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """Per creator: listed, active and successful games, their players, and the most played game.

    ``listed`` has (creator_id, game_id), repeats allowed; a game that several creators list counts for each. Active
    games have a row in ``leaders`` (game_id, avg_playing), successful ones are marked in ``labels``.
    """
    games = (listed.select("creator_id", "game_id").distinct().join(leaders.select("game_id", "avg_playing"), "game_id", "left")
             .join(labels.where("is_successful").select("game_id", F.lit(True).alias("successful")), "game_id", "left"))
    best = F.max(F.when(F.col("avg_playing").isNotNull(), F.struct("avg_playing", (-F.col("game_id")).alias("id"))))
    return games.groupBy("creator_id").agg(
        F.count("*").alias("listed_games"), F.count("avg_playing").alias("active_games"), F.count("successful").alias("successful_games"),
        F.coalesce(F.sum("avg_playing"), F.lit(0.0)).alias("total_playing"), (-best["id"]).alias("best_game_id"))


def hourly_players(snapshots: DataFrame, *, as_of=None, max_age_hours: int = 168) -> DataFrame:
    """Players over all games at every full hour up to ``as_of``: ``(hour, game_count, total_playing)``.

    A game counts with its newest snapshot until that is ``max_age_hours`` old; of rows at one time the highest counts.
    Hours without any game have no row. Each game's snapshots shrink to the newest before each hour, which then adds
    its players at that hour and takes them away when it is replaced or too old, so no row is repeated for every hour.
    """
    epoch = ts_lit("1970-01-01 00:00:00")
    hours = lambda t: elapsed_micros(epoch, t) / 3_600_000_000
    last = F.floor(hours(ts_lit(as_of)))
    newest = (snapshots.where(F.col("snapshot_time") <= ts_lit(as_of))
              .groupBy("game_id", F.ceil(hours(F.col("snapshot_time"))).alias("start"))
              .agg(F.max(F.struct("snapshot_time", "playing")).alias("r")))
    following = F.lead("start").over(Window.partitionBy("game_id").orderBy("start"))
    end = F.least(following, F.ceil(hours(F.col("r.snapshot_time")) + max_age_hours))
    playing = F.col("r.playing").cast("long")
    step = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("games"), (F.col("playing") * sign).alias("playing"))
    steps = (newest.select("start", end.alias("end"), playing.alias("playing"))
             .select(F.inline(F.array(step("start", 1), step("end", -1))))
             .groupBy("at").agg(F.sum("games").alias("games"), F.sum("playing").alias("playing")))
    in_order = Window.orderBy("at")  # one row an hour
    levels = steps.select("at", F.lead("at", 1).over(in_order).alias("next"), F.sum("games").over(in_order).alias("game_count"),
                          F.sum("playing").over(in_order).alias("total_playing"))
    until = F.least(F.col("next") - 1, last)
    return (levels.where((F.col("game_count") > 0) & (F.col("at") <= until))
            .select(F.explode(F.sequence("at", until)).alias("at"), "game_count", "total_playing")
            .select(F.timestamp_add("HOUR", F.col("at").cast("int"), epoch).alias("hour"), "game_count", "total_playing"))

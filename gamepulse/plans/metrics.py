"""Entry points ``f(spark, data_dir, **params) -> DataFrame`` for catalog metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import catalog as C
from gamepulse.operators.ingest import creator_catalog
from gamepulse.operators.series import series_features as _series
from gamepulse.sources.tables import Tables, run_sql


def game_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.game_snapshots(t.games, t.snapshots)


def recent_snapshots(spark: SparkSession, data_dir: str, *, as_of=None, days: int = 7) -> DataFrame:
    return C.recent_snapshots(Tables(spark, data_dir).snapshots, as_of=as_of, days=days)


def lifetime_stats(spark: SparkSession, data_dir: str, *, as_of=None, min_snapshots: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.lifetime_stats(t.games, t.snapshots, as_of=as_of, min_snapshots=min_snapshots)


def recent_leaders(spark: SparkSession, data_dir: str, *, as_of=None, limit: int | None = 500) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.recent_leaders(t.games, t.snapshots, as_of=as_of, limit=limit)


def quick_success(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return C.quick_success(recent_leaders(spark, data_dir, as_of=as_of))


def sanitize_numeric(spark: SparkSession, data_dir: str, *, as_of=None, mode: str = "default") -> DataFrame:
    stats = lifetime_stats(spark, data_dir, as_of=as_of)
    return C.sanitize_numeric(stats.select("game_id", "avg_playing", "avg_visits", "like_ratio", "engagement_rate"),
                              mode=mode)


def popular_cohort(spark: SparkSession, data_dir: str, *, as_of=None, limit: int | None = 500) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.popular_cohort(t.games, t.snapshots, as_of=as_of, limit=limit)


def adaptive_thresholds(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return C.adaptive_thresholds(lifetime_stats(spark, data_dir, as_of=as_of))


def series_features(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _series(Tables(spark, data_dir).snapshots, as_of=as_of)


def success_labels(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    stats = lifetime_stats(spark, data_dir, as_of=as_of)
    return C.success_labels(stats, series_features(spark, data_dir, as_of=as_of), C.adaptive_thresholds(stats))


def label_counts(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return C.label_counts(success_labels(spark, data_dir, as_of=as_of))


def asset_leader_quantiles(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return C.asset_leader_quantiles(Tables(spark, data_dir).snapshots, as_of=as_of)


def retrain_decision(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.retrain_decision(t.snapshots, t.training_runs, as_of=as_of)


def creator_scoreboard(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Tracked creators compared by the players and successes of their own and their groups' games."""
    t = Tables(spark, data_dir)
    return C.creator_scoreboard(creator_catalog(t.responses), C.recent_leaders(t.games, t.snapshots, as_of=as_of, limit=None),
                                success_labels(spark, data_dir, as_of=as_of))


NAMED_GAMES = """
SELECT g.id, g.name, count(*) AS snapshots, avg(s.playing) AS avg_playing, max(s.playing) AS max_playing
FROM games g JOIN snapshots s ON s.game_id = g.id
WHERE contains(lower(g.name), lower(:text)) AND s.snapshot_time >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY g.id, g.name
"""


def sql_query(spark: SparkSession, data_dir: str, *, statement: str | None = None, **values) -> DataFrame:
    """The rows of an SQL query over the stored tables, its ``:name`` marks filled from ``values``.

    Without a statement: the players since April 2025 of games with "simulator" in their name.
    """
    if statement is None:
        statement, values = NAMED_GAMES, {"text": "simulator", "since": "2025-04-01"} | values
    return run_sql(spark, data_dir, statement, **values)


SQL_QUERY_SQL = """
SELECT g.id, g.name, count(*) AS snapshots, avg(s.playing) AS avg_playing, max(s.playing) AS max_playing
FROM games g JOIN snapshots s ON s.game_id = g.id
WHERE lower(g.name) LIKE '%simulator%' AND s.snapshot_time >= TIMESTAMP '2025-04-01'
GROUP BY g.id, g.name
"""


def hourly_players(spark: SparkSession, data_dir: str, *, as_of=None, max_age_hours: int = 168) -> DataFrame:
    """Players over all tracked games at every full hour, though each game is measured at its own times."""
    return C.hourly_players(Tables(spark, data_dir).snapshots, as_of=as_of, max_age_hours=max_age_hours)


def latest_training(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return C.latest_training(Tables(spark, data_dir).training_runs, as_of=as_of)


def quick_cycle(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """One report row: recent leaders' success rate and artwork leaders' quantiles."""
    qs = quick_success(spark, data_dir, as_of=as_of)
    aq = asset_leader_quantiles(spark, data_dir, as_of=as_of).selectExpr(
        "games AS asset_games", "playing_q80 AS asset_q80", "playing_q70 AS asset_q70")
    row = qs.crossJoin(aq)
    return C.sanitize_numeric(row, keys=(), mode="metrics")


# Reference SQL (DuckDB dialect, over views named like the tables) stating what
# each query above returns at the default as_of. Tests compare the two.
AS_OF_SQL = "TIMESTAMP '2025-05-01 00:00:00'"

GAME_SNAPSHOTS_SQL = """
SELECT s.game_id, g.name, g.description, s.snapshot_time, s.playing, s.visits, s.favorites, s.likes, s.dislikes
FROM snapshots s JOIN games g ON g.id = s.game_id
"""

RECENT_SNAPSHOTS_SQL = f"""
SELECT game_id, snapshot_time, playing, visits, favorites, likes, dislikes FROM snapshots
WHERE snapshot_time > {AS_OF_SQL} - INTERVAL 7 DAY AND snapshot_time <= {AS_OF_SQL}
"""

LIFETIME_STATS_SQL = f"""
WITH a AS (
  SELECT game_id, count(*) AS snapshot_count, min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen,
         avg(playing) AS avg_playing, max(playing) AS max_playing, avg(visits) AS avg_visits,
         max(visits) AS max_visits, avg(favorites) AS avg_favorites, avg(likes) AS avg_likes,
         avg(dislikes) AS avg_dislikes
  FROM snapshots WHERE snapshot_time <= {AS_OF_SQL} AND game_id IN (SELECT id FROM games)
  GROUP BY game_id HAVING count(*) >= 5)
SELECT *, CAST(floor((epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000) AS BIGINT) AS data_span_days,
       snapshot_count / greatest(floor((epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000), 1) AS data_density,
       CASE WHEN avg_likes + avg_dislikes > 0 THEN avg_likes / (avg_likes + avg_dislikes) ELSE 0.5 END AS like_ratio,
       CASE WHEN avg_visits <> 0 THEN (avg_likes + avg_dislikes) / avg_visits ELSE 0.0 END AS engagement_rate
FROM a
"""

RECENT_LEADERS_SQL = f"""
SELECT game_id, avg(playing) AS avg_playing, avg(visits) AS avg_visits, count(*) AS snapshot_count,
       avg(CASE WHEN likes + dislikes > 0 THEN likes / (likes + dislikes)::DOUBLE ELSE 0.5 END) AS like_ratio
FROM snapshots
WHERE snapshot_time > {AS_OF_SQL} - INTERVAL 7 DAY AND snapshot_time <= {AS_OF_SQL}
  AND game_id IN (SELECT id FROM games)
GROUP BY game_id HAVING count(*) >= 2
ORDER BY avg_playing DESC, game_id LIMIT 500
"""

QUICK_SUCCESS_SQL = f"""
WITH l AS ({RECENT_LEADERS_SQL}), q AS (SELECT quantile_cont(avg_playing, 0.7) AS q FROM l)
SELECT count(*) AS total_games,
       count(*) FILTER (WHERE avg_playing > q OR like_ratio > 0.7) AS successful,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE avg_playing > q OR like_ratio > 0.7)) / count(*)
            ELSE 0.0 END AS success_rate,
       max(q) AS playing_q70
FROM l, q
"""

SANITIZE_NUMERIC_SQL = f"""
WITH s AS (SELECT game_id, avg_playing, avg_visits, like_ratio, engagement_rate FROM ({LIFETIME_STATS_SQL})),
m AS (SELECT quantile_cont(avg_playing, 0.5) AS m1, quantile_cont(avg_visits, 0.5) AS m2,
             quantile_cont(like_ratio, 0.5) AS m3, quantile_cont(engagement_rate, 0.5) AS m4 FROM s)
SELECT game_id,
       least(greatest(coalesce(avg_playing, m1, 0), -1e6), 1e6) AS avg_playing,
       least(greatest(coalesce(avg_visits, m2, 0), -1e6), 1e6) AS avg_visits,
       least(greatest(coalesce(like_ratio, m3, 0), -1e6), 1e6) AS like_ratio,
       least(greatest(coalesce(engagement_rate, m4, 0), -1e6), 1e6) AS engagement_rate
FROM s, m
"""

POPULAR_COHORT_SQL = f"""
WITH a AS (
  SELECT game_id, avg(playing) AS avg_playing,
         avg(CASE WHEN likes + dislikes > 0 THEN likes / (likes + dislikes)::DOUBLE END) AS like_ratio
  FROM snapshots
  WHERE snapshot_time > {AS_OF_SQL} - INTERVAL 30 DAY AND snapshot_time <= {AS_OF_SQL}
    AND game_id IN (SELECT id FROM games)
  GROUP BY game_id HAVING count(*) >= 5 ORDER BY avg_playing DESC, game_id LIMIT 500),
q AS (SELECT quantile_cont(avg_playing, 0.7) AS q FROM a)
SELECT a.game_id, g.name || ' ' || coalesce(g.description, '') AS text, a.avg_playing, a.like_ratio,
       a.avg_playing >= q.q AS successful
FROM a JOIN games g ON g.id = a.game_id, q
"""

ADAPTIVE_THRESHOLDS_SQL = f"""
SELECT greatest(coalesce(quantile_cont(avg_playing, 0.6), 50), 50)::DOUBLE AS playing_threshold,
       1.2 AS growth_threshold,
       greatest(coalesce(sum(avg_likes) / greatest(sum(avg_likes) + sum(avg_dislikes), 1), 0), 0.7)::DOUBLE
         AS engagement_threshold
FROM ({LIFETIME_STATS_SQL})
"""

SERIES_FEATURES_SQL = f"""
WITH r AS (
  SELECT game_id, snapshot_time, playing, visits, favorites, likes, dislikes,
         (likes::BIGINT + dislikes::BIGINT) AS votes,
         floor((epoch_us({AS_OF_SQL}) - epoch_us(snapshot_time)) / 86400000000) <= 7 AS recent,
         (row_number() OVER (PARTITION BY game_id
            ORDER BY snapshot_time, visits, playing, favorites, likes, dislikes) - 1)::DOUBLE AS x,
         count(*) OVER (PARTITION BY game_id) AS n
  FROM snapshots
  WHERE snapshot_time > {AS_OF_SQL} - INTERVAL 30 DAY AND snapshot_time <= {AS_OF_SQL}),
a AS (
  SELECT game_id, count(*) AS n,
    avg(playing) FILTER (WHERE recent) AS rp, avg(playing) FILTER (WHERE NOT recent) AS op,
    avg(visits) FILTER (WHERE recent) AS rv, avg(visits) FILTER (WHERE NOT recent) AS ov,
    avg(favorites) FILTER (WHERE recent) AS rf, avg(favorites) FILTER (WHERE NOT recent) AS of_,
    stddev_samp(playing) AS sdp, stddev_samp(visits) AS sdv, avg(playing) AS ap, max(playing) AS mp,
    avg(visits) AS av, max(visits) AS mv,
    max(playing) FILTER (WHERE recent) AS rpk, avg(playing) FILTER (WHERE recent) AS ravg,
    avg(likes / votes::DOUBLE) FILTER (WHERE votes > 0) AS lr,
    avg(votes / visits::DOUBLE) FILTER (WHERE visits > 0) AS er,
    regr_slope(playing, x) AS tp, regr_slope(visits, x) AS tv, regr_slope(favorites, x) AS tf,
    regr_slope(votes, x) AS te, regr_slope(playing, (x - (n - 1) / 2.0) * (x - (n - 1) / 2.0)) AS acc
  FROM r GROUP BY game_id)
SELECT game_id,
  CASE WHEN n < 2 THEN 1.0 WHEN rp IS NOT NULL AND op IS NOT NULL AND op <> 0 THEN rp / op ELSE 1.0 END AS playing_growth,
  CASE WHEN n < 2 THEN 1.0 WHEN rv IS NOT NULL AND ov IS NOT NULL AND ov <> 0 THEN rv / ov ELSE 1.0 END AS visits_growth,
  CASE WHEN n < 2 THEN 1.0 WHEN rf IS NOT NULL AND of_ IS NOT NULL AND of_ <> 0 THEN rf / of_ ELSE 1.0 END AS favorites_growth,
  CASE WHEN n < 2 OR ap = 0 THEN 0.0 ELSE sdp / ap END AS playing_volatility,
  CASE WHEN n < 2 OR av = 0 THEN 0.0 ELSE sdv / av END AS visits_volatility,
  CASE WHEN n < 2 THEN 0.0 WHEN ap = 0 THEN 1.0 ELSE 1 - sdp / ap END AS playing_consistency,
  CASE WHEN n < 3 THEN 0.0 ELSE tp END AS playing_trend,
  CASE WHEN n < 3 THEN 0.0 ELSE tv END AS visits_trend,
  CASE WHEN n < 3 THEN 0.0 ELSE tf END AS favorites_trend,
  CASE WHEN n < 3 THEN 0.0 ELSE te END AS engagement_trend,
  CASE WHEN n < 5 THEN 0.0 ELSE acc END AS playing_acceleration,
  CASE WHEN n < 2 THEN 0.0 ELSE coalesce(rpk, 0) END::DOUBLE AS recent_peak,
  CASE WHEN n < 2 THEN 0.0 ELSE coalesce(ravg, 0) END AS recent_avg,
  CASE WHEN n < 2 THEN 0.0 ELSE ap END AS avg_playing,
  CASE WHEN n < 2 THEN 0.0 ELSE mp END::DOUBLE AS max_playing,
  CASE WHEN n < 2 THEN 0.0 ELSE av END AS avg_visits,
  CASE WHEN n < 2 THEN 0.0 ELSE mv END::DOUBLE AS max_visits,
  CASE WHEN n < 2 THEN 0.5 ELSE coalesce(lr, 0.5) END AS like_ratio,
  CASE WHEN n < 2 THEN 0.0 ELSE coalesce(er, 0.0) END AS engagement_rate
FROM a
"""

SUCCESS_LABELS_SQL = f"""
WITH st AS ({LIFETIME_STATS_SQL}), se AS ({SERIES_FEATURES_SQL}), th AS ({ADAPTIVE_THRESHOLDS_SQL}),
j AS (
  SELECT st.game_id, st.avg_playing >= th.playing_threshold AS is_popular,
         coalesce(se.playing_growth, 1.0) >= th.growth_threshold AS has_growth,
         coalesce(se.like_ratio, 0.5) >= th.engagement_threshold AS high_engagement
  FROM st LEFT JOIN se ON se.game_id = st.game_id, th)
SELECT *, (is_popular::INT + has_growth::INT + high_engagement::INT) AS success_score,
       (is_popular::INT + has_growth::INT + high_engagement::INT) >= 2 AS is_successful
FROM j
"""

LABEL_COUNTS_SQL = f"""
SELECT is_successful, count(*) AS games FROM ({SUCCESS_LABELS_SQL}) GROUP BY is_successful
"""

ASSET_LEADER_QUANTILES_SQL = f"""
WITH t AS (
  SELECT game_id, avg(playing) AS p FROM snapshots
  WHERE snapshot_time > {AS_OF_SQL} - INTERVAL 3 DAY AND snapshot_time <= {AS_OF_SQL}
    AND (coalesce(octet_length(icon_data), 0) > 0 OR coalesce(octet_length(thumbnail_data), 0) > 0)
  GROUP BY game_id ORDER BY p DESC, game_id LIMIT 100)
SELECT count(*) AS games, quantile_cont(p, 0.8) AS playing_q80, quantile_cont(p, 0.7) AS playing_q70 FROM t
"""

LATEST_TRAINING_SQL = f"""
SELECT training_date, total_games, successful_games, model_accuracy, model_version,
       CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(training_date)) / 86400000000) AS BIGINT) AS days_since
FROM training_runs WHERE training_date <= {AS_OF_SQL}
ORDER BY training_date DESC, model_version DESC NULLS LAST LIMIT 1
"""

RETRAIN_DECISION_SQL = f"""
WITH l AS (SELECT max(training_date) AS last_training FROM training_runs WHERE training_date <= {AS_OF_SQL}),
p AS (
  SELECT game_id, count(*) AS n_all,
         count(*) FILTER (WHERE l.last_training IS NULL OR snapshot_time > l.last_training) AS n_new
  FROM snapshots, l WHERE snapshot_time <= {AS_OF_SQL} GROUP BY game_id),
c AS (SELECT count(*) FILTER (WHERE n_new >= 5) AS new_games, count(*) FILTER (WHERE n_all >= 5) AS total_games FROM p)
SELECT new_games, total_games, last_training,
       coalesce(new_games >= 10 OR (last_training IS NULL AND total_games >= 30)
                OR epoch_us({AS_OF_SQL}) - epoch_us(last_training) >= 7 * 86400000000, false) AS retrain
FROM c, l
"""

QUICK_CYCLE_SQL = f"""
SELECT total_games, successful, success_rate, coalesce(q.playing_q70, 0) AS playing_q70,
       games AS asset_games, coalesce(a.playing_q80, 0) AS asset_q80, coalesce(a.playing_q70, 0) AS asset_q70
FROM ({QUICK_SUCCESS_SQL}) q, ({ASSET_LEADER_QUANTILES_SQL}) a
"""

HOURLY_PLAYERS_SQL = f"""
WITH s AS (SELECT game_id, snapshot_time AS t, max(playing) AS playing FROM snapshots GROUP BY ALL),
n AS (SELECT *, lead(t) OVER (PARTITION BY game_id ORDER BY t) AS next FROM s),
h AS (SELECT unnest(generate_series((SELECT date_trunc('hour', min(t)) FROM s), {AS_OF_SQL}, INTERVAL 1 HOUR)) AS hour)
SELECT hour, count(*) AS game_count, sum(playing)::BIGINT AS total_playing
FROM h JOIN n ON t <= hour AND t > hour - INTERVAL 7 DAY AND (next IS NULL OR next > hour)
GROUP BY hour
"""

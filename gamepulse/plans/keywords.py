"""Entry points for text features, keyword mining and the keyword table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.timefn import ts_lit
from gamepulse.operators import keywords as K
from gamepulse.operators import text_features as X
from gamepulse.operators.catalog import popular_cohort as _cohort
from gamepulse.session import new_run_folder, work_dir
from gamepulse.sources.store import VersionedTable
from gamepulse.sources.tables import Tables


def _kw(spark, data_dir):
    return Tables(spark, data_dir).keyword_scores


def _cohort_of(spark, data_dir, as_of=None):
    t = Tables(spark, data_dir)
    return _cohort(t.games, t.snapshots, as_of=as_of)


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.text_stats(Tables(spark, data_dir).games)


def text_emphasis(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.text_emphasis(Tables(spark, data_dir).games)


def readability(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.readability(Tables(spark, data_dir).games)


def keyword_lists(spark: SparkSession, kw: DataFrame, *, as_of=None) -> dict[str, DataFrame]:
    """The four lists counted by lexicon hits, each as a ``term`` column."""
    return {
        "dynamic_keyword_count": kw.select(F.col("keyword").alias("term")),
        "high_value_keyword_count": K.high_value_keywords(kw).select(F.col("keyword").alias("term")),
        "trending_keyword_count": K.trending_keywords(kw, as_of=as_of).select(F.col("keyword").alias("term")),
        "excitement_words": X.terms(X.HYPE_WORDS, spark),
    }


def lexicon_hits(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return X.lexicon_hits(t.games, keyword_lists(spark, t.keyword_scores, as_of=as_of))


def seed_keywords(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return K.seed_keywords(_cohort_of(spark, data_dir, as_of))


def frequent_words(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return K.frequent_words(_cohort_of(spark, data_dir, as_of))


def bigram_keywords(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return K.bigram_keywords(_cohort_of(spark, data_dir, as_of))


def keyword_candidates(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return K.keyword_candidates(_cohort_of(spark, data_dir, as_of))


def keyword_lift(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    cohort = _cohort_of(spark, data_dir, as_of)
    return K.keyword_lift(cohort, K.keyword_candidates(cohort))


def week_ends(snapshots: DataFrame, as_of=None) -> list[dt.datetime]:
    """``as_of`` and every seventh day before it, as long as a snapshot lies in the week that ends there."""
    first, end = snapshots.where(F.col("snapshot_time") <= ts_lit(as_of)).agg(F.min("snapshot_time"), F.max(ts_lit(as_of))).first()
    return [] if first is None else [end - dt.timedelta(days=7 * k) for k in range((end - first) // dt.timedelta(days=7) + 1)]


def keyword_lift_trend(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Keyword lift week by week, beside the week before, to tell rising keywords from fading ones.

    Each week has its own popular cohort, read from that week's snapshots alone. A keyword found in any week is
    measured in all of them.
    """
    t = Tables(spark, data_dir)
    return lift_by_week(t.games, t.snapshots, as_of=as_of)


def lift_by_week(games: DataFrame, snapshots: DataFrame, *, as_of=None) -> DataFrame:
    """See ``keyword_lift_trend``. The plan has a branch for each week, over cohorts of at most 500 games."""
    work_dir(games.sparkSession)
    schema = "week_end timestamp_ntz, keyword string, game_count int, popularity_score double, success_correlation double"
    weeks = week_ends(snapshots, as_of)
    found = games.sparkSession.createDataFrame([], schema)
    if weeks:
        cohorts = reduce(DataFrame.unionByName, (
            _cohort(games, snapshots, as_of=w, days=7).withColumn("week_end", ts_lit(w)) for w in weeks)).checkpoint()
        each = [cohorts.where(F.col("week_end") == ts_lit(w)) for w in weeks]
        candidates = reduce(DataFrame.unionByName, map(K.keyword_candidates, each)).distinct().checkpoint()
        found = reduce(DataFrame.unionByName, (
            K.keyword_lift(c, candidates).withColumn("week_end", ts_lit(w)) for c, w in zip(each, weeks))).select(found.columns).checkpoint()
    earlier = found.select((F.col("week_end") + F.expr("INTERVAL 7 DAYS")).alias("week_end"), "keyword",
                           F.col("success_correlation").alias("previous_correlation"))
    return found.join(earlier, ["week_end", "keyword"], "left").select(*found.columns, "previous_correlation")


def upsert_keywords(spark: SparkSession, data_dir: str, *, as_of=None, table_root: str | None = None) -> DataFrame:
    """Merge fresh keyword scores into the stored table and write it as a new version."""
    table = VersionedTable(spark, table_root or f"{new_run_folder(spark, 'keywords')}/keyword_scores")
    stored = table.read() if table.versions() else _kw(spark, data_dir)
    table.write(K.upsert_keywords(stored, keyword_lift(spark, data_dir, as_of=as_of), as_of=as_of))
    return table.read()


def active_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.active_keywords(_kw(spark, data_dir))


def high_value_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.high_value_keywords(_kw(spark, data_dir))


def trending_keywords(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return K.trending_keywords(_kw(spark, data_dir), as_of=as_of)


def weekly_keywords(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return K.weekly_keywords(_kw(spark, data_dir), as_of=as_of)


# DuckDB lower-cases the dotted capital I to a plain i; Spark, like Python, keeps the dot
# as a combining mark, so the SQL spells that mapping out.
AS_OF_SQL = "TIMESTAMP '2025-05-01 00:00:00'"
WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
      r"\x{205f}\x{3000}]")
GAME_TEXT_SQL = "SELECT id AS game_id, name || ' ' || coalesce(description, '') AS text FROM games"

ACTIVE_KEYWORDS_SQL = """
SELECT keyword, popularity_score, success_correlation FROM keyword_scores
WHERE popularity_score > 0.01 OR success_correlation > 1.1
"""

HIGH_VALUE_KEYWORDS_SQL = """
SELECT keyword, success_correlation FROM keyword_scores WHERE success_correlation > 1.3
ORDER BY success_correlation DESC, keyword LIMIT 50
"""

TRENDING_KEYWORDS_SQL = f"""
SELECT keyword, popularity_score, success_correlation FROM keyword_scores
WHERE last_updated > {AS_OF_SQL} - INTERVAL 30 DAY AND success_correlation > 1.2
ORDER BY popularity_score DESC, keyword LIMIT 20
"""

WEEKLY_KEYWORDS_SQL = f"""
SELECT keyword, success_correlation, popularity_score, game_count FROM keyword_scores
WHERE last_updated > {AS_OF_SQL} - INTERVAL 7 DAY ORDER BY success_correlation DESC, keyword LIMIT 10
"""

TEXT_STATS_SQL = f"""
WITH t AS ({GAME_TEXT_SQL})
SELECT game_id, length(text)::INT AS text_length, length(text)::INT AS char_count,
       len(regexp_extract_all(text, '[^{WS[1:-1]}]+'))::INT AS word_count,
       CASE WHEN len(regexp_extract_all(text, '[^{WS[1:-1]}]+')) > 0
            THEN length(regexp_replace(text, '{WS}', '', 'g')) / len(regexp_extract_all(text, '[^{WS[1:-1]}]+'))
            ELSE 0.0 END AS avg_word_length
FROM t
"""

TEXT_EMPHASIS_SQL = f"""
WITH t AS ({GAME_TEXT_SQL})
SELECT game_id, (length(text) - length(replace(text, '!', '')))::INT AS exclamation_count,
       (length(text) - length(replace(text, '?', '')))::INT AS question_count,
       CASE WHEN length(text) > 0 THEN len(regexp_extract_all(text, '\\p{{Lu}}')) / length(text) ELSE 0.0 END
         AS caps_ratio
FROM t
"""

READABILITY_SQL = f"""
WITH t AS ({GAME_TEXT_SQL}),
w AS (SELECT game_id, text, regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+') AS words FROM t),
c AS (SELECT game_id, len(words)::DOUBLE AS w,
             greatest(len(regexp_extract_all(text, '[^.!?]*[\\p{{L}}\\p{{N}}][^.!?]*')), 1)::DOUBLE AS s,
             coalesce(list_sum(list_transform(words,
                 lambda x: greatest(1, len(regexp_extract_all(x, '(?i)[aeiouy]+'))))), 0)::DOUBLE AS y
      FROM w)
SELECT game_id,
       CASE WHEN w > 0 THEN 206.835 - 1.015 * w / s - 84.6 * y / w ELSE 50.0 END AS reading_ease,
       CASE WHEN w > 0 THEN 0.39 * w / s + 11.8 * y / w - 15.59 ELSE 5.0 END AS reading_grade
FROM c
"""

LEXICON_HITS_SQL = f"""
WITH t AS (SELECT game_id, lower(replace(text, 'İ', 'i̇')) AS text FROM ({GAME_TEXT_SQL})),
hv AS ({HIGH_VALUE_KEYWORDS_SQL}), tr AS ({TRENDING_KEYWORDS_SQL}),
hype AS (SELECT unnest(['amazing', 'awesome', 'best', 'epic', 'fantastic', 'incredible', 'mega', 'super',
                        'ultimate']) AS keyword)
SELECT game_id,
  (SELECT count(DISTINCT keyword) FROM keyword_scores k WHERE contains(t.text, k.keyword))::INT AS dynamic_keyword_count,
  (SELECT count(DISTINCT keyword) FROM hv WHERE contains(t.text, hv.keyword))::INT AS high_value_keyword_count,
  (SELECT count(DISTINCT keyword) FROM tr WHERE contains(t.text, tr.keyword))::INT AS trending_keyword_count,
  (SELECT count(DISTINCT keyword) FROM hype WHERE contains(t.text, hype.keyword))::INT AS excitement_words
FROM t
"""

_STEMS = "|".join(K.GENRE_STEMS)
_STOPS = ", ".join(f"'{w}'" for w in K.STOP_WORDS)


def _cohort_sql():
    from gamepulse.plans.metrics import POPULAR_COHORT_SQL
    return POPULAR_COHORT_SQL


SEED_KEYWORDS_SQL = f"""
WITH c AS ({_cohort_sql()}),
t AS (SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '[\\p{{L}}\\p{{N}}_]+')) AS keyword FROM c)
SELECT DISTINCT keyword FROM t
WHERE length(keyword) BETWEEN 3 AND 20 AND regexp_matches(keyword, '{_STEMS}')
"""

FREQUENT_WORDS_SQL = f"""
WITH c AS ({_cohort_sql()}),
t AS (SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '\\p{{L}}+')) AS keyword FROM c WHERE successful),
n AS (SELECT keyword, count(*) AS occurrences FROM t WHERE regexp_full_match(keyword, '[a-z]{{3,15}}')
      GROUP BY keyword ORDER BY occurrences DESC, keyword LIMIT 200)
SELECT keyword, occurrences FROM n
WHERE length(keyword) >= 4 AND occurrences >= 5 AND keyword NOT IN ({_STOPS})
"""

BIGRAM_KEYWORDS_SQL = f"""
WITH c AS ({_cohort_sql()}),
t AS (SELECT regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '[^{WS[1:-1]}]+') AS tk FROM c WHERE successful),
i AS (SELECT tk, unnest(range(1, len(tk))) AS i FROM t),
p AS (SELECT tk[i] AS a, tk[i + 1] AS b FROM i)
SELECT DISTINCT a || ' ' || b AS keyword FROM p
WHERE length(a) >= 3 AND length(b) >= 3 AND length(a) + length(b) + 1 <= 25
"""

KEYWORD_CANDIDATES_SQL = f"""
SELECT keyword FROM ({SEED_KEYWORDS_SQL})
UNION SELECT keyword FROM ({FREQUENT_WORDS_SQL})
UNION SELECT keyword FROM ({BIGRAM_KEYWORDS_SQL})
"""

KEYWORD_LIFT_SQL = f"""
WITH c AS ({_cohort_sql()}), k AS ({KEYWORD_CANDIDATES_SQL}),
m AS (SELECT k.keyword, c.avg_playing FROM k JOIN c ON contains(lower(replace(c.text, 'İ', 'i̇')), k.keyword)),
tot AS (SELECT count(*) AS size, avg(avg_playing) AS mean FROM c)
SELECT keyword, count(*) / max(size) AS popularity_score,
       CASE WHEN max(mean) > 0 THEN avg(avg_playing) / max(mean) ELSE 1.0 END AS success_correlation,
       count(*)::INT AS game_count
FROM m, tot GROUP BY keyword HAVING count(*) >= 3
"""

UPSERT_KEYWORDS_SQL = f"""
WITH f AS ({KEYWORD_LIFT_SQL})
SELECT coalesce(s.keyword, f.keyword) AS keyword,
       CASE WHEN s.keyword IS NOT NULL THEN s.first_seen ELSE {AS_OF_SQL} END AS first_seen,
       CASE WHEN f.keyword IS NOT NULL THEN f.popularity_score ELSE s.popularity_score END AS popularity_score,
       CASE WHEN f.keyword IS NOT NULL THEN f.success_correlation ELSE s.success_correlation END AS success_correlation,
       CASE WHEN f.keyword IS NOT NULL THEN f.game_count ELSE s.game_count END AS game_count,
       CASE WHEN f.keyword IS NOT NULL THEN {AS_OF_SQL} ELSE s.last_updated END AS last_updated
FROM keyword_scores s FULL OUTER JOIN f ON s.keyword = f.keyword
"""

"""Keyword mining over the popular cohort, keyword lift, and the keyword table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import text as T
from gamepulse.functions.timefn import minus_days, ts_lit
from gamepulse.operators.textmatch import substring_matches

# Genre stems; a token containing any of them is a seed keyword ('rp' also
# matches 'sharp').
GENRE_STEMS = [
    "adopt", "adventure", "anime", "battle", "city", "empire", "fantasy", "fighting", "horror", "hospital",
    "hotel", "island", "kingdom", "life", "magic", "ninja", "obby", "pet", "pirate", "prison", "racing",
    "restaurant", "roleplay", "rp", "school", "simulator", "space", "story", "survival", "tycoon", "war",
    "world", "zombie",
]

# Stop words left out of the frequent words (words under 4 letters are
# already dropped by length).
STOP_WORDS = [
    "been", "each", "have", "many", "other", "said", "than", "that", "their", "them", "there", "this", "well",
    "were", "what", "which", "will", "with",
]


def seed_keywords(cohort: DataFrame, *, stems=GENRE_STEMS, min_len: int = 3, max_len: int = 20) -> DataFrame:
    """Distinct tokens of the cohort's lower-cased texts that contain a genre stem."""
    tok = cohort.select(F.explode(T.regex_all(F.lower("text"), T.TOKEN_RUN)).alias("keyword"))
    pattern = "|".join(stems)
    return (tok.where((F.length("keyword") >= min_len) & (F.length("keyword") <= max_len)
                      & F.col("keyword").rlike(pattern)).distinct())


def frequent_words(cohort: DataFrame, *, top: int = 200, min_letters: int = 4, min_count: int = 5,
                   stop_words=STOP_WORDS) -> DataFrame:
    """Frequent ASCII words of the successful cohort texts.

    Tokens are maximal letter runs made only of a-z, 3 to 15 long. The ``top``
    most frequent (ties alphabetical) are taken first, then filtered.
    """
    runs = (cohort.where(F.col("successful"))
            .select(F.explode(T.regex_all(F.lower("text"), T.LETTER_RUN)).alias("keyword"))
            .where(F.col("keyword").rlike("^[a-z]{3,15}$")))
    counts = runs.groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences"))
    best = counts.orderBy(F.desc("occurrences"), F.asc("keyword")).limit(top)
    return best.where((F.length("keyword") >= min_letters) & (F.col("occurrences") >= min_count)
                      & ~F.col("keyword").isin(stop_words))


def bigram_keywords(cohort: DataFrame, *, min_token: int = 3, max_len: int = 25) -> DataFrame:
    """Distinct adjacent white-space token pairs within each successful text."""
    tok = cohort.where(F.col("successful")).select(T.whitespace_tokens(F.lower("text")).alias("t"))
    pairs = F.expr(
        f"CASE WHEN size(t) >= 2 THEN filter(transform(sequence(0, size(t) - 2), i -> named_struct('a', t[i], "
        f"'b', t[i + 1])), p -> length(p.a) >= {min_token} AND length(p.b) >= {min_token} "
        f"AND length(p.a) + length(p.b) + 1 <= {max_len}) ELSE array() END")
    return (tok.select(F.explode(pairs).alias("p"))
            .select(F.concat(F.col("p.a"), F.lit(" "), F.col("p.b")).alias("keyword")).distinct())


def keyword_candidates(cohort: DataFrame) -> DataFrame:
    return (seed_keywords(cohort).unionByName(frequent_words(cohort).select("keyword"))
            .unionByName(bigram_keywords(cohort)).distinct())


def keyword_lift(cohort: DataFrame, candidates: DataFrame, *, min_games: int = 3) -> DataFrame:
    """Share of cohort games containing each keyword and their players relative to the cohort."""
    texts = cohort.select("game_id", F.lower("text").alias("text"), "avg_playing")
    hits = substring_matches(texts.select("game_id", "text"), candidates.select(F.col("keyword").alias("term")),
                             id_col="game_id")
    totals = cohort.agg(F.count(F.lit(1)).alias("size"), F.avg("avg_playing").alias("mean"))
    per = (hits.join(texts.select("game_id", "avg_playing"), "game_id", "inner")
           .groupBy(F.col("term").alias("keyword"))
           .agg(F.count(F.lit(1)).alias("matches"), F.avg("avg_playing").alias("m"))
           .where(F.col("matches") >= min_games))
    return per.crossJoin(F.broadcast(totals)).select(
        "keyword",
        (F.col("matches") / F.col("size")).alias("popularity_score"),
        F.when(F.col("mean") > 0, F.col("m") / F.col("mean")).otherwise(F.lit(1.0)).alias("success_correlation"),
        F.col("matches").cast("int").alias("game_count"),
    )


def upsert_keywords(stored: DataFrame, fresh: DataFrame, *, as_of=None) -> DataFrame:
    """Merge fresh scores into the keyword table; unseen stored keywords stay as they were."""
    a = ts_lit(as_of)
    s = stored.select("keyword", "first_seen", "popularity_score", "success_correlation", "game_count",
                      "last_updated", F.lit(True).alias("__old")).alias("s")
    f = fresh.select("keyword", "popularity_score", "success_correlation", "game_count",
                     F.lit(True).alias("__new")).alias("f")
    j = s.join(f, "keyword", "full_outer")
    new = F.coalesce(F.col("f.__new"), F.lit(False))
    old = F.coalesce(F.col("s.__old"), F.lit(False))
    return j.select(
        "keyword",
        F.when(old, F.col("s.first_seen")).otherwise(a).alias("first_seen"),
        *[F.when(new, F.col(f"f.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in ("popularity_score", "success_correlation", "game_count")],
        F.when(new, a).otherwise(F.col("s.last_updated")).alias("last_updated"),
    )


def active_keywords(kw: DataFrame, *, min_popularity: float = 0.01, min_lift: float = 1.1) -> DataFrame:
    return (kw.where((F.col("popularity_score") > min_popularity) | (F.col("success_correlation") > min_lift))
            .orderBy(F.desc("success_correlation"), F.desc("popularity_score"), F.asc("keyword"))
            .select("keyword", "popularity_score", "success_correlation"))


def high_value_keywords(kw: DataFrame, *, min_lift: float = 1.3, limit: int | None = 50) -> DataFrame:
    d = kw.where(F.col("success_correlation") > min_lift).orderBy(F.desc("success_correlation"), F.asc("keyword"))
    return (d.limit(limit) if limit is not None else d).select("keyword", "success_correlation")


def trending_keywords(kw: DataFrame, *, as_of=None, days: int = 30, min_lift: float = 1.2,
                      limit: int | None = 20) -> DataFrame:
    d = (kw.where((F.col("last_updated") > minus_days(ts_lit(as_of), days)) & (F.col("success_correlation") > min_lift))
         .orderBy(F.desc("popularity_score"), F.asc("keyword")))
    return (d.limit(limit) if limit is not None else d).select("keyword", "popularity_score", "success_correlation")


def weekly_keywords(kw: DataFrame, *, as_of=None, days: int = 7, limit: int | None = 10) -> DataFrame:
    d = kw.where(F.col("last_updated") > minus_days(ts_lit(as_of), days)).orderBy(
        F.desc("success_correlation"), F.asc("keyword"))
    return (d.limit(limit) if limit is not None else d).select(
        "keyword", "success_correlation", "popularity_score", "game_count")

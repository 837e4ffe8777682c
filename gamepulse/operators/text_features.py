"""Per-game text features: lengths, emphasis, readability and lexicon hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import text as T
from gamepulse.operators.catalog import game_text
from gamepulse.operators.textmatch import substring_matches

# Hype words counted by the excitement feature.
HYPE_WORDS = ["amazing", "awesome", "best", "epic", "fantastic", "incredible", "mega", "super", "ultimate"]


def with_text(games: DataFrame) -> DataFrame:
    return games.select(F.col("id").alias("game_id"), game_text().alias("text"))


def text_stats(games: DataFrame) -> DataFrame:
    """Code-point length, white-space word count and mean word length per game."""
    g = with_text(games)
    words = T.word_count(F.col("text"))
    return g.select(
        "game_id",
        F.length("text").cast("int").alias("text_length"),
        F.length("text").cast("int").alias("char_count"),
        words.alias("word_count"),
        F.when(words > 0, T.non_space_length(F.col("text")) / words).otherwise(F.lit(0.0)).alias("avg_word_length"),
    )


def text_emphasis(games: DataFrame) -> DataFrame:
    """Counts of '!' and '?', and the share of upper-case code points."""
    g = with_text(games)
    n = F.length("text")
    return g.select(
        "game_id",
        T.char_count(F.col("text"), "!").alias("exclamation_count"),
        T.char_count(F.col("text"), "?").alias("question_count"),
        F.when(n > 0, T.regex_count(F.col("text"), T.UPPER_CHAR) / n).otherwise(F.lit(0.0)).alias("caps_ratio"),
    )


def readability(games: DataFrame) -> DataFrame:
    """Flesch reading ease and Flesch-Kincaid grade; texts without words give 50 and 5.

    Words are runs of letters or digits, sentences are runs ended by '.', '!'
    or '?' (or the end) that hold a word, and a word's syllables are its vowel
    groups (at least one).
    """
    g = with_text(games).withColumn("__w", T.regex_all(F.col("text"), T.WORD_RUN))
    w = F.size("__w").cast("double")
    s = F.greatest(T.regex_count(F.col("text"), T.SENTENCE_RUN), F.lit(1)).cast("double")
    y = T.syllables(F.col("__w")).cast("double")
    has = w > 0
    return g.select(
        "game_id",
        F.when(has, F.lit(206.835) - 1.015 * w / s - 84.6 * y / w).otherwise(F.lit(50.0)).alias("reading_ease"),
        F.when(has, 0.39 * w / s + 11.8 * y / w - 15.59).otherwise(F.lit(5.0)).alias("reading_grade"),
    )


def lexicon_hits(games: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """Per game, the number of distinct entries of each list found in its lower-cased text.

    ``lists`` maps an output column to a one-column DataFrame of entries
    (column ``term``).
    """
    g = with_text(games).select("game_id", F.lower("text").alias("text"))
    tagged = None
    for name, df in lists.items():
        part = df.select(F.col("term"), F.lit(name).alias("list")).distinct()
        tagged = part if tagged is None else tagged.unionByName(part)
    hits = substring_matches(g, tagged.select("term"), id_col="game_id")
    per = (hits.join(tagged, "term", "inner").groupBy("game_id")
           .pivot("list", list(lists)).agg(F.count_distinct("term")))
    out = g.select("game_id").join(per, "game_id", "left")
    return out.select("game_id", *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in lists])


def terms(values: list[str], spark) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], "term string")

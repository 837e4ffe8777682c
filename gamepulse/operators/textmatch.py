"""Exact substring matching of many terms against many texts, as equi-joins.

``term in text`` cannot be an equi-join on whole tokens ('war' must match
'reward'). Instead every term of 3 or more characters is keyed by its rarest
character trigram (rarest among the texts), each text is indexed by its
distinct trigrams, and the two are equi-joined on the trigram; ``contains``
then confirms each candidate pair. Terms of 1 or 2 characters are matched
exactly against the texts' 1- and 2-grams. No pair of text and term is formed
unless they share the key gram, so there is no cross join, and a term is never
missed: a text containing the term contains every gram of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_GRAM = 3


def _grams(df: DataFrame, col: str, n: int, out: str = "gram") -> DataFrame:
    """One row per (row, distinct n-gram of ``col``), found in one pass over the text.

    A character outside the basic plane also gives a gram that starts in its middle; such a gram is in no text.
    """
    return df.withColumn(out, F.explode(F.array_distinct(F.regexp_extract_all(F.col(col), F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)))))


def substring_matches(texts: DataFrame, terms: DataFrame, *, id_col: str = "id", text_col: str = "text",
                      term_col: str = "term") -> DataFrame:
    """Distinct ``(id, term)`` pairs where ``term`` occurs in ``text``."""
    t = texts.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).where(F.col("__text").isNotNull())
    k = (terms.select(F.col(term_col).alias("__term")).where(F.col("__term").isNotNull()
                                                            & (F.length("__term") > 0)).distinct())
    long_terms = k.where(F.length("__term") >= KEY_GRAM)
    term_grams = _grams(long_terms, "__term", KEY_GRAM).select("__term", "gram")
    text_grams = _grams(t.select("__id", "__text"), "__text", KEY_GRAM).select("__id", "gram")
    # Terms have few distinct grams, so these go to the texts; the texts' own grams are many times their text.
    relevant = text_grams.join(F.broadcast(term_grams.select("gram").distinct()), "gram", "left_semi")
    freq = relevant.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    keyed = (term_grams.join(freq, "gram", "left")
             .groupBy("__term").agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), "gram")).alias("gram")))
    cand_long = relevant.join(keyed, "gram", "inner").select("__id", "__term")
    parts = [cand_long]
    for n in (1, 2):
        short = k.where(F.length("__term") == n).withColumnRenamed("__term", "gram")
        g = _grams(t.select("__id", "__text"), "__text", n).select("__id", "gram")
        parts.append(g.join(F.broadcast(short), "gram", "inner").select("__id", F.col("gram").alias("__term")))
    cand = parts[0].unionByName(parts[1]).unionByName(parts[2])
    confirmed = cand.join(t, "__id", "inner").where(F.col("__text").contains(F.col("__term")))
    return confirmed.select(F.col("__id").alias(id_col), F.col("__term").alias(term_col)).distinct()

"""Telling the language of texts: known words first, character n-grams for the rest.

A word met in training scores by its log frequency in each language. An unseen word backs off to its longest
character n-grams that were met in training, down to single letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import text_function, text_or_empty

UNDETERMINED = "und"
LETTERS = r"\p{L}+"
EDGE = "_"  # marks where a word begins and ends
LONGEST = 4  # letters of the longest n-grams


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams (by length) per language, in the order of ``languages``."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[int, dict[str, np.ndarray]]
    seen: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> np.ndarray:
        """The word's log frequency in each language."""
        if (known := self.words.get(word)) is not None:
            return known
        padded = EDGE + word + EDGE
        for n in range(LONGEST, 0, -1):
            table = self.grams.get(n, {})
            found = [table[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in table]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ties go to the first in alphabetical order."""
        words = WORD.findall(text.lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.seen) > 200_000:
            self.seen.clear()
        total = np.zeros(len(self.languages))
        for w in words:
            if (s := self.seen.get(w)) is None:
                s = self.seen[w] = self.word(w)
            total += s
        p = np.exp(total - total.max())
        return self.languages[int(np.argmax(p))], float(p.max() / p.sum())


WORD = regex.compile(LETTERS)


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """The ``most`` frequent keys of (key, lang, n) with their smoothed log frequency in each language."""
    total = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    by_lang = [F.coalesce(F.sum(F.when(F.col("lang") == x, F.col("n"))), F.lit(0)).alias(f"n{i}")
               for i, x in enumerate(languages)]
    rows = (counts.groupBy(key).agg(F.sum("n").alias("n"), *by_lang)
            .orderBy(F.desc("n"), key).limit(most).collect())
    size = np.array([total.get(x, 0) for x in languages]) + 0.5 * max(len(rows), 1)
    return {r[0]: np.log((np.array(r[2:], float) + 0.5) / size) for r in rows}


def fit_languages(docs: DataFrame, *, text: str = "text", lang: str = "lang", max_docs: int = 20_000,
                  max_entries: int = 50_000, max_languages: int = 200) -> LanguageModel:
    """Learns from at most about ``max_docs`` labelled rows, picked by a hash of their text.

    The model holds at most ``max_entries`` words and as many n-grams of each length, so its size doesn't grow
    with the corpus. Rows without language or letters teach nothing.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    n = labelled.count()
    parts = 1_000_000
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < int(parts * min(1.0, max_docs / max(n, 1))))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(f"({LETTERS})"))).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n")).persist())
    try:
        languages = sorted(r[0] for r in words.groupBy("lang").agg(F.sum("n").alias("n"))
                           .orderBy(F.desc("n"), "lang").limit(max_languages).collect())
        words = words.where(F.col("lang").isin(languages))
        padded = F.concat(F.lit(EDGE), "word", F.lit(EDGE))
        grams = {}
        for k in range(1, LONGEST + 1):
            at = F.sequence(F.lit(1), F.greatest(F.length(padded) - k + 1, F.lit(1)))
            each = words.select("lang", "n", F.explode(F.transform(at, lambda i: F.substring(padded, i, F.lit(k)))).alias("gram"))
            grams[k] = _log_frequencies(each, "gram", languages, max_entries)
        return LanguageModel(languages, _log_frequencies(words.where("n > 1"), "word", languages, max_entries), grams)
    finally:
        words.unpersist()


def language(text: str | Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text; ``und`` and 0 for null or letterless texts."""

    @text_function("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text_or_empty(text))

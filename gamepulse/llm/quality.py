"""Quality rules: counts that show repetition, and how far a text's characters and words are from its language.

A text's shares of character classes and of common words are compared with those of whole languages by the
Jensen-Shannon distance (0: equal, 1: nothing in common). Short texts are judged by the counts alone, since
their shares say little.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.batches import text_function, text_or_empty

BLANK = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
# Bytes of UTF-8 text by what they stand for; bytes inside a character are left out.
CLASSES = {
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "blank": BLANK,
    "sentence": b".,;:?'\"-()",
    "symbol": SYMBOLS + b"!+/=@[\\]^_`{}~",
    "beyond_ascii": range(0xC0, 0x100),
}
WINDOW = 8  # words
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _indicator(of: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(of))


CLASS_OF_BYTE = np.stack([_indicator(x) for x in CLASSES.values()], axis=1).astype(np.int64)
IS_BLANK, IS_SYMBOL, IS_INSIDE = _indicator(BLANK), _indicator(SYMBOLS), _indicator(range(0x80, 0xC0))


def byte_counts(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of 8 words that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    for width in (1, 2, 4):  # hashes of 2, 4 and 8 words in a row
        h = h[:-width] * factor + h[width:]
        factor *= factor
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    twice = np.zeros(len(h), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(h)] += twice
    edges[WINDOW:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of the histograms in the last axis; 0 if either is empty."""
    size = p.sum(axis=-1, keepdims=True), q.sum(axis=-1, keepdims=True)
    p, q = (x / np.maximum(n, 1e-300) for x, n in zip((p, q), size))
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        d = (np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)).sum(axis=-1)
    return np.where((size[0] * size[1])[..., 0] > 0, np.sqrt(np.maximum(d / 2, 0)), 0)


@dataclass
class Reference:
    """A language's character classes and, for its common words and all other words, their counts."""

    lang: str
    classes: np.ndarray
    words: list[bytes]
    counts: np.ndarray


def language_references(docs: DataFrame, *, text: str = "text", lang: str = "lang", n_words: int = 100,
                        min_share: float = 0.001) -> list[Reference]:
    """Histograms of every language over all of its rows, in which copies of one text count once.

    That holds for texts that make up ``min_share`` of their language's rows or more, so there are at most 1,000 of
    them a language; the copies of rarer texts can't shift the shares and are counted as they come.
    """
    known = docs.select(F.col(lang).alias("lang"), text_or_empty(text).alias("text")).where("lang is not null").withColumn(
        "hash", F.xxhash64("text"))
    copies = known.groupBy("lang", "hash").agg(F.count("*").alias("copies"))
    rows = copies.groupBy("lang").agg(F.sum("copies").alias("rows"))
    frequent = copies.where("copies > 1").join(F.broadcast(rows), "lang").where(F.col("copies") >= min_share * F.col("rows"))
    known = known.join(F.broadcast(frequent.drop("rows")), ["lang", "hash"], "left").withColumn("weight", 1 / F.coalesce("copies", F.lit(1)))

    @text_function("array<long>")
    def classes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.r_[byte_counts(d := t.encode()) @ CLASS_OF_BYTE, len(d.split())] for t in texts], dtype=object)

    sums = [F.sum(F.get("c", F.lit(i)) * F.col("weight")) for i in range(len(CLASSES) + 1)]  # the last is the number of words
    by_lang = known.select("lang", "weight", classes("text").alias("c")).groupBy("lang").agg(*sums).orderBy("lang").collect()
    counts = (known.select("lang", "weight", F.explode(F.split("text", r"[ \t-\r]+")).alias("word")).where("word != ''")
              .groupBy("lang", "word").agg(F.sum("weight").alias("n")))
    each = Window.partitionBy("lang")
    top = defaultdict(list)
    for w in (counts.withColumn("rank", F.row_number().over(each.orderBy(F.desc("n"), "word")))
              .where(F.col("rank") <= n_words).orderBy("lang", "rank").collect()):
        top[w["lang"]].append((w["word"].encode(), w["n"]))
    found = []
    for r in by_lang:
        own = top[r["lang"]]
        rest = max(r[-1] - sum(n for _, n in own), 0)
        found.append(Reference(r["lang"], np.array(r[1:-1], float), [w for w, _ in own], np.array([n for _, n in own] + [rest], float)))
    return found


def measure(text: str | Column, references: list[Reference]) -> Column:
    """A struct of the counts in ``STATS`` and the distances from the nearest language, by characters and words."""
    words = sorted({w for r in references for w in r.words})
    index = {w: i for i, w in enumerate(words)}
    most = max((len(r.words) for r in references), default=0)
    # For each language, the places of its common words among all, and their counts; shorter lists end in empty places.
    places = np.array([[index[w] for w in r.words] + [len(words) + 1] * (most - len(r.words)) for r in references], int).reshape(len(references), most)
    counts = np.array([np.r_[r.counts[:-1], np.zeros(most - len(r.words)), r.counts[-1]] for r in references]).reshape(len(references), most + 1)
    classes = np.array([r.classes for r in references]).reshape(len(references), len(CLASSES))

    def one(text: str) -> tuple:
        data = text.encode()
        found, by_byte = data.split(), byte_counts(data)
        lines = [x for x in data.split(b"\n") if x.strip()]
        common = np.bincount([index.get(w, len(words)) for w in found] or [len(words)], minlength=len(words) + 2)[places]
        of = np.column_stack([common, len(found) - common.sum(axis=1)])
        return (len(found), int(by_byte[~IS_INSIDE & ~IS_BLANK].sum()), int(by_byte[IS_SYMBOL].sum()),
                len(lines) - len(set(lines)), repeated_words(found),
                float(js_distance(by_byte @ CLASS_OF_BYTE, classes).min()) if references else 0.0,
                float(js_distance(of, counts).min()) if references else 0.0)

    schema = STATS + ", char_distance double, word_distance double"

    @text_function(schema)
    def stats(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=[c.split()[0] for c in schema.split(", ")])

    return stats(text_or_empty(text))


def judge_quality(docs: DataFrame, *, text: str = "text", lang: str = "lang", references: list[Reference] | None = None,
                  max_char_distance: float = 0.2, max_word_distance: float = 0.3, min_words: int = 40) -> DataFrame:
    """Adds the measures of each text, ``base_failed`` and ``kept``.

    The base rules reject texts under 20 words and those with over 30 % of their words in repeated windows. Others
    go if they have ``min_words`` words and are further from every language than the given distances. The shares of
    short texts scatter more, so the distances allowed are wider by a term that falls with the root of the length.
    References come from ``docs`` unless given. Columns of these names are replaced.
    """
    if references is None:
        references = language_references(docs, text=text, lang=lang)
    names = [c.split()[0] for c in (STATS + ", char_distance double, word_distance double").split(", ")]
    out = docs.withColumn("text measures", measure(text, references))
    out = out.withColumns({c: F.col("text measures")[c] for c in names}).drop("text measures")
    n = F.col("n_words")
    far = (n >= min_words) & ((F.col("char_distance") > max_char_distance + 0.6 / F.sqrt(n))
                              | (F.col("word_distance") > max_word_distance + 1.6 / F.sqrt(n)))
    return (out.withColumn("base_failed", (n < 20) | (100 * F.col("n_repeat_words") > 30 * n))
            .withColumn("kept", ~F.col("base_failed") & ~far))

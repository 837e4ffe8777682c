"""Toxicity of texts by a logistic regression over hashed words, word pairs and pairs with one word between.

The model is trained by FTRL-proximal: every feature has a learning rate of its own, which falls with the gradients it
has seen, and an L1 penalty keeps the weight of features that tell little at exactly zero. What is left is a short
list of weights, small enough to ship to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import slices, text_function, text_or_empty

BITS = 20  # features are hashed to 2**20 places
ODD = 0x9E3779B97F4A7C15
# Bytes of words: letters and digits, A-Z as a-z, and all of UTF-8 beyond ASCII; 0 for the others.
WORD_BYTE = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0
                      for b in range(256)], np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(ODD)
    return h ^ (h >> np.uint64(29))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start and a 64-bit hash of every word of UTF-8 text."""
    codes = WORD_BYTE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(np.r_[False, codes > 0, False]))
    starts, ends = edges[::2], edges[1::2]
    # The sum of byte * ODD**place over a word is a difference of running sums; dividing by ODD**start (a product,
    # as odd numbers have an inverse modulo 2**64) makes it the same wherever the word stands.
    power = np.cumprod(np.full(len(codes) + 1, ODD, np.uint64))
    sums = np.r_[np.uint64(0), np.cumsum(codes * power[:-1])]
    back = np.cumprod(np.full(len(codes) + 1, pow(ODD, -1, 1 << 64), np.uint64))
    return starts, _mixed((sums[ends] - sums[starts]) * back[starts])


def hashed_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the feature (0 to 2**BITS - 1) of all words, pairs and pairs with a gap; they may repeat."""
    parts = [t.encode() for t in texts]
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    starts, h = word_hashes(b"\n".join(parts))
    text = np.searchsorted(text_ends, starts, side="right")
    found = [(text, h)]
    for gap in (1, 2):
        inside = text[:-gap] == text[gap:]
        found.append((text[gap:][inside], _mixed(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[inside]))
    text, h = (np.concatenate(x) for x in zip(*found))
    return text, (h >> np.uint64(64 - BITS)).astype(np.int64)


class Ftrl:
    """FTRL-proximal logistic regression over sets of features, one example after the other."""

    def __init__(self, rate: float, l1: float, l2: float):
        self.rate, self.l2 = rate, l2
        self.z, self.n = np.zeros((2, (1 << BITS) + 1))  # the last place is the bias, which has no L1 penalty
        self.l1 = np.append(np.full(1 << BITS, l1), 0)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        """A weight is zero as long as its adjusted gradients add up to no more than the penalty."""
        z, n, l1 = self.z[at], self.n[at], self.l1[at]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, 1 << BITS)
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] += g * g


@dataclass
class ToxicityModel:
    """The features with a weight, in ascending order, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of each text to be toxic; a feature counts once a text."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.weights
        out = []
        for part in slices(texts):
            text, feature = hashed_features(part)
            hit = table[feature] != 0
            text, feature = np.divmod(np.unique(text[hit] << BITS | feature[hit]), 1 << BITS)
            out.append(np.bincount(text, weights=table[feature], minlength=len(part)) + self.bias)
        return 1 / (1 + np.exp(-np.concatenate(out))) if out else np.zeros(0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_docs: int = 20_000, rate: float = 1.0, l1: float = 2.0, l2: float = 1.0) -> ToxicityModel:
    """Learns from at most about ``max_docs`` of the labelled documents, picked and ordered by a hash of their key.

    ``labels`` has a row for each labelled key; its label is 1 for toxic texts and 0 for others. Rows without key or
    label teach nothing, and without any the score is 0.5. Texts are turned into features where they lie; only
    those of the sample meet in one task, which reads them one by one.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    parts = 1_000_000
    share = int(parts * min(1.0, max_docs / max(known.count(), 1)))
    sample = known.where(F.pmod(F.xxhash64("key"), F.lit(parts)) < share)

    @text_function("array<int>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(hashed_features([t])[1]).astype(np.int32) for t in texts], dtype=object)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Ftrl(rate, l1, l2)
        for rows in batches:
            for found, y in zip(rows["features"], rows["label"]):
                model.learn(found, y)
        w = model.weights(slice(None))
        at = np.flatnonzero(w)
        yield pd.DataFrame({"feature": at, "weight": w[at]})

    rows = (docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text")).join(F.broadcast(sample), "key")
            .select("key", "label", features("text").alias("features"))
            .groupBy("key").agg(F.max("label").alias("label"), F.any_value("features").alias("features")))
    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64(F.lit(1), "key"), "key").select("features", "label")
             .mapInPandas(train, "feature int, weight double").toPandas().sort_values("feature"))
    own = found[found["feature"] < 1 << BITS]
    return ToxicityModel(own["feature"].to_numpy(np.int64), own["weight"].to_numpy(np.float32),
                         float(found["weight"][found["feature"] == 1 << BITS].sum()))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic; null and empty texts get that of a text without features."""

    @text_function("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()), dtype=float)

    return score(text_or_empty(text))

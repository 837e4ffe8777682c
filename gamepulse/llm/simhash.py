"""Near-duplicate documents by SimHash: fingerprints, and groups of those that differ in a few bits.

Two fingerprints within ``d`` bits must be close in some part of their bits. Bits are grouped into parts by how
they go together, and each part gets its own number of bits that may differ, so that the expected number of
comparisons is least; the parts' numbers add up to ``d + 1 - parts``. Fingerprints that agree in a part, up to that
part's number of bits, are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import text_function, text_or_empty
from gamepulse.llm.components import connected_components
from gamepulse.session import work_dir

BITS = 64
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
TO_LOWER = bytes.maketrans(UPPER, LOWER)
hash_shingle = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint_of(text: str, words: int, block: int = 100_000) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words. A tie in a bit leaves it 0."""
    found = text.encode().translate(TO_LOWER).split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else iter([b" ".join(found)])
    ones, n = np.zeros(BITS, np.int64), 0
    while len(h := np.fromiter(map(hash_shingle, islice(shingles, block)), np.uint64)):
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(h)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, *, words: int = 3) -> Column:
    """SimHash of a text column over shingles of so many words; null texts have no words."""

    @text_function("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return simhash(text_or_empty(text))


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Splits the columns of a 0/1 matrix into parts of near-equal size, each of columns that go together."""
    x = bits - bits.mean(axis=0)
    spread = np.sqrt((x * x).sum(axis=0)) + 1e-9
    like = np.abs(x.T @ x / np.outer(spread, spread))
    left, out = list(range(bits.shape[1])), []
    for p in range(parts, 0, -1):
        seed = max(left, key=lambda i: like[i, left].sum())
        own = sorted(left, key=lambda i: (i != seed, -like[seed, i]))[:-(-len(left) // p)]
        out.append(sorted(own))
        left = [i for i in left if i not in own]
    return out


def plan_parts(sample: np.ndarray, n: int, distance: int) -> list[tuple[int, int]]:
    """(mask of a part's bits, bits that may differ in it) with the fewest expected keys and comparisons.

    ``sample`` holds some of the ``n`` distinct fingerprints. Any plan finds every pair within ``distance``; the
    sample only decides how much work that takes.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    half = len(sample) // 2
    others = sample[half:2 * half] ^ sample[:half]
    pairs = np.concatenate([np.roll(sample[half:2 * half], k) ^ sample[:half] for k in range(50)] or [others])
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        masks = [sum(1 << i for i in own) for own in group_bits(bits, parts)]
        # A key costs a shuffled row for each fingerprint, and some planning; a comparison costs 1.
        # plans[s]: cheapest choice for the parts so far whose numbers add up to s; -1 leaves a part out.
        plans: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for mask in masks:
            width = mask.bit_count()
            apart = np.bincount(np.bitwise_count(pairs & np.uint64(mask)), minlength=BITS + 1)
            share = np.maximum(np.cumsum(apart) / max(len(pairs), 1), 2.0 ** -width)
            step: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for s, (cost, chosen) in plans.items():
                for t in range(-1, min(distance, width) + 1):
                    more = 0.0 if t < 0 else (n + 100_000) * comb(width, t) * 20 + share[t] * n * n / 2
                    if s + t not in step or cost + more < step[s + t][0]:
                        step[s + t] = (cost + more, chosen + [(mask, t)] * (t >= 0))
            plans = step
        if (found := plans[distance + 1 - parts])[0] < best[0]:
            best = found
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _near(distance: int):
    """Links fingerprints of a key that differ in at most ``distance`` bits; rows come sorted by key."""

    def tree(x: np.ndarray) -> Iterator[np.ndarray]:
        """Links that join what is connected, one for each fingerprint at most."""
        left = x
        while len(left) > 1:
            front, left = left[:1], left[1:]
            while len(front) and len(left):
                near = np.full(len(left), -1)
                for i, f in enumerate(front):
                    near[np.bitwise_count(left ^ f) <= distance] = i
                yield np.stack([front[near[near >= 0]], left[near >= 0]], axis=1)
                front, left = left[near >= 0], left[near < 0]

    def links(keys: np.ndarray, x: np.ndarray) -> np.ndarray:
        if not len(keys):  # no key is complete yet
            return np.empty((0, 2), np.uint64)
        cut = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        sizes = np.diff(cut)
        out = [p for a, n in zip(cut[:-1][sizes > 16], sizes[sizes > 16]) for p in tree(x[a:a + n])]
        small = np.repeat(sizes <= 16, sizes)
        keys, x = keys[small], x[small]
        for k in range(1, int(sizes[sizes <= 16].max(initial=1))):
            near = (keys[k:] == keys[:-k]) & (np.bitwise_count(x[k:] ^ x[:-k]) <= distance)
            out.append(np.stack([x[:-k][near], x[k:][near]], axis=1))
        return np.concatenate(out) if out else np.empty((0, 2), np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, x = np.empty(0, np.int64), np.empty(0, np.uint64)
        for b in batches:
            keys, x = np.r_[keys, b["key"].to_numpy()], np.r_[x, b["fp"].to_numpy().view(np.uint64)]
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            yield pd.DataFrame(links(keys[:whole], x[:whole]).view(np.int64), columns=["a", "b"])
            keys, x = keys[whole:], x[whole:]
        yield pd.DataFrame(links(keys, x).view(np.int64), columns=["a", "b"])
    return run


def near_links(prints: DataFrame, *, distance: int = 3, sample: int = 20_000, block: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``distance`` bits, directly or in steps.

    The plan is fitted on at most ``sample`` fingerprints. Keys with over ``block`` fingerprints are dealt to several
    tasks, one for each two blocks of the key, so no task holds more than two blocks.
    """
    n = prints.count()
    some = np.array([r[0] for r in prints.orderBy(F.xxhash64("fp"), "fp").limit(sample).collect()], np.int64).view(np.uint64)
    keys = [F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(mask & ~sum(1 << i for i in free)))).alias("bits"))
            for k, (mask, free) in enumerate(
                (mask, free) for mask, t in plan_parts(some, n, distance)
                for free in combinations([i for i in range(BITS) if mask >> i & 1], t))]
    keyed = prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", F.xxhash64("k.part", "k.bits").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / block)).drop("n")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    dealt = keyed.join(sizes, "key").select("fp", "key", own.alias("own"), other.alias("other")).select("fp", F.when(
        (F.col("own") == 0) & (F.col("other") == 0), F.col("key")).otherwise(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"))
    return dealt.repartition("key").sortWithinPartitions("key").mapInPandas(_near(distance), "a long, b long")


def near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", words: int = 3,
                    distance: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for every row: its SimHash and the smallest id that it is linked to.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and so are all that links reach. Texts
    without words have fingerprint 0 and link like any other. Rows without id take the id of their group.
    """
    work_dir(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, words=words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(distinct.select("fp"), distance=distance)).toDF("fp", "root")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")).select("fp", "first", "root")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")

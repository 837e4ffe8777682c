"""Finding benchmark passages in training texts, also after small edits.

A seeded random walk copies one character a step and moves on or not, depending on that character (the CGK
embedding). Texts that differ by a few edits soon walk in step again, so edit distance becomes Hamming distance, and
a hash of a few sampled steps is often equal. Walks start at every word of a document and of every item: an item of
``n`` words gives its passage about ``n`` chances to be found. Each hit's window of the item's size is then checked by
exact edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import slices, text_function, text_or_empty

STEPS = 32  # of a walk; it covers about half as many characters
SAMPLED = (0, 3, 6, 9, 12, 15, 18, 21, 24, 27, 31)  # steps whose characters make the hash
WALKS = 3  # independent random walks
CELLS = 50_000  # in a column of the distance tables that are computed at a time
MATCHES = "array<struct<item_id:long,start:int,end:int,distance:int,similarity:double>>"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point up to U+FFFF: lower case for letters and digits, a blank for everything else."""
    low = [chr(c).lower() if chr(c).isalnum() else " " for c in range(0x10000)]
    return np.array([ord(c) if len(c) == 1 else ord(c[0]) for c in low], np.uint32)


def fold(text: str) -> np.ndarray:
    """A text's code points in lower case with blanks for punctuation; lengths stay, so places do too."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 0x10000, _folded()[np.minimum(codes, 0xFFFF)], codes)


def as_text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def word_starts(codes: np.ndarray) -> np.ndarray:
    full = codes != 32
    return np.flatnonzero(full & np.r_[True, ~full[:-1]])


def edit_matches(patterns: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of a pattern and a text, the smallest edit distance of the pattern to any part of the text, and
    where the first such part ends.

    Bit-parallel dynamic programming: one column of each distance table is held in bits, and the columns of all pairs
    lie side by side in two integers, with a spare bit after each to take carries.
    """
    n, sizes = len(patterns), np.array([len(p) for p in patterns])
    each, width = np.arange(n), int(sizes.max()) // 8 + 1  # bytes of a column
    letters, letter = np.unique(np.concatenate(patterns), return_inverse=True)
    place = np.concatenate([np.arange(m) for m in sizes])
    places = np.zeros((len(letters) + 1, n, width), np.uint8)  # of each letter; the last stands for all others
    np.bitwise_or.at(places, (letter, np.repeat(each, sizes), place // 8), (1 << place % 8).astype(np.uint8))
    ends_in = (sizes - 1) // 8
    last = np.zeros((n, width), np.uint8)
    last[each, ends_in] = 1 << (sizes - 1) % 8
    as_number = lambda bits: int.from_bytes(bits.tobytes(), "little")
    at_last = lambda x: np.frombuffer((x & last).to_bytes(n * width, "little"), np.uint8).reshape(n, width)[each, ends_in] > 0
    full, last = as_number(np.bitwise_or.reduce(places)), as_number(last)

    read = np.full((max(map(len, texts)), n), len(letters))
    for k, t in enumerate(texts):
        at = np.minimum(np.searchsorted(letters, t), len(letters) - 1)
        read[:len(t), k] = np.where(letters[at] == t, at, len(letters))
    up, down, score = full, 0, sizes.copy()
    best, ends = sizes.copy(), np.zeros(n, np.int64)
    for end, row in enumerate(read, 1):
        eq = as_number(places[row, each])
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if plus & last:
            score += at_last(plus)
        if minus & last:
            score -= at_last(minus)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        better = score < best
        best[better], ends[better] = score[better], end
    return best, ends


class PassageFinder:
    """Finds passages of a block of benchmark items, given as (item_id, text)."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, min_words: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (WALKS, STEPS, 256), dtype=np.int32)
        self.factors = rng.integers(1, 2**63, len(SAMPLED), dtype=np.uint64) | np.uint64(1)
        self.items, self.exact, hits = [], [], []
        for item_id, text in items:
            codes = fold(text)
            starts = word_starts(codes)
            if len(starts) < min_words:
                continue
            begin, end = starts[0], np.flatnonzero(codes != 32)[-1] + 1
            codes, starts = codes[begin:end], starts - begin
            if len(codes) < STEPS:  # a walk would leave the item
                self.exact.append((item_id, re.compile(" " + " +".join(map(re.escape, as_text(codes).split())) + " ")))
                continue
            hits += [(len(self.items), s) for s in starts[starts <= len(codes) - STEPS]]
            self.items.append((item_id, as_text(codes), int((1 - similarity) * len(codes))))
        self.codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for _, t, _ in self.items]
        self.tables = []
        if hits:
            owner, offset = np.array(hits, np.int64).T
            base = np.r_[0, np.cumsum([len(t) for _, t, _ in self.items])]
            codes = np.concatenate(self.codes)
            for w in range(WALKS):
                keys = self._walk(w, codes, base[owner] + offset, None)
                masks = []
                for k in keys:  # after each sampled step, which values can still become an item's hash
                    mask = np.zeros(1 << 20, bool)
                    mask[k >> np.uint64(44)] = True
                    masks.append(mask)
                order = np.argsort(keys[-1], kind="stable")
                self.tables.append((masks, keys[-1][order], owner[order], offset[order]))

    def _walk(self, w: int, codes: np.ndarray, starts: np.ndarray, masks: list[np.ndarray] | None):
        """Hashes after each sampled step; with masks only the starts that stay possible, and their last hash."""
        small = (codes ^ codes >> 8).astype(np.uint8)
        at, key, keys = starts.astype(np.int32), np.zeros(len(starts), np.uint64), []
        for step in range(STEPS):
            c = small[at]
            if step in SAMPLED:
                i = SAMPLED.index(step)
                key = (key + c + np.uint64(1)) * self.factors[i]
                key ^= key >> np.uint64(29)
                key *= np.uint64(0xBF58476D1CE4E5B9)
                if masks is None:
                    keys.append(key)
                else:
                    live = masks[i][key >> np.uint64(44)]
                    at, key, starts, c = at[live], key[live], starts[live], c[live]
            at = at + self.moves[w, step][c]
        return keys if masks is None else (starts, key)

    def _candidates(self, codes: np.ndarray) -> set[tuple[int, int]]:
        """(item, place in ``codes`` where the item would begin, to 16 characters)"""
        found: set[tuple[int, int]] = set()
        starts = word_starts(codes)
        padded = np.r_[codes, np.full(STEPS, 32, np.uint32)]
        for w, (masks, keys, owner, offset) in enumerate(self.tables):
            at, key = self._walk(w, padded, starts, masks)
            lo, hi = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            n = hi - lo
            row = np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.update(zip(owner[row].tolist(), ((np.repeat(at, n) - offset[row]) // 16).tolist()))
        return found

    def _distances(self, windows: list[tuple], coded: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(item, text, edit distance, end) for windows given as (item's length, item, text, begin, end)."""
        windows, done = sorted(windows), 0
        while done < len(windows):
            some = windows[done: done + max(CELLS // windows[done][0], 1)]
            done += len(some)
            found = edit_matches([self.codes[i] for _, i, *_ in some], [coded[k][a:b] for *_, k, a, b in some])
            for (_, i, k, a, _), distance, end in zip(some, *(x.tolist() for x in found)):
                yield i, k, distance, a + end

    def find(self, texts: list[str]) -> Iterator[list[tuple]]:
        """For each text the matches (item_id, start, end, distance, similarity), at most one for each item."""
        for part in slices(texts):
            coded = [fold(t) for t in part]
            ends = np.cumsum([len(c) + 1 for c in coded])
            codes = np.concatenate([x for c in coded for x in (c, np.array([32], np.uint32))])
            best: list[dict[int, tuple[int, int]]] = [{} for _ in part]  # item: distance and end
            spots = sorted(self._candidates(codes))
            # The middle of the window tells which text it lies in.
            middles = [min(max(s * 16 + len(self.items[i][1]) // 2, 0), len(codes) - 1) for i, s in spots]
            unsure = []
            for (i, spot), k in zip(spots, np.searchsorted(ends, middles, "right").tolist()):
                _, pattern, most = self.items[i]
                if best[k].get(i, (1,))[0] == 0:
                    continue
                own = int(ends[k]) - len(coded[k]) - 1
                a = max(spot * 16 - most - own, 0)
                b = spot * 16 + 16 + len(pattern) + most - own
                window = as_text(coded[k][a:b])
                if (at := window.find(pattern)) >= 0:
                    best[k][i] = (0, a + at + len(pattern))
                else:
                    unsure.append((len(pattern), i, k, a, b))
            for i, k, distance, end in self._distances(unsure, coded):
                if distance <= self.items[i][2]:
                    best[k][i] = min(best[k].get(i, (distance, end)), (distance, end))
            matches = [{self.items[i][0]: (self.items[i][0], max(end - len(self.items[i][1]), 0), end, distance,
                                           1 - distance / len(self.items[i][1]))
                        for i, (distance, end) in b.items()} for b in best]
            if self.exact:
                for found, c in zip(matches, coded):
                    text = f" {as_text(c)} "
                    for item_id, pattern in self.exact:
                        if m := pattern.search(text):
                            found[item_id] = (item_id, m.start(), m.end() - 2, 0, 1.0)
            yield from (sorted(m.values(), key=lambda x: (x[0] is not None, x)) for m in matches)


def _finder(items: list[tuple[int, str]], similarity: float, min_words: int):
    made: list[PassageFinder] = []

    @text_function(MATCHES)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not made:
            made.append(PassageFinder(items, similarity, min_words))
        names = ["item_id", "start", "end", "distance", "similarity"]
        for texts in batches:
            yield pd.Series([[dict(zip(names, m)) for m in found] for found in made[0].find(texts.tolist())], dtype=object)
    return find


def benchmark_matches(text: str | Column, benchmark: DataFrame, *, similarity: float = 0.8, min_words: int = 5,
                      block_chars: int = 4_000_000) -> Column:
    """The benchmark items found in each text, as an array of ``MATCHES``; empty for null texts.

    ``benchmark`` has ``item_id`` and ``text``. Case and punctuation don't count. A passage matches if its edit
    distance is at most ``1 - similarity`` of the item's length; ``end`` is where it ends, and ``start`` lies the item's
    length before that. Items under ``min_words`` words are too common to
    tell anything and match nothing; items under 32 characters match exactly. Items are sent to the tasks in blocks
    of about ``block_chars`` characters, each of which takes its own pass over the texts.
    """
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for r in benchmark.select(F.col("item_id").cast("long"), text_or_empty("text")).distinct().toLocalIterator():
        if size + len(r[1]) > block_chars and blocks[-1]:
            blocks.append([])
            size = 0
        blocks[-1].append((r[0], r[1]))
        size += len(r[1])
    column = text_or_empty(text)
    return F.concat(*(_finder(b, similarity, min_words)(column) for b in blocks))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """Adds ``matches`` (see ``benchmark_matches``) and ``leaked``, whether there are any."""
    return docs.withColumn("matches", benchmark_matches(text, benchmark, **options)).withColumn("leaked", F.size("matches") > 0)

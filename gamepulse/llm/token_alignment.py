"""Aligning the tokens of two tokenizers over the same texts, and how often two tokens stand for the same bytes.

Byte offsets where tokens of both tokenizers end cut a text into groups; all tokens of a group are linked. The
alignment walks many texts at once: one NumPy vector holds the places reached in each text, every step moves the
tokenizer that is behind, notes the cuts met, and texts that are through leave the vector.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import slices, text_function, text_or_empty
from gamepulse.llm.bpe import byte_symbols
from gamepulse.llm.token_counts import SPACE
from gamepulse.session import new_run_folder

# How byte-level vocabularies split a text before merging: English contractions, then letters, digits and other
# characters, each with one blank before them, then white space.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALIGNED = "a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"
LANE = 256  # tokens
PART = 1_000_000  # characters aligned at once


class ByteLevelEncoder:
    """A byte-level BPE vocabulary in a tokenizer JSON file. Special tokens in a text are plain text."""

    def __init__(self, spec: bytes):
        d = json.loads(spec)
        if (d["model"]["type"], d["normalizer"], d["pre_tokenizer"]["type"], d["pre_tokenizer"].get("use_regex", True),
                d["pre_tokenizer"]["add_prefix_space"]) != ("BPE", None, "ByteLevel", True, False):
            raise ValueError("the tokenizer file doesn't describe byte-level merges of unchanged text")
        byte = {c: b for b, c in enumerate(byte_symbols())}
        special = {t["content"] for t in d["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in d["model"]["vocab"].items() if t not in special}
        merged = [d["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in d["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of the merges")
        self.encoder = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for text, i in ranks.items():
            self.bytes[i] = text

    def encode(self, text: str) -> np.ndarray:
        return self.encoder.encode_to_numpy(" " + text, disallowed_special=())


class PieceEncoder:
    """A SentencePiece BPE model, which puts a blank before a text itself."""

    def __init__(self, model: bytes):
        self.encoder = enc = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(p[1:-1], 16)]) if enc.is_byte(i) else p.replace(SPACE, " ").encode()
                      for i, p in enumerate(map(enc.id_to_piece, range(enc.get_piece_size())))]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoder.encode(text), "<u4")


@lru_cache(maxsize=2)
def _encoders(spec: bytes, model: bytes) -> tuple[ByteLevelEncoder, PieceEncoder]:
    """One pair per Python worker, kept between tasks."""
    return ByteLevelEncoder(spec), PieceEncoder(model)


def _lanes(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first A tokens of texts and of later parts of long texts, which start at cuts about ``LANE`` tokens apart."""
    at = np.arange(LANE, len(a_ends), LANE)[:, None] + np.arange(16)
    at = np.minimum(at, len(a_ends) - 1)
    cut = b_ends[np.searchsorted(b_ends, a_ends[at])] == a_ends[at]
    first = at[np.arange(len(at)), cut.argmax(axis=1)][cut.any(axis=1)] + 1
    return np.unique(np.concatenate([starts, first[first < len(a_ends)]]))


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte offset where an A and a B token both end, how many A tokens and B tokens end there or before.

    The offsets ascend over all texts; ``starts`` has each text's first A token. Texts end in both at the same offset.
    """
    a = _lanes(a_ends, b_ends, starts)
    last = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), side="right")
    cuts = []
    while len(a):
        a_at, b_at = a_ends[a], b_ends[b]
        a = a + (a_at <= b_at)
        b = b + (b_at <= a_at)
        cut = a_at == b_at
        cuts.append((a[cut], b[cut]))
        live = a < last
        if not live.all():
            a, b, last = a[live], b[live], last[live]
    if not cuts:
        return np.zeros(0, int), np.zeros(0, int)
    a, b = (np.sort(np.concatenate(x)) for x in zip(*cuts))
    return a, b


class TokenBytes:
    """The bytes of a vocabulary's tokens."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array(list(map(len, tokens)))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray, data: bytes) -> bool:
        """Whether the tokens' bytes, one after the other, are ``data``."""
        sizes = self.sizes[ids]
        if sizes.sum() != len(data):
            return False
        at = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(data))
        return bool((self.data[at] == np.frombuffer(data, np.uint8)).all())


class Aligner:
    """Encodes texts with both tokenizers and cuts the tokens into groups."""

    def __init__(self, spec: bytes, model: bytes):
        self.a, self.b = _encoders(spec, model)
        self.a_bytes, self.b_bytes = TokenBytes(self.a.bytes), TokenBytes(self.b.bytes)

    def align(self, texts: list[str]) -> Iterator[tuple[bytes, bytes, bytes, bytes]]:
        """For each text its A ids and B ids, and how many of each every group has; all empty if the tokens' bytes
        aren't the text's with a blank before it."""
        none = np.zeros(0, "<u4")
        pairs = []
        for t in texts:
            a, b = (self.a.encode(t), self.b.encode(t)) if t else (none, none)
            data = b" " + t.encode()
            pairs.append((a, b) if self.a_bytes.spell(a, data) and self.b_bytes.spell(b, data) else (none, none))
        a_ids, b_ids = (np.concatenate(x) for x in zip(*pairs))
        a_to = np.cumsum([len(a) for a, _ in pairs])
        starts = np.r_[0, a_to[:-1]]
        a_cuts, b_cuts = common_cuts(np.cumsum(self.a_bytes.sizes[a_ids]), np.cumsum(self.b_bytes.sizes[b_ids]),
                                     starts[starts < a_to])
        a_sizes, b_sizes = (np.diff(c, prepend=0).astype("<u4") for c in (a_cuts, b_cuts))
        at = np.searchsorted(a_cuts, np.r_[0, a_to], side="right").tolist()
        for (a, b), i, j in zip(pairs, at, at[1:]):
            yield a.tobytes(), b.tobytes(), a_sizes[i:j].tobytes(), b_sizes[i:j].tobytes()


def _read(*paths: str) -> list[bytes]:
    files = []
    for path in paths:
        with open(path, "rb") as f:
            files.append(f.read())
    Aligner(*files)  # unsuited files fail here rather than in a task
    return files


def align_tokens(text: str | Column, byte_level_path: str, piece_path: str) -> Column:
    """A struct of ``a_ids``, ``b_ids`` and the groups' sizes in tokens, ``a_sizes`` and ``b_sizes``.

    A is the byte-level tokenizer JSON file, given a blank and the text, B the SentencePiece model, which adds the
    blank itself. All four are binary: little-endian unsigned 32-bit integers. Null and empty texts have no tokens,
    nor have texts that a tokenizer changes. The driver reads both files and ships them with the job.
    """
    files = _read(byte_level_path, piece_path)

    @text_function(ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files)
        for texts in batches:
            for part in slices(texts.tolist(), PART):  # results leave slice by slice
                yield pd.DataFrame(list(aligner.align(part)), columns=[c.split()[0] for c in ALIGNED.split(", ")])

    return align(text_or_empty(text))


def linked_pairs(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of linked ids, as ``a << 32 | b`` in ascending order, and how often each is linked."""
    a_group, b_group = (np.repeat(np.arange(len(s)), s) for s in (a_sizes, b_sizes))
    a_times, b_times = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
    if len(a_sizes) and (a_sizes * b_sizes).max() > 1000:  # ids that a large group repeats are paired once
        (a, a_group, a_times), (b, b_group, b_times) = _merged(a, a_group), _merged(b, b_group)
        a_sizes, b_sizes = (np.bincount(g, minlength=len(a_sizes)) for g in (a_group, b_group))
    partners = b_sizes[a_group]
    left = np.repeat(np.arange(len(a)), partners)
    first = (np.cumsum(b_sizes) - b_sizes)[a_group]
    right = np.repeat(first - np.cumsum(partners) + partners, partners) + np.arange(len(left))
    keys, at = np.unique(a[left].astype(np.int64) << 32 | b[right], return_inverse=True)
    return keys, np.bincount(at, weights=a_times[left] * b_times[right], minlength=len(keys)).astype(np.int64)


def _merged(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, times = np.unique(group.astype(np.int64) << 32 | ids, return_counts=True)
    return keys & 0xFFFFFFFF, keys >> 32, times


def written_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``: decimal ids of A and B, in order."""
    if not len(a):
        return b""
    from_a = np.repeat(np.tile([True, False], len(a_sizes)), np.stack([a_sizes, b_sizes], axis=1).ravel())
    ids, mark = np.empty(len(from_a), np.int64), np.full(len(from_a), ord(","), np.uint8)
    ids[from_a], ids[~from_a] = a, b
    ends = np.cumsum(np.stack([a_sizes, b_sizes], axis=1).ravel()) - 1
    mark[ends[::2]], mark[ends[1::2]] = ord("|"), ord(";")
    digits = _digits(len(str(int(ids.max()))))
    out = np.column_stack([digits[ids], mark]).ravel()
    return out[out > 0][:-1].tobytes()


@lru_cache(maxsize=None)
def _digits(width: int) -> np.ndarray:
    """The decimal characters of all numbers of at most ``width`` digits, right-aligned after zero bytes."""
    n = np.arange(10 ** width)[:, None]
    place = 10 ** np.arange(width)[::-1]
    return np.where((n >= place) | (place == 1), n // place % 10 + ord("0"), 0).astype(np.uint8)


SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def summarise(text: str | Column, byte_level_path: str, piece_path: str) -> Column:
    """What the alignment of each text holds, as a struct, without passing on its tokens: numbers of tokens, groups and
    links, the SHA-256 of the written groups (empty without tokens), and the distinct linked pairs with how often each
    is linked (64-bit integers). Texts are read as in ``align_tokens``."""
    files = _read(byte_level_path, piece_path)

    def one(row: tuple) -> tuple:
        a, b, a_sizes, b_sizes = (np.frombuffer(x, "<u4").astype(np.int64) for x in row)
        keys, times = linked_pairs(a, b, a_sizes, b_sizes)
        digest = hashlib.sha256(written_groups(a, b, a_sizes, b_sizes)).hexdigest() if len(a) else ""
        return len(a), len(b), len(a_sizes), int((a_sizes * b_sizes).sum()), digest, keys.tobytes(), times.tobytes()

    @text_function(SUMMARY)
    def summary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files)
        for texts in batches:
            for part in slices(texts.tolist(), PART):
                yield pd.DataFrame(list(map(one, aligner.align(part))), columns=[c.split()[0] for c in SUMMARY.split(", ")])

    return summary(text_or_empty(text))


def count_pairs(found: DataFrame) -> DataFrame:
    """(pair, a, n_docs, best): in how many rows of ``found`` each pair is linked, and whether no pair of its A id
    is linked in more."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            pair, n = np.unique(np.frombuffer(b"".join(rows["pairs"]), np.int64), return_counts=True)
            yield pd.DataFrame({"pair": pair, "n": n})

    counts = (found.select("pairs").mapInPandas(count, "pair long, n long").groupBy("pair")
              .agg(F.sum("n").alias("n_docs")).withColumn("a", F.shiftright("pair", 32)).checkpoint())
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))  # a row for each id of the vocabulary at most
    return counts.join(F.broadcast(most), "a").select("pair", "a", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def link_support(docs: DataFrame, byte_level_path: str, piece_path: str, *, text: str = "text",
                 max_frequent: int = 500_000) -> DataFrame:
    """Adds what ``summarise`` tells of each text's alignment, but for the pairs, and how common its links are.

    ``count_sum`` adds up, over all links, how many documents hold a link of the same ids; ``n_best`` counts the links
    whose ids no other partner of the A id beats. Columns of these names are replaced, all other columns stay, and so
    do repeated rows. Texts without tokens have zeros and an empty digest.

    Pairs in most documents would make hot keys in a join. So the ``max_frequent`` most frequent ones are looked up in
    arrays shipped to the tasks, and only the rarer ones, each in few documents, are joined.
    """
    spark, row = docs.sparkSession, "row of the text"
    folder = new_run_folder(spark, "alignment")
    names = [c.split()[0] for c in SUMMARY.split(", ")]
    own = [c for c in docs.columns if c not in [*names, "n_best", "count_sum"]]
    texts = docs.withColumns({row: F.monotonically_increasing_id(), "found": summarise(text, byte_level_path, piece_path)})
    (texts.select(row, F.struct(*own).alias("own"), "found.*")
     .write.parquet(f"{folder}/texts"))
    found = spark.read.parquet(f"{folder}/texts")
    count_pairs(found).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    known = frequent_pairs(pairs, max_frequent)

    @text_function("n_best long, count_sum long, rare array<struct<pair: long, times: long>>")
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, n_docs, best = known.value
        for rows in batches:
            out = []
            for keys, times in zip(rows["pairs"], rows["times"]):
                keys, times = np.frombuffer(keys, np.int64), np.frombuffer(times, np.int64)
                at = np.minimum(np.searchsorted(pair, keys), len(pair) - 1)
                hit = pair[at] == keys if len(pair) else np.zeros(len(keys), bool)
                at, n = at[hit], times[hit]
                out.append((int(n[best[at]].sum()), int((n * n_docs[at]).sum()),
                            [{"pair": k, "times": t} for k, t in zip(keys[~hit].tolist(), times[~hit].tolist())]))
            yield pd.DataFrame(out, columns=["n_best", "count_sum", "rare"])

    (found.withColumn("links", look_up(F.struct("pairs", "times"))).drop("pairs", "times")
     .write.parquet(f"{folder}/looked_up"))
    looked_up = spark.read.parquet(f"{folder}/looked_up")
    rare = (looked_up.select(row, F.explode("links.rare").alias("r")).select(row, "r.*").join(pairs, "pair").groupBy(row)
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")))
    total = {c: (F.col(f"links.{c}") + F.coalesce(rare[c], F.lit(0))).alias(c) for c in ("n_best", "count_sum")}
    return looked_up.join(rare, row, "left").select("own.*", *names[:-2], *total.values())


def frequent_pairs(pairs: DataFrame, most: int) -> Broadcast:
    """The most frequent pairs in ascending order with their counts and whether they are best, as arrays for tasks.

    Pairs are taken down to a count beyond which there are no more than ``most``.
    """
    by_count = pairs.groupBy("n_docs").count().orderBy(F.desc("n_docs")).toPandas()
    enough = by_count["n_docs"][by_count["count"].cumsum() <= most]
    rows = (pairs.where(F.col("n_docs") >= int(enough.min())) if len(enough) else pairs.limit(0)).select("pair", "n_docs", "best")
    rows = rows.toPandas().sort_values("pair")
    return pairs.sparkSession.sparkContext.broadcast(
        (rows["pair"].to_numpy(np.int64), rows["n_docs"].to_numpy(np.int64), rows["best"].to_numpy(bool)))

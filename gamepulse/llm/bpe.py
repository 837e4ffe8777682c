"""Byte-pair encoding and decoding of whole texts with a tokenizer file whose words end in a suffix.

Words are merged in batches: the symbols of all words lie in one flat array, the rank of each adjacent pair
comes from a binary search over the sorted pair keys, and each round merges every word's lowest-ranked pair.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from tokenizers import Regex, normalizers, pre_tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import slices, text_function, text_or_empty

NO_RANK = np.iinfo(np.int64).max
NORMAL = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


class MergeRules:
    """Merge rules in rank order as arrays: the pair (left, right) becomes ``merged``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, n_symbols: int):
        keys = self._key(left, right)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], merged
        # If a symbol only enters pairs of higher rank than the rules that make it, a merge never brings up a
        # pair that should have gone before the word's other equal pairs, so these can merge in one round.
        made = np.full(n_symbols, -1)
        np.maximum.at(made, merged, np.arange(len(merged)))
        self.all_at_once = bool((np.arange(len(merged)) > np.maximum(made[left], made[right])).all())

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges words given as one array of symbols and their lengths (1 or more); returns the same form."""
        n_words = len(lengths)
        word = np.repeat(np.arange(n_words), lengths)
        rank = np.full(len(symbols), NO_RANK)  # of the pair that begins at each symbol
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.rank(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            live = best != NO_RANK
            if not live.all():
                done.append((word[~live], symbols[~live]))
                word, symbols, rank, best = word[live], symbols[live], rank[live], best[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            first_of_word = np.r_[True, word[at[1:]] != word[at[:-1]]]
            if self.all_at_once:
                # In a run of one repeated symbol every second pair overlaps the one before it.
                run = np.r_[True, at[1:] != at[:-1] + 1] | first_of_word
                n = np.arange(len(at))
                at = at[(n - np.maximum.accumulate(np.where(run, n, 0))) % 2 == 0]
            else:
                at = at[first_of_word]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            word, symbols, rank = word[keep], symbols[keep], rank[keep]
            at -= np.arange(len(at))  # where the merged symbols are now
            changed = np.r_[at, np.maximum(at - 1, 0)]
            rank[changed] = NO_RANK
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.rank(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, lengths
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=n_words)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: visible Latin-1
    characters stand for themselves, the others take the characters from U+0100 on in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class WordTokenizer:
    """Encodes and decodes with a tokenizer JSON file: NFC, lower case, a split pattern, then byte-level BPE."""

    def __init__(self, spec: str, max_known: int = 100_000):
        d = json.loads(spec)
        model, steps = d["model"], [x["type"] for x in d["normalizer"]["normalizers"]]
        split, level = d["pre_tokenizer"]["pretokenizers"]
        if (model["type"], steps, split["behavior"], split["invert"], level["type"], d["decoder"]) != (
                "BPE", ["NFC", "Replace", "Lowercase"], "Removed", True, "ByteLevel", None):
            raise ValueError("the tokenizer file doesn't describe lower-case words with byte-level merges")
        pattern = r"\n|" + split["pattern"]["Regex"]
        self.pattern, self.splitter = regex.compile(pattern), pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                   if self.special else "(?!)")
        self.strings = np.array([None] * (max([*vocab.values(), *self.special.values()]) + 1), object)
        for text, i in [*vocab.items(), *self.special.items()]:
            self.strings[i] = text
        self.byte = np.array([vocab[c] for c in byte_symbols()])
        self.last_byte = np.array([vocab[c + end] for c in byte_symbols()])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rules = MergeRules(*(np.array([vocab[x] for x in xs]) for xs in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])), len(self.strings))
        self.known: dict[bytes, bytes] = {}
        self.max_known = max_known

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Token ids of chunks that hold no line end and no special token."""
        text = NORMAL.normalize_str("\n".join(chunks))
        # Letters of newer Unicode versions than the tokenizer library's are no letters to it: ask it beyond Greek
        # and Cyrillic, where such characters occur.
        found = self.pattern.findall(text) if max(text, default="") < "\u0530" else [
            w for w, _ in self.splitter.pre_tokenize_str(text)]
        words = [w.encode() for w in found]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = self.byte[data], np.cumsum(lengths) - 1
        symbols[ends] = self.last_byte[data[ends]]
        breaks = np.flatnonzero(data[ends] == ord("\n"))
        ids, lengths = self.rules.merge(symbols, lengths)
        ends = np.r_[np.cumsum(lengths)[breaks], len(ids) + 1].tolist()  # one past each line end
        ids = ids.astype("<u4").tobytes()
        return [ids[4 * a: 4 * (b - 1)] for a, b in zip([0, *ends], ends)]

    def _learn(self, chunks: list[bytes]) -> None:
        """Adds the token ids of chunks between white space to ``known``."""
        texts = [c.decode() for c in chunks]
        special = [self.specials.search(t) is not None for t in texts] if self.specials.search("\n".join(texts)) else []
        self.known.update(zip(chunks, self._encode([" " if s else t for t, s in zip(texts, special)] if special else texts)))
        for chunk, text, s in zip(chunks, texts, special):
            if s:
                parts = self.specials.split(text)
                parts[::2] = self._encode(parts[::2])
                parts[1::2] = [np.array([self.special[p]], "<u4").tobytes() for p in parts[1::2]]
                self.known[chunk] = b"".join(parts)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        known = self.known
        for part in slices(texts):
            # No word crosses ASCII white space, so texts are put together from chunks met before.
            rows = [t.encode().split() for t in part]
            if len(known) > self.max_known:
                known.clear()
            if new := {c for r in rows for c in r if c not in known}:
                self._learn(list(new))
            yield from (b"".join(map(known.__getitem__, r)) for r in rows)

    def decode(self, ids: bytes) -> str:
        """The tokens' strings joined by blanks, special tokens included."""
        return " ".join(self.strings[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> WordTokenizer:
    """One per Python worker, kept between tasks."""
    return WordTokenizer(spec)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def decode(ids: str | Column, tokenizer_path: str) -> Column:
    """The text of a column of token ids in the form of ``encode_documents``; null ids decode as empty."""
    spec = _read(tokenizer_path)

    @text_function("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(spec)
        for rows in batches:
            yield pd.Series([tokenizer.decode(b) for b in rows], dtype=object)

    return text(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.lit(b"")))


def encode_documents(docs: DataFrame, tokenizer_path: str, *, text: str = "text") -> DataFrame:
    """Adds ``token_ids``, ``n_tokens`` and ``decoded``, the text that the ids decode to.

    Token ids are binary: little-endian unsigned 32-bit integers, without added special tokens; null texts encode as
    empty. The driver reads the file and ships it with the job. Columns of these names are replaced, all others stay.
    """
    spec = _read(tokenizer_path)

    @text_function("token_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(spec)
        for texts in batches:
            for part in slices(texts.tolist(), 500_000):  # results leave slice by slice
                ids = list(tokenizer.encode(part))
                yield pd.DataFrame({"token_ids": ids, "decoded": list(map(tokenizer.decode, ids))}, dtype=object)

    return (docs.withColumn("encoded text", encode(text_or_empty(text)))
            .withColumns({"token_ids": F.col("encoded text.token_ids"), "decoded": F.col("encoded text.decoded"),
                          "n_tokens": (F.octet_length("encoded text.token_ids") / 4).cast("long")}).drop("encoded text"))

"""Token counts of a SentencePiece BPE vocabulary, with a shortcut for words that are one token.

No vocabulary string holds a space after another character, or a line end. So a text can be cut before each
run of spaces and around each line end without changing any merge, and its count is the sum over the cuts
(pre-tokens). Which vocabulary strings encode alone as one token is worked out once, before the job starts;
pre-tokens among them are counted by a dictionary look-up, and only the others are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import text_function, text_or_empty

SPACE = "▁"  # how the vocabulary writes a space
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")


class PreTokenCounts(dict):
    """Tokens per pre-token: the whole tokens from the start, others merged when first seen.

    At most ``max_merged`` merged pre-tokens are remembered; beyond that they are merged each time.
    """

    def __init__(self, model: bytes, whole: dict[str, int], max_merged: int = 300_000):
        super().__init__(whole)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit = len(whole) + max_merged
        self.lead = len(self.encoder.encode("\n"))

    def merged(self, pre_token: str) -> int:
        # The line end in front never merges and keeps the encoder's own leading space away from the pre-token.
        return len(self.encoder.encode("\n" + pre_token)) - self.lead

    def __missing__(self, pre_token: str) -> int:
        n = self.merged(pre_token)
        if len(self) < self.limit:
            self[pre_token] = n
        return n

    def text(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, PRE_TOKEN.findall(" " + text.replace(SPACE, " "))))


@lru_cache(maxsize=2)
def whole_tokens(model: bytes) -> dict[str, int]:
    """The vocabulary strings that, alone, encode as one token. Fails for vocabularies that the cuts don't suit."""
    counts = PreTokenCounts(model, {})
    enc = counts.encoder
    pieces = [enc.id_to_piece(i) for i in range(enc.get_piece_size())
              if not (enc.is_control(i) or enc.is_unknown(i) or enc.is_byte(i) or enc.is_unused(i))]
    odd = "a  \n\tBＡ "
    if enc.normalize(odd) != SPACE + odd.replace(" ", SPACE) or any(
            "\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("the vocabulary must keep texts as they are and hold no string across words or lines")
    texts = [p.replace(SPACE, " ") for p in pieces]
    return {t: 1 for t in texts if counts.merged(t) == 1}


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PreTokenCounts:
    """One per Python worker, kept between tasks."""
    return PreTokenCounts(model, whole_tokens(model))


def token_count(text: str | Column, model_path: str) -> Column:
    """Tokens of a text column as the SentencePiece model at ``model_path`` encodes it, without special tokens.

    Null and empty texts have 0 tokens. The driver reads the model file and ships it with the job.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    whole_tokens(model)  # an unsuited model fails here rather than in a task

    @text_function("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model)
        for texts in batches:
            yield pd.Series([counter.text(t) for t in texts], dtype="int64")

    return count(text_or_empty(text))


def count_tokens(docs: DataFrame, model_path: str, *, text: str = "text", limit: int = 4096) -> DataFrame:
    """Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than a context of ``limit``).

    Columns of these names are replaced; all other columns stay. Null texts count as empty.
    """
    return (docs.withColumns({"n_bytes": F.octet_length(text_or_empty(text)).cast("long"),
                              "n_tokens": token_count(text, model_path)})
            .withColumn("over_limit", F.col("n_tokens") > limit))

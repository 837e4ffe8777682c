"""Removing lines that many documents repeat, such as menus and licence notices.

Each line's hash is range-partitioned together with its document and sorted by hash, document and position, so one
pass over the sorted rows meets a line's first occurrence before its repeats. The result is the places of the lines
that go, for each document that loses any; texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import text_function, text_or_empty
from gamepulse.session import work_dir

BLANK = " \t\n\r\x0b\x0c"
LINE = ["h1", "h2"]  # two 64-bit hashes of a line's key


def line_key(line: Column) -> Column:
    """The line without ASCII white space around it and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANK)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _repeats(min_docs: int):
    """A pass over rows (h1, h2, doc_id, version, pos) sorted by line, then from the largest document down.

    Yields the rows to drop. A partition can begin or end inside the rows of a line; such rows carry the line's hash,
    with one more row (no position) that counts its documents here, and are settled over all partitions later.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        line, doc, n, top = None, None, 0, None  # the line at hand, its last document, how many, the largest one
        first, waiting, out = True, [], []
        for b in batches:
            for h1, h2, d, version, pos in zip(*(b[c].tolist() for c in (*LINE, "doc_id", "version", "pos"))):
                if (h1, h2) != line:
                    if first and line:
                        out.append((*line, top, None, None, n))
                    first, line, doc, n, top, waiting = line is None, (h1, h2), None, 0, d, []
                if d != doc:
                    doc, n = d, n + 1
                    if not first and n == min_docs:
                        out += [(None, None, *x, None) for x in waiting]
                        waiting = []
                if first:
                    out.append((h1, h2, d, version, pos, None))
                elif n >= min_docs:
                    out.append((None, None, d, version, pos, None))
                elif n > 1:
                    waiting.append((d, version, pos))
            if out:
                yield pd.DataFrame(out, columns=[*LINE, "doc_id", "version", "pos", "n_docs"], dtype=object)
                out = []
        if line:
            out = [(*line, *x, None) for x in waiting] + [(*line, top, None, None, n)]
            yield pd.DataFrame(out, columns=[*LINE, "doc_id", "version", "pos", "n_docs"], dtype=object)
    return run


def dropped_lines(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", min_chars: int = 20,
                  min_docs: int = 3) -> DataFrame:
    """(doc_id, version, positions) for each document that loses lines; positions count from 0.

    A line with a key of ``min_chars`` characters that ``min_docs`` or more documents hold stays only in the
    largest ``doc_id`` that holds it. Rows of one id are one document; ``version`` is the text's hash and tells
    them apart. Rows without id take no part.
    """
    work_dir(docs.sparkSession)
    lines = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"),
        F.posexplode(F.transform(F.split(text, "\n"), line_key)).alias("pos", "key")).where(F.length("key") >= min_chars)
    order = [*LINE, F.desc("doc_id")]
    rows = lines.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "pos")
    seen = (rows.repartitionByRange(*order).sortWithinPartitions(*order, "version", "pos")
            .mapInPandas(_repeats(min_docs), "h1 long, h2 long, doc_id long, version long, pos int, n_docs long").checkpoint())
    # At most two lines of each partition are open, so their totals are few rows.
    totals = seen.where("n_docs is not null").groupBy(*LINE).agg(F.sum("n_docs").alias("total"), F.max("doc_id").alias("top"))
    settled = (seen.where("h1 is not null and n_docs is null").join(F.broadcast(totals), LINE)
               .where((F.col("total") >= min_docs) & (F.col("doc_id") < F.col("top"))))
    dropped = seen.where("h1 is null").select("doc_id", "version", "pos").unionByName(settled.select("doc_id", "version", "pos"))
    return dropped.groupBy("doc_id", "version").agg(F.collect_set("pos").alias("positions"))


def _without(text: str, positions: np.ndarray) -> str:
    gone = set(positions.tolist())
    return "\n".join([x for i, x in enumerate(text.split("\n")) if i not in gone])


def drop_repeated_lines(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """Adds ``kept_text`` (the lines that stay, joined by line ends), ``n_lines`` and ``n_dropped``.

    See ``dropped_lines`` for the rule. A null text reads as one empty line. Columns of these names are replaced.
    """
    gone = dropped_lines(docs, text=text, doc_id=doc_id, min_chars=min_chars, min_docs=min_docs)
    gone = gone.toDF("dropped id", "dropped version", "dropped lines")

    @text_function("string")
    def kept(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _without(t, p) for t, p in zip(texts, dropped)], dtype=object)

    joined = docs.join(gone, (F.col(doc_id) == F.col("dropped id")) & (F.xxhash64(text) == F.col("dropped version")), "left")
    cut = kept(F.when(F.col("dropped lines").isNotNull(), F.col(text)), "dropped lines")  # other texts aren't sent to Python
    return joined.withColumns({
        "kept_text": F.coalesce(cut, text_or_empty(text)),
        "n_lines": F.size(F.split(text_or_empty(text), "\n")).cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped lines").cast("long"), F.lit(0)),
    }).drop("dropped id", "dropped version", "dropped lines")

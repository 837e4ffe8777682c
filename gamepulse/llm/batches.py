"""Helpers shared by the text functions that run in Python inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col: str | Column) -> Column:
    """A text column whose nulls read as the empty text."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def slices(texts: list[str], max_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive slices of about ``max_chars`` characters, so that working memory doesn't depend on how
    many rows a batch holds. A longer text is a slice of its own."""
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > max_chars:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def text_function(returns: str) -> Callable:
    """Decorates a function over batches of texts as a pandas UDF that runs once a row, however often the plan uses
    its column: Spark repeats a deterministic one in filters that it derives."""
    return lambda f: F.pandas_udf(f, returns).asNondeterministic()

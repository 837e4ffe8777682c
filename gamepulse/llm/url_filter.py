"""Blocking crawled pages by host and path rules and by a list of URLs.

A Bloom filter of the listed URLs, small enough to broadcast whatever the list's length, lets most pages pass
without a join. Only possible hits are joined with the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = ("m0", "m1", "m2", "m3")  # the 64-bit words of a filter block


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of one page: no scheme, ``www.``, last slash, fragment or tracking parameter, and the
    other parameters in order. Null if there is no host."""
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|ref|fbclid|gclid)(=|$)")))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), tail))


def _filter_bits(url: Column, blocks: int) -> list[Column]:
    """The URL's block and, in each of the block's words, the two bits that stand for it."""
    h, bits = F.xxhash64(url), F.xxhash64(F.lit(1), url)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"),
                                    F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    return [F.pmod(h, F.lit(blocks)).alias("block"), *(bit(2 * i).bitwiseOR(bit(2 * i + 1)).alias(w) for i, w in enumerate(WORDS))]


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], *, blocks: int = 1 << 17) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to pages with a ``url``.

    The longest fitting rule decides. Without one, a page is blocked if the list (column ``url``) has its URL in
    any spelling. Null URLs and URLs without host are allowed. The filter holds at most ``blocks`` rows of 40 bytes;
    a longer list only lets more pages through to the join. Columns of these names are replaced, the others stay.
    """
    listed = listed.select(canonical_url(F.col("url")).alias("listed url")).where("`listed url` is not null").distinct()
    bloom = (listed.select(*_filter_bits(F.col("listed url"), blocks))
             .groupBy("block").agg(*(F.bit_or(w).alias(f"all {w}") for w in WORDS)).withColumnRenamed("block", "listed block"))
    url, names = F.col("url"), [f"{r.host}{r.path}" for r in rules]
    order = sorted(range(len(rules)), key=lambda i: -len(names[i]))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    pick = lambda values: F.coalesce(*(F.when(rules[i].fits(F.col("host"), F.col("path")), values[i]) for i in order), F.lit(None).cast("string"))
    judged = pages.withColumns({"rule": pick(names), "verdict": pick([r.verdict for r in rules])})

    own = [F.col(c) for c in judged.columns]
    open_ = judged.withColumn("canonical url", F.when(F.col("verdict").isNull(), canonical_url(url)))
    block, *bits = _filter_bits(F.col("canonical url"), blocks)
    hit = F.lit(True)
    for w, b in zip(WORDS, bits):
        hit &= F.col(f"all {w}").bitwiseAND(b) == b
    tried = open_.withColumn("page block", F.when(F.col("canonical url").isNotNull(), block)).join(
        F.broadcast(bloom), F.col("page block") == F.col("listed block"), "left").withColumn("possible", F.coalesce(hit, F.lit(False)))
    passed = tried.where(~F.col("possible")).select(*own)
    found = tried.where("possible").join(listed, F.col("canonical url") == F.col("listed url"), "left").select(
        *own[:-1], F.when(F.col("listed url").isNotNull(), "block").alias("verdict"))
    return passed.unionByName(found).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))

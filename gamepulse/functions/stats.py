"""Aggregate expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def votes(likes: Column | str = "likes", dislikes: Column | str = "dislikes") -> Column:
    """likes + dislikes, widened so the sum cannot overflow."""
    return _c(likes).cast("bigint") + _c(dislikes).cast("bigint")


def row_like_ratio(likes="likes", dislikes="dislikes", voteless=None) -> Column:
    """Per-row likes / (likes + dislikes); rows without votes give ``voteless``."""
    v = votes(likes, dislikes)
    return F.when(v > 0, _c(likes).cast("double") / v).otherwise(
        F.lit(voteless).cast("double") if voteless is not None else F.lit(None).cast("double"))


def exact_quantile(col: Column | str, q: float) -> Column:
    """Exact quantile with linear interpolation between closest ranks."""
    return F.percentile(col, q)


def safe_ratio(num: Column, den: Column, default: float) -> Column:
    """num / den, or ``default`` when the denominator is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(num, F.when(den != 0, den)), F.lit(float(default)))


def banded_quantiles(df, columns: list[str], q: float, *, accuracy: int = 100000) -> dict[str, float | None]:
    """Exact quantiles (linear interpolation between closest ranks, NULLs ignored) without one big buffer.

    ``percentile`` keeps a value -> count map of the whole column in one final
    task. Here an approximate quantile with rank error at most n / accuracy
    bounds a band of values around the two wanted ranks; only the band's
    distinct values are ranked (per column, in Spark), with the count of
    values below the band as their offset. The band holds about
    4 * n / accuracy values whatever the table's size. A column whose ranks
    are not inside its band, or that holds NaN, takes the plain exact
    aggregate instead, so the answer is always exact.
    """
    import math

    counts = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
                    *[F.count_if(F.isnan(c)).alias(f"nan{i}") for i, c in enumerate(columns)]).first()
    out: dict[str, float | None] = {}
    plans = {}
    for i, c in enumerate(columns):
        n, nans = counts[f"n{i}"], counts[f"nan{i}"]
        if n == 0:
            out[c] = None
            continue
        if nans:
            continue
        pos = q * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        err = math.ceil(n / accuracy) + 1
        plans[c] = (n, pos, lo, hi, max(0.0, (lo - 2 * err) / n), min(1.0, (hi + 2 * err) / n))
    if plans:
        edges = df.agg(*[F.percentile_approx(F.col(c).cast("double"), F.array(F.lit(p[4]), F.lit(p[5])), accuracy)
                         .alias(c) for c, p in plans.items()]).first()
        bands = {c: (float(edges[c][0]), float(edges[c][1])) for c in plans}
        below = df.agg(*[F.count_if(F.col(c).cast("double") < F.lit(bands[c][0])).alias(c) for c in plans]).first()
        long = df.select(F.explode(F.array(*[
            F.when(F.col(c).cast("double").between(bands[c][0], bands[c][1]),
                   F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")))
            for c in plans])).alias("r")).where(F.col("r").isNotNull()).select("r.name", "r.value")
        grouped = long.groupBy("name", "value").agg(F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = grouped.withColumn("upto", F.sum("k").over(w))
        offsets = F.create_map(*[x for c in plans for x in (F.lit(c), F.lit(int(below[c])))])
        targets = F.create_map(*[x for c in plans for x in (F.lit(c), F.array(F.lit(plans[c][2]), F.lit(plans[c][3])))])
        ranked = ranked.withColumn("first", offsets[F.col("name")] + F.col("upto") - F.col("k")).withColumn(
            "last", offsets[F.col("name")] + F.col("upto") - 1)
        hits = ranked.where((F.col("first") <= F.element_at(targets[F.col("name")], 1))
                            & (F.col("last") >= F.element_at(targets[F.col("name")], 1))
                            | (F.col("first") <= F.element_at(targets[F.col("name")], 2))
                            & (F.col("last") >= F.element_at(targets[F.col("name")], 2)))
        found: dict[str, dict[int, float]] = {}
        for r in hits.select("name", "value", "first", "last").collect():
            n, pos, lo, hi = plans[r["name"]][:4]
            for rank in (lo, hi):
                if r["first"] <= rank <= r["last"]:
                    found.setdefault(r["name"], {})[rank] = r["value"]
        for c, (n, pos, lo, hi, _, _) in plans.items():
            f = found.get(c, {})
            if lo in f and hi in f and int(below[c]) <= lo:
                out[c] = f[lo] + (pos - lo) * (f[hi] - f[lo])
    rest = [c for c in columns if c not in out]
    if rest:
        exact = df.agg(*[F.percentile(F.col(c), q).alias(c) for c in rest]).first()
        out.update({c: (float(exact[c]) if exact[c] is not None else None) for c in rest})
    return out


def grouped_quantile(df: DataFrame, keys: list[str], column: str, q: float, name: str, *, accuracy: int = 100_000) -> DataFrame:
    """(keys, ``name``): each group's exact quantile, as ``percentile`` gives it, without a buffer over its values.

    An approximate quantile with a rank error of at most n / accuracy bounds a
    band of values that holds the wanted ranks; small groups are taken whole.
    Values below the band are only counted, and those above are left out, so the
    ordering that follows sees a few values of each group. Groups without values
    are absent; NaN is the largest value.
    """
    near, small = 5 / accuracy, min(accuracy, 10_000)
    value, size, band, copies, last = (F.col(f"quantile {x}") for x in ("value", "size", "band", "copies", "last"))
    values = df.select(*keys, F.col(column).cast("double").alias("quantile value")).where(value.isNotNull())
    bands = values.groupBy(*keys).agg(F.count("*").alias("quantile size"), F.percentile_approx(
        value, F.array(F.lit(max(q - near, 0.0)), F.lit(min(q + near, 1.0))), accuracy).alias("quantile band"))
    near_by = values.join(bands, keys).where((size <= small) | (value <= band[1])).select(
        *keys, size, F.when((size <= small) | (value >= band[0]), value).alias("quantile value"))  # null: below the band
    up_to = Window.partitionBy(*keys).orderBy(value.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near_by.groupBy(*keys, size, value).agg(F.count("*").alias("quantile copies")).withColumn(
        "quantile last", F.sum(copies).over(up_to) - 1)
    at = q * (size - 1)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank > last - copies) & (rank <= last), value))

    low, high, part = value_at(F.floor(at)), value_at(F.ceil(at)), F.max(at - F.floor(at))
    return ranked.groupBy(*keys).agg(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))

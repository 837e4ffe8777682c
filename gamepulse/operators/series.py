"""Per-game time-series features over a trailing window.

Trend slopes are least-squares fits against the row index (0..n-1 in time
order), not against time. The row index of a snapshot is found in two levels so
that no game is sorted whole in one task: rows are numbered inside
``(game, time bucket)`` groups, and each bucket's offset is the running count
of the game's earlier buckets, taken over one row per bucket. The sums the
slopes need (sum of x*y and x^2*y) decompose exactly over buckets:

    x = C_b + l,  sum x*y = sum_b (C_b * S_b + L_b),
    sum x^2*y = sum_b (C_b^2 * S_b + 2 * C_b * L_b + Q_b)

where S_b, L_b and Q_b are the bucket's sums of y, l*y and l^2*y. Everything
else is a plain grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.stats import votes
from gamepulse.functions.timefn import trailing, ts_lit, whole_days

TREND_SERIES = {"playing": "playing", "visits": "visits", "favorites": "favorites", "engagement": "votes"}

SERIES_COLUMNS = [
    "playing_growth", "visits_growth", "favorites_growth", "playing_volatility", "visits_volatility",
    "playing_consistency", "playing_trend", "visits_trend", "favorites_trend", "engagement_trend",
    "playing_acceleration", "recent_peak", "recent_avg", "avg_playing", "max_playing", "avg_visits",
    "max_visits", "like_ratio", "engagement_rate",
]

SERIES_DEFAULTS = {c: 0.0 for c in SERIES_COLUMNS}
SERIES_DEFAULTS.update(playing_growth=1.0, visits_growth=1.0, favorites_growth=1.0, like_ratio=0.5)

# Tie-breakers after time, so the row order inside a game is total.
ORDER_KEYS = ["snapshot_time", "visits", "playing", "favorites", "likes", "dislikes"]


def index_sums(rows: DataFrame, key: str, order: list[str], series: dict[str, str], *,
               bucket: str = "hour", quadratic: tuple[str, ...] = ()) -> DataFrame:
    """Per key: n, and for each series y the sums of y, x*y (and x^2*y if asked).

    ``x`` is the 0-based row index of the row inside its key in ``order``.
    ``order[0]`` must be a timestamp; it defines the buckets.
    """
    b = F.date_trunc(bucket, F.col(order[0]))
    r = rows.withColumn("__b", b)
    w1 = Window.partitionBy(key, "__b").orderBy(*order)
    r = r.withColumn("__l", (F.row_number().over(w1) - 1).cast("double"))
    aggs = [F.count(F.lit(1)).alias("__cnt")]
    for name, col in series.items():
        y = F.col(col).cast("double")
        aggs += [F.sum(y).alias(f"__s_{name}"), F.sum(F.col("__l") * y).alias(f"__ly_{name}")]
        if name in quadratic:
            aggs.append(F.sum(F.col("__l") * F.col("__l") * y).alias(f"__lly_{name}"))
    per_bucket = r.groupBy(key, "__b").agg(*aggs)
    w2 = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__c", F.coalesce(F.sum("__cnt").over(w2), F.lit(0)).cast("double"))
    out = [F.sum("__cnt").alias("n")]
    for name in series:
        c, s, ly = F.col("__c"), F.col(f"__s_{name}"), F.col(f"__ly_{name}")
        out += [F.sum(s).alias(f"sy_{name}"), F.sum(c * s + ly).alias(f"sxy_{name}")]
        if name in quadratic:
            out.append(F.sum(c * c * s + 2 * c * ly + F.col(f"__lly_{name}")).alias(f"sxxy_{name}"))
    return per_bucket.groupBy(key).agg(*out)


def index_slope(n, sy, sxy):
    """Least-squares slope of y on x = 0..n-1 from n, sum y and sum x*y."""
    m = (n - 1) / 2.0
    sxx_c = n * (n * n - 1) / 12.0
    return (sxy - m * sy) / sxx_c


def index_quadratic(n, sy, sxy, sxxy):
    """Leading coefficient of a least-squares quadratic fit of y on x = 0..n-1.

    With u = x - (n-1)/2 the regressors u and u^2 are orthogonal, so the
    coefficient is the slope of y on u^2.
    """
    m = (n - 1) / 2.0
    suuy = sxxy - 2 * m * sxy + m * m * sy
    su2 = n * (n * n - 1) / 12.0
    su4 = n * (n * n - 1) * (3 * n * n - 7) / 240.0
    return (suuy - su2 / n * sy) / (su4 - su2 * su2 / n)


def series_features(snapshots: DataFrame, *, as_of=None, days: int = 30, recent_days: int = 7,
                    bucket: str = "hour") -> DataFrame:
    """19 time-series features per game from its trailing window of snapshots."""
    a = ts_lit(as_of)
    rows = (snapshots.where(trailing(F.col("snapshot_time"), as_of, days))
            .select("game_id", "snapshot_time", "playing", "visits", "favorites", "likes", "dislikes")
            .withColumn("votes", votes()))
    recent = whole_days(F.col("snapshot_time"), a) <= recent_days

    def rmean(c, flag):
        return F.avg(F.when(flag, F.col(c)))

    plain = rows.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[rmean(c, recent).alias(f"rec_{c}") for c in ("playing", "visits", "favorites")],
        *[rmean(c, ~recent).alias(f"old_{c}") for c in ("playing", "visits", "favorites")],
        F.stddev_samp("playing").alias("sd_playing"), F.stddev_samp("visits").alias("sd_visits"),
        F.avg("playing").alias("avg_playing"), F.max("playing").cast("double").alias("max_playing"),
        F.avg("visits").alias("avg_visits"), F.max("visits").cast("double").alias("max_visits"),
        F.max(F.when(recent, F.col("playing"))).cast("double").alias("recent_peak"),
        F.avg(F.when(recent, F.col("playing"))).alias("recent_avg"),
        F.avg(F.when(F.col("votes") > 0, F.col("likes") / F.col("votes"))).alias("like_ratio"),
        F.avg(F.when(F.col("visits") > 0, F.col("votes") / F.col("visits"))).alias("engagement_rate"),
    )
    sums = index_sums(rows, "game_id", ORDER_KEYS, TREND_SERIES, bucket=bucket, quadratic=("playing",))
    j = plain.join(sums, "game_id", "inner")
    n = F.col("n").cast("double")

    def growth(c):
        r, o = F.col(f"rec_{c}"), F.col(f"old_{c}")
        return F.when(r.isNotNull() & o.isNotNull() & (o != 0), r / o).otherwise(F.lit(1.0))

    def vol(c):
        mean = F.col(f"avg_{c}")
        return F.when(mean != 0, F.col(f"sd_{c}") / mean).otherwise(F.lit(0.0))

    def trend(name):
        return F.when(n >= 3, index_slope(n, F.col(f"sy_{name}"), F.col(f"sxy_{name}"))).otherwise(F.lit(0.0))

    values = {
        "playing_growth": growth("playing"), "visits_growth": growth("visits"),
        "favorites_growth": growth("favorites"),
        "playing_volatility": vol("playing"), "visits_volatility": vol("visits"),
        "playing_consistency": F.lit(1.0) - vol("playing"),
        "playing_trend": trend("playing"), "visits_trend": trend("visits"),
        "favorites_trend": trend("favorites"), "engagement_trend": trend("engagement"),
        "playing_acceleration": F.when(n >= 5, index_quadratic(
            n, F.col("sy_playing"), F.col("sxy_playing"), F.col("sxxy_playing"))).otherwise(F.lit(0.0)),
        "recent_peak": F.coalesce(F.col("recent_peak"), F.lit(0.0)),
        "recent_avg": F.coalesce(F.col("recent_avg"), F.lit(0.0)),
        "avg_playing": F.col("avg_playing"), "max_playing": F.col("max_playing"),
        "avg_visits": F.col("avg_visits"), "max_visits": F.col("max_visits"),
        "like_ratio": F.coalesce(F.col("like_ratio"), F.lit(0.5)),
        "engagement_rate": F.coalesce(F.col("engagement_rate"), F.lit(0.0)),
    }
    enough = F.col("n_rows") >= 2
    return j.select("game_id", *[
        F.when(enough, values[c].cast("double")).otherwise(F.lit(SERIES_DEFAULTS[c])).alias(c)
        for c in SERIES_COLUMNS])

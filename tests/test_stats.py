"""The banded exact quantile against Spark's exact percentile aggregate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.functions.stats import banded_quantiles, grouped_quantile


def frame(spark, seed, n):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a = None if rng.random() < 0.1 else float(rng.normal(50, 20))
        b = None if rng.random() < 0.3 else int(rng.integers(0, 4))  # heavy ties
        c = float(rng.integers(0, 1000)) if rng.random() < 0.5 else 0.0  # half zeros
        rows.append((i, a, b, c, None))
    return spark.createDataFrame(rows, "id long, a double, b int, c double, d double")


@pytest.mark.parametrize("accuracy", [10, 1000, 100000])
@pytest.mark.parametrize("seed,n", [(1, 1), (2, 2), (3, 7), (4, 200), (5, 1500)])
@pytest.mark.parametrize("q", [0.5, 0.7, 0.8])
def test_banded_quantiles_equal_exact_percentile(spark, seed, n, accuracy, q):
    df = frame(spark, seed, n)
    cols = ["a", "b", "c", "d"]
    got = banded_quantiles(df, cols, q, accuracy=accuracy)
    want = df.agg(*[F.percentile(c, q).alias(c) for c in cols]).first()
    for c in cols:
        if want[c] is None:
            assert got[c] is None
        else:
            assert got[c] == pytest.approx(float(want[c]), rel=1e-12, abs=1e-12), c


def test_banded_quantiles_with_nan_falls_back(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "x double")
    got = banded_quantiles(df, ["x"], 0.5)
    want = df.agg(F.percentile("x", 0.5).alias("x")).first()["x"]
    assert (np.isnan(got["x"]) and np.isnan(want)) or got["x"] == want


@pytest.mark.parametrize("accuracy, q", [(20, 0.5), (20, 0.3), (100, 0.9), (100_000, 0.5), (100_000, 0.0), (100_000, 1.0)])
def test_grouped_quantiles_equal_exact_percentile(spark, accuracy, q):
    rng = np.random.default_rng(3)
    rows = [(k, float(x)) for k, n in (("a", 1), ("b", 2), ("c", 5), ("d", 900)) for x in rng.normal(0, 9, n).round(int(n < 900))]
    rows += [("a", None), ("e", None), ("f", float("nan")), ("f", 1.0), ("f", 2.0), ("g", float("inf")), ("g", 3.0)]
    rows += [("t", float(x)) for x in rng.integers(0, 3, 700)]  # ties
    df = spark.createDataFrame(rows, "k string, x double")
    found = {r.k: r.m for r in grouped_quantile(df, ["k"], "x", q, "m", accuracy=accuracy).collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.percentile("x", q).alias("m")).collect() if r.m is not None}
    assert found == pytest.approx(want, rel=1e-12, nan_ok=True)

"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(df, sql, data_dir, columns=None):
    con = duck(data_dir)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    cols = columns or df.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], (duck_cols, cols)
    spark_rows = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    duck_rows = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    spark_rows.sort(key=_key)
    duck_rows.sort(key=_key)
    for s, d in zip(spark_rows, duck_rows):
        assert len(s) == len(d)
        for i, (x, y) in enumerate(zip(s, d)):
            assert close(x, y), (cols[i], s, d)

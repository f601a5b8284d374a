"""Result comparison for tests: Spark DataFrame against rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "api_payloads", "bronze_bars", "landing_bars", "seed_prices", "pair_list", "pair_extracts",
    "market_codes", "orders", "events", "customer", "lineitem",
]


def data_dir(scale: str) -> str:
    """The folder of one test scale, under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, rel: float = 1e-9, label: str = "") -> None:
    """Multiset equality of row tuples, with a relative tolerance for floats."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: width {len(x)} vs {len(y)}"
        ok = all(_close(p, q, rel) for p, q in zip(x, y))
        assert ok, f"{label}: row {i} differs:\n  got      {x}\n  expected {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare_with_sql(df, sql: str, base_dir: str, rel: float = 1e-9, label: str = "") -> None:
    con = duck(base_dir)
    rel_ = con.sql(sql)
    expected_cols = rel_.columns
    expected = rel_.fetchall()
    assert df.columns == expected_cols, f"{label}: columns {df.columns} vs {expected_cols}"
    assert_same_rows(spark_rows(df), expected, rel, label)

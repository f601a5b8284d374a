"""Approximate and sampled jobs judged against exact answers computed here."""

import math
from collections import defaultdict

import duckdb

from candlewick.plans import market


def test_close_quantiles_are_close_in_rank(spark, sf01):
    closes = defaultdict(list)
    for asset, mk, close in duckdb.sql(
        f"SELECT asset, market, close FROM '{sf01}/bronze_bars.parquet' WHERE date IS NOT NULL AND open IS NOT NULL "
        "AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL"
    ).fetchall():
        closes[(asset, mk)].append(close)
    got = {(r["asset"], r["market"]): r for r in market.approx_close_quantiles(spark, sf01).collect()}
    assert set(got) == set(closes)
    for key, values in closes.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n_rows"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and any(abs(r - exact) <= slack for r in ranks), (key, col)


def test_sample_size_and_repeatability(spark, sf01):
    n = spark.read.parquet(f"{sf01}/bronze_bars.parquet").count()
    a = market.bar_sample(spark, sf01)
    b = market.bar_sample(spark, sf01)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    f = 0.01
    assert abs(len(rows_a) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert len(set((r[0], r[6], r[7]) for r in rows_a)) == len(rows_a)

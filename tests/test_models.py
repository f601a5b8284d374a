"""Models judged on held-out data built for the test."""

import datetime as dt
import math

from candlewick.operators.models import next_day_direction, return_shape_clusters, volume_forecast
from candlewick.operators.staging import silver
from tests.builders import bar, bars_df


def _alternating(spark, pairs=6, days=200):
    rows = []
    for p in range(pairs):
        price = 100.0
        for i in range(days):
            up = (i + p) % 2 == 0
            o, c = price, price * (1.02 if up else 0.98)
            rows.append(bar(dt.date(2024, 1, 1) + dt.timedelta(days=i), round(o, 6), round(max(o, c) * 1.01, 6),
                            round(min(o, c) * 0.99, 6), round(c, 6), 10 + i % 3, f"P{p}", "USD"))
            price = c
    return silver(bars_df(spark, rows))


def test_direction_model_learns_a_predictable_pattern(spark):
    out = next_day_direction(_alternating(spark)).collect()
    assert len(out) == 6
    assert out[0]["holdout_accuracy"] > 0.9 and out[0]["holdout_rows"] > 100
    assert all(0.0 <= r["prob_up"] <= 1.0 for r in out)


def test_clusters_separate_opposite_shapes(spark):
    rows = []
    for p in range(6):
        sign = 1 if p < 3 else -1
        price = 100.0
        for i in range(140):
            weekly = 1 + sign * 0.05 * math.sin(i / 7.0)
            price = price * (1 + (weekly - 1) / 7)
            rows.append(bar(dt.date(2024, 1, 1) + dt.timedelta(days=i), price, price, price, round(price * (1 + 0.001 * p), 6), 1, f"A{p}", "USD"))
    out = {r["asset"]: r["cluster"] for r in return_shape_clusters(silver(bars_df(spark, rows)), k=2).collect()}
    assert len({out["A0"], out["A1"], out["A2"]}) == 1 and len({out["A3"], out["A4"], out["A5"]}) == 1
    assert out["A0"] != out["A3"]


def test_volume_forecast_beats_flat_on_holdout(spark):
    rows = []
    effect = [1.0, 3.0, 1.0, 1.0, 0.5, 0.5, 2.0]
    start = dt.date(2024, 1, 1)
    for i in range(126):
        day = start + dt.timedelta(days=i)
        rows.append(bar(day, 1, 1, 1, 1, 100 * effect[day.weekday()], "V", "USD"))
    train, hold = rows[:-7], rows[-7:]
    fc = {r["forecast_date"]: r["forecast_volume"] for r in volume_forecast(silver(bars_df(spark, train))).collect()}
    flat = sum(float(r[5]) for r in train[-28:]) / 28
    err_model = sum(abs(fc[r[0]] - float(r[5])) for r in hold)
    err_flat = sum(abs(flat - float(r[5])) for r in hold)
    assert len(fc) == 7 and err_model < 0.5 * err_flat

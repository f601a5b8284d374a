"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from candlewick.schemas import BAR_SCHEMA


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def bar(date, o, h, l, c, v, asset="AAA", market="GBP"):
    def dec(x):
        return None if x is None else Decimal(str(x))

    return (d(date) if isinstance(date, str) else date, dec(o), dec(h), dec(l), dec(c), dec(v), asset, market)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


# The bar recipe of the model golden cases: two pairs, one incomplete bar, a zero open.
MODEL_BARS = [
    bar("2024-01-01", 10, 13, 9, 12, 100),
    bar("2024-01-02", 12, 12, 8, 9, 150),
    bar("2024-01-03", 9, 11, 9, 10, None),
    bar("2024-01-05", 8, 9, 7, 8, 80),
    bar("2024-01-06", 0, 5, 0, 4, 10),
    bar("2024-01-02", 200, 220, 190, 210, 5, "BBB", "EUR"),
    bar("2024-01-03", 210, 215, 100, 105, 6, "BBB", "EUR"),
    bar("2024-01-06", 100, 130, 95, 125, 7, "BBB", "EUR"),
]

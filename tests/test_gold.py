"""Gold tables on small bars built here, against plain versions."""

import datetime as dt
import math

import pytest

from candlewick.operators import analytics as A
from candlewick.operators.staging import silver
from tests.builders import bar, bars_df, d


def test_running_product_crosses_slices(spark):
    days = [(dt.date(2023, 12, 1) + dt.timedelta(days=20 * i), 1 + (i % 5) / 10) for i in range(60)]
    got = dict(tuple(r) for r in A.running_product(spark.createDataFrame(days, "date date, x double"), "date", "x", "p").select("date", "p").collect())
    assert len(got) == 60
    for i, (day, _) in enumerate(days):
        assert got[day] == pytest.approx(math.prod(x for _, x in days[:i + 1]))


def test_index_keeps_its_level_without_growth(spark):
    rows = [bar("2023-12-31", 1, 1, 1, 10, 1, "A"), bar("2024-01-01", 1, 1, 1, 5, 1, "B"), bar("2024-01-03", 1, 1, 1, 20, 1, "A"), bar("2024-01-03", 1, 1, 1, 5, 1, "B")]
    got = A.equal_weighted_index(silver(bars_df(spark, rows))).orderBy("date").collect()
    assert [tuple(r) for r in got] == [(d("2023-12-31"), 1, 0, 1.0, 100.0), (d("2024-01-01"), 1, 0, 1.0, 100.0), (d("2024-01-03"), 2, 2, 1.5, 150.0)]

"""Golden cases for staging, silver, gold and the silver checks."""

from decimal import Decimal

from pyspark.sql import functions as F

from candlewick.functions.numeric import pct_change
from candlewick.operators import analytics as A
from candlewick.operators import quality as Q
from candlewick.operators.staging import silver
from candlewick.plans.quality import silver_suite
from tests.builders import MODEL_BARS, bar, bars_df, d


def _silver(spark):
    return silver(bars_df(spark, MODEL_BARS))


def test_silver_drops_incomplete_and_adds_moves(spark):
    rows = {(r["asset"], r["date"].date()): r for r in _silver(spark).collect()}
    assert len(rows) == 7 and ("AAA", d("2024-01-03")) not in rows
    assert rows[("AAA", d("2024-01-02"))]["day_change"] == Decimal("-3")
    assert rows[("BBB", d("2024-01-03"))]["day_range"] == Decimal("115")
    assert _silver(spark).schema["day_change"].dataType.simpleString() == "decimal(19,8)"


def test_pct_change_is_null_on_zero_open(spark):
    out = {(r["asset"], r["date"].date()): r["p"] for r in _silver(spark).select("asset", "date", pct_change(F.col("open"), F.col("close")).alias("p")).collect()}
    assert out[("AAA", d("2024-01-01"))] == 20.0
    assert out[("AAA", d("2024-01-02"))] == -25.0
    assert out[("AAA", d("2024-01-05"))] == 0.0
    assert out[("AAA", d("2024-01-06"))] is None
    assert out[("BBB", d("2024-01-03"))] == -50.0


def test_up_days_and_compare(spark):
    s = _silver(spark)
    up = sorted(r["date"].date() for r in s.filter((F.col("asset") == "AAA") & (F.col("day_change") > 0)).collect())
    assert up == [d("2024-01-01"), d("2024-01-06")]
    right = s.filter("asset = 'BBB'").select("date")
    both = sorted(r["date"].date() for r in s.filter("asset = 'AAA'").join(right, "date").collect())
    assert both == [d("2024-01-02"), d("2024-01-06")]


def test_moving_average_counts_rows_not_days(spark):
    out = {(r["asset"], r["date"].date()): r["close_avg"] for r in A.moving_average(_silver(spark), n=2).collect()}
    assert out[("AAA", d("2024-01-01"))] == 12.0
    assert out[("AAA", d("2024-01-02"))] == 10.5
    assert out[("AAA", d("2024-01-05"))] == 8.5
    assert out[("AAA", d("2024-01-06"))] == 6.0
    assert out[("BBB", d("2024-01-03"))] == 157.5


def test_thirty_bar_frame(spark):
    import datetime as dt

    rows = [bar(dt.date(2024, 1, 1) + dt.timedelta(days=i), 1, 1, 1, i + 1, 1) for i in range(35)]
    out = [r["close_avg"] for r in A.moving_average(silver(bars_df(spark, rows))).orderBy("date").collect()]
    assert out[29] == 15.5 and out[30] == 16.5 and out[34] == 20.5


def test_silver_checks_find_planted_defects(spark):
    s = _silver(spark)
    assert Q.positive(s, "open").count() == 1
    assert Q.positive(s, "low").count() == 1
    assert Q.positive(s, "close").count() == 0
    assert Q.unique(s, "date").count() == 2
    assert Q.duplicate_keys(s, ["date", "asset", "market"]).count() == 0


def test_check_suite_report(spark):
    s = _silver(spark)
    checks = [Q.positive_check("open"), Q.unique_check("date"), Q.accepted_values_check("market", ["GBP"])]
    report = {r["check_name"]: (r["failures"], r["should_warn"], r["should_error"]) for r in Q.run_checks(s, checks).collect()}
    assert report == {"positive.open": (1, True, True), "unique.date": (2, True, True), "accepted_values.market": (1, True, True)}


def test_column_report_counts_nulls_per_column(spark):
    rows = Q.column_report(bars_df(spark, MODEL_BARS), ["open", "volume", "asset"]).collect()
    assert {(r["column_name"], r["failures"]) for r in rows} == {("volume", 1)}


def test_orphans_and_freshness(spark):
    child = spark.createDataFrame([("A", "USD"), ("B", "usd"), ("C", None), ("D", "XXX"), ("D", "XXX")], "f string, t string")
    parent = spark.createDataFrame([("USD",)], "m string")
    assert sorted(tuple(r) for r in Q.orphans(child, "t", parent, "m").collect()) == [("B", "usd"), ("D", "XXX"), ("D", "XXX")]


def test_offending_rows_are_stored_per_check(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="check-failures-")
    s = _silver(spark)
    Q.run_checks(s, [Q.positive_check("open"), Q.unique_check("date")], store_failures=folder).collect()
    stored = spark.read.parquet(folder)
    counts = {r["check_name"]: r["count"] for r in stored.groupBy("check_name").count().collect()}
    assert counts == {"positive.open": 1, "unique.date": 4}
    assert stored.filter("check_name = 'positive.open'").first()["asset"] == "AAA"


def test_checks_set_their_own_count_filter_limit_and_thresholds(spark):
    rows = [bar("2024-01-01", i - 2, 1, 1, 1, 10 * i, asset) for i, asset in enumerate("ABCDE")]
    checks = [
        Q.positive_check("open", failures=F.sum("volume"), warn_if=lambda n: n > 10, error_if=lambda n: n > 30),
        Q.positive_check("open", where=F.col("asset") != "A"),
        Q.accepted_values_check("asset", ["A"], limit=2),
        Q.not_null_check("close"),
    ]
    checks[1].name = "positive.open.without_a"
    report = {r["check_name"]: tuple(r)[1:] for r in Q.run_checks(bars_df(spark, rows), checks).collect()}
    assert report == {"positive.open": (30, True, False), "positive.open.without_a": (2, True, True),
                      "accepted_values.asset": (2, True, True), "not_null.close": (0, False, False)}
    assert Q.run_checks(bars_df(spark, rows), []).count() == 0


def test_the_silver_suite_reads_its_table_twice(spark, tmp_path):
    folder = str(tmp_path / "bars")
    bars_df(spark, MODEL_BARS).write.parquet(folder)
    plan = Q.failing_rows(silver(spark.read.parquet(folder)), silver_suite())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and "NestedLoop" not in plan

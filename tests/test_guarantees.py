"""Guarantees of dates, samples, stored histories, guarded writes and restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from candlewick.functions import dates as D
from candlewick.functions.numeric import is_decimal_text
from candlewick.functions.strings import strip_one_cr
from candlewick.operators.calendar import date_spine
from candlewick.operators.models import return_shape_clusters, volume_forecast
from candlewick.plans.catalog import pair_history_timestamp
from candlewick.plans.loads import create_landing_table, layer_database
from candlewick.plans.market import bar_sample
from candlewick.plans.payloads import load_contracted_bars
from candlewick.schemas import BAR_COLUMNS
from candlewick.sinks import bronze as B
from candlewick.sinks.publish import publish_table
from candlewick.streaming.ingest import BronzeIngest
from tests.builders import bar, bars_df
from tests.test_models import silver


@pytest.mark.parametrize("part, expected", [
    ("year", 1), ("quarter", 1), ("month", 1), ("week", 0), ("day", 1), ("hour", 2), ("minute", 61), ("second", 3661),
    ("millisecond", 3_661_500), ("microsecond", 3_661_500_000),
])
def test_differences_count_boundaries_both_ways(spark, part, expected):
    start, end = (F.lit(t).cast("timestamp_ntz") for t in ("2024-12-31 22:59:00.250", "2025-01-01 00:00:01.750"))
    got = spark.range(1).select(D.date_diff(start, end, part), D.date_diff(end, start, part)).first()
    assert tuple(got) == (expected, -expected)


def test_steps_keep_the_time_of_day(spark):
    at = F.lit("2024-01-31 10:30:00").cast("timestamp_ntz")
    got = spark.range(1).select(D.date_add("month", 1, at), D.date_add("day", 1, at, with_time=True), D.date_add("month", 1, at.cast("date"))).first()
    assert got[0] == dt.datetime(2024, 2, 29, 10, 30) and got[1].hour == 10 and got[2] == dt.date(2024, 2, 29)


def test_hourly_spine(spark):
    assert date_spine(spark, "hour", dt.date(2024, 1, 1), dt.date(2024, 1, 2)).count() == 24


def test_one_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("1.0\r\r",), ("1.0\r",)], "t string")
    assert [tuple(r) for r in df.select(strip_one_cr(F.col("t")), is_decimal_text(strip_one_cr(F.col("t")))).collect()] == [("1.0\r", False), ("1.0", True)]


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    first = sorted(bar_sample(spark, sf01).collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert first and sorted(bar_sample(spark, sf01).collect()) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_history_rerun_leaves_the_table(spark, sf001):
    table = f"{layer_database(spark, 'h')}.versions"
    rows = pair_history_timestamp(spark, sf001, table).inputFiles()
    assert sorted(pair_history_timestamp(spark, sf001, table).inputFiles()) == sorted(rows)


def test_bad_batch_leaves_its_target(spark):
    table = f"{layer_database(spark, 'c')}.bronze"
    B.create_bars_table(spark, table, bars_df(spark, [bar("2024-01-01", 1, 1, 1, 1, 1, "A")]))
    with pytest.raises(ValueError, match="repeated_key"):
        load_contracted_bars(spark, table, bars_df(spark, [bar("2024-01-01", 2, 2, 2, 2, 2, "B")] * 2))
    assert [r["asset"] for r in B.read_bars_table(spark, table).collect()] == ["A"]


def test_failed_build_keeps_the_old_table(spark):
    table = f"{layer_database(spark, 'p')}.numbers"
    publish_table(spark, spark.range(3), table)
    with pytest.raises(Exception, match="stop"):
        publish_table(spark, spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), table)
    assert spark.table(table).count() == 3


def test_half_written_landing_rows_are_read_again(spark):
    table = f"{layer_database(spark, 'l')}.landing"
    create_landing_table(spark, table, bars_df(spark, [bar("2024-01-01", 1, 1, 1, 1, 1, "A")]))
    state = tempfile.mkdtemp(prefix="ingest-state-")
    job = BronzeIngest(spark, "unused", table, state, dt.date(2024, 1, 2))
    broken = f"{state}/landing_flush/batch_id=0"
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert job._landing_for(0).select(*BAR_COLUMNS).count() == 1
    assert job._landing_for(1) is None


def test_old_bars_count_in_models(spark):
    def days(n, volume):
        return [bar(dt.date(2023, 1, 1) + dt.timedelta(days=i), 1, 1, 1, 1 + i % 3, volume if i < 20 else 5, "V", "USD") for i in range(n)]
    one, two = (volume_forecast(silver(bars_df(spark, days(200, v)))).first() for v in (5, 500))
    assert one["n_bars"] == 200 and one["forecast_volume"] != two["forecast_volume"]
    twin = [bar(r[0], 1, 1, 1, 4 - i % 3, 5, "W", "USD") for i, r in enumerate(days(200, 5))]
    assert {r["n_days"] for r in return_shape_clusters(silver(bars_df(spark, days(200, 5) + twin)), k=2).collect()} == {199}

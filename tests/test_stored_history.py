"""Stored pair histories: one extract at a time, without the older ones, equals the bulk build."""

import datetime as dt
import random

from candlewick.plans.catalog import KEY, NAMES, pair_history_timestamp, pair_snapshot_runs
from candlewick.plans.loads import layer_database
from candlewick.sinks import history as H
from tests.compare import assert_same_rows, spark_rows

SCHEMA = "extract_date date, asset string, market string, asset_name string, market_name string, last_refreshed timestamp_ntz, time_zone string, trading_status string"


def extracts(weeks=7, pairs=8):
    """Made-up weekly extracts: pairs come and go, update times repeat and go back, some rows are sent twice."""
    rng, rows = random.Random(2), []
    for week in range(weeks):
        for pair in range(pairs):
            if rng.random() < 0.75:
                at = dt.datetime(2025, 1, 1) + dt.timedelta(days=7 * week - rng.choice([0, 0, 7, 14]))
                row = (dt.date(2025, 1, 6) + dt.timedelta(days=7 * week), f"A{pair}", "USD", f"n{week}", None, at, "UTC", "active")
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def plain_runs(rows):
    opened, versions, out = {}, 0, []
    for day in sorted({r[0] for r in rows}):
        seen = {(r[1], r[2]): r[5] for r in rows if r[0] == day}
        groups = dict.fromkeys(H.GROUPS, 0)
        groups["missing"] = len(opened.keys() - seen.keys())
        for key, at in seen.items():
            group = "inserted" if key not in opened else "updated" if at > opened[key] else "unchanged" if at == opened[key] else "stale"
            groups[group] += 1
            if group in ("inserted", "updated"):
                opened[key], versions = at, versions + 1
        out.append((day, len(seen), *groups.values(), versions))
    return out


def test_single_runs_equal_the_bulk_history_when_old_extracts_are_gone(spark, tmp_path):
    rows = extracts()
    days = sorted({r[0] for r in rows})
    table = f"{layer_database(spark, 'h')}.history"
    for i, day in enumerate(days):
        folder = str(tmp_path / str(i))
        spark.createDataFrame([r for r in rows if r[0] == day], SCHEMA).write.parquet(f"{folder}/pair_extracts.parquet")
        log = pair_snapshot_runs(spark, folder, table)
    assert_same_rows(spark_rows(log), plain_runs(rows))
    files = sorted(spark.table(table).inputFiles())
    assert_same_rows(spark_rows(pair_snapshot_runs(spark, folder, table)), plain_runs(rows))
    assert sorted(spark.table(table).inputFiles()) == files

    whole, first = str(tmp_path / "whole"), str(tmp_path / "first")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{whole}/pair_extracts.parquet")
    spark.createDataFrame([r for r in rows if r[0] <= days[3]], SCHEMA).write.parquet(f"{first}/pair_extracts.parquet")
    bulk = spark_rows(pair_history_timestamp(spark, whole))
    assert_same_rows(spark_rows(H.read_history(spark, table, KEY).select(*KEY, *NAMES, "valid_from", "valid_to", "scd_id")), bulk)
    mixed = f"{layer_database(spark, 'h')}.mixed"
    pair_history_timestamp(spark, first, mixed)
    assert_same_rows(spark_rows(pair_history_timestamp(spark, whole, mixed)), bulk)


def test_a_run_that_was_cut_off_is_repeated(spark):
    df = spark.createDataFrame(extracts(3), SCHEMA)
    table = f"{layer_database(spark, 'h')}.history"
    args = ("extract_date", KEY, "last_refreshed", NAMES)
    H.merge_snapshots(spark, table, df, *args)
    expected = spark_rows(spark.table(table))
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (run = DATE'2025-01-20', is_version = false)")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (run = DATE'2025-01-20', is_version = true)")
    H.merge_snapshots(spark, table, df, *args)
    assert_same_rows(spark_rows(spark.table(table)), expected)
    assert_same_rows(spark_rows(H.runs(spark, table)), plain_runs(extracts(3)))

"""Silver that follows bronze by date, change records, keyed loads and digest comparison."""

import os
import re

import pytest
from pyspark.sql import functions as F

from candlewick.operators.quality import keyed_diff
from candlewick.operators.staging import silver
from candlewick.plans.loads import layer_database
from candlewick.plans.silver import read_silver, refresh_silver, restatement_log
from candlewick.schemas import BAR_KEY, MEASURES
from candlewick.sinks import bronze as B
from candlewick.sinks import changes
from tests.builders import bar, bars_df, d
from tests.compare import assert_same_rows, spark_rows

ROWS = [bar(day, i + 1, i + 5, 1, i + 2, 7, asset, "USD") for i, day in enumerate(("2024-01-01", "2024-01-02", "2024-01-03")) for asset in ("A", "B")]


@pytest.fixture()
def tables(spark):
    db = layer_database(spark, "s")
    B.create_bars_table(spark, f"{db}.bronze", bars_df(spark, ROWS))
    return f"{db}.bronze", f"{db}.silver"


def files(spark, table):
    return {f: os.stat(f.removeprefix("file:")).st_mtime_ns for f in spark.table(table).inputFiles()}


def check(spark, bronze, stored):
    assert_same_rows(spark_rows(read_silver(spark, stored)), spark_rows(silver(B.read_bars_table(spark, bronze))))


def test_refresh_rebuilds_changed_dates_only(spark, tables):
    bronze, stored = tables
    assert refresh_silver(spark, bronze, stored) is None
    before = files(spark, stored)
    assert refresh_silver(spark, bronze, stored) == [] and files(spark, stored) == before
    B.replace_partitions(spark, bronze, bars_df(spark, [bar("2024-01-02", 9, 9, 9, 9, None, "C"), bar("2024-01-05", 9, 9, 9, 9, 9, "C")]))
    B.upsert_partitions(spark, bronze, bars_df(spark, [bar("2024-01-03", 8, 8, 8, 8, 8, "A", "USD")]), BAR_KEY)
    assert refresh_silver(spark, bronze, stored) == [d("2024-01-02"), d("2024-01-03"), d("2024-01-05")]
    check(spark, bronze, stored)
    after = files(spark, stored)
    kept = {f: t for f, t in before.items() if "day=2024-01-01" in f}
    assert kept and kept.items() <= after.items() and not any("day=2024-01-02" in f for f in after)
    B.expire(spark, bronze, d("2024-02-01"), 30)
    assert refresh_silver(spark, bronze, stored) == [d("2024-01-01")]
    check(spark, bronze, stored)
    assert refresh_silver(spark, bronze, stored, full=True) is None
    check(spark, bronze, stored)


def test_a_failed_refresh_is_made_up_for(spark, tables, monkeypatch):
    bronze, stored = tables
    refresh_silver(spark, bronze, stored)
    B.replace_partitions(spark, bronze, bars_df(spark, [bar("2024-01-02", 9, 9, 9, 9, 9, "C")]))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(B, "drop_dates", lambda *a: (_ for _ in ()).throw(RuntimeError("stop")))
        refresh_silver(spark, bronze, stored)
    assert refresh_silver(spark, bronze, stored) == [d("2024-01-02")]
    check(spark, bronze, stored)


def test_changes_are_recorded_before_they_happen(spark, tables):
    bronze, _ = tables
    assert changes.watch(spark, bronze) == 0
    wrong = bars_df(spark, ROWS[:1]).withColumn("open", F.when(F.col("asset") == "A", F.raise_error(F.lit("stop"))).cast("decimal(18,8)"))
    with pytest.raises(Exception, match="stop"):
        B.upsert_partitions(spark, bronze, wrong, BAR_KEY)
    assert changes.since(spark, bronze, 0) == []
    B.upsert_partitions(spark, bronze, bars_df(spark, ROWS[:1]), BAR_KEY)
    assert changes.since(spark, bronze, 0) == [d("2024-01-01")] and changes.since(spark, bronze, 1) == []


def test_keyed_loads_join_bucketed_partitions_in_place(spark):
    table = f"{layer_database(spark, 'k')}.bronze"
    B.create_bars_table(spark, table, bars_df(spark, ROWS), buckets=4)
    batch = bars_df(spark, [bar("2024-01-02", 8, 8, 8, 8, 8, "A", "USD"), bar("2024-01-02", 8, 8, 8, 8, 8, "N", "USD")])
    with B.setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"), B.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = B.merged_partitions(spark, table, batch, BAR_KEY, [d("2024-01-02")])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and re.search(r"PartitionFilters: \[[^\]]*date", plan)
    B.upsert_partitions(spark, table, batch, BAR_KEY)
    expected = [r for r in ROWS if (r[0], r[6]) != (d("2024-01-02"), "A")] + spark_rows(batch)
    assert_same_rows(spark_rows(B.read_bars_table(spark, table)), expected)


def test_a_keyed_load_finishes_from_its_stage(spark, tables, tmp_path):
    bronze, _ = tables
    stage = str(tmp_path / "merged")
    batch = bars_df(spark, [bar("2024-01-02", 8, 8, 8, 8, 8, "N", "USD")])
    B.upsert_partitions(spark, bronze, batch, BAR_KEY, stage=stage)
    expected = spark_rows(B.read_bars_table(spark, bronze))
    B.drop_dates(spark, bronze, [d("2024-01-02")])
    B.upsert_partitions(spark, bronze, batch, BAR_KEY, stage=stage)
    assert_same_rows(spark_rows(B.read_bars_table(spark, bronze)), expected)


def test_keyed_diff_matches_a_plain_comparison(spark):
    old = {(r[0], r[6], r[7]): r[1:6] for r in ROWS}
    new = dict(old)
    del new[d("2024-01-01"), "A", "USD"]
    new[d("2024-01-02"), "B", "USD"] = (None, *old[d("2024-01-02"), "B", "USD"][1:])
    new[d("2024-02-01"), "Z", "USD"] = old[d("2024-01-03"), "A", "USD"]
    before, after = (bars_df(spark, [(k[0], *v, k[1], k[2]) for k, v in side.items()]) for side in (old, new))
    part = F.trunc("date", "month")
    got = {(r["date"], r["asset"]): r["change"] for r in keyed_diff(before, after, BAR_KEY, MEASURES, part).collect()}
    assert got == {(d("2024-01-01"), "A"): "removed", (d("2024-01-02"), "B"): "changed", (d("2024-02-01"), "Z"): "added"}
    same = keyed_diff(before, before, BAR_KEY, MEASURES, part)
    assert same.count() == 0
    log = {r["asset"]: (r["old_close"], r["new_close"]) for r in restatement_log(silver(before), silver(after)).collect()}
    assert log["B"] == (old[d("2024-01-02"), "B", "USD"][3], None) and log["Z"][0] is None

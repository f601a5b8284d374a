"""Monthly backfill: same ledger and table with and without a failure, and as one merge."""

import pytest

from candlewick.operators.incremental import merge, merge_touched
from candlewick.plans.backfill import backfill_by_month
from candlewick.plans.loads import layer_database
from candlewick.schemas import BAR_KEY
from candlewick.sinks import bronze as B
from tests.builders import bar, bars_df, d
from tests.compare import assert_same_rows, spark_rows

STORED = [bar(f"2024-0{m}-{day}", m, 9, 1, None if day == "05" else 5, 5, "A") for m in range(1, 6) for day in ("05", "06")]
BATCH = [bar(f"2024-0{m}-{day}", m, 9, 1, 5 + (m == 2), 5, asset) for m in range(1, 6) for day in ("05", "06") for asset in "AB"]
LEDGER = [(d(f"2024-0{m}-01"), 2, 1 + (m == 2), 1 - (m == 2)) for m in range(1, 6)]


@pytest.fixture()
def table(spark):
    name = f"{layer_database(spark, 'b')}.bronze"
    B.create_bars_table(spark, name, bars_df(spark, STORED))
    return name


@pytest.mark.parametrize("fails", ["before the load", "after the load"])
def test_a_failed_run_goes_on_where_it_stopped(spark, table, tmp_path, monkeypatch, fails):
    merged, original = [], B.upsert_partitions

    def watched(spark, table, batch, keys, stage):
        merged.append(stage[-10:])
        if len(merged) == 3 and fails == "before the load":
            with monkeypatch.context() as patch:
                patch.setattr(B, "_swap_in", lambda *a: (_ for _ in ()).throw(RuntimeError("stop")))
                original(spark, table, batch, keys, stage)
        original(spark, table, batch, keys, stage)
        if len(merged) == 3:
            raise RuntimeError("stop")

    monkeypatch.setattr(B, "upsert_partitions", watched)
    batch = bars_df(spark, BATCH)
    with pytest.raises(RuntimeError):
        backfill_by_month(spark, table, batch, str(tmp_path))
    ledger = backfill_by_month(spark, table, batch.limit(0), str(tmp_path))
    assert merged == [f"2024-0{m}-01" for m in (1, 2, 3, 3, 4, 5)]
    assert_same_rows(spark_rows(ledger), LEDGER)
    assert_same_rows(spark_rows(B.read_bars_table(spark, table)), spark_rows(merge(bars_df(spark, STORED), batch, BAR_KEY)))
    backfill_by_month(spark, table, batch, str(tmp_path))
    assert len(merged) == 6


def test_backfill_of_nothing(spark, table, tmp_path):
    assert backfill_by_month(spark, table, bars_df(spark, []), str(tmp_path)).count() == 0
    assert B.read_bars_table(spark, table).count() == len(STORED)


def test_merging_touched_days_equals_a_full_merge(spark):
    stored, batch = bars_df(spark, STORED + [bar(None, 1, 1, 1, 1, 1)]), bars_df(spark, BATCH[:7] + [bar(None, 2, 2, 2, 2, 2)])
    assert_same_rows(spark_rows(merge_touched(stored, batch, BAR_KEY, "date")), spark_rows(merge(stored, batch, BAR_KEY)))

"""Golden cases for landing, bronze loads, retention, incremental strategies and contracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators.incremental import align, delete_insert, merge, replace_where
from candlewick.plans.loads import create_landing_table, daily_load, layer_database
from candlewick.plans.payloads import contract_violations, enforce_contract
from candlewick.schemas import BAR_COLUMNS, BAR_KEY
from candlewick.sinks import bronze as B
from candlewick.sinks.landing import insert_ignore
from tests.builders import bar, bars_df, d


def _keys(df):
    return sorted((r["date"], r["asset"], r["market"], r["close"]) for r in df.collect())


def test_insert_ignore_keeps_stored_then_first(spark):
    landing = bars_df(spark, [bar("2024-01-01", 1, 1, 1, 1, 1, "K1")])
    batch = bars_df(spark, [bar("2024-01-01", 2, 2, 2, 2, 2, "K1"), bar("2024-01-01", 3, 3, 3, 3, 3, "K2"),
                            bar("2024-01-01", 4, 4, 4, 4, 4, "K2")])
    batch = batch.withColumn("order", F.monotonically_increasing_id())
    out = insert_ignore(landing, batch, BAR_KEY, "order")
    got = sorted((r["asset"], int(r["close"]), r["inserted"]) for r in out.collect())
    assert got == [("K1", 1, False), ("K2", 3, True)]


@pytest.fixture()
def bronze_table(spark):
    db = layer_database(spark, "t")
    table = f"{db}.bronze"
    rows = [bar("2024-01-01", 1, 1, 1, 1, 1, "A"), bar("2024-01-01", 2, 2, 2, 2, 2, "B"), bar("2024-01-02", 3, 3, 3, 3, 3, "A")]
    B.create_bars_table(spark, table, bars_df(spark, rows))
    return db, table


def test_replace_partitions_replaces_whole_dates(spark, bronze_table):
    _, table = bronze_table
    B.replace_partitions(spark, table, bars_df(spark, [bar("2024-01-01", 9, 9, 9, 9, 9, "C")]))
    got = sorted((r["date"], r["asset"]) for r in B.read_bars_table(spark, table).collect())
    assert got == [(d("2024-01-01"), "C"), (d("2024-01-02"), "A")]


def test_empty_batch_changes_nothing(spark, bronze_table):
    _, table = bronze_table
    B.replace_partitions(spark, table, bars_df(spark, []))
    assert B.read_bars_table(spark, table).count() == 3


def test_keyed_upsert_keeps_other_pairs(spark, bronze_table):
    _, table = bronze_table
    B.upsert_partitions(spark, table, bars_df(spark, [bar("2024-01-01", 9, 9, 9, 9, 9, "C")]), BAR_KEY)
    assert B.read_bars_table(spark, table).count() == 4


def test_retention_keeps_cutoff_day(spark):
    db = layer_database(spark, "t")
    table = f"{db}.bronze"
    rows = [bar(x, 1, 1, 1, 1, 1) for x in ("2024-01-01", "2024-01-02", "2024-02-05")]
    B.create_bars_table(spark, table, bars_df(spark, rows))
    dropped = B.expire(spark, table, d("2024-02-01"), 30)
    assert dropped == [d("2024-01-01")]
    assert sorted(r["date"] for r in B.read_bars_table(spark, table).collect()) == [d("2024-01-02"), d("2024-02-05")]


def test_daily_load_with_empty_landing_does_nothing(spark):
    db = layer_database(spark, "t")
    bronze, landing = f"{db}.bronze", f"{db}.landing"
    B.create_bars_table(spark, bronze, bars_df(spark, [bar("2020-01-01", 1, 1, 1, 1, 1)]))
    create_landing_table(spark, landing)
    payloads = spark.createDataFrame([], "payload_id long, received_at timestamp_ntz, body string")
    result = daily_load(spark, bronze, landing, payloads, d("2024-06-01"), 30)
    assert result["replaced"] == [] and result["expired"] == []
    assert B.read_bars_table(spark, bronze).count() == 1


def test_daily_load_lands_replaces_and_expires(spark):
    db = layer_database(spark, "t")
    bronze, landing = f"{db}.bronze", f"{db}.landing"
    B.create_bars_table(spark, bronze, bars_df(spark, [bar("2024-05-30", 1, 1, 1, 1, 1, "X"), bar("2024-01-01", 1, 1, 1, 1, 1, "X")]))
    create_landing_table(spark, landing)
    # Made-up payload body in the vendor's layout.
    body = ('{"Meta Data": {"2. Digital Currency Code": "AAA", "4. Market Code": "GBP"}, '
            '"Time Series (Digital Currency Daily)": {"2024-05-30": {"1. open": "2.0", "2. high": "2.0", '
            '"3. low": "2.0", "4. close": "2.0", "5. volume": "2.0"}}}')
    payloads = spark.createDataFrame([(1, dt.datetime(2024, 6, 1, 9), body)], "payload_id long, received_at timestamp_ntz, body string")
    result = daily_load(spark, bronze, landing, payloads, d("2024-06-01"), 30)
    assert result["inserted"] == 1 and result["expired"] == [d("2024-01-01")]
    got = sorted((r["date"], r["asset"]) for r in B.read_bars_table(spark, bronze).collect())
    assert got == [(d("2024-05-30"), "AAA")]
    assert spark.table(landing).count() == 0


def test_delete_insert_and_merge(spark):
    target = spark.createDataFrame([("k1", 1)], "k string, v int")
    batch = spark.createDataFrame([("k1", 2), ("k1", 3)], "k string, v int")
    assert sorted(tuple(r) for r in delete_insert(target, batch, ["k"]).collect()) == [("k1", 2), ("k1", 3)]
    batch2 = spark.createDataFrame([(None, 1), ("k2", 5)], "k string, v int")
    assert sorted(tuple(r) for r in merge(target, batch2, ["k"]).collect() if r["k"] is not None) == [("k1", 1), ("k2", 5)]
    assert merge(target, batch2, ["k"]).count() == 3
    with pytest.raises(Exception, match="several batch rows match one target row"):
        merge(target, batch, ["k"]).collect()
    unmatched = spark.createDataFrame([("k9", 1), ("k9", 2)], "k string, v int")
    assert merge(target, unmatched, ["k"]).count() == 3


def test_merge_updates_nulls_and_respects_predicate(spark):
    target = spark.createDataFrame([("k1", 1, "a"), ("k2", 2, "b")], "k string, v int, w string")
    batch = spark.createDataFrame([("k1", None, "z"), ("k2", 9, "y")], "k string, v int, w string")
    out = {r["k"]: (r["v"], r["w"]) for r in merge(target, batch, ["k"], update_cols=["v"]).collect()}
    assert out == {"k1": (None, "a"), "k2": (9, "b")}
    limited = merge(target, batch, ["k"], predicate=F.col("v") < 2)
    assert sorted((r["k"], r["v"]) for r in limited.collect()) == [("k1", None), ("k2", 2), ("k2", 9)]


def test_replace_where_keeps_null_predicate_rows(spark):
    target = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    batch = spark.createDataFrame([(7,)], "x int")
    assert sorted((r["x"] is None, r["x"]) for r in replace_where(target, batch, F.col("x") > 2).collect()) == [(False, 1), (False, 7), (True, None)]


def test_schema_policies(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(2, 3.5)], "k int, extra double")
    t, b = align(target, batch, "append_new_columns")
    assert t.columns == ["k", "v", "extra"] and b.columns == ["k", "v", "extra"]
    with pytest.raises(ValueError):
        align(target, batch, "fail")
    t, b = align(target, batch, "sync_all_columns")
    assert t.columns == ["k", "extra"]
    t, b = align(target, batch, "no_such_policy")
    assert b.columns == ["k", "v"]


def test_contract_refuses_bad_batches(spark):
    good = bars_df(spark, [bar("2024-01-01", 1, 1, 1, 1, 1)])
    assert enforce_contract(good) is good
    long_code = bars_df(spark, [bar("2024-01-01", 1, 1, 1, 1, 1, "ABCDEFGHIJK")])
    null_key = bars_df(spark, [bar("2024-01-01", 1, 1, 1, 1, 1, None)])
    with pytest.raises(ValueError):
        enforce_contract(long_code)
    with pytest.raises(ValueError):
        enforce_contract(null_key)
    counts = dict(tuple(r) for r in contract_violations(null_key.unionByName(null_key)).collect())
    assert counts == {"schema_mismatch": 0, "null_key": 2, "repeated_key": 2, "long_code": 0}
    other = good.select(*BAR_COLUMNS[:-1])
    assert dict(tuple(r) for r in contract_violations(other.withColumn("market", F.lit(1))).collect())["schema_mismatch"] == 1

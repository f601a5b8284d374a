"""Golden cases for type-2 history and the catalog change log."""

import datetime as dt

from candlewick.operators.history import scd2_check, scd2_timestamp
from tests.compare import assert_same_rows, spark_rows
from tests.builders import d

SCHEMA = "snap date, k string, v int, ts timestamp_ntz"


def _versions(df, cols=("valid_from", "valid_to")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_timestamp_strategy_ignores_same_time(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 2, 1, 10)
    rows = [(d("2024-01-01"), "k1", 1, t1), (d("2024-01-08"), "k1", 2, t1), (d("2024-01-15"), "k1", 3, t2)]
    out = scd2_timestamp(spark.createDataFrame(rows, SCHEMA), ["k"], "ts", ["v"], "snap")
    assert _versions(out, ("valid_from", "valid_to", "v")) == [(t1, t2, 1), (t2, None, 3)]
    assert all(len(r["scd_id"]) == 32 for r in out.collect())


def test_timestamp_strategy_ignores_backwards_time(spark):
    t1, t0, t2 = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    rows = [(d("2024-01-01"), "k1", 1, t1), (d("2024-01-08"), "k1", 2, t0), (d("2024-01-15"), "k1", 3, t2)]
    out = scd2_timestamp(spark.createDataFrame(rows, SCHEMA), ["k"], "ts", ["v"], "snap")
    assert _versions(out, ("valid_from", "v")) == [(t1, 1), (t2, 3)]


def test_check_strategy_counts_null_against_value(spark):
    rows = [(d("2024-01-01"), "k1", None, None), (d("2024-01-08"), "k1", 5, None), (d("2024-01-15"), "k1", 5, None)]
    out = scd2_check(spark.createDataFrame(rows, SCHEMA), ["k"], ["v"], ["v"], "snap")
    assert _versions(out, ("valid_from", "valid_to", "v")) == [(d("2024-01-01"), d("2024-01-08"), None), (d("2024-01-08"), None, 5)]


def _presence_rows():
    # k1 present, absent twice, then back; k2 present every week so the snapshots exist.
    weeks = [d("2024-01-01"), d("2024-01-08"), d("2024-01-15"), d("2024-01-22")]
    rows = [(w, "k2", 1, None) for w in weeks]
    rows += [(weeks[0], "k1", 1, None), (weeks[3], "k1", 1, None)]
    return rows, weeks


def test_hard_deletes_new_record_adds_tombstone(spark):
    rows, weeks = _presence_rows()
    out = scd2_check(spark.createDataFrame(rows, SCHEMA), ["k"], ["v"], ["v"], "snap", "new_record").filter("k = 'k1'")
    got = _versions(out, ("valid_from", "valid_to", "is_deleted", "v"))
    assert got == [(weeks[0], weeks[1], False, 1), (weeks[1], weeks[3], True, None), (weeks[3], None, False, 1)]


def test_hard_deletes_invalidate_and_ignore(spark):
    rows, weeks = _presence_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    inv = scd2_check(df, ["k"], ["v"], ["v"], "snap", "invalidate").filter("k = 'k1'")
    assert _versions(inv) == [(weeks[0], weeks[1]), (weeks[3], None)]
    ign = scd2_check(df, ["k"], ["v"], ["v"], "snap", "ignore").filter("k = 'k1'")
    assert _versions(ign) == [(weeks[0], None)]


def test_versions_never_overlap(spark, sf01):
    from candlewick.plans.catalog import catalog_history, load_extracts

    rows = catalog_history(load_extracts(spark, sf01)).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r["asset"], r["market"]), []).append((r["valid_from"], r["valid_to"]))
    for spans in by_key.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to is not None and a_to <= b_from


def test_catalog_bar_coverage_matches_a_direct_lookup(spark, sf01):
    from candlewick.plans.catalog import catalog_bar_coverage, catalog_history, load_extracts

    versions = {}
    for r in catalog_history(load_extracts(spark, sf01)).collect():
        versions.setdefault((r["asset"], r["market"]), []).append(r)
    first = min(r["extract_date"] for r in load_extracts(spark, sf01).select("extract_date").collect())
    expected = []
    for b in spark.read.parquet(f"{sf01}/bronze_bars.parquet").select("date", "asset", "market").collect():
        if b["date"] < first:
            continue
        cover = [v for v in versions.get((b["asset"], b["market"]), [])
                 if v["valid_from"] <= b["date"] and (v["valid_to"] is None or b["date"] < v["valid_to"])]
        if not cover:
            expected.append((b["date"], b["asset"], b["market"], "unlisted", None))
            continue
        v = cover[0]
        status = "delisted" if v["is_deleted"] else v["trading_status"]
        if status != "active":
            expected.append((b["date"], b["asset"], b["market"], status, v["valid_from"]))
    assert_same_rows(spark_rows(catalog_bar_coverage(spark, sf01)), expected, label="catalog coverage")

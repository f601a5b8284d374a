"""Streaming jobs over small payload files built here, checked against plain Python."""

import datetime as dt
import glob
import json
import os
import tempfile
from decimal import Decimal

import pytest

from candlewick.plans.loads import create_landing_table, layer_database
from candlewick.schemas import PAYLOAD_SCHEMA
from candlewick.sinks import bronze as B
from candlewick.streaming import changelog, ingest, monitors
from candlewick.streaming.source import payload_stream
from tests.builders import bar, bars_df, d
from tests.compare import assert_same_rows, spark_rows
from tests.payload_rules import bars as rule_bars


def body(asset, market, days, repeat=None):
    # Made-up vendor responses for the test; prices are arbitrary.
    series = {k: {"1. open": f"{v:.8f}", "2. high": f"{v + 1:.8f}", "3. low": f"{v - 1:.8f}", "4. close": f"{v:.8f}",
                  "5. volume": "1.00000000"} for k, v in days.items()}
    text = json.dumps({"Meta Data": {"2. Digital Currency Code": asset, "4. Market Code": market},
                       "Time Series (Digital Currency Daily)": series})
    if repeat:
        k, v = repeat
        text = text[:-2] + f', "{k}": {{"1. open": "{v:.8f}", "2. high": "{v:.8f}", "3. low": "{v:.8f}", "4. close": "{v:.8f}", "5. volume": "2.00000000"}}}}}}'
    return text


def payload(pid, text, hour):
    t = dt.datetime(2026, 12, 1) + dt.timedelta(hours=hour)
    return (pid, t, t + dt.timedelta(minutes=1), "AAA", "USD", 200, text)


PAYLOADS = [
    [payload(1, '{"Note": "limit reached"}', 0),
     payload(2, body("AAA", "USD", {"2026-11-30": 10.0, "2026-12-01": 11.0}), 1),
     payload(3, body("BBB", "EUR", {"2026-12-01": 5.0}, repeat=("2026-12-01", 6.0)), 2)],
    [payload(4, body("AAA", "USD", {"2026-12-01": 12.0, "2026-12-02": 13.0}), 30),
     payload(5, '{"Meta Data": {"2. Digital Currency Code": "AAA"', 31),
     payload(6, body("TOOLONGCODE1", "USD", {"2026-12-02": 1.0}), 32)],
    [payload(7, body("AAA", "USD", {"2026-12-02": 14.0}), 60),
     payload(8, body("CCC", "GBP", {"2026-10-01": 3.0}), 61)],
]


def write_file(spark, folder, rows, index):
    staging = tempfile.mkdtemp(prefix="payload-part-")
    spark.createDataFrame(rows, PAYLOAD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging)
    part = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))[0]
    target = os.path.join(folder, f"payloads-{index:03d}.parquet")
    os.link(part, target)
    os.utime(target, (1_700_000_000 + index * 10,) * 2)


def expected_bronze(bronze_rows, landing_rows, payload_rows, as_of, days):
    state = {(r[0], r[6], r[7]): ((-1, 0), r) for r in bronze_rows}
    bars = rule_bars([(p[0], p[2], p[6]) for p in payload_rows])
    first_id = min((b[0] for b in bars), default=0)
    ranked = [((b[0], 0), (b[2], *b[3:8], b[8], b[9])) for b in bars]
    ranked += [((first_id, 1), r) for r in landing_rows]
    for rank, row in ranked:
        key = (row[0], row[6], row[7])
        if key not in state or rank > state[key][0]:
            state[key] = (rank, row)
    rows = [r for _, r in state.values()]
    if bars:
        rows = [r for r in rows if r[0] >= as_of - dt.timedelta(days=days)]
    return rows


def _valid(text):
    from tests.payload_rules import read

    return read(text)[2]


def _tables(spark, bronze_rows, landing_rows):
    db = layer_database(spark, "st")
    bronze, landing = f"{db}.bronze", f"{db}.landing"
    B.create_bars_table(spark, bronze, bars_df(spark, bronze_rows))
    create_landing_table(spark, landing, bars_df(spark, landing_rows))
    return bronze, landing


BRONZE = [bar("2026-11-30", 1, 1, 1, 1, 1, "AAA", "USD"), bar("2026-12-01", 1, 1, 1, 1, 1, "ZZZ", "USD"),
          bar("2026-10-15", 1, 1, 1, 1, 1, "OLD", "USD")]
LANDING = [bar("2026-11-30", 7, 7, 7, 7, 7, "AAA", "USD"), bar("2026-12-02", 8, 8, 8, 8, 8, "AAA", "USD")]


def test_ingest_matches_the_rules_and_survives_a_restart(spark):
    as_of, days = d("2026-12-15"), 30
    folder = tempfile.mkdtemp(prefix="landing-area-")
    state = tempfile.mkdtemp(prefix="ingest-state-")
    bronze, landing = _tables(spark, BRONZE, LANDING)
    for i, rows in enumerate(PAYLOADS[:2]):
        write_file(spark, folder, rows, i)
    ingest.ingest(spark, folder, bronze, landing, state, as_of, days, max_files_per_trigger=1)
    first = expected_bronze(BRONZE, LANDING, PAYLOADS[0] + PAYLOADS[1], as_of, days)
    assert_same_rows(spark_rows(B.read_bars_table(spark, bronze)), first, label="after first run")
    assert spark.table(landing).count() == 0
    reasons = {r["payload_id"]: r["reason"] for r in ingest.quarantined(spark, state).collect()}
    assert reasons == {1: "note", 5: "not_json", 6: "long_code"}

    write_file(spark, folder, PAYLOADS[2], 2)
    ingest.ingest(spark, folder, bronze, landing, state, as_of, days, max_files_per_trigger=1)
    final = expected_bronze(BRONZE, LANDING, [p for batch in PAYLOADS for p in batch], as_of, days)
    assert_same_rows(spark_rows(B.read_bars_table(spark, bronze)), final, label="after restart")
    loaded = {r["date"]: r["rows_loaded"] for r in ingest.loaded_per_date(spark, state).collect()}
    assert loaded[d("2026-12-02")] == 3


@pytest.mark.parametrize("batches", [
    [[payload(1, body("AAA", "USD", {}), 0), payload(2, body("AAA", "USD", {"2026-12-02": 10.0}), 1)], [payload(3, body("AAA", "USD", {"2026-12-01": 3.0}), 2)]],
    [[payload(1, body("AAA", "USD", {}), 0)], [payload(2, '{"Note": "limit reached"}', 1)]],
    [[payload(1, '{"Note": "limit reached"}', 0)], [payload(2, body("AAA", "USD", {"2026-11-30": 10.0, "2026-12-02": 10.0}), 1)], [payload(3, body("AAA", "USD", {"2026-12-02": 11.0}), 2)]],
])
@pytest.mark.parametrize("stops", [False, True])
def test_landing_rows_reach_bronze_whatever_the_feed_holds(spark, batches, stops):
    as_of, days = d("2026-12-15"), 30
    folder, state = tempfile.mkdtemp(prefix="landing-area-"), tempfile.mkdtemp(prefix="ingest-state-")
    bronze, landing = _tables(spark, BRONZE, LANDING)
    for i, rows in enumerate(batches):
        write_file(spark, folder, rows, i)
        if stops or i == len(batches) - 1:
            ingest.ingest(spark, folder, bronze, landing, state, as_of, days, max_files_per_trigger=1)
    expected = expected_bronze(BRONZE, LANDING, [p for batch in batches for p in batch], as_of, days)
    assert_same_rows(spark_rows(B.read_bars_table(spark, bronze)), expected)
    assert spark.table(landing).count() == 0


def test_ingest_reads_parsed_bars_from_files(spark, monkeypatch):
    plans, rank = [], ingest.ranked_updates

    def watched(bars, landing, first_id):
        plans.append(bars._jdf.queryExecution().executedPlan().toString())
        return rank(bars, landing, first_id)

    monkeypatch.setattr(ingest, "ranked_updates", watched)
    folder, state = tempfile.mkdtemp(prefix="landing-area-"), tempfile.mkdtemp(prefix="ingest-state-")
    write_file(spark, folder, PAYLOADS[0], 0)
    ingest.ingest(spark, folder, *_tables(spark, BRONZE, LANDING), state, d("2026-12-15"), 30)
    assert len(plans) == 1 and "parquet" in plans[0] and "InMemoryTableScan" not in plans[0] and "body" not in plans[0]


def test_ingest_reads_parsed_bars_once_a_batch(spark, monkeypatch):
    seen, rank = [], ingest.ranked_updates

    def watched(bars, landing, first_id):
        seen.append((first_id, "PartitionFilters: [isnotnull(valid" in bars._jdf.queryExecution().executedPlan().toString()))
        return rank(bars, landing, first_id)

    monkeypatch.setattr(ingest, "ranked_updates", watched)
    folder, state = tempfile.mkdtemp(prefix="landing-area-"), tempfile.mkdtemp(prefix="ingest-state-")
    for i, rows in enumerate(PAYLOADS):
        write_file(spark, folder, rows, i)
    ingest.ingest(spark, folder, *_tables(spark, BRONZE, LANDING), state, d("2026-12-15"), 30, max_files_per_trigger=1)
    # Only the batch that merges landing rows looks for the first payload; rejected payloads are never read with the bars.
    assert seen == [(2, True), (None, True), (None, True)]


def test_replayed_batches_give_the_same_table(spark):
    as_of, state = d("2026-12-15"), tempfile.mkdtemp(prefix="ingest-state-")
    bronze, landing = _tables(spark, BRONZE, LANDING)
    job = ingest.BronzeIngest(spark, bronze, landing, state, as_of, 30)
    # A payload without a body and one that came twice, both made up for the test.
    batches = [[payload(0, None, 0)], PAYLOADS[0] + PAYLOADS[0][1:2], PAYLOADS[1]]
    for i, rows in enumerate(batches):
        for _ in range(2):
            job(spark.createDataFrame(rows, PAYLOAD_SCHEMA), i)
    assert_same_rows(spark_rows(B.read_bars_table(spark, bronze)), expected_bronze(BRONZE, LANDING, [p for b in batches for p in b], as_of, 30))
    assert spark.table(landing).count() == 0
    assert sorted(tuple(r) for r in ingest.quarantined(spark, state).collect()) == [(0, "null_body"), (1, "note"), (5, "not_json"), (6, "long_code")]


def _run_monitor(spark, build, keys, mode="update"):
    folder = tempfile.mkdtemp(prefix="landing-area-")
    for i, rows in enumerate(PAYLOADS):
        write_file(spark, folder, rows, i)
    out = tempfile.mkdtemp(prefix="monitor-out-")
    sink = os.path.join(out, "rows")
    changelog.run_to_completion(build(payload_stream(spark, folder, 1)), changelog.changelog_writer(sink), os.path.join(out, "ck"), mode)
    return changelog.read_latest(spark, sink, keys)


def test_latest_bar_state_keeps_the_newest_payload(spark):
    got = _run_monitor(spark, monitors.latest_bar_state, ["date", "asset", "market"])
    rows = [p for batch in PAYLOADS for p in batch]
    best = {}
    for b in rule_bars([(p[0], p[2], p[6]) for p in rows]):
        key = (b[2], b[8], b[9])
        if key not in best or b[0] > best[key][0]:
            best[key] = b
    expected = [(b[2], b[8], b[9], *b[3:8], b[0], b[1]) for b in best.values()]
    assert_same_rows(spark_rows(got), expected, label="latest bar state")
    assert [r["close"] for r in got.collect() if r["asset"] == "BBB"] == [Decimal("6")]


def test_running_pair_stats(spark):
    got = {(r["asset"], r["market"]): tuple(r)[2:] for r in _run_monitor(spark, monitors.pair_running_stats, ["asset", "market"]).collect()}
    assert got[("AAA", "USD")] == (3, 5, d("2026-12-02"), Decimal("14.00000000"))
    assert got[("BBB", "EUR")] == (1, 1, d("2026-12-01"), Decimal("6.00000000"))


def test_fetch_sessions_count_fetches_however_late(spark):
    folder, out = tempfile.mkdtemp(prefix="landing-area-"), tempfile.mkdtemp(prefix="monitor-out-")
    hours = [[0, 3, 3000], [3002, 5000], [9, 15, 2000], [6]]
    for i, batch in enumerate(hours):
        write_file(spark, folder, [payload(10 * i + k, None, h) for k, h in enumerate(batch)], i)
    sink = os.path.join(out, "rows")
    changelog.run_to_completion(monitors.fetch_sessions(payload_stream(spark, folder, 1)), changelog.changelog_writer(sink), os.path.join(out, "ck"), "complete")
    start = dt.datetime(2026, 12, 1)
    got = {(r["session_start"] - start, r["session_end"] - start): r["payloads"] for r in changelog.read_last_batch(spark, sink).collect()}
    assert {(a.total_seconds() / 3600, b.total_seconds() / 3600): n for (a, b), n in got.items()} == {
        (0, 15): 4, (15, 21): 1, (2000, 2006): 1, (3000, 3008): 2, (5000, 5006): 1}


def test_hourly_outcomes(spark):
    got = _run_monitor(spark, monitors.hourly_outcomes, ["window_start", "outcome"])
    counts = {(r["window_start"].hour, r["window_start"].day, r["outcome"]): r["payloads"] for r in got.collect()}
    assert counts[(0, 1, "note")] == 1 and counts[(7, 2, "not_json")] == 1 and counts[(8, 2, "long_code")] == 1
    assert sum(counts.values()) == 8


def test_sliding_market_load_counts_each_payload_in_four_windows(spark):
    got = _run_monitor(spark, monitors.sliding_market_load, ["window_start", "requested_market"])
    rows = [p for batch in PAYLOADS for p in batch if _valid(p[6]) and read_outcome(p[6]) == "ok"]
    expected = {}
    for p in rows:
        t = p[2]
        slot = t.replace(minute=0, second=0, microsecond=0, hour=(t.hour // 6) * 6)
        for back in range(4):
            start = slot - dt.timedelta(hours=6 * back)
            expected[(start, p[4])] = expected.get((start, p[4]), 0) + 1
    assert {(r["window_start"], r["requested_market"]): r["payloads"] for r in got.collect()} == expected
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(hours=24) for r in got.collect())


def read_outcome(text):
    from tests.payload_rules import read

    return read(text)[0]


def test_watermark_drops_bars_that_arrive_too_late(spark):
    folder = tempfile.mkdtemp(prefix="landing-area-")
    files = [
        [payload(1, body("AAA", "USD", {"2026-12-01": 1.0}), 0), payload(2, body("AAA", "USD", {"2026-12-10": 2.0}), 1)],
        [payload(3, body("AAA", "USD", {"2026-12-09": 4.0}), 2)],
        [payload(4, body("AAA", "USD", {"2026-12-02": 3.0}), 3)],
    ]
    for i, rows in enumerate(files):
        write_file(spark, folder, rows, i)
    out = tempfile.mkdtemp(prefix="monitor-out-")
    sink = os.path.join(out, "rows")
    stream = monitors.watermarked_daily_bars(payload_stream(spark, folder, 1), delay="3 days")
    changelog.run_to_completion(stream, changelog.changelog_writer(sink), os.path.join(out, "ck"), "append")
    days = {r["date"]: r["copies"] for r in spark.read.parquet(sink).collect()}
    # Late rows are judged against the previous batch's watermark (12-10 minus 3 days = 12-07):
    # the 12-02 bar of the third batch is dropped; 12-01 was final and emitted; 12-09 and 12-10 stay open.
    assert days == {d("2026-12-01"): 1}

"""Payload jobs against a brute-force Python reading of the same payloads."""

from collections import defaultdict

import duckdb
import pytest

from candlewick.plans import payloads as P
from tests.compare import assert_same_rows, spark_rows
from tests.payload_rules import bars, read


def _payload_rows(base_dir):
    return duckdb.sql(f"SELECT payload_id, received_at, body FROM '{base_dir}/api_payloads.parquet'").fetchall()


def _table(base_dir, name):
    return duckdb.sql(f"SELECT date, open, high, low, close, volume, asset, market FROM '{base_dir}/{name}.parquet'").fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_flatten(spark, base):
    expected = []
    for pid, _, body in _payload_rows(base):
        outcome, accepted, valid, asset, market, days = read(body)
        if not accepted:
            expected.append((pid, None, None, None, None, None, None, None, None, True))
        for d, m in days.items():
            expected.append((pid, d, *m, asset, market, False))
    assert_same_rows(spark_rows(P.payload_flatten(spark, base)), expected, label="flatten")


def test_outcome_counts(spark, base):
    counts = defaultdict(int)
    for pid, received_at, body in _payload_rows(base):
        counts[(received_at.date(), read(body)[0])] += 1
    expected = [(d, o, n) for (d, o), n in counts.items()]
    assert_same_rows(spark_rows(P.payload_outcome_counts(spark, base)), expected, label="outcomes")


def test_load_counts(spark, base):
    per = defaultdict(lambda: [0, set(), set()])
    for b in bars(_payload_rows(base)):
        e = per[b[2]]
        e[0] += 1
        e[1].add(b[0])
        e[2].add((b[8], b[9]))
    expected = [(d, v[0], len(v[1]), len(v[2])) for d, v in per.items()]
    assert_same_rows(spark_rows(P.payload_load_counts(spark, base)), expected, label="load counts")


def _latest(bar_rows):
    best = {}
    for b in bar_rows:
        key = (b[2], b[8], b[9])
        if key not in best or b[0] > best[key][0]:
            best[key] = b
    return best


def test_revision_log(spark, base):
    per = defaultdict(list)
    for b in bars(_payload_rows(base)):
        per[(b[2], b[8], b[9])].append(b)
    expected = []
    for key, rows in per.items():
        rows.sort(key=lambda r: r[0])
        closes = {r[6] for r in rows}
        expected.append((*key, len(rows), len(closes), rows[0][6], rows[-1][6], len(closes) > 1))
    assert_same_rows(spark_rows(P.payload_revision_log(spark, base)), expected, label="revisions")


def test_merge_latest(spark, base):
    state = {(r[0], r[6], r[7]): r for r in _table(base, "bronze_bars")}
    for key, b in _latest(bars(_payload_rows(base))).items():
        state[key] = (b[2], *b[3:8], b[8], b[9])
    assert_same_rows(spark_rows(P.bronze_merge_latest(spark, base)), list(state.values()), label="merge")


def test_backfill_window(spark, base):
    import datetime as dt

    state = {(r[0], r[6], r[7]): r for r in _table(base, "bronze_bars")}
    piece = [b for b in bars(_payload_rows(base)) if dt.date(2026, 9, 1) <= b[2] < dt.date(2026, 10, 1)]
    for key, b in _latest(piece).items():
        state[key] = (b[2], *b[3:8], b[8], b[9])
    assert_same_rows(spark_rows(P.bronze_backfill_window(spark, base)), list(state.values()), label="backfill")


def test_landing_insert_ignore(spark, base):
    landing = _table(base, "landing_bars")
    seen = {(r[0], r[6], r[7]) for r in landing}
    expected = [(*r, False) for r in landing]
    for b in sorted(bars(_payload_rows(base)), key=lambda r: r[0]):
        key = (b[2], b[8], b[9])
        if key not in seen:
            seen.add(key)
            expected.append((b[2], *b[3:8], b[8], b[9], True))
    got = spark_rows(P.landing_insert_ignore(spark, base, report=False))
    assert_same_rows(got, expected, label="insert ignore")


def test_contract_check(spark, base):
    latest = _latest(bars(_payload_rows(base), "accepted"))
    long_code = sum(1 for b in latest.values() if len(b[8]) > 10 or len(b[9]) > 10)
    expected = [("schema_mismatch", 0), ("null_key", 0), ("repeated_key", 0), ("long_code", long_code)]
    assert_same_rows(spark_rows(P.bronze_contract_check(spark, base)), expected, label="contract")


def test_approx_distinct_pairs(spark, base):
    exact = defaultdict(set)
    for b in bars(_payload_rows(base)):
        exact[b[2]].add((b[8], b[9]))
    got = dict(spark_rows(P.approx_distinct_pairs_per_day(spark, base)))
    assert set(got) == set(exact)
    for d, pairs in exact.items():
        n = len(pairs)
        if n <= 100:
            assert got[d] == n, (d, got[d], n)
        else:
            assert abs(got[d] - n) <= max(1, 0.05 * n)


def test_quarantine(spark, base):
    rows = duckdb.sql(
        f"SELECT payload_id, requested_asset, requested_market, received_at, body FROM '{base}/api_payloads.parquet'"
    ).fetchall()
    expected = []
    for pid, asset, market, received_at, body in rows:
        outcome, accepted, valid, *_ = read(body)
        if not valid:
            expected.append((pid, asset, market, received_at, outcome))
    assert_same_rows(spark_rows(P.payload_quarantine(spark, base)), expected, label="quarantine")


def test_gap_backfill(spark, base):
    import datetime as dt

    bronze = _table(base, "bronze_bars")
    present = {(r[6], r[7], r[0]) for r in bronze}
    span = {}
    for asset, market, day in present:
        lo, hi = span.get((asset, market), (day, day))
        span[(asset, market)] = (min(lo, day), max(hi, day))
    latest = _latest(bars(_payload_rows(base)))
    expected = []
    for (asset, market), (lo, hi) in span.items():
        day, missing = lo, []
        while day <= hi:
            if (asset, market, day) not in present:
                missing.append(day)
            day += dt.timedelta(days=1)
        runs, run = [], []
        for m in missing:
            if run and (m - run[-1]).days != 1:
                runs.append(run)
                run = []
            run.append(m)
        if run:
            runs.append(run)
        for run in runs:
            for m in run:
                b = latest.get((m, asset, market))
                vals = tuple(b[3:8]) + (b[0],) if b else (None,) * 6
                expected.append((asset, market, m, len(run), *vals, b is not None))
    assert_same_rows(spark_rows(P.bronze_gap_backfill(spark, base)), expected, label="gap backfill")

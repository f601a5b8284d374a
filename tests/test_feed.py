"""Feed monitors against plain versions over the payload tables."""

import datetime as dt
import os
from itertools import groupby

import duckdb
import pytest

from candlewick.plans import feed
from candlewick.schemas import PAYLOAD_SCHEMA
from candlewick.streaming import alerts
from tests.compare import assert_same_rows, spark_rows
from tests.payload_rules import bars, read
from tests.test_streaming import body, payload

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def payloads(base):
    columns = "payload_id, fetched_at, received_at, requested_asset, requested_market, http_status, body"
    return duckdb.sql(f"SELECT {columns} FROM '{base}/api_payloads.parquet' ORDER BY payload_id").fetchall()


def test_failure_streaks(spark, base, payloads):
    expected = []
    order = sorted(payloads, key=lambda p: (p[3], p[4], p[1], p[0]))
    for pair, fetches in groupby(order, key=lambda p: (p[3], p[4])):
        runs = [(bad, list(run)) for bad, run in groupby(fetches, key=lambda p: p[5] != 200 or read(p[6])[0] != "ok")]
        for i, (bad, run) in enumerate(runs):
            if bad:
                expected.append((*pair, run[0][0], run[0][1], run[-1][1], len(run), runs[i + 1][1][0][1] if i + 1 < len(runs) else None))
    assert_same_rows(spark_rows(feed.fetch_failure_streaks(spark, base)), expected)


def test_quiet_hours(spark, base, payloads):
    good = sorted(p[2] for p in payloads if read(p[6])[0] == "ok")
    hour, last = good[0].replace(minute=0, second=0, microsecond=0), max(p[2] for p in payloads)
    expected, i = [], 0
    while hour <= last:
        before = i
        while i < len(good) and good[i] < hour + HOUR:
            i += 1
        if i == before:
            expected.append((hour, good[i - 1], (hour + HOUR - good[i - 1].replace(second=0, microsecond=0)) // dt.timedelta(minutes=1)))
        hour += HOUR
    assert_same_rows(spark_rows(feed.feed_quiet_hours(spark, base)), expected)


def test_value_history(spark, base, payloads):
    seen, versions = {}, []
    for b in sorted(bars([(p[0], p[2], p[6]) for p in payloads]), key=lambda b: b[0]):
        mine = seen.setdefault((b[2], b[8], b[9]), [])
        if not mine or mine[-1][1] != b[3:8]:
            mine.append((b[0], b[3:8], b[1]))
    for key, mine in seen.items():
        versions += [(*key, n + 1, *v, pid, at, mine[n + 1][2] if n + 1 < len(mine) else None) for n, (pid, v, at) in enumerate(mine)]
    assert_same_rows(spark_rows(feed.bar_value_history(spark, base)), versions)


def test_payload_ages(spark, base, payloads):
    got = {r["payload_id"]: r for r in feed.payload_age_units(spark, base).collect()}
    as_of = dt.datetime(2027, 1, 1)
    assert len(got) == len(payloads)
    for p in payloads:
        r, at = got[p[0]], p[2]
        assert r["years"] == 2027 - at.year and r["months"] == 12 * (2027 - at.year) + 1 - at.month
        assert r["days"] == (as_of.date() - at.date()).days and r["microseconds"] == (as_of - at) // dt.timedelta(microseconds=1)
        weeks = [d - dt.timedelta(days=d.isoweekday() % 7) for d in (at.date(), as_of.date())]
        assert r["weeks"] == (weeks[1] - weeks[0]).days // 7 and r["month_later"].time() == at.time()


def test_alerts_are_raised_once_also_when_a_batch_is_repeated(spark, tmp_path):
    batches = [
        [payload(1, body("AAA", "USD", {"2026-12-01": 10.0}), 0), payload(2, sharp("AAA", "2026-12-01", 10, 11), 1), payload(3, sharp("AAA", "2026-12-01", 10, 5), 2)],
        [payload(4, sharp("AAA", "2026-12-01", 10, 9), 3), payload(5, sharp("AAA", "2026-12-02", 10, 9), 4), payload(6, sharp("BBB", "2026-12-02", 10, "10.99999999"), 5)],
    ]
    write = alerts.alert_writer(str(tmp_path / "alerts"))
    for batch_id in (0, 0, 1, 1):
        write(alerts.sharp_bars(spark.createDataFrame(batches[batch_id], PAYLOAD_SCHEMA)), batch_id)
    got = [(r["payload_id"], r["date"].day, int(r["close"]), r["direction"]) for r in spark.read.parquet(str(tmp_path / "alerts")).collect()]
    assert sorted(got) == [(2, 1, 11, "up"), (5, 2, 9, "down")]


def sharp(asset, day, open_, close):
    # Made-up vendor response for the test.
    return body(asset, "USD", {day: float(open_)}).replace('"4. close": "10.00000000"', f'"4. close": "{close}"')

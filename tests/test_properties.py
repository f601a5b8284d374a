"""Properties: set-based history equals a sequential replay; results ignore partitioning; reloads are idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators.analytics import moving_average
from candlewick.operators.history import scd2_check, scd2_timestamp
from candlewick.operators.incremental import latest_per_key
from candlewick.plans.loads import layer_database
from candlewick.schemas import BAR_KEY
from candlewick.sinks import bronze as B
from candlewick.sinks.landing import insert_ignore
from candlewick.operators.staging import silver
from tests.builders import bar, bars_df
from tests.compare import assert_same_rows

WEEKS = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(6)]
KEYS = ["a", "b", "c"]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

snapshots = st.lists(
    st.tuples(st.sampled_from(WEEKS), st.sampled_from(KEYS), st.sampled_from([None, 1, 2])),
    min_size=1,
    max_size=14,
    unique_by=lambda r: (r[0], r[1]),
)


def replay_check(rows, mode):
    """Sequential replay: walk the snapshots in order, as a snapshot job would."""
    dates = sorted({r[0] for r in rows})
    open_, versions = {}, []
    for day in dates:
        present = {k: v for (d, k, v) in rows if d == day}
        for k, v in present.items():
            cur = open_.get(k)
            if cur is not None and not cur["deleted"] and cur["v"] == v:
                continue
            if cur is not None:
                cur["to"] = day
            new = {"k": k, "v": v, "from": day, "to": None, "deleted": False}
            versions.append(new)
            open_[k] = new
        if mode == "ignore":
            continue
        for k, cur in list(open_.items()):
            if k in present or cur["deleted"]:
                continue
            cur["to"] = day
            if mode == "new_record":
                tomb = {"k": k, "v": None, "from": day, "to": None, "deleted": True}
                versions.append(tomb)
                open_[k] = tomb
            else:
                del open_[k]
    return sorted((x["k"], x["v"] is None, x["v"], x["from"], x["to"] is None, x["to"], x["deleted"]) for x in versions)


def _got(df):
    return sorted((r["k"], r["v"] is None, r["v"], r["valid_from"], r["valid_to"] is None, r["valid_to"], r["is_deleted"]) for r in df.collect())


@SETTINGS
@given(rows=snapshots, mode=st.sampled_from(["ignore", "invalidate", "new_record"]))
def test_check_history_equals_replay(spark, rows, mode):
    df = spark.createDataFrame(rows, "snap date, k string, v int")
    assert _got(scd2_check(df, ["k"], ["v"], ["v"], "snap", mode)) == replay_check(rows, mode)


stamped = st.lists(
    st.tuples(st.sampled_from(WEEKS), st.sampled_from(KEYS), st.integers(0, 5), st.integers(0, 3)),
    min_size=1,
    max_size=14,
    unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(rows=stamped)
def test_timestamp_history_equals_replay(spark, rows):
    data = [(d, k, v, dt.datetime(2024, 1, 1) + dt.timedelta(days=t)) for d, k, v, t in rows]
    open_, expected = {}, []
    for d, k, v, ts in sorted(data):
        cur = open_.get(k)
        if cur is None or cur[1] < ts:
            if cur is not None:
                expected[cur[0]] = expected[cur[0]][:3] + (ts,)
            expected.append((k, v, ts, None))
            open_[k] = (len(expected) - 1, ts)
    df = spark.createDataFrame(data, "snap date, k string, v int, ts timestamp_ntz")
    got = sorted((r["k"], r["v"], r["valid_from"], r["valid_to"]) for r in scd2_timestamp(df, ["k"], "ts", ["v"], "snap").collect())
    assert got == sorted(expected)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark):
    rows = [bar(dt.date(2024, 1, 1) + dt.timedelta(days=i % 40), i % 7 + 1, 9, 1, i % 5 + 1, i, f"A{i % 3}") for i in range(120)]
    rows = list({(r[0], r[6]): r for r in rows}.values())
    base = bars_df(spark, rows)
    for parts in (1, 5):
        df = base.repartition(parts)
        assert _rows(moving_average(silver(df), n=4)) == _rows(moving_average(silver(base), n=4))
        batch = df.withColumn("order", df["volume"].cast("long"))
        assert _rows(latest_per_key(batch, BAR_KEY, "order")) == _rows(latest_per_key(base.withColumn("order", base["volume"].cast("long")), BAR_KEY, "order"))
        assert _rows(insert_ignore(base.limit(0), batch, BAR_KEY, "order")) == _rows(insert_ignore(base.limit(0), base.withColumn("order", base["volume"].cast("long")), BAR_KEY, "order"))


def test_reloading_changes_nothing(spark):
    db = layer_database(spark, "prop")
    table = f"{db}.bronze"
    B.create_bars_table(spark, table, bars_df(spark, [bar("2024-01-01", 1, 1, 1, 1, 1, "A"), bar("2024-01-03", 1, 1, 1, 1, 1, "B")]))
    batch = bars_df(spark, [bar("2024-01-01", 2, 2, 2, 2, 2, "C"), bar("2024-01-02", 3, 3, 3, 3, 3, "A")])
    B.replace_partitions(spark, table, batch)
    once = _rows(B.read_bars_table(spark, table))
    B.replace_partitions(spark, table, batch)
    assert _rows(B.read_bars_table(spark, table)) == once
    B.upsert_partitions(spark, table, batch, BAR_KEY)
    assert _rows(B.read_bars_table(spark, table)) == once
    B.expire(spark, table, dt.date(2024, 1, 20), 18)
    expired_once = _rows(B.read_bars_table(spark, table))
    B.expire(spark, table, dt.date(2024, 1, 20), 18)
    assert _rows(B.read_bars_table(spark, table)) == expired_once and len(expired_once) == 2


@SETTINGS
@given(rows=snapshots, split=st.integers(1, 5))
def test_incremental_snapshots_equal_the_bulk_history(spark, rows, split):
    from candlewick.operators.history import scd2_apply_snapshot

    df = spark.createDataFrame(rows, "snap date, k string, v int")
    dates = sorted({r[0] for r in rows})
    head = [d for d in dates if d < WEEKS[split]] or dates[:1]
    history = scd2_check(df.filter(df["snap"].isin(head)), ["k"], ["v"], ["v"], "snap", "new_record")
    for day in [d for d in dates if d not in head]:
        history = scd2_apply_snapshot(history, df.filter(df["snap"] == day), ["k"], ["v"], ["v"], day).checkpoint()
        again = scd2_apply_snapshot(history, df.filter(df["snap"] == day), ["k"], ["v"], ["v"], day)
        assert _got(again) == _got(history)
    assert _got(history) == replay_check(rows, "new_record")


def test_catalog_job_updates_an_existing_table(spark, sf01):
    from candlewick.plans.catalog import catalog_history, load_extracts, pair_catalog_history
    from candlewick.plans.loads import layer_database

    extracts = load_extracts(spark, sf01)
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    table = f"{layer_database(spark, 'cat')}.history"
    pair_catalog_history(spark, sf01, table, as_of=dates[-4].isoformat())
    updated = pair_catalog_history(spark, sf01, table)
    full = [tuple(r) for r in catalog_history(extracts).select(*updated.columns).collect()]
    assert_same_rows([tuple(r) for r in updated.collect()], full, label="incremental history")
    again = pair_catalog_history(spark, sf01, table)
    assert_same_rows([tuple(r) for r in again.collect()], full, label="rerun")
    table_rows = spark.table(table)
    assert table_rows.select("scd_id").distinct().count() == table_rows.count()

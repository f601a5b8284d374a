"""Reports and loads over raw API payloads.

Every job here parses payload bodies once with ``from_json`` and works on
the resulting columns.  The hot pair is polled far more often than the rest,
so per-bar and per-pair summaries use aggregates that combine partially on
the map side (``min``/``max`` over structs, sketches, counts) rather than
windows that would put a hot key's rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import analytics as A
from candlewick.operators.incremental import backfill, latest_per_key, merge_touched
from candlewick.operators import quality as Q
from candlewick.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, PAIR
from candlewick.session import scratch
from candlewick.sinks.bronze import replace_partitions
from candlewick.sinks.landing import insert_ignore, report_inserted
from candlewick.sources.payloads import MAX_CODE_LENGTH, flatten_payloads, parse_payloads, payload_bars
from candlewick.sources.tables import read_bars, read_table


def load_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payload table as it is laid out."""
    return read_table(spark, base_dir, "api_payloads")


def valid_bars(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ("payload_id",)) -> DataFrame:
    """Bars of every valid payload (repeated dates in one body keep the later copy)."""
    return payload_bars(load_payloads(spark, base_dir), "valid", keep)


def latest_valid_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar key, the valid payload bar with the highest payload_id."""
    return latest_per_key(valid_bars(spark, base_dir), BAR_KEY, "payload_id")


def payload_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar per day of each accepted payload; one flagged row per rejected payload."""
    return flatten_payloads(load_payloads(spark, base_dir).select("payload_id", "body"))


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payload ingestion would reject, with its pair, arrival time and reason.

    The reason is the payload's outcome; a payload that parses but whose
    asset code is too long, or whose body also carries a rate-limit note,
    keeps that outcome as its reason.
    """
    p = parse_payloads(load_payloads(spark, base_dir))
    rejected = F.explode_outer(F.when(~F.col("valid"), F.array(F.col("outcome")))).alias("reason")
    rows = p.select("payload_id", "requested_asset", "requested_market", "received_at", rejected)
    return rows.filter(F.col("reason").isNotNull())


def payload_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads per arrival day and outcome (ok, rate-limited, error, empty, malformed)."""
    p = parse_payloads(load_payloads(spark, base_dir).select("received_at", "body"))
    return p.groupBy(F.to_date("received_at").alias("day"), "outcome").agg(F.count(F.lit(1)).alias("payloads"))


def payload_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar date: bars carried, distinct payloads and distinct pairs.

    A payload carries at most one bar per date (a repeated date keeps one
    copy), so per date the bar count is also the distinct payload count, and
    distinct pairs come from a first grouping by (date, pair): two hash
    aggregates, no distinct aggregation.
    """
    bars = valid_bars(spark, base_dir)
    per_pair = bars.groupBy("date", "asset", "market").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("date").agg(
        F.sum("n").alias("bar_rows"),
        F.sum("n").alias("payloads"),
        F.count(F.lit(1)).alias("pairs"),
    )


def payload_revision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar: how many payloads carried it, how many closes it had, first and last close.

    Grouping first by (bar, close) makes distinct closes a plain count and
    keeps both steps hash aggregates that combine on the map side, so a bar
    polled very often is reduced before any shuffle.
    """
    bars = valid_bars(spark, base_dir)
    per_close = bars.groupBy(*BAR_KEY, "close").agg(
        F.count(F.lit(1)).alias("n"), F.min("payload_id").alias("lo"), F.max("payload_id").alias("hi")
    )
    out = per_close.groupBy(*BAR_KEY).agg(
        F.sum("n").alias("copies"),
        F.count("close").alias("distinct_closes"),
        F.min_by("close", "lo").alias("first_close"),
        F.max_by("close", "hi").alias("last_close"),
    )
    return out.withColumn("revised", F.col("distinct_closes") > 1)


def _micros(col: str):
    return F.unix_micros(F.col(col).cast("timestamp"))


def _floor_seconds(micros):
    return F.floor(micros.cast("decimal(38,0)") / F.lit(1000000)).cast("bigint")


def late_payload_report(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per requested pair: payloads, late arrivals (over an hour) and the worst delay."""
    p = load_payloads(spark, base_dir).select("requested_asset", "requested_market", "fetched_at", "received_at")
    delay = _micros("received_at") - _micros("fetched_at")
    p = p.withColumn("_delay", delay)
    out = p.groupBy("requested_asset", "requested_market").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("_delay") > late_after_seconds * 1_000_000).alias("late"),
        F.max("_delay").alias("_max"),
    )
    return out.select("requested_asset", "requested_market", "payloads", "late", _floor_seconds(F.col("_max")).alias("max_delay_seconds"))


def payload_freshness(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Latest successful arrival per requested pair beside the check time, and its age."""
    p = load_payloads(spark, base_dir).select("requested_asset", "requested_market", "received_at", "http_status", "body")
    check = F.lit(dt.datetime.fromisoformat(as_of)).cast("timestamp_ntz")
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    return Q.freshness(p, "received_at", check, ["requested_asset", "requested_market"], where=ok)


def approx_distinct_pairs_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct pairs per bar date from a mergeable HLL sketch."""
    bars = valid_bars(spark, base_dir)
    return A.approx_distinct_per(bars, "date", PAIR).select("date", F.col("approx").alias("approx_pairs"))


def contract_violations(batch: DataFrame) -> DataFrame:
    """The bronze write contract's violation counts for a batch of bars (exactly four rows)."""
    return Q.contract_violations(batch, BAR_SCHEMA, BAR_KEY, PAIR, MAX_CODE_LENGTH)


def enforce_contract(batch: DataFrame) -> DataFrame:
    """Refuse a batch that breaks the bronze write contract; return it unchanged otherwise."""
    return Q.enforce(batch, BAR_SCHEMA, BAR_KEY, PAIR, MAX_CODE_LENGTH)


def load_contracted_bars(spark: SparkSession, table: str, batch: DataFrame) -> list[dt.date]:
    """Replace the batch's dates in bronze, or refuse the batch and leave the table as it is when it breaks the contract."""
    return replace_partitions(spark, table, enforce_contract(batch))


def bronze_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract violations of the latest accepted payload bar per key, counted by kind."""
    bars = payload_bars(load_payloads(spark, base_dir), "accepted")
    batch = latest_per_key(bars, BAR_KEY, "payload_id").select(*BAR_COLUMNS)
    return contract_violations(batch)


def landing_insert_ignore(spark: SparkSession, base_dir: str, report: bool = True) -> DataFrame:
    """Landing rows plus payload bars with unseen keys, the lowest payload_id winning."""
    landing = read_bars(spark, base_dir, "landing_bars")
    batch = valid_bars(spark, base_dir)
    out = insert_ignore(landing, batch, BAR_KEY, "payload_id")
    if not report:
        return out
    # Stage the added rows once: the count and the result then read the
    # stored copy instead of parsing every payload twice.
    path = scratch(spark, "landing-insert")
    out.filter("inserted").write.mode("overwrite").parquet(path)
    added = spark.read.parquet(path)
    report_inserted(added)
    return landing.withColumn("inserted", F.lit(False)).unionByName(added)


def bronze_merge_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze with the newest payload value of each bar upserted by key."""
    path = scratch(spark, "newest-bars")
    latest_valid_bars(spark, base_dir).select(*BAR_COLUMNS).write.parquet(path)
    return merge_touched(read_bars(spark, base_dir), spark.read.schema(BAR_SCHEMA).parquet(path), BAR_KEY, "date")


def bronze_backfill_window(spark: SparkSession, base_dir: str, start: str = "2026-09-01", end: str = "2026-10-01") -> DataFrame:
    """Bronze with payload bars dated in [start, end) merged in by key, newest payload winning."""
    bronze = read_bars(spark, base_dir)
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    source = valid_bars(spark, base_dir).select(*BAR_COLUMNS, "payload_id")
    return backfill(bronze, source, BAR_KEY, "date", lo, hi, order="payload_id")


def bronze_gap_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days missing inside each pair's bronze range, with the newest payload bar for that day.

    ``filled`` tells whether some valid payload carried the missing day; the
    bar columns are null for gaps no payload can fill.  Gaps come from one
    window per pair (no calendar join); payload bars are reduced to the
    newest per key before the join.
    """
    gaps = A.missing_days(read_bars(spark, base_dir))
    latest = latest_valid_bars(spark, base_dir)
    joined = gaps.join(latest, ["date", "asset", "market"], "left")
    return joined.select(
        "asset", "market", "date", "gap_days", "open", "high", "low", "close", "volume", "payload_id",
        F.col("payload_id").isNotNull().alias("filled"),
    )


LATE_PAYLOAD_REPORT_SQL = """
SELECT requested_asset, requested_market, count(*) AS payloads,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(fetched_at) > 3600000000) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM api_payloads GROUP BY 1, 2
"""

PAYLOAD_FRESHNESS_SQL = """
SELECT requested_asset, requested_market, max(received_at) AS max_loaded_at,
       TIMESTAMP '2027-01-01 00:00:00' AS snapshotted_at,
       CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(max(received_at))) / 1000000) AS BIGINT) AS age_seconds
FROM api_payloads WHERE http_status = 200 AND body IS NOT NULL GROUP BY 1, 2
"""

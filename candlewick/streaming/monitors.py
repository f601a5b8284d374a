"""Feed monitors: windowed outcome counts, fetch sessions, per-bar and per-pair state.

All are built-in streaming aggregations (state in the checkpoint's state
store) with event-time watermarks that bound how long state is kept.  The
default delays exceed the feed's worst lateness so that no row is dropped;
a smaller delay trades completeness for state size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import BAR_KEY
from candlewick.sources.payloads import parse_payloads, payload_bars


def event_time(col: str) -> Column:
    """A zone-free time as the zoned timestamp watermarks require (the session runs in UTC)."""
    return F.col(col).cast("timestamp")


def with_outcome(payloads: DataFrame) -> DataFrame:
    return parse_payloads(payloads).select(
        "payload_id",
        event_time("received_at").alias("received_at"),
        "requested_asset",
        "requested_market",
        "outcome",
    )


def hourly_outcomes(payloads: DataFrame) -> DataFrame:
    """Payloads per (hour of arrival, outcome); no watermark, so none is too late to count."""
    rows = with_outcome(payloads)
    agg = rows.groupBy(F.window("received_at", "1 hour"), "outcome").agg(F.count(F.lit(1)).alias("payloads"))
    return agg.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "outcome",
        "payloads",
    )


def sliding_market_load(payloads: DataFrame, length: str = "24 hours", slide: str = "6 hours") -> DataFrame:
    """Loadable payloads per market in sliding windows of arrival time; none is too late to count."""
    rows = with_outcome(payloads).filter(F.col("outcome") == "ok")
    agg = rows.groupBy(F.window("received_at", length, slide), "requested_market").agg(F.count(F.lit(1)).alias("payloads"))
    return agg.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "requested_market",
        "payloads",
    )


def fetch_sessions(payloads: DataFrame, gap: str = "6 hours", delay: str | None = None) -> DataFrame:
    """Fetch sessions per requested pair: runs of fetches less than ``gap`` apart.

    Run it in complete mode, where every batch gives all sessions so far and no fetch is too late to count.  With a
    ``delay`` it also runs in append mode, which drops what is later than that and keeps less state.
    """
    rows = payloads.select("requested_asset", "requested_market", event_time("fetched_at").alias("fetched_at"))
    rows = rows if delay is None else rows.withWatermark("fetched_at", delay)
    # Spark joins windows that just touch; a microsecond less keeps fetches a whole gap apart in sessions of their own.
    window = F.session_window("fetched_at", f"{gap} -1 microseconds")
    agg = rows.groupBy("requested_asset", "requested_market", window).agg(
        F.count(F.lit(1)).alias("payloads")
    )
    return agg.select(
        "requested_asset",
        "requested_market",
        F.col("session_window.start").cast("timestamp_ntz").alias("session_start"),
        (F.col("session_window.end") + F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz").alias("session_end"),
        "payloads",
    )


def latest_bar_state(payloads: DataFrame) -> DataFrame:
    """Per bar key, the bar from the highest payload_id seen so far, with its id and arrival."""
    bars = payload_bars(payloads, "valid", ("payload_id", "received_at"))
    best = F.max(F.struct("payload_id", "received_at", "open", "high", "low", "close", "volume"))
    agg = bars.groupBy(*BAR_KEY).agg(best.alias("b"))
    return agg.select(
        *BAR_KEY,
        *[F.col(f"b.{c}").alias(c) for c in ("open", "high", "low", "close", "volume", "payload_id", "received_at")],
    )


def pair_running_stats(payloads: DataFrame) -> DataFrame:
    """Per pair: payloads carrying bars, bars seen, newest bar date and its latest close.

    Each payload carries one pair, so payloads are summarised first (bar
    count, newest date and that date's close) and then combined per pair;
    this avoids a streaming distinct count.
    """
    parsed = parse_payloads(payloads).filter("valid")
    newest = F.array_max(F.transform("days", lambda d: F.struct(d["k"].alias("k"), d["v"]["4. close"].alias("c"))))
    per_payload = parsed.select(
        "asset",
        "market",
        "payload_id",
        F.size("days").alias("n_bars"),
        newest.alias("newest"),
    ).filter(F.col("n_bars") > 0)
    last = F.max(F.struct(F.to_date(F.col("newest.k")).alias("d"), F.col("payload_id"), F.col("newest.c").alias("c")))
    agg = per_payload.groupBy("asset", "market").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum("n_bars").alias("bars_seen"),
        last.alias("last"),
    )
    return agg.select(
        "asset",
        "market",
        "payloads",
        F.col("bars_seen").cast("bigint"),
        F.col("last.d").alias("last_date"),
        F.col("last.c").try_cast("decimal(18,8)").alias("last_close"),
    )


def watermarked_daily_bars(payloads: DataFrame, delay: str = "3 days") -> DataFrame:
    """Daily aggregates per pair from payload bars, dropping bars older than the watermark.

    Event time is the bar's own date: once bars up to day D have been seen,
    bars dated before D − ``delay`` are too late and are dropped, and the
    days before the watermark are final.  Per (day, asset, market): copies
    received, the close from the highest payload_id, the highest high and
    lowest low reported.
    """
    bars = payload_bars(payloads, "valid").withColumn("bar_time", F.col("date").cast("timestamp"))
    rows = bars.withWatermark("bar_time", delay)
    agg = rows.groupBy(F.window("bar_time", "1 day"), "asset", "market").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("payload_id", "close")).alias("_last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )
    return agg.select(
        F.to_date(F.col("window.start")).alias("date"),
        "asset",
        "market",
        "copies",
        F.col("_last.close").alias("last_close"),
        "high",
        "low",
    )

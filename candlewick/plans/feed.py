"""Watching the feed: outages, quiet hours, payload ages, leftovers, what to fetch next, and how bars were restated."""

from __future__ import annotations

import datetime as dt
import logging
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import dates as D
from candlewick.plans.payloads import load_payloads, valid_bars
from candlewick.schemas import BAR_KEY, MEASURES, PAIR
from candlewick.session import scratch
from candlewick.sources.payloads import parse_payloads
from candlewick.sources.tables import read_table

log = logging.getLogger(__name__)

REQUESTED = ["requested_asset", "requested_market"]


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows of the same kind: (failed, first, last, n) per longest run within ``keys``."""
    w = Window.partitionBy(*keys).orderBy("first")
    turns = F.coalesce(F.col("failed") != F.lag("failed").over(w), F.lit(True)).cast("int")
    numbered = rows.withColumn("_turn", turns).withColumn("_run", F.sum("_turn").over(w))
    return numbered.groupBy(*keys, "_run").agg(
        F.max("failed").alias("failed"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    ).drop("_run")


def failure_streaks(fetches: DataFrame) -> DataFrame:
    """Unbroken runs of failed fetches per pair, with the time of the good fetch that ended each.

    ``fetches`` has the pair, fetched_at, payload_id and failed.  Runs are first joined within each day and
    then across days, so that a pair polled without pause is spread over many tasks.
    """
    at = F.struct("fetched_at", "payload_id")
    single = fetches.select(*REQUESTED, F.to_date("fetched_at").alias("_day"), "failed", at.alias("first"), at.alias("last"), F.lit(1).alias("n"))
    runs = _runs(_runs(single, [*REQUESTED, "_day"]), REQUESTED)
    recovered = F.lead("first").over(Window.partitionBy(*REQUESTED).orderBy("first"))
    return runs.withColumn("_next", recovered).filter("failed").select(
        *REQUESTED, F.col("first.payload_id").alias("first_payload_id"), F.col("first.fetched_at").alias("first_failed_at"),
        F.col("last.fetched_at").alias("last_failed_at"), F.col("n").alias("failures"), F.col("_next.fetched_at").alias("recovered_at"),
    )


def fetch_failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of failed fetches per requested pair; pairs that have not recovered are logged as errors."""
    parsed = parse_payloads(load_payloads(spark, base_dir))
    fetches = parsed.select(*REQUESTED, "fetched_at", "payload_id", ((F.col("http_status") != 200) | (F.col("outcome") != "ok")).alias("failed"))
    path = scratch(spark, "failure-streaks")
    failure_streaks(fetches).write.parquet(path)
    streaks = spark.read.parquet(path)
    for r in streaks.filter(F.col("recovered_at").isNull()).toLocalIterator():
        log.error("%s/%s has failed since %s (%d fetches)", r["requested_asset"], r["requested_market"], r["first_failed_at"], r["failures"])
    return streaks


def feed_quiet_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clock hours without a loadable payload, from the first good arrival to the last arrival of any kind."""
    p = parse_payloads(load_payloads(spark, base_dir).select("received_at", "body"))
    hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz")
    hours = p.groupBy(hour.alias("hour")).agg(F.max(F.when(F.col("outcome") == "ok", F.col("received_at"))).alias("last_good_at"))
    # One entry per clock hour with a good arrival: few enough for one sorted array.
    good = F.array_sort(F.collect_list(F.when(F.col("last_good_at").isNotNull(), F.struct("hour", "last_good_at"))))
    spans = hours.agg(good.alias("good"), F.max("hour").alias("latest")).select("good", "latest", F.posexplode("good").alias("at", "now"))
    after = F.timestamp_add("HOUR", F.lit(1), F.col("now.hour"))
    until = F.coalesce(F.timestamp_add("HOUR", F.lit(-1), F.try_element_at("good", F.col("at") + 2)["hour"]), F.col("latest"))
    quiet = spans.filter(after <= until).select(F.explode(F.sequence(after, until, F.expr("INTERVAL 1 HOUR"))).alias("hour"), F.col("now.last_good_at").alias("last_good_at"))
    return quiet.withColumn("minutes_quiet", D.date_diff(F.col("last_good_at"), F.timestamp_add("HOUR", F.lit(1), F.col("hour")), "minute").cast("long"))


def payload_age_units(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Every payload's age at ``as_of`` in each calendar unit, counted in boundaries, and the time a month after its arrival."""
    check, received = F.lit(dt.datetime.fromisoformat(as_of)).cast("timestamp_ntz"), F.col("received_at")
    ages = [D.date_diff(received, check, part).cast("long").alias(f"{part}s") for part in D.DIFF_PARTS]
    return load_payloads(spark, base_dir).select("payload_id", *ages, D.date_add("month", 1, received).alias("month_later"))


def landing_leftover_age(spark: SparkSession, base_dir: str, as_of: str = "2026-12-01") -> DataFrame:
    """Days from each landing row's bar date to the load clock."""
    age = F.datediff(F.lit(dt.date.fromisoformat(as_of)), F.col("date"))
    return read_table(spark, base_dir, "landing_bars").select(*BAR_KEY, age.alias("age_days"))


def _plain(code: str) -> Column:
    """A code without outer spaces, its letters a to z in upper case."""
    return F.translate(F.trim(F.col(code)), string.ascii_lowercase, string.ascii_uppercase)


def pair_fetch_plan(spark: SparkSession, base_dir: str, run_date: str = "2026-12-01") -> DataFrame:
    """Listed pairs of known markets whose bar for ``run_date`` isn't stored yet, and how many days each is behind."""
    day = F.lit(dt.date.fromisoformat(run_date))
    markets = read_table(spark, base_dir, "market_codes").select(_plain("market").alias("market")).distinct()
    listed = read_table(spark, base_dir, "pair_list").select(_plain("from_currency").alias("asset"), _plain("to_currency").alias("market"))
    listed = listed.filter(F.col("asset") != "").distinct().join(markets, "market", "left_semi")
    stored = read_table(spark, base_dir, "bronze_bars").filter(F.col("date") <= day)
    stored = stored.groupBy(_plain("asset").alias("asset"), _plain("market").alias("market")).agg(F.max("date").alias("last_date"))
    plan = listed.join(stored, PAIR, "left").filter(F.col("last_date").isNull() | (F.col("last_date") < day))
    return plan.select(*PAIR, "last_date", F.datediff(day, F.col("last_date")).alias("days_behind"))


def bar_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each value that the feed reported for a bar, and from when until when it held."""
    w = Window.partitionBy(*BAR_KEY).orderBy("payload_id")
    bars = valid_bars(spark, base_dir, ("payload_id", "received_at")).withColumn("_values", F.struct(*MEASURES))
    changed = bars.withColumn("_before", F.lag("_values").over(w)).filter(F.col("_before").isNull() | (F.col("_before") != F.col("_values")))
    return changed.select(
        *BAR_KEY, F.row_number().over(w).alias("version"), *MEASURES, "payload_id",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(w).alias("valid_to"),
    )


LANDING_LEFTOVER_AGE_SQL = "SELECT date, asset, market, CAST(DATE '2026-12-01' - date AS INTEGER) AS age_days FROM landing_bars"

PAIR_FETCH_PLAN_SQL = """
WITH l AS (SELECT DISTINCT upper(trim(from_currency, ' ')) AS asset, upper(trim(to_currency, ' ')) AS market FROM pair_list
           WHERE upper(trim(to_currency, ' ')) IN (SELECT upper(trim(market, ' ')) FROM market_codes) AND trim(from_currency, ' ') <> ''),
b AS (SELECT upper(trim(asset, ' ')) AS asset, upper(trim(market, ' ')) AS market, max(date) AS last_date
      FROM bronze_bars WHERE date <= DATE '2026-12-01' GROUP BY 1, 2)
SELECT asset, market, last_date, CAST(DATE '2026-12-01' - last_date AS INTEGER) AS days_behind
FROM l LEFT JOIN b USING (asset, market) WHERE last_date IS NULL OR last_date < DATE '2026-12-01'
"""

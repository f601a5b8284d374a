"""Pair-catalog history from weekly extracts: type-2 versions and a weekly change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.hashing import md5_key
from candlewick.operators.analytics import asof_join
from candlewick.operators.history import scd2_apply_snapshot, scd2_check, snapshot_calendar
from candlewick.plans.loads import layer_database
from candlewick.sinks import history as H
from candlewick.sinks.publish import publish_table
from candlewick.sources.tables import read_table

KEY = ["asset", "market"]
NAMES = ["asset_name", "market_name", "trading_status"]


def load_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pair_extracts")


def pair_history_timestamp(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Versions that change only when last_refreshed passes the open version's start.

    The history is kept in a table: built in bulk the first time, then each newer extract is merged into it, for
    which older extracts are not needed.  A rerun without newer extracts leaves it as it is.
    """
    extracts = load_extracts(spark, base_dir)
    target = table or f"{layer_database(spark)}.pair_history_timestamp"
    advance = H.merge_snapshots if spark.catalog.tableExists(target) else H.build_history
    advance(spark, target, extracts, "extract_date", KEY, "last_refreshed", NAMES)
    return H.read_history(spark, target, KEY).select(*KEY, *NAMES, "valid_from", "valid_to", "scd_id")


def pair_snapshot_runs(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge the extracts one by one into the stored pair history; one row per run with what it changed."""
    target = table or f"{layer_database(spark)}.pair_history"
    H.merge_snapshots(spark, target, load_extracts(spark, base_dir), "extract_date", KEY, "last_refreshed", NAMES)
    return H.runs(spark, target)


def pair_history_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions that change when asset_name or trading_status changes; vanished pairs stay open."""
    v = scd2_check(load_extracts(spark, base_dir), KEY, ["asset_name", "trading_status"], NAMES, "extract_date", "ignore")
    return v.select(*KEY, *NAMES, "valid_from", "valid_to")


def pair_history_invalidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the check history, but a pair missing from an extract is closed there and reopened on return."""
    v = scd2_check(load_extracts(spark, base_dir), KEY, ["asset_name", "trading_status"], NAMES, "extract_date", "invalidate")
    return v.select(*KEY, *NAMES, "valid_from", "valid_to")


def catalog_history(extracts: DataFrame) -> DataFrame:
    """Versions of all three names with tombstones for delistings, each with a hashed id."""
    v = scd2_check(extracts, KEY, NAMES, NAMES, "extract_date", "new_record")
    return v.withColumn("scd_id", md5_key(F.col("asset"), F.col("market"), F.col("valid_from")))


PROCESSED_THROUGH = "processed_through"


def pair_catalog_history(spark: SparkSession, base_dir: str, table: str | None = None, as_of: str | None = None) -> DataFrame:
    """Keep the catalog history table up to date with the extracts (up to ``as_of`` if given).

    A missing table is built in bulk from the extracts.  An existing one
    takes only extracts newer than the date recorded in its
    ``processed_through`` property, one snapshot merge each (a join of the
    open versions with that extract), so a weekly run touches one extract
    and an extract already processed changes nothing.  The table is swapped
    in whole, and each version carries ``scd_id``.
    """
    extracts = load_extracts(spark, base_dir)
    if as_of is not None:
        extracts = extracts.filter(F.col("extract_date") <= F.lit(dt.date.fromisoformat(as_of)))
    target = table or f"{layer_database(spark)}.pair_catalog_history"
    newest = extracts.agg(F.max("extract_date")).first()[0]
    if not spark.catalog.tableExists(target):
        history = catalog_history(extracts)
    else:
        done = _processed_through(spark, target)
        history = spark.table(target).drop("scd_id")
        newer = extracts.select("extract_date").distinct()
        if done is not None:
            newer = newer.filter(F.col("extract_date") > F.lit(done))
        days = sorted(newer.collect())
        if done is not None and not days:
            return spark.table(target).drop("scd_id")
        for (day,) in days:
            snapshot = extracts.filter(F.col("extract_date") == F.lit(day))
            # Each merge reads the previous state several times: re-partition
            # by key and checkpoint so neither the plan nor the partition
            # count grows with every extract applied.
            merged = scd2_apply_snapshot(history, snapshot, KEY, NAMES, NAMES, day)
            history = merged.repartition(*KEY).checkpoint()
        history = history.withColumn("scd_id", md5_key(F.col("asset"), F.col("market"), F.col("valid_from")))
        if done is not None and newest is not None and newest < done:
            newest = done
    published = publish_table(spark, history.select(*KEY, *NAMES, "valid_from", "valid_to", "is_deleted", "scd_id"), target)
    _mark_processed(spark, target, newest)
    return published.select(*KEY, *NAMES, "valid_from", "valid_to", "is_deleted")


def _mark_processed(spark: SparkSession, table: str, day: dt.date | None) -> None:
    if day is not None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PROCESSED_THROUGH}' = '{day.isoformat()}')")


def _processed_through(spark: SparkSession, table: str):
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    value = props.get(PROCESSED_THROUGH)
    return dt.date.fromisoformat(value) if value else None


def catalog_bar_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars dated while their pair was not trading according to the catalog.

    Each bar is matched to the catalog version in force on its date (the
    latest version starting on or before it, if it has not ended) with the
    as-of operator: one shuffle by pair, no range join.  status is the
    version's trading_status, ``delisted`` for a tombstone, and ``unlisted``
    when no version covers the date although the catalog had started.
    Bars of pairs trading normally, and bars before the first extract, are
    left out.
    """
    extracts = load_extracts(spark, base_dir)
    versions = catalog_history(extracts).select(
        "asset", "market", F.col("valid_from").alias("date"), "valid_to", "trading_status", "is_deleted"
    )
    first_extract = extracts.agg(F.min("extract_date")).first()[0]
    bars = read_table(spark, base_dir, "bronze_bars").select("date", "asset", "market")
    if first_extract is not None:
        bars = bars.filter(F.col("date") >= F.lit(first_extract))
    matched = asof_join(bars, versions, "date", ["valid_to", "trading_status", "is_deleted"])
    covered = F.col("bar_date").isNotNull() & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    status = (
        F.when(~covered, F.lit("unlisted"))
        .when(F.col("is_deleted"), F.lit("delisted"))
        .otherwise(F.col("trading_status"))
    )
    out = matched.select("date", "asset", "market", status.alias("status"), F.when(covered, F.col("bar_date")).alias("version_from"))
    return out.filter(F.col("status").isNull() | (F.col("status") != "active"))


def pair_catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract: pairs present, and pairs added, removed and renamed since the previous extract."""
    ex = load_extracts(spark, base_dir).select("extract_date", *KEY, "asset_name").dropDuplicates(["extract_date", *KEY])
    cal = snapshot_calendar(ex, "extract_date")
    now = ex.select(F.col("extract_date"), *KEY, F.col("asset_name").alias("name_now"), F.lit(True).alias("_now"))
    before = ex.join(cal, "extract_date").filter(F.col("_next").isNotNull()).select(
        F.col("_next").alias("extract_date"), *KEY, F.col("asset_name").alias("name_before"), F.lit(True).alias("_before")
    )
    both = now.join(before, ["extract_date", *KEY], "full_outer")
    in_now, in_before = F.col("_now").isNotNull(), F.col("_before").isNotNull()
    counts = both.groupBy("extract_date").agg(
        F.count_if(in_now).alias("pairs"),
        F.count_if(in_now & ~in_before).alias("added"),
        F.count_if(in_before & ~in_now).alias("removed"),
        F.count_if(in_now & in_before & ~F.col("name_now").eqNullSafe(F.col("name_before"))).alias("renamed"),
    )
    dates = cal.select("extract_date")
    return dates.join(counts, "extract_date", "left").select(
        "extract_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["pairs", "added", "removed", "renamed"]]
    )


_DEDUPED = """(SELECT DISTINCT ON (asset, market, extract_date) * FROM pair_extracts
               ORDER BY asset, market, extract_date)"""

PAIR_HISTORY_TIMESTAMP_SQL = f"""
WITH r AS (SELECT *, max(last_refreshed) OVER (PARTITION BY asset, market ORDER BY extract_date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
           FROM {_DEDUPED}),
s AS (SELECT * FROM r WHERE prior IS NULL OR last_refreshed > prior)
SELECT asset, market, asset_name, market_name, trading_status, last_refreshed AS valid_from,
       lead(last_refreshed) OVER (PARTITION BY asset, market ORDER BY last_refreshed) AS valid_to,
       md5(asset || '|' || market || '|' || strftime(last_refreshed, '%Y-%m-%d %H:%M:%S')) AS scd_id
FROM s
"""

PAIR_HISTORY_CHECK_SQL = f"""
WITH r AS (SELECT *, lag(extract_date) OVER w AS prev_date, lag(asset_name) OVER w AS prev_name,
                  lag(trading_status) OVER w AS prev_status
           FROM {_DEDUPED} WINDOW w AS (PARTITION BY asset, market ORDER BY extract_date)),
s AS (SELECT * FROM r WHERE prev_date IS NULL OR asset_name IS DISTINCT FROM prev_name
                         OR trading_status IS DISTINCT FROM prev_status)
SELECT asset, market, asset_name, market_name, trading_status, extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY asset, market ORDER BY extract_date) AS valid_to
FROM s
"""

PAIR_HISTORY_INVALIDATE_SQL = f"""
WITH d AS (SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS nxt
           FROM (SELECT DISTINCT extract_date FROM pair_extracts)),
r AS (SELECT e.*, d.nxt, lag(e.extract_date) OVER w AS prev_date, lag(d.nxt) OVER w AS prev_nxt,
             lag(asset_name) OVER w AS prev_name, lag(trading_status) OVER w AS prev_status
      FROM {_DEDUPED} e JOIN d USING (extract_date)
      WINDOW w AS (PARTITION BY asset, market ORDER BY e.extract_date)),
f AS (SELECT *, CASE WHEN prev_date IS NULL OR prev_nxt < extract_date OR asset_name IS DISTINCT FROM prev_name
                          OR trading_status IS DISTINCT FROM prev_status THEN 1 ELSE 0 END AS start FROM r),
g AS (SELECT *, sum(start) OVER (PARTITION BY asset, market ORDER BY extract_date) AS seg FROM f)
SELECT asset, market, arg_min_null(asset_name, extract_date) AS asset_name,
       arg_min_null(market_name, extract_date) AS market_name,
       arg_min_null(trading_status, extract_date) AS trading_status, min(extract_date) AS valid_from,
       arg_max_null(nxt, extract_date) AS valid_to
FROM g GROUP BY asset, market, seg
"""

PAIR_CATALOG_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT ON (extract_date, asset, market) extract_date, asset, market, asset_name FROM pair_extracts),
d AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev FROM (SELECT DISTINCT extract_date FROM e))
SELECT d.extract_date,
  (SELECT count(*) FROM e WHERE e.extract_date = d.extract_date) AS pairs,
  (SELECT count(*) FROM e WHERE e.extract_date = d.extract_date AND NOT EXISTS (
     SELECT 1 FROM e p WHERE p.extract_date = d.prev AND p.asset = e.asset AND p.market = e.market)) AS added,
  (SELECT count(*) FROM e p WHERE p.extract_date = d.prev AND NOT EXISTS (
     SELECT 1 FROM e WHERE e.extract_date = d.extract_date AND p.asset = e.asset AND p.market = e.market)) AS removed,
  (SELECT count(*) FROM e JOIN e p ON p.asset = e.asset AND p.market = e.market
     WHERE e.extract_date = d.extract_date AND p.extract_date = d.prev
       AND e.asset_name IS DISTINCT FROM p.asset_name) AS renamed
FROM d
"""

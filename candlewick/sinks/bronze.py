"""The bronze table: a managed Parquet table partitioned by day.

Loads replace whole date partitions (dynamic partition overwrite), so a load
touches only the dates in its batch.  Retention drops expired partitions
with ``ALTER TABLE ... DROP PARTITION`` — metadata plus the partition's
files, without rewriting kept data.  Each step can be repeated safely.
"""

from __future__ import annotations

import datetime as dt
import logging
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.incremental import merge
from candlewick.schemas import BAR_COLUMNS, BAR_SCHEMA, PAIR
from candlewick.session import scratch, written
from candlewick.sinks import changes

log = logging.getLogger(__name__)

TABLE_COLUMNS = [c for c in BAR_COLUMNS if c != "date"] + ["date"]


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """A session setting for this block only."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def dynamic_overwrite(spark: SparkSession):
    """Partition overwrite limited to the partitions being written, for this block only."""
    return setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def by_date(rows: DataFrame) -> DataFrame:
    """Group rows by date for a partitioned write, splitting any oversized date.

    ``rebalance`` clusters each date's rows so a partition gets few files,
    while adaptive execution splits a date that holds a large share of the
    rows across several tasks instead of one.
    """
    return rows.hint("rebalance", "date")


def create_bars_table(spark: SparkSession, table: str, rows: DataFrame | None = None, buckets: int | None = None) -> None:
    """Create (or replace) a date-partitioned bar table, optionally filled with ``rows``.

    With ``buckets`` each date's files are also dealt by pair, so that keyed loads join stored rows where they lie.
    """
    rows = (rows if rows is not None else spark.createDataFrame([], BAR_SCHEMA)).select(*TABLE_COLUMNS)
    writer = (rows.repartition(buckets, *PAIR) if buckets else by_date(rows)).write.mode("overwrite").partitionBy("date").format("parquet")
    (writer.bucketBy(buckets, *PAIR) if buckets else writer).saveAsTable(table)


def read_bars_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*BAR_COLUMNS)


def _is_bucketed(spark: SparkSession, table: str) -> bool:
    return any(c.isBucket for c in spark.catalog.listColumns(table))


def _swap_in(spark: SparkSession, table: str, rows: DataFrame, dates: list[dt.date]) -> None:
    """Replace the partitions of ``dates`` by ``rows``; the change is recorded first, so that none goes unnoticed."""
    changes.record(spark, table, dates)
    with dynamic_overwrite(spark):
        (rows if _is_bucketed(spark, table) else by_date(rows)).write.insertInto(table, overwrite=True)


def replace_partitions(spark: SparkSession, table: str, batch: DataFrame) -> list[dt.date]:
    """Replace every date in the batch whole (all pairs of that date); other dates stay.

    An empty batch changes nothing.  Returns the replaced dates.
    """
    path = scratch(spark, "bronze-stage")
    batch.select(*TABLE_COLUMNS).write.parquet(path)
    rows = spark.read.schema(batch.select(*TABLE_COLUMNS).schema).parquet(path)
    dates = [r["date"] for r in rows.select("date").distinct().collect()]
    if dates:
        _swap_in(spark, table, rows, dates)
    return dates


def merged_partitions(spark: SparkSession, table: str, batch: DataFrame, keys: list[str], dates: list[dt.date]) -> DataFrame:
    """The table's rows of ``dates`` with the batch merged in by key; no other partition is read."""
    touched = spark.table(table).select(*TABLE_COLUMNS).filter(F.col("date").isin(dates))
    return merge(touched, batch.select(*TABLE_COLUMNS), keys, check_single_match=False)


def upsert_partitions(spark: SparkSession, table: str, batch: DataFrame, keys: list[str], stage: str | None = None) -> list[dt.date]:
    """Keyed load: batch rows replace stored rows of the same key or are added; one batch row a key.

    Rows of other pairs on those dates are kept, unlike ``replace_partitions``.  The touched partitions are
    built aside in ``stage`` and then swapped in.  After a failure, call it again with the same
    ``stage``: partitions built before are loaded as they are.  Returns the touched dates.
    """
    stage = stage or scratch(spark, "bronze-merge")
    built_before = written(spark, stage)
    if not built_before:
        dates = [r["date"] for r in batch.select("date").distinct().collect()]
        # Stored rows are dealt by pair, which is part of the key: that suffices to join them in place.
        with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            merged_partitions(spark, table, batch, keys, dates).write.mode("overwrite").parquet(stage)
    rows = spark.read.schema(spark.table(table).schema).parquet(stage)
    if built_before:
        dates = [r["date"] for r in rows.select("date").distinct().collect()]
    if dates:
        _swap_in(spark, table, rows, dates)
    return dates


def partition_dates(spark: SparkSession, table: str) -> list[dt.date]:
    """The table's date partitions, from catalog metadata (no data scan)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = row[0].split("=", 1)[1]
        out.append(dt.date.fromisoformat(value))
    return out


def drop_dates(spark: SparkSession, table: str, dates: list[dt.date], column: str = "date") -> None:
    """Drop the partitions of ``dates``; those that don't exist are passed over."""
    if dates:
        specs = ", ".join(f"PARTITION ({column} = DATE'{d.isoformat()}')" for d in dates)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def expire(spark: SparkSession, table: str, as_of: dt.date, days: int = 30) -> list[dt.date]:
    """Drop partitions dated before ``as_of − days``; the cutoff day and later dates stay.

    A failed drop is logged as a warning and does not stop the job.
    Returns the dropped dates.
    """
    cutoff = as_of - dt.timedelta(days=days)
    expired = [d for d in partition_dates(spark, table) if d < cutoff]
    if not expired:
        return []
    try:
        changes.record(spark, table, expired)
        drop_dates(spark, table, expired)
    except Exception as exc:
        log.warning("retention: dropping %d partitions of %s failed: %s", len(expired), table, exc)
        return []
    return expired


def clear(spark: SparkSession, table: str) -> None:
    """Empty a table, keeping its definition."""
    spark.sql(f"TRUNCATE TABLE {table}")

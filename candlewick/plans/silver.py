"""The stored silver table, kept up to date with bronze date by date.

A refresh rebuilds only the dates that loads changed since the last one, as the record beside bronze tells.
The table is partitioned by day; a refresh can be repeated at any time.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.quality import keyed_diff
from candlewick.operators.staging import SILVER_COLUMNS, silver
from candlewick.schemas import BAR_KEY, MEASURES
from candlewick.sinks import bronze as B
from candlewick.sinks import changes

log = logging.getLogger(__name__)

FOLLOWED = "bronze_load"


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*SILVER_COLUMNS)


def _by_day(bars: DataFrame) -> DataFrame:
    rows = silver(bars)
    return rows.withColumn("day", rows["date"].cast("date")).hint("rebalance", "day")


def refresh_silver(spark: SparkSession, bronze_table: str, silver_table: str, full: bool = False) -> list[dt.date] | None:
    """Bring silver up to date; returns the dates rebuilt, or None when it was built whole.

    It is built whole when there is none yet or ``full`` is set, otherwise for the changed dates alone.  New
    partitions are written aside and moved in when all are done, so a failed refresh keeps the
    old ones; then dates go for which bronze has no complete bar left.
    """
    latest = changes.watch(spark, bronze_table)
    bars = B.read_bars_table(spark, bronze_table)
    if not spark.catalog.tableExists(silver_table):
        _by_day(bars.limit(0)).write.partitionBy("day").format("parquet").saveAsTable(silver_table)
    done = spark.sql(f"SHOW TBLPROPERTIES {silver_table}").filter(F.col("key") == FOLLOWED).first()
    dates = None if full or done is None else changes.since(spark, bronze_table, int(done["value"]))
    if dates == []:
        return dates
    fresh = _by_day(bars if dates is None else bars.filter(F.col("date").isin(dates)))
    left = {r["day"] for r in fresh.select("day").distinct().collect()}
    with B.dynamic_overwrite(spark):
        fresh.write.insertInto(silver_table, overwrite=True)
    stored = B.partition_dates(spark, silver_table) if dates is None else dates
    B.drop_dates(spark, silver_table, [d for d in stored if d not in left], "day")
    log.info("silver: rebuilt %s dates", "all" if dates is None else len(dates))
    spark.sql(f"ALTER TABLE {silver_table} SET TBLPROPERTIES ('{FOLLOWED}' = '{latest}')")
    return dates


def restatement_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bars that were added, removed or changed between two states of silver, with old and new close and volume."""
    diff = keyed_diff(before, after, BAR_KEY, MEASURES, F.trunc(F.col("date").cast("date"), "month"))
    values = [F.col(f"{side}.{c}").alias(f"{name}_{c}") for c in ("close", "volume") for side, name in (("before", "old"), ("after", "new"))]
    return diff.select(*BAR_KEY, "change", *values)

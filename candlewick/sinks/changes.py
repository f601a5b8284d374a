"""Which dates each load changed in a table, so that tables built from it can follow.

The record is a small table beside the one it watches.  Loads add to it before they change anything: after
a crash a date may be listed that did not change, which costs a reader one needless rebuild of
that date, but no change is ever missed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _name(table: str) -> str:
    return f"{table}__changes"


def watch(spark: SparkSession, table: str) -> int:
    """Start the record of a table if there is none; returns the number of the latest load."""
    if not spark.catalog.tableExists(_name(table)):
        spark.sql(f"CREATE TABLE {_name(table)} (load_no BIGINT, date DATE) USING parquet")
    return spark.table(_name(table)).agg(F.max("load_no")).first()[0] or 0


def record(spark: SparkSession, table: str, dates: list[dt.date]) -> None:
    """Note the dates that a load is about to change; does nothing while nobody watches the table."""
    if dates and spark.catalog.tableExists(_name(table)):
        load = watch(spark, table) + 1
        rows = spark.createDataFrame([(load, d) for d in dates], "load_no long, date date")
        rows.coalesce(1).write.insertInto(_name(table))


def since(spark: SparkSession, table: str, load_no: int) -> list[dt.date]:
    """Dates that loads after ``load_no`` changed."""
    rows = spark.table(_name(table)).filter(F.col("load_no") > load_no)
    return sorted(r["date"] for r in rows.select("date").distinct().collect())

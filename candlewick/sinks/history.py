"""Stored type-2 histories that take one snapshot at a time.

A run stores what it made of each key of its snapshot, in partitions of its own: new versions apart from
keys without a change.  A version ends where the key's next one starts, which reading works out.
A run therefore needs its own snapshot and the stored versions only, rewrites nothing, and can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.hashing import md5_key
from candlewick.operators.history import scd2_timestamp
from candlewick.sinks.bronze import dynamic_overwrite

GROUPS = ("inserted", "updated", "unchanged", "stale", "missing")


def runs(spark: SparkSession, table: str) -> DataFrame:
    """One row per run: how many keys its snapshot held, what became of them, and the versions stored since."""
    counts = [F.count_if(F.col("outcome") == g).alias(g) for g in GROUPS]
    per_run = spark.table(table).groupBy(F.col("run").alias("extract_date")).agg(F.count_if(F.col("outcome") != "missing").alias("pairs"), *counts)
    # One row a run: few enough for a running sum in one task.
    return per_run.withColumn("versions", F.sum(F.col("inserted") + F.col("updated")).over(Window.orderBy("extract_date")))


def read_history(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """All versions with ``valid_to`` (null while open) and ``scd_id``, the hash of key and start."""
    versions = spark.table(table).filter("is_version").drop("run", "is_version", "outcome")
    ends = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    stamp = F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss")
    return versions.withColumn("valid_to", ends).withColumn("scd_id", md5_key(*[F.col(k) for k in keys], stamp))


def _store(spark: SparkSession, table: str, rows: DataFrame, run: dt.date) -> None:
    with dynamic_overwrite(spark):
        rows.withColumn("run", F.lit(run)).withColumn("is_version", F.col("outcome").isin("inserted", "updated")).write.insertInto(table, overwrite=True)


def _create(spark: SparkSession, table: str, snapshots: DataFrame, keys: list[str], updated_at: str, carry: list[str]) -> None:
    if not spark.catalog.tableExists(table):
        rows = snapshots.select(*keys, *carry, F.col(updated_at).alias("valid_from"), F.lit("").alias("outcome"), F.lit(None).cast("date").alias("run"), F.lit(True).alias("is_version"))
        spark.createDataFrame([], rows.schema).write.partitionBy("run", "is_version").format("parquet").saveAsTable(table)


def merge_snapshots(spark: SparkSession, table: str, snapshots: DataFrame, time_col: str, keys: list[str], updated_at: str, carry: list[str]) -> None:
    """Merge every snapshot that is newer than the stored history, one run each, in time order.

    A key's row opens a version when it has none yet or its ``updated_at`` is later than the open version's
    start; repeated rows count once, rows without an update time not at all, and keys that a snapshot lacks stay open.
    Snapshots merged before may be gone from ``snapshots`` or still in it: they change nothing.
    """
    _create(spark, table, snapshots, keys, updated_at, carry)
    last = spark.table(table).agg(F.max("run")).first()[0]
    newer = snapshots if last is None else snapshots.filter(F.col(time_col) > F.lit(last))
    for (day,) in sorted(newer.select(time_col).distinct().dropna().collect()):
        rows = newer.filter((F.col(time_col) == F.lit(day)) & F.col(updated_at).isNotNull())
        rows = rows.select(*keys, *carry, F.col(updated_at).alias("valid_from")).dropDuplicates(keys)
        stored = spark.table(table).filter(F.col("is_version") & (F.col("run") < F.lit(day)))
        opened = stored.groupBy(*keys).agg(F.max("valid_from").alias("_open"))
        start = F.col("valid_from")
        outcome = (
            F.when(start.isNull(), "missing").when(F.col("_open").isNull(), "inserted")
            .when(start > F.col("_open"), "updated").when(start == F.col("_open"), "unchanged").otherwise("stale")
        )
        _store(spark, table, opened.join(rows, keys, "full_outer").select(*rows.columns, outcome.alias("outcome")), day)


def build_history(spark: SparkSession, table: str, snapshots: DataFrame, time_col: str, keys: list[str], updated_at: str, carry: list[str]) -> None:
    """Start a history from many snapshots at once, as a single run; the same versions as one run each."""
    _create(spark, table, snapshots, keys, updated_at, carry)
    newest = snapshots.agg(F.max(time_col)).first()[0]
    if newest is not None:
        starts = scd2_timestamp(snapshots.filter(F.col(updated_at).isNotNull()), keys, updated_at, carry, time_col)
        _store(spark, table, starts.select(*keys, *carry, "valid_from", F.lit("inserted").alias("outcome")), newest)

"""Backfill of the stored bronze table, a month of bar dates at a time.

Everything a run needs to go on after a failure lies in its state folder: the batch, what each month
would change, the merged rows of a month until they are loaded, and the ledger of finished months.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, MEASURES
from candlewick.session import written
from candlewick.sinks import bronze as B

log = logging.getLogger(__name__)

LEDGER_SCHEMA = "month date, inserted long, updated long, unchanged long"


def _effect(stored: DataFrame, batch: DataFrame, month: dt.date) -> DataFrame:
    """How many batch bars are new, differ from the stored row in a measure (a null differs from a number), or don't."""
    old = stored.select(*BAR_KEY, F.struct(*MEASURES).alias("old"))
    both = batch.select(*BAR_KEY, F.struct(*MEASURES).alias("new")).join(old, BAR_KEY, "left")
    same = F.col("old").eqNullSafe(F.col("new"))
    return both.agg(
        F.lit(month).alias("month"), F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old").isNotNull() & ~same).alias("updated"), F.count_if(same).alias("unchanged"),
    )


def backfill_by_month(spark: SparkSession, table: str, batch: DataFrame, state_dir: str) -> DataFrame:
    """Merge a batch of bars (one a key) into the table month by month; returns the ledger.

    After a failure, call it again with the same ``state_dir``: the batch is not worked out again, finished months
    are passed over, and a month that was cut off is completed.  Once all months are done a further call changes
    nothing; a new batch needs a new folder.
    """
    state = state_dir.rstrip("/")
    if not written(spark, f"{state}/batch"):
        batch.select(*BAR_COLUMNS, F.trunc("date", "month").alias("month")).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{state}/batch")
    bars = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in BAR_SCHEMA)}, month date").parquet(f"{state}/batch")
    for (month,) in sorted(bars.select("month").distinct().collect()):
        entry = f"{state}/ledger/slice={month}"
        if written(spark, entry):
            continue
        piece = bars.filter(F.col("month") == F.lit(month)).drop("month")
        counts = f"{state}/effect/slice={month}"
        if not written(spark, counts):
            stored = B.read_bars_table(spark, table).filter(F.col("date").between(F.lit(month), F.last_day(F.lit(month))))
            _effect(stored, piece, month).write.mode("overwrite").parquet(counts)
        B.upsert_partitions(spark, table, piece, BAR_KEY, stage=f"{state}/merged/slice={month}")
        spark.read.schema(LEDGER_SCHEMA).parquet(counts).coalesce(1).write.mode("overwrite").parquet(entry)
        log.info("backfill: %s is merged", month)
    if not written(spark, f"{state}/ledger/*"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{state}/ledger/*")

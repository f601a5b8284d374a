"""A keyed result table fed by streaming updates.

Update-mode aggregations emit the current value of every changed key each
micro-batch.  ``changelog_writer`` appends those rows under their batch id
(rewriting that batch's folder if the batch is replayed), and
``read_latest`` keeps the newest batch's row per key.  State and progress
live in the query's checkpoint, so a restart neither repeats nor loses rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key across all written batches."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c != "batch_id"]
    rest = [c for c in cols if c not in keys]
    best = F.max(F.struct(F.col("batch_id").alias("_b"), *[F.col(c) for c in rest]))
    agg = rows.groupBy(*keys).agg(best.alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*cols)


def read_last_batch(spark: SparkSession, path: str) -> DataFrame:
    """What the newest batch wrote: the whole result of a query in complete mode."""
    rows = spark.read.parquet(path)
    return rows.filter(F.col("batch_id") == F.lit(rows.agg(F.max("batch_id")).first()[0])).drop("batch_id")


def run_to_completion(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update") -> None:
    """Process everything available now through ``sink`` and stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

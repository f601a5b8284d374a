"""Restartable ingestion: API payload files -> validated bars -> bronze, as a stream.

Each micro-batch (in arrival order, one payload_id range after another):

1. parses and validates the payloads; invalid ones go to a quarantine
   table with their payload_id and reason and add nothing;
2. on the first batch holding a valid payload with a bar, adds the rows left in
   the landing table (they beat that first payload, and lose to later ones);
3. keeps the newest bar per (date, asset, market) and upserts it into the
   date-partitioned bronze table, rewriting only the touched dates;
4. empties landing once its rows are in bronze, drops expired dates when the
   batch carried bars, and records the rows loaded per date.

A feed that ends without any bar leaves its landing rows in bronze too.  Should bars
come later, those rows still beat the first payload that has one.

Progress lives in the stream checkpoint; every step is keyed and
overwrite-based, so replaying a batch after a failure gives the same table.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from candlewick.session import written
from candlewick.sinks import bronze as B
from candlewick.sources.payloads import parse_payloads, parsed_bars
from candlewick.streaming.changelog import run_to_completion
from candlewick.streaming.source import payload_stream

log = logging.getLogger(__name__)


def ranked_updates(bars: DataFrame, landing: DataFrame | None, first_id: int) -> DataFrame:
    """Newest bar per key from payload bars and landing rows, by (payload_id, source).

    Landing rows rank just above ``first_id``, the first valid payload that has
    a bar, so they win over it and lose to every later payload.
    """
    ranked = bars.select(*BAR_COLUMNS, F.struct(F.col("payload_id").alias("id"), F.lit(0).alias("source")).alias("_rank"))
    if landing is not None:
        rank = F.struct(F.lit(first_id).cast("bigint").alias("id"), F.lit(1).alias("source"))
        ranked = ranked.unionByName(landing.select(*BAR_COLUMNS, rank.alias("_rank")))
    best = F.max(F.struct(F.col("_rank"), *[F.col(c) for c in BAR_COLUMNS if c not in BAR_KEY]))
    agg = ranked.groupBy(*BAR_KEY).agg(best.alias("_b"))
    return agg.select(*[F.col(c) if c in BAR_KEY else F.col(f"_b.{c}").alias(c) for c in BAR_COLUMNS])


class BronzeIngest:
    """The foreachBatch body of the payload-to-bronze stream."""

    def __init__(self, spark: SparkSession, bronze_table: str, landing_table: str, state_dir: str, as_of: dt.date, days: int = 30):
        self.spark = spark
        self.bronze_table = bronze_table
        self.landing_table = landing_table
        self.state_dir = state_dir.rstrip("/")
        self.as_of = as_of
        self.days = days

    def _landing_rows(self) -> DataFrame:
        """Rows in landing, and those that earlier runs without any bar moved to bronze."""
        rows = self.spark.table(self.landing_table).select(*BAR_COLUMNS)
        moved = self._moved_before()
        if moved:
            before = self.spark.read.schema(rows.schema).parquet(f"{self.state_dir}/landing_moved/run={moved - 1}")
            rows = rows.unionByName(before.join(rows, BAR_KEY, "left_anti").select(*BAR_COLUMNS))
        return rows

    def _moved_before(self) -> int:
        run = 0
        while written(self.spark, f"{self.state_dir}/landing_moved/run={run}"):
            run += 1
        return run

    def _landing_for(self, batch_id: int) -> DataFrame | None:
        """Landing rows to merge in this batch, saved aside first so a replay sees the same rows."""
        if not self._takes_landing(batch_id):
            return None
        saved = f"{self.state_dir}/landing_flush/batch_id={batch_id}"
        if not written(self.spark, saved):
            self._landing_rows().write.mode("overwrite").parquet(saved)
        return self.spark.read.schema(BAR_SCHEMA).parquet(saved)

    def _takes_landing(self, batch_id: int) -> bool:
        """Whether the landing rows are still to be merged, or were taken by this very batch before a replay."""
        # A folder without its success mark is half-written: landing still holds those rows.
        flushed = f"{self.state_dir}/landing_flush"
        return written(self.spark, f"{flushed}/batch_id={batch_id}") or not written(self.spark, f"{flushed}/*")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        # Stored as flat rows: payload text takes many times its file size in memory, and one file may be one task.
        rows = parsed_bars(parse_payloads(batch), "valid", ("payload_id", "valid", "outcome"), every_payload=True)
        parsed_path = f"{self.state_dir}/parsed/batch_id={batch_id}"
        # Rejected payloads lie apart from the bars, so neither is read for the other; two open files a task need no sort.
        with B.setting(batch.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            rows.write.mode("overwrite").partitionBy("valid").parquet(parsed_path)
        parsed = spark.read.schema(rows.schema).parquet(parsed_path)
        bars = parsed.filter(F.col("valid") & F.col("date").isNotNull())
        updates = None
        try:
            parsed.filter(~F.col("valid")).select("payload_id", F.col("outcome").alias("reason")).write.mode("overwrite").parquet(
                f"{self.state_dir}/quarantine/batch_id={batch_id}"
            )
            landing = first_id = None
            if self._takes_landing(batch_id):
                first_id = bars.agg(F.min("payload_id")).first()[0]
                if first_id is None:
                    return
                landing = self._landing_for(batch_id)
            updates = ranked_updates(bars, landing, first_id).persist()
            counts = updates.groupBy("date").count().collect()
            if not counts:
                return
            spark.createDataFrame(counts, "date date, count long").write.mode("overwrite").parquet(
                f"{self.state_dir}/loaded_per_date/batch_id={batch_id}"
            )
            for row in sorted(counts):
                log.info("batch %d: %d rows for %s", batch_id, row["count"], row["date"])
            # Retention runs after this load anyway; older rows would be written and dropped.
            cutoff = self.as_of - dt.timedelta(days=self.days)
            recent = updates.filter(F.col("date") >= F.lit(cutoff))
            B.upsert_partitions(spark, self.bronze_table, recent, BAR_KEY, stage=f"{self.state_dir}/merged/batch_id={batch_id}")
            if landing is not None:
                B.clear(spark, self.landing_table)
            expired = B.expire(spark, self.bronze_table, self.as_of, self.days)
            if expired:
                log.info("batch %d: dropped %d expired dates", batch_id, len(expired))
        finally:
            if updates is not None:
                updates.unpersist()

    def flush_landing(self) -> None:
        """Move landing rows to bronze that no batch has taken, for want of a bar in the feed so far."""
        landing = self.spark.table(self.landing_table).select(*BAR_COLUMNS)
        if written(self.spark, f"{self.state_dir}/landing_flush/*") or landing.isEmpty():
            return
        self._landing_rows().write.mode("overwrite").parquet(f"{self.state_dir}/landing_moved/run={self._moved_before()}")
        B.upsert_partitions(self.spark, self.bronze_table, landing, BAR_KEY)
        B.clear(self.spark, self.landing_table)


def ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_table: str,
    landing_table: str,
    state_dir: str,
    as_of: dt.date,
    days: int = 30,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the payload-to-bronze stream over everything in ``landing_dir`` and stop.

    Rerunning with the same ``state_dir`` resumes from the checkpoint: files
    already processed are not read again.
    """
    stream = payload_stream(spark, landing_dir, max_files_per_trigger)
    body = BronzeIngest(spark, bronze_table, landing_table, state_dir, as_of, days)
    run_to_completion(stream, body, os.path.join(state_dir, "checkpoint"), mode="append")
    body.flush_landing()


def loaded_per_date(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows loaded per bar date across all batches so far."""
    rows = spark.read.parquet(f"{state_dir.rstrip('/')}/loaded_per_date")
    return rows.groupBy("date").agg(F.sum("count").alias("rows_loaded"))


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """Payloads rejected so far, with the reason."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/quarantine").select("payload_id", "reason")

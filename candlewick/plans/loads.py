"""Bronze loads: table-state operators and the daily ingestion and seed jobs.

The state operators return the new bronze table as a DataFrame.  The jobs
write: the landing table takes new keys first-row-wins, bronze replaces the
touched date partitions, landing is emptied, and expired dates are dropped.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.incremental import append, delete_insert, replace_where
from candlewick.plans.payloads import load_contracted_bars
from candlewick.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from candlewick.session import scratch
from candlewick.sinks import bronze as B
from candlewick.sinks.landing import insert_ignore, report_inserted
from candlewick.sources.payloads import payload_bars
from candlewick.sources.seeds import read_seed_lines, type_seed_lines
from candlewick.sources.tables import read_bars

log = logging.getLogger(__name__)


def bronze_append_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze followed by every landing row, matched by name, no deduplication."""
    return append(read_bars(spark, base_dir), read_bars(spark, base_dir, "landing_bars"))


def bronze_delete_insert(spark: SparkSession, base_dir: str, predicate: str | None = None) -> DataFrame:
    """Bronze without rows whose key is in landing (and meet the predicate), plus all landing rows."""
    cond = F.expr(predicate) if predicate else None
    return delete_insert(read_bars(spark, base_dir), read_bars(spark, base_dir, "landing_bars"), BAR_KEY, cond)


def bronze_replace_range(spark: SparkSession, base_dir: str, start: str = "2026-09-25", end: str = "2026-09-30") -> DataFrame:
    """Bronze without rows dated in [start, end] (inclusive), plus all landing rows."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    pred = F.col("date").between(F.lit(lo), F.lit(hi))
    return replace_where(read_bars(spark, base_dir), read_bars(spark, base_dir, "landing_bars"), pred)


def layer_database(spark: SparkSession, prefix: str = "cw") -> str:
    """A fresh database under the shared working folder, for one run's tables."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{scratch(spark, name)}'")
    return name


def create_landing_table(spark: SparkSession, table: str, rows: DataFrame | None = None) -> None:
    """The landing table: unpartitioned, keyed by (date, asset, market)."""
    rows = rows if rows is not None else spark.createDataFrame([], BAR_SCHEMA)
    rows.select(*BAR_COLUMNS).write.mode("overwrite").format("parquet").saveAsTable(table)


def land_payloads(spark: SparkSession, landing_table: str, payloads: DataFrame) -> int:
    """Insert the valid payload bars with unseen keys into landing; returns the inserted count.

    Stored landing rows win, then the lowest payload_id.  Invalid payloads
    are rejected here and never reach landing.
    """
    batch = payload_bars(payloads, "valid")
    stored = spark.table(landing_table).select(*BAR_COLUMNS)
    added = insert_ignore(stored, batch, BAR_KEY, "payload_id").filter("inserted").drop("inserted")
    staged_path = scratch(spark, "landing-new")
    added.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    n = report_inserted(staged)
    if n:
        staged.select(*BAR_COLUMNS).write.insertInto(landing_table)
    return n


def daily_load(
    spark: SparkSession,
    bronze_table: str,
    landing_table: str,
    payloads: DataFrame,
    run_date: dt.date,
    days: int | None = 30,
) -> dict:
    """One daily ingestion run over payloads received on ``run_date``.

    Land new bars first-row-wins; if landing is then empty stop (no
    retention either).  Otherwise replace every landing date whole in
    bronze, empty landing, and drop dates before ``run_date − days`` (none without ``days``).
    A landing table that breaks the bronze write contract stops the run with both tables as they are.
    Landing is cleared only after bronze holds its rows, so a rerun after a
    failure repeats the same load.
    """
    todays = payloads.filter(F.to_date("received_at") == F.lit(run_date))
    inserted = land_payloads(spark, landing_table, todays)
    landing = spark.table(landing_table).select(*BAR_COLUMNS)
    if landing.isEmpty():
        log.info("daily load %s: landing is empty, nothing to load", run_date)
        return {"inserted": inserted, "replaced": [], "expired": []}
    counts = landing.groupBy("date").count().orderBy("date").collect()
    for row in counts:
        log.info("daily load %s: %d rows for %s", run_date, row["count"], row["date"])
    replaced = load_contracted_bars(spark, bronze_table, landing)
    B.clear(spark, landing_table)
    expired = [] if days is None else B.expire(spark, bronze_table, run_date, days)
    return {"inserted": inserted, "replaced": replaced, "expired": expired}


def load_seed_files(spark: SparkSession, csv_root: str, table: str) -> DataFrame:
    """Read every seed CSV under ``csv_root`` and replace the seed table with the typed rows."""
    typed = type_seed_lines(read_seed_lines(spark, csv_root))
    typed.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


BRONZE_APPEND_LANDING_SQL = "SELECT * FROM bronze_bars UNION ALL SELECT * FROM landing_bars"

BRONZE_DELETE_INSERT_SQL = """
SELECT * FROM bronze_bars b
WHERE NOT EXISTS (SELECT 1 FROM landing_bars l WHERE l.date = b.date AND l.asset = b.asset AND l.market = b.market)
UNION ALL SELECT * FROM landing_bars
"""

BRONZE_REPLACE_RANGE_SQL = """
SELECT * FROM bronze_bars WHERE NOT coalesce(date BETWEEN DATE '2026-09-25' AND DATE '2026-09-30', FALSE)
UNION ALL SELECT * FROM landing_bars
"""

BRONZE_PARTITION_REPLACE_SQL = """
SELECT * FROM bronze_bars WHERE date NOT IN (SELECT date FROM landing_bars)
UNION ALL SELECT * FROM landing_bars
"""

BRONZE_RETENTION_SQL = "SELECT * FROM bronze_bars WHERE date >= DATE '2026-08-16'"

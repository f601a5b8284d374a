"""The transform job: staging views, the silver table, gold tables and the quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from candlewick.functions.numeric import pct_change
from candlewick.operators import analytics as A
from candlewick.operators import quality as Q
from candlewick.operators.staging import daily_moves, drop_incomplete, standardize
from candlewick.plans.loads import layer_database
from candlewick.plans.quality import silver_suite
from candlewick.session import scratch
from candlewick.sinks.publish import publish_table, publish_view
from candlewick.sources.seeds import seed_bars
from candlewick.sources.tables import read_bars, read_table


def refresh(spark: SparkSession, bronze: DataFrame, seed_lines: DataFrame, db: str | None = None,
            up_asset: str = "VRLX", compare_to: tuple[str, str] = ("VRLX", "USD")) -> dict[str, DataFrame]:
    """Rebuild every layer from bronze and seed lines; returns the published tables.

    Staging is views (nothing stored); silver is written once and read back
    by gold and by the checks.  Each table is swapped in whole, so a failed
    build keeps the previous one.  Checks report bad data but never block
    publication; their offending rows are stored beside the report.
    """
    db = db or layer_database(spark)
    view = db.replace(".", "_")
    stg_bronze = publish_view(standardize(drop_incomplete(bronze)), f"{view}_stg_bronze")
    stg_seed = publish_view(standardize(drop_incomplete(seed_bars(seed_lines))), f"{view}_stg_seed")
    silver = publish_table(spark, daily_moves(stg_bronze.unionByName(stg_seed)), f"{db}.silver")
    up = silver.filter((F.col("asset") == up_asset) & (F.col("day_change") > 0)).select("date", "day_change", "day_range")
    pct = pct_change(F.col("open"), F.col("close"))
    right = silver.filter((F.col("asset") == compare_to[0]) & (F.col("market") == compare_to[1])).select(
        "date", *[F.col(c).alias(f"right_{c}") for c in ("asset", "market", "open", "close")], pct.alias("right_pct")
    )
    left = silver.select("date", *[F.col(c).alias(f"left_{c}") for c in ("asset", "market", "open", "close")], pct.alias("left_pct"))
    tables = {
        "silver": silver,
        "gold_up_days": publish_table(spark, up, f"{db}.gold_up_days"),
        "gold_moving_average": publish_table(spark, A.moving_average(silver), f"{db}.gold_moving_average"),
        "gold_pair_compare": publish_table(spark, left.join(right, "date"), f"{db}.gold_pair_compare"),
    }
    report = Q.run_checks(silver, silver_suite(), store_failures=scratch(spark, "check-failures"))
    tables["quality_report"] = publish_table(spark, report, f"{db}.quality_report")
    return tables


def medallion_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the transform job over the stored bronze and seed tables; returns silver."""
    tables = refresh(spark, read_bars(spark, base_dir), read_table(spark, base_dir, "seed_prices"))
    return tables["silver"]


MEDALLION_REFRESH_SQL = """
WITH seed AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(timestamp, '\\r$', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(regexp_replace(timestamp, '\\r$', '') AS DATE) END AS date,
         TRY_CAST(regexp_replace(open, '\\r$', '') AS DECIMAL(18,8)) AS open,
         TRY_CAST(regexp_replace(high, '\\r$', '') AS DECIMAL(18,8)) AS high,
         TRY_CAST(regexp_replace(low, '\\r$', '') AS DECIMAL(18,8)) AS low,
         TRY_CAST(regexp_replace(close, '\\r$', '') AS DECIMAL(18,8)) AS close,
         TRY_CAST(regexp_replace(volume, '\\r$', '') AS DECIMAL(28,8)) AS volume,
         upper(regexp_extract(seed_file, '([^/]+)/currency_daily_[^/]*_([^_/]+)\\.csv$', 1)) AS asset,
         upper(regexp_extract(seed_file, '([^/]+)/currency_daily_[^/]*_([^_/]+)\\.csv$', 2)) AS market
  FROM seed_prices),
u AS (SELECT date, open, high, low, close, volume, asset, market FROM bronze_bars UNION ALL SELECT * FROM seed)
SELECT CAST(date AS TIMESTAMP) AS date, open, high, low, close, volume, asset, market,
       close - open AS day_change, high - low AS day_range
FROM u WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL AND asset IS NOT NULL AND market IS NOT NULL
"""

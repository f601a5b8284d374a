"""Data tests over stored bars, seeds and code lists, and the silver test suite."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import quality as Q
from candlewick.operators.setops import except_, intersect
from candlewick.operators.staging import drop_incomplete, silver
from candlewick.schemas import BAR_COLUMNS, BAR_KEY, MEASURES
from candlewick.session import scratch
from candlewick.sources.seeds import seed_bars, type_seed_lines
from candlewick.sources.tables import read_bars, read_table

log = logging.getLogger(__name__)

# Market codes the silver tests accept.
ACCEPTED_MARKETS = ["USD", "EUR", "GBP", "JPY", "BRL", "CHF", "CAD", "AUD"]


def silver_suite(accepted_markets: list[str] = ACCEPTED_MARKETS) -> list[Q.Check]:
    """The silver data tests: not-null, positive measures, accepted markets, duplicate keys."""
    checks = [Q.not_null_check(c) for c in ["date", *MEASURES, "day_change", "day_range"]]
    checks += [Q.positive_check(c) for c in MEASURES]
    checks.append(Q.accepted_values_check("market", accepted_markets))
    checks.append(Q.duplicate_key_check(BAR_KEY))
    return checks


def dq_not_null(spark: SparkSession, base_dir: str, column: str = "close") -> DataFrame:
    """Stored bars whose checked column is null."""
    return Q.not_null(read_bars(spark, base_dir), column)


def dq_unique_seed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates occurring on more than one line of the same seed file."""
    typed = type_seed_lines(read_table(spark, base_dir, "seed_prices"))
    return Q.unique(typed, ["seed_file", "date"])


def dq_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each zero or negative measure of a complete bar, one row per (bar, measure)."""
    s = drop_incomplete(read_bars(spark, base_dir))
    return Q.nonpositive_measures(s, MEASURES, ["date", "asset", "market"])


def dq_accepted_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair-list market codes outside the accepted list, with their row counts."""
    return Q.accepted_values(read_table(spark, base_dir, "pair_list"), "to_currency", ACCEPTED_MARKETS)


def combined_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver from complete bronze bars and complete typed seed rows, repeats kept."""
    bronze = read_bars(spark, base_dir)
    seeds = seed_bars(read_table(spark, base_dir, "seed_prices"))
    return silver(bronze.unionByName(seeds))


def dq_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(date, asset, market) seen more than once in the combined silver table."""
    return Q.duplicate_keys(combined_silver(spark, base_dir), BAR_KEY)


def dq_column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts per bar column from one scan; clean columns give no row."""
    return Q.column_report(read_bars(spark, base_dir), BAR_COLUMNS, "not_null")


def quality_gate_report(spark: SparkSession, base_dir: str, store_failures: str | None = None) -> DataFrame:
    """The silver test suite over all pairs: failures and flags per check.

    Each check's offending rows are stored under ``store_failures`` (a fresh
    folder in the working folder by default), partitioned by check name.
    """
    s = silver(read_bars(spark, base_dir))
    return Q.run_checks(s, silver_suite(), store_failures=store_failures or scratch(spark, "check-failures"))


def bar_suite(accepted_markets: list[str] = ACCEPTED_MARKETS) -> list[Q.Check]:
    """Tests of stored bars and seed lines as they are: complete, positive, known markets, each date once a seed file."""
    checks = [Q.not_null_check(c) for c in ["date", *MEASURES]]
    checks += [Q.positive_check(c) for c in MEASURES]
    checks.append(Q.accepted_values_check("market", accepted_markets))
    checks.append(Q.unique_check("date", within=["origin"], where=F.col("line_no").isNotNull()))
    return checks


def quality_failure_store(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Every bar of bronze and seed files that fails a test, once for each test, with the place to repair it.

    The rows are kept in ``store`` until the next run replaces them; failing tests are logged.
    """
    seeds = type_seed_lines(read_table(spark, base_dir, "seed_prices")).withColumnRenamed("seed_file", "origin")
    bronze = read_bars(spark, base_dir).select("*", F.lit("bronze").alias("origin"), F.lit(None).cast("int").alias("line_no"))
    store = store or scratch(spark, "bar-failures")
    for r in Q.run_checks(bronze.unionByName(seeds), bar_suite(), store).collect():
        if r["should_error"] or r["should_warn"]:
            log.log(logging.ERROR if r["should_error"] else logging.WARNING, "%s: %d failures", r["check_name"], r["failures"])
    return Q.stored_failures(spark, store).select("check_name", "origin", "line_no", "date", "asset", "market", "value")


def unlisted_market_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair-list rows whose market code has no entry in the market code table."""
    pairs = read_table(spark, base_dir, "pair_list")
    codes = read_table(spark, base_dir, "market_codes")
    return Q.orphans(pairs, "to_currency", codes, "market").select("from_currency", "to_currency")


def _landing_and_bronze(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_bars(spark, base_dir, "landing_bars"), read_bars(spark, base_dir)


def landing_vs_bronze_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows and same-date bronze rows found on one side only."""
    landing, bronze = _landing_and_bronze(spark, base_dir)
    same_dates = bronze.join(landing.select("date").distinct(), "date", "left_semi")
    return Q.table_diff(landing, same_dates, BAR_COLUMNS, labels=("landing_only", "bronze_only"))


def landing_bronze_common(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows landing shares exactly with bronze."""
    landing, bronze = _landing_and_bronze(spark, base_dir)
    return intersect(landing, bronze)


def landing_not_in_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct landing rows bronze does not hold exactly."""
    landing, bronze = _landing_and_bronze(spark, base_dir)
    return except_(landing, bronze)


_COMPLETE = """date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL AND asset IS NOT NULL AND market IS NOT NULL"""

DQ_NOT_NULL_SQL = "SELECT * FROM bronze_bars WHERE close IS NULL"

DQ_POSITIVE_SQL = f"""
SELECT date, asset, market, column_name, value FROM (
  UNPIVOT (SELECT date, asset, market, CAST(open AS DECIMAL(28,8)) AS open, CAST(high AS DECIMAL(28,8)) AS high,
                  CAST(low AS DECIMAL(28,8)) AS low, CAST(close AS DECIMAL(28,8)) AS close, volume
           FROM bronze_bars WHERE {_COMPLETE})
  ON open, high, low, close, volume INTO NAME column_name VALUE value)
WHERE value <= 0
"""

DQ_ACCEPTED_MARKETS_SQL = """
SELECT to_currency AS value_field, count(*) AS n_records FROM pair_list
WHERE to_currency IS NOT NULL AND to_currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'BRL', 'CHF', 'CAD', 'AUD')
GROUP BY 1
"""

DQ_COLUMN_REPORT_SQL = """
SELECT column_name, failures FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE open IS NULL) AS open,
                  count(*) FILTER (WHERE high IS NULL) AS high, count(*) FILTER (WHERE low IS NULL) AS low,
                  count(*) FILTER (WHERE close IS NULL) AS close, count(*) FILTER (WHERE volume IS NULL) AS volume,
                  count(*) FILTER (WHERE asset IS NULL) AS asset, count(*) FILTER (WHERE market IS NULL) AS market
           FROM bronze_bars)
  ON date, open, high, low, close, volume, asset, market INTO NAME column_name VALUE failures)
WHERE failures > 0
"""

QUALITY_GATE_REPORT_SQL = f"""
WITH s AS (SELECT *, close - open AS day_change, high - low AS day_range FROM bronze_bars WHERE {_COMPLETE}),
c AS (
  SELECT 'not_null.date' AS check_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM s
  UNION ALL SELECT 'not_null.open', count(*) FILTER (WHERE open IS NULL) FROM s
  UNION ALL SELECT 'not_null.high', count(*) FILTER (WHERE high IS NULL) FROM s
  UNION ALL SELECT 'not_null.low', count(*) FILTER (WHERE low IS NULL) FROM s
  UNION ALL SELECT 'not_null.close', count(*) FILTER (WHERE close IS NULL) FROM s
  UNION ALL SELECT 'not_null.volume', count(*) FILTER (WHERE volume IS NULL) FROM s
  UNION ALL SELECT 'not_null.day_change', count(*) FILTER (WHERE day_change IS NULL) FROM s
  UNION ALL SELECT 'not_null.day_range', count(*) FILTER (WHERE day_range IS NULL) FROM s
  UNION ALL SELECT 'positive.open', count(*) FILTER (WHERE open <= 0) FROM s
  UNION ALL SELECT 'positive.high', count(*) FILTER (WHERE high <= 0) FROM s
  UNION ALL SELECT 'positive.low', count(*) FILTER (WHERE low <= 0) FROM s
  UNION ALL SELECT 'positive.close', count(*) FILTER (WHERE close <= 0) FROM s
  UNION ALL SELECT 'positive.volume', count(*) FILTER (WHERE volume <= 0) FROM s
  UNION ALL SELECT 'accepted_values.market', count(DISTINCT market) FILTER (
      WHERE market NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'BRL', 'CHF', 'CAD', 'AUD')) FROM s
  UNION ALL SELECT 'duplicate_key.date_asset_market', count(*) FROM (
      SELECT date, asset, market FROM s GROUP BY ALL HAVING count(*) > 1))
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures > 0 AS should_warn, failures > 0 AS should_error FROM c
"""

UNLISTED_MARKET_REFS_SQL = """
SELECT from_currency, to_currency FROM pair_list p
WHERE to_currency IS NOT NULL AND NOT EXISTS (SELECT 1 FROM market_codes m WHERE m.market = p.to_currency)
"""

LANDING_VS_BRONZE_DIFF_SQL = """
WITH l AS (SELECT * FROM landing_bars),
b AS (SELECT * FROM bronze_bars WHERE date IN (SELECT date FROM landing_bars))
SELECT 'landing_only' AS side, * FROM (SELECT * FROM l EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'bronze_only' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM l)
"""

LANDING_BRONZE_COMMON_SQL = "SELECT * FROM landing_bars INTERSECT SELECT * FROM bronze_bars"

LANDING_NOT_IN_BRONZE_SQL = "SELECT * FROM landing_bars EXCEPT SELECT * FROM bronze_bars"

QUALITY_FAILURE_STORE_SQL = """
WITH seed AS (
  SELECT seed_file, line_no, regexp_replace(timestamp, '\\r$', '') AS day, regexp_replace(open, '\\r$', '') AS open,
         regexp_replace(high, '\\r$', '') AS high, regexp_replace(low, '\\r$', '') AS low,
         regexp_replace(close, '\\r$', '') AS close, regexp_replace(volume, '\\r$', '') AS volume,
         upper(regexp_extract(seed_file, '([^/]+)/currency_daily_[^/]*_([^_/]+)\\.csv$', 1)) AS asset,
         upper(regexp_extract(seed_file, '([^/]+)/currency_daily_[^/]*_([^_/]+)\\.csv$', 2)) AS market
  FROM seed_prices),
b AS (
  SELECT 'bronze' AS origin, CAST(NULL AS INTEGER) AS line_no, date, open, high, low, close, volume, asset, market FROM bronze_bars
  UNION ALL
  SELECT seed_file, line_no, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day AS DATE) END,
         TRY_CAST(open AS DECIMAL(18,8)), TRY_CAST(high AS DECIMAL(18,8)), TRY_CAST(low AS DECIMAL(18,8)),
         TRY_CAST(close AS DECIMAL(18,8)), TRY_CAST(volume AS DECIMAL(28,8)), asset, market FROM seed),
m AS (
  SELECT origin, line_no, date, asset, market, unnest(['open', 'high', 'low', 'close', 'volume']) AS col,
         unnest([CAST(open AS DECIMAL(28,8)), high, low, close, volume]) AS value FROM b)
SELECT 'not_null.date' AS check_name, origin, line_no, date, asset, market, CAST(NULL AS DECIMAL(28,8)) AS value FROM b WHERE date IS NULL
UNION ALL SELECT 'not_null.' || col, origin, line_no, date, asset, market, NULL FROM m WHERE value IS NULL
UNION ALL SELECT 'positive.' || col, origin, line_no, date, asset, market, value FROM m WHERE value <= 0
UNION ALL SELECT 'accepted_values.market', origin, line_no, date, asset, market, NULL FROM b
  WHERE market NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'BRL', 'CHF', 'CAD', 'AUD')
UNION ALL SELECT 'unique.date', origin, line_no, date, asset, market, NULL
  FROM (SELECT *, count(*) OVER (PARTITION BY origin, date) AS n FROM b WHERE line_no IS NOT NULL AND date IS NOT NULL) WHERE n > 1
"""

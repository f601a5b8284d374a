"""Listings: seed files and the pair list — parsing, typing, lists, arrays and conversion graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.arrays import array_concat
from candlewick.functions.casts import equals
from candlewick.functions.numeric import parse_decimal
from candlewick.functions.strings import strip_one_cr
from candlewick.operators.aggregates import listagg
from candlewick.operators.graph import connected_components, hops_to, pair_graph
from candlewick.operators.incremental import align_and_append
from candlewick.operators.setops import union_all
from candlewick.schemas import BAR_COLUMNS, PRICE, VOLUME
from candlewick.sources.seeds import seed_bars, type_seed_lines
from candlewick.sources.tables import read_bars, read_table


def seed_file_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """File name, asset folder, market code and labels parsed from each seed path."""
    files = read_table(spark, base_dir, "seed_prices").select("seed_file").distinct()
    path = F.col("seed_file")
    file_name = F.substring_index(path, "/", -1)
    asset_dir = F.split_part(path, F.lit("/"), F.lit(2))
    asset_dir = F.when(asset_dir != "", asset_dir)
    stem = F.substring_index(file_name, ".", 1)
    market_code = F.upper(F.substring_index(stem, "_", -1))
    return files.select(
        "seed_file",
        file_name.alias("file_name"),
        asset_dir.alias("asset_dir"),
        market_code.alias("market_code"),
        F.length(file_name).alias("name_length"),
        F.instr(path, "daily").alias("daily_pos"),
        F.concat(F.upper(asset_dir), F.lit("/"), market_code).alias("pair_label"),
    )


def seed_safe_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed close and volume cast forgivingly to decimals, and a null-safe open = close test."""
    lines = read_table(spark, base_dir, "seed_prices")
    text = {c: strip_one_cr(F.col(c)) for c in ("open", "close", "volume")}
    return lines.select(
        "seed_file",
        "line_no",
        parse_decimal(text["close"], PRICE).alias("close_value"),
        parse_decimal(text["volume"], VOLUME).alias("volume_value"),
        equals(text["open"], text["close"], null_safe=True).alias("open_equals_close"),
    )


def all_series_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze bars and typed seed rows in one table, each tagged with its origin."""
    bronze = read_bars(spark, base_dir).withColumn("source", F.lit("bronze"))
    seeds = seed_bars(read_table(spark, base_dir, "seed_prices")).withColumn("source", F.lit("seed"))
    return union_all(bronze, seeds)


def markets_per_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comma-joined sorted markets per listed asset code, and its row count."""
    pairs = read_table(spark, base_dir, "pair_list")
    return pairs.groupBy("from_currency").agg(
        listagg("to_currency", ",").alias("markets"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def pair_market_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed asset: its sorted distinct markets, and all codes it touches."""
    pairs = read_table(spark, base_dir, "pair_list")
    grouped = pairs.groupBy("from_currency").agg(F.array_sort(F.collect_set("to_currency")).alias("markets"))
    return grouped.select(
        "from_currency",
        "markets",
        array_concat(F.array(F.col("from_currency")), F.col("markets")).alias("all_codes"),
        F.size("markets").alias("n_markets"),
    )


def currency_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency codes grouped into sets convertible through listed pairs."""
    nodes, edges = pair_graph(read_table(spark, base_dir, "pair_list"))
    return connected_components(nodes, edges)


def conversion_hops(spark: SparkSession, base_dir: str, target: str = "USD") -> DataFrame:
    """Fewest listed pairs from each code to ``target``."""
    nodes, edges = pair_graph(read_table(spark, base_dir, "pair_list"))
    return hops_to(nodes, edges, target)


def bronze_schema_align(spark: SparkSession, base_dir: str, policy: str = "append_new_columns") -> DataFrame:
    """Bronze plus typed seed rows whose schema has extra columns, reconciled by policy."""
    bronze = read_bars(spark, base_dir)
    seeds = type_seed_lines(read_table(spark, base_dir, "seed_prices"))
    return align_and_append(bronze, seeds.select("seed_file", "line_no", *BAR_COLUMNS), policy)


_SEED_TYPED = """
SELECT seed_file, line_no,
  CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t AS DATE) END AS date,
  CASE WHEN regexp_full_match(o, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(o AS DECIMAL(18,8)) END AS open,
  CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(h AS DECIMAL(18,8)) END AS high,
  CASE WHEN regexp_full_match(l, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(l AS DECIMAL(18,8)) END AS low,
  CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(18,8)) END AS close,
  CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(v AS DECIMAL(28,8)) END AS volume,
  upper(regexp_extract(seed_file, '([^/]+)/currency_daily_[^/]*_([^_/]+)\\.csv$', 1)) AS asset,
  upper(regexp_extract(seed_file, '([^/]+)/currency_daily_[^/]*_([^_/]+)\\.csv$', 2)) AS market
FROM (SELECT seed_file, line_no,
        regexp_replace(timestamp, '\\r$', '') AS t, regexp_replace(open, '\\r$', '') AS o,
        regexp_replace(high, '\\r$', '') AS h, regexp_replace(low, '\\r$', '') AS l,
        regexp_replace(close, '\\r$', '') AS c, regexp_replace(volume, '\\r$', '') AS v FROM seed_prices)
"""
SEED_TYPED_SQL = _SEED_TYPED

SEED_FILE_STRINGS_SQL = """
SELECT seed_file, file_name, asset_dir, upper(split_part(split_part(file_name, '.', 1), '_', -1)) AS market_code,
       CAST(length(file_name) AS INTEGER) AS name_length, CAST(strpos(seed_file, 'daily') AS INTEGER) AS daily_pos,
       upper(asset_dir) || '/' || upper(split_part(split_part(file_name, '.', 1), '_', -1)) AS pair_label
FROM (SELECT DISTINCT seed_file, split_part(seed_file, '/', -1) AS file_name,
             nullif(split_part(seed_file, '/', 2), '') AS asset_dir FROM seed_prices)
"""

SEED_SAFE_CAST_SQL = f"""
SELECT t.seed_file, t.line_no, t.close AS close_value, t.volume AS volume_value,
       regexp_replace(s.open, '\\r$', '') IS NOT DISTINCT FROM regexp_replace(s.close, '\\r$', '') AS open_equals_close
FROM ({_SEED_TYPED}) t JOIN seed_prices s ON t.seed_file = s.seed_file AND t.line_no = s.line_no
"""

ALL_SERIES_UNION_SQL = f"""
SELECT date, open, high, low, close, volume, asset, market, 'bronze' AS source FROM bronze_bars
UNION ALL
SELECT date, open, high, low, close, volume, asset, market, 'seed' AS source FROM ({_SEED_TYPED})
"""

MARKETS_PER_ASSET_SQL = """
SELECT from_currency, string_agg(to_currency, ',' ORDER BY to_currency) AS markets, count(*) AS n_rows
FROM pair_list GROUP BY 1
"""

PAIR_MARKET_ARRAYS_SQL = """
SELECT from_currency, markets, list_concat([from_currency], markets) AS all_codes, CAST(len(markets) AS INTEGER) AS n_markets
FROM (SELECT from_currency, list_sort(list_distinct(list(to_currency) FILTER (WHERE to_currency IS NOT NULL))) AS markets
      FROM pair_list GROUP BY 1)
"""

BRONZE_SCHEMA_ALIGN_SQL = f"""
SELECT date, open, high, low, close, volume, asset, market, NULL::VARCHAR AS seed_file, NULL::INTEGER AS line_no FROM bronze_bars
UNION ALL
SELECT date, open, high, low, close, volume, asset, market, seed_file, line_no FROM ({_SEED_TYPED})
"""

DQ_UNIQUE_SEED_DATES_SQL = f"""
SELECT seed_file, date, count(*) AS n_records FROM ({_SEED_TYPED}) WHERE date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

DQ_DUPLICATE_KEYS_SQL = f"""
WITH u AS (SELECT date, open, high, low, close, volume, asset, market FROM bronze_bars
           UNION ALL SELECT date, open, high, low, close, volume, asset, market FROM ({_SEED_TYPED}))
SELECT CAST(date AS TIMESTAMP) AS date, asset, market, count(*) AS n_records FROM u
WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL AND asset IS NOT NULL AND market IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CURRENCY_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT from_currency AS code FROM pair_list WHERE from_currency IS NOT NULL
  UNION SELECT to_currency FROM pair_list WHERE to_currency IS NOT NULL),
edges AS (
  SELECT from_currency AS a, to_currency AS b FROM pair_list WHERE from_currency IS NOT NULL AND to_currency IS NOT NULL
  UNION SELECT to_currency, from_currency FROM pair_list WHERE from_currency IS NOT NULL AND to_currency IS NOT NULL),
reach(code, other) AS (
  SELECT code, code FROM nodes
  UNION SELECT r.code, e.b FROM reach r JOIN edges e ON r.other = e.a),
comp AS (SELECT code, min(other) AS component FROM reach GROUP BY code)
SELECT code, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""

CONVERSION_HOPS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT from_currency AS code FROM pair_list WHERE from_currency IS NOT NULL
  UNION SELECT to_currency FROM pair_list WHERE to_currency IS NOT NULL),
edges AS (
  SELECT from_currency AS a, to_currency AS b FROM pair_list WHERE from_currency IS NOT NULL AND to_currency IS NOT NULL
  UNION SELECT to_currency, from_currency FROM pair_list WHERE from_currency IS NOT NULL AND to_currency IS NOT NULL),
bfs(code, d) AS (
  SELECT code, 0 FROM nodes WHERE code = 'USD'
  UNION SELECT e.b, bfs.d + 1 FROM bfs JOIN edges e ON bfs.code = e.a WHERE bfs.d < (SELECT count(*) FROM nodes)),
best AS (SELECT code, min(d) AS hops FROM bfs GROUP BY code)
SELECT nodes.code, CAST(best.hops AS INTEGER) AS hops FROM nodes LEFT JOIN best ON nodes.code = best.code
"""

"""Bars, silver and gold: daily moves, averages, comparisons and period reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import dates as D
from candlewick.functions.hashing import decimal_text
from candlewick.functions.numeric import pct_change
from candlewick.functions.sqlfunc import define_function
from candlewick.operators import analytics as A
from candlewick.operators.aggregates import any_value, bool_or
from candlewick.operators.calendar import date_spine, preview, series
from candlewick.operators.bars import event_bars, order_bars, rollup_bars
from candlewick.operators.staging import daily_moves, drop_incomplete, silver, standardize
from candlewick.schemas import MEASURES, PAIR
from candlewick.sources.tables import read_bars, read_table

HOT_ASSET = "VRLX"


def load_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver(read_bars(spark, base_dir))


def order_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars per order-priority class from order totals (market ORD)."""
    orders = read_table(spark, base_dir, "orders").select("o_orderkey", "o_totalprice", "o_orderdate", "o_orderpriority")
    return order_bars(orders)


def event_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars per event type from timestamped event values (market EVT)."""
    events = read_table(spark, base_dir, "events").select("event_id", "ts", "event_type", "value")
    return event_bars(events)


def order_bar_moving_average(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Order bars, daily moves, then trailing n-bar means of open and close per series."""
    bars = daily_moves(standardize(drop_incomplete(order_daily_bars(spark, base_dir))))
    return A.moving_average(bars, n=n)


def silver_daily_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete bronze bars with a timestamp date, day_change and day_range."""
    return load_silver(spark, base_dir)


def gold_up_days(spark: SparkSession, base_dir: str, asset: str = HOT_ASSET) -> DataFrame:
    """Days one asset closed above its open (any market), with change and range."""
    s = load_silver(spark, base_dir)
    return s.filter((F.col("asset") == asset) & (F.col("day_change") > 0)).select("date", "day_change", "day_range")


def gold_moving_average(spark: SparkSession, base_dir: str, n: int = 30, asset: str | None = None) -> DataFrame:
    """Silver plus trailing n-bar means of open and close per pair."""
    return A.moving_average(load_silver(spark, base_dir), n=n, asset=asset)


def gold_pair_compare(spark: SparkSession, base_dir: str, right_asset: str = HOT_ASSET, right_market: str = "USD") -> DataFrame:
    """Each silver row beside the benchmark series' bar of the same date.

    The benchmark is one pair, at most one row per date, so Spark's size
    check (planner statistics, then adaptive execution's runtime sizes)
    broadcasts it; should it ever be large, the join falls back to a
    shuffle join on date instead.
    """
    s = load_silver(spark, base_dir)
    pct = pct_change(F.col("open"), F.col("close"))
    left = s.select(
        "date",
        F.col("asset").alias("left_asset"),
        F.col("market").alias("left_market"),
        F.col("open").alias("left_open"),
        F.col("close").alias("left_close"),
        pct.alias("left_pct"),
    )
    right = s.filter((F.col("asset") == right_asset) & (F.col("market") == right_market)).select(
        "date",
        F.col("asset").alias("right_asset"),
        F.col("market").alias("right_market"),
        F.col("open").alias("right_open"),
        F.col("close").alias("right_close"),
        pct.alias("right_pct"),
    )
    return left.join(right, "date")


def daily_pct_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage move from open to close for every silver bar."""
    s = load_silver(spark, base_dir)
    return s.select("date", "asset", "market", pct_change(F.col("open"), F.col("close")).alias("pct_change"))


def ema_close(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Exponential moving average of the close per pair, alpha = 2 / (n + 1)."""
    s = load_silver(spark, base_dir).withColumn("date", F.col("date").cast("date"))
    return A.ema(s, n=n).select("date", "asset", "market", "close", "ema")


def rolling_volatility(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Sample standard deviation of pct_change over trailing n bars per pair."""
    out = A.rolling_volatility(load_silver(spark, base_dir), n=n)
    return out.select(F.col("date").cast("date").alias("date"), "asset", "market", "vol_30", "n_obs")


def max_drawdown_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of the close per pair."""
    s = load_silver(spark, base_dir).withColumn("date", F.col("date").cast("date"))
    return A.max_drawdown(s)


def top_movers_per_day(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k largest percentage gainers per day and market."""
    return A.top_movers(load_silver(spark, base_dir), k=k)


def market_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and market: pairs, total volume, rising pairs, median pct_change."""
    return A.market_daily_summary(load_silver(spark, base_dir))


def close_pivot_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """USD, EUR and GBP closes side by side per asset and day."""
    return A.close_pivot(load_silver(spark, base_dir))


def implied_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median implied rate of each market against USD per day."""
    return A.implied_fx(load_silver(spark, base_dir))


def closes_forward_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free daily closes per pair, carrying the last close over missing days."""
    return A.forward_fill_daily(load_silver(spark, base_dir))


def asof_close_at_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog extract row with the pair's latest stored close on or before its date."""
    extracts = read_table(spark, base_dir, "pair_extracts").select("extract_date", "asset", "market").distinct()
    s = load_silver(spark, base_dir).select("date", "asset", "market", "close")
    return A.asof_join(extracts, s, "extract_date", ["close"]).select("extract_date", "asset", "market", "bar_date", "close")


def return_correlation_vs_hot(spark: SparkSession, base_dir: str, ref_asset: str = HOT_ASSET, market: str = "USD") -> DataFrame:
    """Correlation of each USD pair's pct_change with the hot asset's USD series."""
    s = A.with_pct_change(load_silver(spark, base_dir))
    pairs = read_bars(spark, base_dir).filter((F.col("market") == market) & (F.col("asset") != ref_asset)).select("asset").distinct()
    return A.correlation_vs(s, pairs, ref_asset, market)


def volume_spike_flags(spark: SparkSession, base_dir: str, n: int = 30, factor: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds factor × the mean of the preceding n bars."""
    return A.volume_spikes(load_silver(spark, base_dir), n=n, factor=factor)


def latest_bar_per_pair(spark: SparkSession, base_dir: str, as_of: str = "2026-09-30") -> DataFrame:
    """Each pair's latest complete bar and its staleness on ``as_of``."""
    s = drop_incomplete(read_bars(spark, base_dir))
    return A.latest_bar(s, F.lit(dt.date.fromisoformat(as_of)))


def missing_bar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days without a bar inside each pair's first-to-last range."""
    return A.missing_days(read_bars(spark, base_dir))


def monthly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete daily bars rolled up to calendar months per pair."""
    return rollup_bars(drop_incomplete(read_bars(spark, base_dir)), "month", "month")


def weekly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete daily bars rolled up to Monday-start weeks per pair."""
    return rollup_bars(drop_incomplete(read_bars(spark, base_dir)), "week", "week")


def approx_close_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th close percentiles per pair."""
    return A.close_quantiles(load_silver(spark, base_dir))


def bar_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Sample of stored bars by a hash of the seed and the bar's key, so file layout has no influence."""
    chance = F.pmod(F.xxhash64(F.lit(seed), "date", "asset", "market"), F.lit(1_000_000)) / 1_000_000
    return read_bars(spark, base_dir).filter(chance < fraction)


def bronze_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n bronze rows in (date, asset, market) order."""
    return preview(read_bars(spark, base_dir), n, ["date", "asset", "market"])


def define_range_pct(spark: SparkSession) -> None:
    """Register ``range_pct(high, low, open, factor = 100)`` for SQL in this session."""
    define_function(
        spark,
        "range_pct",
        [("high", "DECIMAL(18,8)"), ("low", "DECIMAL(18,8)"), ("open", "DECIMAL(18,8)"), ("factor", "DOUBLE", "100D")],
        "DOUBLE",
        "CASE WHEN open = 0 THEN NULL ELSE CAST(high - low AS DOUBLE) / CAST(open AS DOUBLE) * factor END",
    )


def range_pct_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day's range as a percentage of the open, through the named SQL function."""
    define_range_pct(spark)
    read_bars(spark, base_dir).createOrReplaceTempView("bars_for_range_pct")
    return spark.sql("SELECT date, asset, market, range_pct(high, low, open) AS range_pct FROM bars_for_range_pct")


def bar_date_arithmetic(spark: SparkSession, base_dir: str, as_of: str = "2026-12-31") -> DataFrame:
    """One month later, and month, week and day boundaries from each bar date to ``as_of``."""
    ref = F.lit(dt.date.fromisoformat(as_of))
    b = read_bars(spark, base_dir).select("date", "asset", "market")
    return b.select(
        "date",
        "asset",
        "market",
        D.date_add("month", 1, F.col("date")).alias("plus_one_month"),
        D.date_diff(F.col("date"), ref, "month").cast("int").alias("months_to_asof"),
        D.date_diff(F.col("date"), ref, "week").cast("int").alias("weeks_to_asof"),
        D.date_diff(F.col("date"), ref, "day").cast("int").alias("days_to_asof"),
    )


def bar_period_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week, month, quarter and year starts and month and quarter ends per bar date."""
    d = read_bars(spark, base_dir).select("date").distinct()
    c = F.col("date")
    return d.select(
        "date",
        D.period_start("week", c).alias("week_start"),
        D.period_start("month", c).alias("month_start"),
        D.period_start("quarter", c).alias("quarter_start"),
        D.period_start("year", c).alias("year_start"),
        D.period_end("month", c).alias("month_end"),
        D.period_end("quarter", c).alias("quarter_end"),
    )


def bar_row_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """A key hash of date|asset|market and a content hash of the five measures."""
    b = read_bars(spark, base_dir)
    key = F.concat_ws("|", F.date_format("date", "yyyy-MM-dd"), F.col("asset"), F.col("market"))
    content = F.concat_ws("|", *[F.coalesce(decimal_text(F.col(m)), F.lit("")) for m in MEASURES])
    return b.select("date", "asset", "market", F.md5(key).alias("key_hash"), F.md5(content).alias("row_hash"))


def number_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 to n, with n the number of stored bars."""
    return series(spark, read_bars(spark, base_dir).count())


def bar_date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day from the earliest stored bar date up to the latest, end excluded."""
    bounds = read_bars(spark, base_dir).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.range(0).select(F.lit(None).cast("date").alias("date_day"))
    return date_spine(spark, "day", bounds["lo"], bounds["hi"])


def pair_any_nonpositive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair, the smallest close and whether any measure was ever ≤ 0."""
    b = read_bars(spark, base_dir)
    flags = [bool_or(F.col(m) <= 0).alias(f"_{m}") for m in MEASURES]
    agg = b.groupBy(*PAIR).agg(any_value("close").alias("any_close"), *flags)
    any_true = F.lit(False)
    any_known = F.lit(False)
    for m in MEASURES:
        any_true = any_true | F.coalesce(F.col(f"_{m}"), F.lit(False))
        any_known = any_known | F.col(f"_{m}").isNotNull()
    return agg.select(*PAIR, "any_close", F.when(any_true, True).when(any_known, False).alias("has_nonpositive"))


def bar_sanity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose prices contradict each other (high < low, open or close outside the range)."""
    b = read_bars(spark, base_dir).filter(
        F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    )
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    flags = b.select(
        "date",
        "asset",
        "market",
        (h < l).alias("high_below_low"),
        ((o > h) | (o < l)).alias("open_outside"),
        ((c > h) | (c < l)).alias("close_outside"),
    )
    return flags.filter(F.col("high_below_low") | F.col("open_outside") | F.col("close_outside"))


# Expected-result SQL (DuckDB) for the jobs above, over views named like the tables.

SILVER_SQL = """
SELECT CAST(date AS TIMESTAMP) AS date, open, high, low, close, volume, asset, market,
       close - open AS day_change, high - low AS day_range
FROM bronze_bars
WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL AND asset IS NOT NULL AND market IS NOT NULL
"""

PCT_EXPR = "CASE WHEN open <> 0 THEN CAST(close - open AS DOUBLE) / CAST(open AS DOUBLE) * 100 END"

ORDER_DAILY_BARS_SQL = """
WITH t AS (
  SELECT substr(o_orderpriority, 1, 1) AS asset, CAST(o_orderdate AS DATE) AS date,
         CAST(o_totalprice AS DECIMAL(18,8)) AS price, o_orderkey AS k
  FROM orders
  WHERE o_orderdate IS NOT NULL AND o_orderpriority IS NOT NULL AND o_orderpriority <> '' AND o_totalprice IS NOT NULL)
SELECT date, arg_min(price, (k, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (k, price)) AS close, CAST(count(*) AS DECIMAL(28,8)) AS volume, asset, 'ORD' AS market
FROM t GROUP BY date, asset
"""

EVENT_DAILY_BARS_SQL = """
WITH t AS (
  SELECT event_type AS asset, CAST(ts AS DATE) AS date, CAST(value AS DECIMAL(18,8)) AS price, ts, event_id
  FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND event_type <> '' AND value IS NOT NULL)
SELECT date, arg_min(price, (ts, event_id, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, event_id, price)) AS close, CAST(count(*) AS DECIMAL(28,8)) AS volume,
       asset, 'EVT' AS market
FROM t GROUP BY date, asset
"""

ORDER_BAR_MOVING_AVERAGE_SQL = f"""
WITH b AS ({ORDER_DAILY_BARS_SQL}),
s AS (SELECT CAST(date AS TIMESTAMP) AS date, open, high, low, close, volume, asset, market,
             close - open AS day_change, high - low AS day_range FROM b)
SELECT *,
  CAST(sum(open) OVER w AS DOUBLE) / count(open) OVER w AS open_avg,
  CAST(sum(close) OVER w AS DOUBLE) / count(close) OVER w AS close_avg
FROM s WINDOW w AS (PARTITION BY asset, market ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

SILVER_DAILY_MOVES_SQL = SILVER_SQL

GOLD_UP_DAYS_SQL = f"SELECT date, day_change, day_range FROM ({SILVER_SQL}) WHERE asset = 'VRLX' AND day_change > 0"

GOLD_MOVING_AVERAGE_SQL = f"""
SELECT *,
  CAST(sum(open) OVER w AS DOUBLE) / count(open) OVER w AS open_avg,
  CAST(sum(close) OVER w AS DOUBLE) / count(close) OVER w AS close_avg
FROM ({SILVER_SQL}) s WINDOW w AS (PARTITION BY asset, market ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

GOLD_PAIR_COMPARE_SQL = f"""
WITH s AS ({SILVER_SQL})
SELECT l.date, l.asset AS left_asset, l.market AS left_market, l.open AS left_open, l.close AS left_close,
       CASE WHEN l.open <> 0 THEN CAST(l.close - l.open AS DOUBLE) / CAST(l.open AS DOUBLE) * 100 END AS left_pct,
       r.asset AS right_asset, r.market AS right_market, r.open AS right_open, r.close AS right_close,
       CASE WHEN r.open <> 0 THEN CAST(r.close - r.open AS DOUBLE) / CAST(r.open AS DOUBLE) * 100 END AS right_pct
FROM s l JOIN s r ON l.date = r.date AND r.asset = 'VRLX' AND r.market = 'USD'
"""

DAILY_PCT_CHANGE_SQL = f"SELECT date, asset, market, {PCT_EXPR} AS pct_change FROM ({SILVER_SQL})"

EMA_CLOSE_SQL = f"""
WITH RECURSIVE s AS (
  SELECT CAST(date AS DATE) AS date, asset, market, close,
         row_number() OVER (PARTITION BY asset, market ORDER BY date) AS rn
  FROM ({SILVER_SQL})),
e AS (
  SELECT date, asset, market, close, rn, CAST(close AS DOUBLE) AS ema FROM s WHERE rn = 1
  UNION ALL
  SELECT s.date, s.asset, s.market, s.close, s.rn,
         (2.0 / 31) * CAST(s.close AS DOUBLE) + (1 - 2.0 / 31) * e.ema
  FROM e JOIN s ON s.asset = e.asset AND s.market = e.market AND s.rn = e.rn + 1)
SELECT date, asset, market, close, ema FROM e
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT CAST(date AS DATE) AS date, asset, market,
       stddev_samp(pct) OVER w AS vol_30, CAST(count(pct) OVER w AS INTEGER) AS n_obs
FROM (SELECT *, {PCT_EXPR} AS pct FROM ({SILVER_SQL}))
WINDOW w AS (PARTITION BY asset, market ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

MAX_DRAWDOWN_PER_PAIR_SQL = f"""
WITH s AS (SELECT CAST(date AS DATE) AS date, asset, market, close FROM ({SILVER_SQL}) WHERE close > 0),
r AS (SELECT *, max(close) OVER (PARTITION BY asset, market ORDER BY date ROWS UNBOUNDED PRECEDING) AS hi FROM s),
d AS (SELECT *, 1 - CAST(close AS DOUBLE) / CAST(hi AS DOUBLE) AS dd,
             min(date) OVER (PARTITION BY asset, market, hi) AS peak FROM r),
m AS (SELECT asset, market, max(dd) AS mdd FROM d GROUP BY asset, market)
SELECT d.asset, d.market, m.mdd AS max_drawdown, arg_min(d.peak, d.date) AS peak_date, min(d.date) AS trough_date
FROM d JOIN m ON d.asset = m.asset AND d.market = m.market AND d.dd = m.mdd
GROUP BY d.asset, d.market, m.mdd
"""

TOP_MOVERS_PER_DAY_SQL = f"""
SELECT * FROM (
  SELECT CAST(date AS DATE) AS date, market,
         CAST(row_number() OVER (PARTITION BY date, market ORDER BY pct DESC, asset ASC) AS INTEGER) AS rank,
         asset, pct AS pct_change
  FROM (SELECT *, {PCT_EXPR} AS pct FROM ({SILVER_SQL})) WHERE pct IS NOT NULL)
WHERE rank <= 5
"""

MARKET_DAILY_SUMMARY_SQL = f"""
SELECT CAST(date AS DATE) AS date, market, count(*) AS pairs, CAST(sum(volume) AS DECIMAL(38,8)) AS total_volume,
       count(*) FILTER (WHERE day_change > 0) AS up_pairs, median(pct) AS median_pct
FROM (SELECT *, {PCT_EXPR} AS pct FROM ({SILVER_SQL})) GROUP BY 1, 2
"""

CLOSE_PIVOT_BY_MARKET_SQL = f"""
SELECT asset, CAST(date AS DATE) AS date,
       max(close) FILTER (WHERE market = 'USD') AS close_usd,
       max(close) FILTER (WHERE market = 'EUR') AS close_eur,
       max(close) FILTER (WHERE market = 'GBP') AS close_gbp
FROM ({SILVER_SQL}) WHERE market IN ('USD', 'EUR', 'GBP') GROUP BY 1, 2
"""

IMPLIED_FX_RATES_SQL = f"""
WITH s AS (SELECT CAST(date AS DATE) AS date, asset, market, close FROM ({SILVER_SQL}) WHERE close > 0)
SELECT m.date, m.market, count(*) AS n_assets,
       median(CAST(m.close AS DOUBLE) / CAST(u.close AS DOUBLE)) AS fx_median
FROM s m JOIN s u ON m.date = u.date AND m.asset = u.asset AND u.market = 'USD' AND m.market <> 'USD'
GROUP BY 1, 2
"""

CLOSES_FORWARD_FILLED_SQL = f"""
WITH s AS (SELECT asset, market, CAST(date AS DATE) AS date, close FROM ({SILVER_SQL})),
r AS (SELECT asset, market, min(date) AS lo, max(date) AS hi FROM s GROUP BY 1, 2),
d AS (SELECT asset, market, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM r)
SELECT d.asset, d.market, d.date,
       (SELECT s.close FROM s WHERE s.asset = d.asset AND s.market = d.market AND s.date <= d.date
        ORDER BY s.date DESC LIMIT 1) AS close,
       NOT EXISTS (SELECT 1 FROM s WHERE s.asset = d.asset AND s.market = d.market AND s.date = d.date) AS filled
FROM d
"""

ASOF_CLOSE_AT_EXTRACT_SQL = f"""
WITH e AS (SELECT DISTINCT extract_date, asset, market FROM pair_extracts),
s AS (SELECT CAST(date AS DATE) AS date, asset, market, close FROM ({SILVER_SQL}))
SELECT e.extract_date, e.asset, e.market, s.date AS bar_date, s.close
FROM e ASOF LEFT JOIN s ON e.asset = s.asset AND e.market = s.market AND e.extract_date >= s.date
"""

RETURN_CORRELATION_VS_HOT_SQL = f"""
WITH p AS (SELECT CAST(date AS DATE) AS date, asset, market, {PCT_EXPR} AS pct FROM ({SILVER_SQL})),
ref AS (SELECT date, pct FROM p WHERE asset = 'VRLX' AND market = 'USD' AND pct IS NOT NULL),
pairs AS (SELECT DISTINCT asset FROM bronze_bars WHERE market = 'USD' AND asset <> 'VRLX'),
j AS (SELECT p.asset, p.pct AS x, ref.pct AS y FROM p JOIN ref ON p.date = ref.date
      WHERE p.market = 'USD' AND p.asset <> 'VRLX' AND p.pct IS NOT NULL),
g AS (SELECT asset, count(*) AS n, corr(x, y) AS c, var_samp(x) AS vx, var_samp(y) AS vy FROM j GROUP BY asset)
SELECT pairs.asset, coalesce(g.n, 0) AS n_common,
       CASE WHEN g.n >= 30 AND g.vx > 0 AND g.vy > 0 THEN g.c END AS correlation
FROM pairs LEFT JOIN g ON pairs.asset = g.asset
"""

VOLUME_SPIKE_FLAGS_SQL = f"""
WITH s AS (SELECT CAST(date AS DATE) AS date, asset, market, volume,
                  CASE WHEN count(volume) OVER w > 0 THEN CAST(sum(volume) OVER w AS DOUBLE) / count(volume) OVER w END AS prior_avg
           FROM ({SILVER_SQL}) WINDOW w AS (PARTITION BY asset, market ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT date, asset, market, volume, prior_avg, CAST(volume AS DOUBLE) / prior_avg AS ratio
FROM s WHERE prior_avg > 0 AND CAST(volume AS DOUBLE) > 3 * prior_avg
"""

LATEST_BAR_PER_PAIR_SQL = f"""
SELECT asset, market, max(CAST(date AS DATE)) AS date, arg_max(close, date) AS close, arg_max(volume, date) AS volume,
       CAST(DATE '2026-09-30' - max(CAST(date AS DATE)) AS INTEGER) AS days_stale
FROM ({SILVER_SQL}) GROUP BY 1, 2
"""

MISSING_BAR_DAYS_SQL = """
WITH r AS (SELECT asset, market, min(date) AS lo, max(date) AS hi FROM bronze_bars GROUP BY 1, 2),
d AS (SELECT asset, market, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM r),
m AS (SELECT d.* FROM d WHERE NOT EXISTS (
        SELECT 1 FROM bronze_bars b WHERE b.asset = d.asset AND b.market = d.market AND b.date = d.date)),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY asset, market ORDER BY date) AS INTEGER) AS grp FROM m)
SELECT asset, market, date, CAST(count(*) OVER (PARTITION BY asset, market, grp) AS INTEGER) AS gap_days FROM g
"""

_ROLLUP_SQL = """
WITH s AS (SELECT * FROM bronze_bars
           WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
             AND close IS NOT NULL AND volume IS NOT NULL AND asset IS NOT NULL AND market IS NOT NULL)
SELECT asset, market, CAST(date_trunc('{part}', date) AS DATE) AS {part}, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       CAST(sum(volume) AS DECIMAL(38,8)) AS volume, count(*) AS bars
FROM s GROUP BY 1, 2, 3
"""
MONTHLY_BARS_SQL = _ROLLUP_SQL.format(part="month")
WEEKLY_BARS_SQL = _ROLLUP_SQL.format(part="week")

BRONZE_PREVIEW_SQL = "SELECT * FROM bronze_bars ORDER BY date, asset, market LIMIT 5"

RANGE_PCT_FUNCTION_SQL = """
SELECT date, asset, market,
       CASE WHEN open = 0 THEN NULL ELSE CAST(high - low AS DOUBLE) / CAST(open AS DOUBLE) * 100 END AS range_pct
FROM bronze_bars
"""

BAR_DATE_ARITHMETIC_SQL = """
SELECT date, asset, market, CAST(date + INTERVAL 1 MONTH AS DATE) AS plus_one_month,
       CAST(12 * (2026 - year(date)) + (12 - month(date)) AS INTEGER) AS months_to_asof,
       CAST(((DATE '2026-12-31' - CAST(dayofweek(DATE '2026-12-31') AS INTEGER))
             - (date - CAST(dayofweek(date) AS INTEGER))) // 7 AS INTEGER) AS weeks_to_asof,
       CAST(DATE '2026-12-31' - date AS INTEGER) AS days_to_asof
FROM bronze_bars
"""

BAR_PERIOD_BOUNDS_SQL = """
SELECT DISTINCT date, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', date) AS DATE) AS quarter_start,
       CAST(date_trunc('year', date) AS DATE) AS year_start,
       CAST(date_trunc('month', date) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end,
       CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
FROM bronze_bars
"""

BAR_ROW_HASH_SQL = """
SELECT date, asset, market, md5(strftime(date, '%Y-%m-%d') || '|' || asset || '|' || market) AS key_hash,
       md5(coalesce(CAST(open AS VARCHAR), '') || '|' || coalesce(CAST(high AS VARCHAR), '') || '|' ||
           coalesce(CAST(low AS VARCHAR), '') || '|' || coalesce(CAST(close AS VARCHAR), '') || '|' ||
           coalesce(CAST(volume AS VARCHAR), '')) AS row_hash
FROM bronze_bars
"""

NUMBER_SERIES_SQL = "SELECT CAST(range AS BIGINT) AS generated_number FROM range(1, (SELECT count(*) FROM bronze_bars) + 1)"

BAR_DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS date_day
FROM (SELECT unnest(generate_series((SELECT min(date) FROM bronze_bars), (SELECT max(date) FROM bronze_bars) - 1,
                                    INTERVAL 1 DAY)) AS d)
"""

PAIR_ANY_NONPOSITIVE_SQL = """
SELECT asset, market, min(close) AS any_close,
       CASE WHEN bool_or(open <= 0) OR bool_or(high <= 0) OR bool_or(low <= 0) OR bool_or(close <= 0) OR bool_or(volume <= 0)
            THEN TRUE
            WHEN count(open) + count(high) + count(low) + count(close) + count(volume) > 0 THEN FALSE END AS has_nonpositive
FROM bronze_bars GROUP BY 1, 2
"""

BAR_SANITY_FLAGS_SQL = """
SELECT date, asset, market, high < low AS high_below_low, open > high OR open < low AS open_outside,
       close > high OR close < low AS close_outside
FROM bronze_bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND (high < low OR open > high OR open < low OR close > high OR close < low)
"""

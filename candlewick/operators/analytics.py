"""Gold-layer analytics over silver bars.

Series windows are partitioned by pair (asset, market).  A pair holds at
most one bar per day, so a partition's size is bounded by the calendar span
of its history, not by the data volume; a skewed feed inflates payloads,
not stored bars.  Cross-pair reports group by (date, market) and use
aggregates that combine partially on the map side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import pct_change, ratio
from candlewick.schemas import PAIR


def _series(keys: list[str] | None = None):
    return Window.partitionBy(*(keys or PAIR)).orderBy("date")


def moving_average(
    df: DataFrame,
    cols: tuple[str, ...] = ("open", "close"),
    n: int = 30,
    keys: list[str] | None = None,
    asset: str | None = None,
) -> DataFrame:
    """Trailing means over the row and up to n − 1 earlier rows of the same series.

    The frame counts rows, not days; early rows average what exists.  An
    asset filter is applied before the window and reaches the Parquet scan.
    Sums stay exact in decimal and are divided as double.
    """
    if n < 1:
        raise ValueError("window length must be at least 1")
    if asset is not None:
        df = df.filter(F.col("asset") == asset)
    w = _series(keys).rowsBetween(-(n - 1), 0)
    return df.withColumns({f"{c}_avg": F.sum(c).over(w).cast("double") / F.count(c).over(w) for c in cols})


def with_pct_change(df: DataFrame, name: str = "pct_change") -> DataFrame:
    return df.withColumn(name, pct_change(F.col("open"), F.col("close")))


def ema(df: DataFrame, n: int = 30, col: str = "close", keys: list[str] | None = None) -> DataFrame:
    """Exponential moving average per series, alpha = 2 / (n + 1), in date order.

    The first row's value is its own; each later value is
    alpha × x + (1 − alpha) × previous.  The recursion is sequential, so each
    series is handled by ``applyInPandas``; a series is one pair's daily
    history, bounded by its calendar span.
    """
    keys = keys or PAIR
    alpha = 2.0 / (n + 1)
    slim = df.select(*keys, "date", col)
    out_schema = ", ".join(
        [f"`{k}` string" for k in keys] + ["`date` " + slim.schema["date"].dataType.simpleString()]
        + [f"`{col}` {slim.schema[col].dataType.simpleString()}", "`ema` double"]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        values = pdf[col].astype("float64")
        pdf["ema"] = values.ewm(alpha=alpha, adjust=False).mean()
        return pdf

    return slim.groupBy(*keys).applyInPandas(run, out_schema)


def rolling_volatility(df: DataFrame, n: int = 30, keys: list[str] | None = None) -> DataFrame:
    """Sample standard deviation of pct_change over the row and n − 1 earlier rows."""
    w = _series(keys).rowsBetween(-(n - 1), 0)
    pct = with_pct_change(df)
    return pct.select(
        "date",
        *(keys or PAIR),
        F.stddev_samp("pct_change").over(w).alias("vol_30"),
        F.count("pct_change").over(w).cast("int").alias("n_obs"),
    )


def max_drawdown(df: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close per pair, with its peak and trough dates.

    Rows sharing one running high form a contiguous block that starts at the
    row setting that high, so a row's peak is the first date of its block.
    Every window and the final aggregate share one shuffle by pair.
    """
    run = Window.partitionBy(*PAIR).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    steps = df.filter(F.col("close") > 0).select(*PAIR, "date", "close")
    steps = steps.withColumn("running_high", F.max("close").over(run))
    steps = steps.withColumns(
        {
            "drawdown": 1 - F.col("close").cast("double") / F.col("running_high").cast("double"),
            "peak_date": F.min("date").over(Window.partitionBy(*PAIR, "running_high")),
        }
    )
    worst = F.max(F.struct(F.col("drawdown"), F.negative(F.datediff("date", F.lit("1970-01-01"))).alias("neg"), F.col("date"), F.col("peak_date")))
    out = steps.groupBy(*PAIR).agg(worst.alias("w"))
    return out.select(
        *PAIR,
        F.col("w.drawdown").alias("max_drawdown"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.date").alias("trough_date"),
    )


def top_movers(df: DataFrame, k: int = 5) -> DataFrame:
    """The k largest pct_change rows per (date, market), ties by asset ascending.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a crowded market sends at most k rows per task.
    """
    pct = with_pct_change(df).filter(F.col("pct_change").isNotNull())
    w = Window.partitionBy("date", "market").orderBy(F.col("pct_change").desc(), F.col("asset").asc())
    ranked = pct.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("date").cast("date").alias("date"), "market", F.col("rank").cast("int"), "asset", "pct_change")


def market_daily_summary(df: DataFrame) -> DataFrame:
    """Per (date, market): pairs, exact total volume, rising pairs and median pct_change."""
    pct = with_pct_change(df)
    return pct.groupBy(F.col("date").cast("date").alias("date"), "market").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("volume").alias("total_volume"),
        F.count_if(F.col("day_change") > 0).alias("up_pairs"),
        F.median("pct_change").alias("median_pct"),
    )


def close_pivot(df: DataFrame, markets: tuple[str, ...] = ("USD", "EUR", "GBP")) -> DataFrame:
    """One row per (asset, date) with each listed market's close side by side."""
    rows = df.filter(F.col("market").isin(*markets)).select("asset", F.col("date").cast("date").alias("date"), "market", "close")
    pivoted = rows.groupBy("asset", "date").pivot("market", list(markets)).agg(F.max("close"))
    return pivoted.select("asset", "date", *[F.col(m).alias(f"close_{m.lower()}") for m in markets])


def implied_fx(df: DataFrame, base: str = "USD") -> DataFrame:
    """Median implied rate of each market against ``base`` per date, from assets quoted in both."""
    pos = df.filter(F.col("close") > 0).select(F.col("date").cast("date").alias("date"), "asset", "market", "close")
    quote = pos.filter(F.col("market") != base)
    anchor = pos.filter(F.col("market") == base).select("date", "asset", F.col("close").alias("base_close"))
    rates = quote.join(anchor, ["date", "asset"]).withColumn("ratio", ratio(F.col("close"), F.col("base_close")))
    return rates.groupBy("date", "market").agg(F.count("ratio").alias("n_assets"), F.median("ratio").alias("fx_median"))


def forward_fill_daily(df: DataFrame, col: str = "close") -> DataFrame:
    """A gap-free daily series per pair, carrying the last known value over missing days.

    Each bar covers the days up to its successor, so no calendar table or
    join is needed: one window per pair, then ``sequence`` and ``explode``.
    """
    rows = df.select(*PAIR, F.col("date").cast("date").alias("date"), col)
    nxt = F.lead("date").over(_series())
    rows = rows.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col("date")))
    days = rows.select(*PAIR, F.col("date").alias("_bar"), col, F.explode(F.sequence("date", "_until")).alias("date"))
    return days.select(*PAIR, "date", col, (F.col("date") != F.col("_bar")).alias("filled"))


def missing_days(df: DataFrame) -> DataFrame:
    """Calendar days with no bar inside each pair's first-to-last range, with the gap length."""
    # A repeated date has a gap of -1 and drops out with the unbroken days.
    rows = df.select(*PAIR, "date")
    nxt = F.lead("date").over(_series())
    gaps = rows.withColumn("_next", nxt).withColumn("gap_days", F.datediff("_next", "date") - 1).filter(F.col("gap_days") > 0)
    return gaps.select(
        *PAIR,
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"),
        F.col("gap_days").cast("int"),
    )


def asof_join(events: DataFrame, bars: DataFrame, event_date: str, value_cols: list[str]) -> DataFrame:
    """For each event row, the latest bar of the same pair dated on or before the event.

    Events and bars are unioned into one stream per pair and the last bar is
    carried forward with ``last(..., ignorenulls)``: one shuffle by pair and
    no range join.  A bar on the event's own date counts (bars sort first).
    """
    ev = events.select(*PAIR, F.col(event_date).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).alias("_bar"))
    bar_struct = F.struct(F.col("date").cast("date").alias("bar_date"), *[F.col(c) for c in value_cols])
    bs = bars.select(*PAIR, F.col("date").cast("date").alias("_t"), F.lit(0).alias("_kind"), bar_struct.alias("_bar"))
    ev = ev.withColumn("_bar", F.col("_bar").cast(bs.schema["_bar"].dataType))
    w = Window.partitionBy(*PAIR).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    both = ev.unionByName(bs).withColumn("_last", F.last("_bar", ignorenulls=True).over(w))
    out = both.filter(F.col("_kind") == 1)
    return out.select(F.col("_t").alias(event_date), *PAIR, F.col("_last.bar_date").alias("bar_date"), *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def correlation_vs(df_pct: DataFrame, pairs: DataFrame, ref_asset: str, market: str, min_common: int = 30) -> DataFrame:
    """Pearson correlation of each pair's pct_change with a benchmark series on common dates.

    The benchmark is one pair, at most one row per date; Spark broadcasts it
    after checking its size and shuffles both sides otherwise.
    """
    ref = df_pct.filter((F.col("asset") == ref_asset) & (F.col("market") == market) & F.col("pct_change").isNotNull())
    ref = ref.select("date", F.col("pct_change").alias("ref_pct"))
    others = df_pct.filter((F.col("market") == market) & (F.col("asset") != ref_asset) & F.col("pct_change").isNotNull())
    common = others.select("asset", "date", "pct_change").join(ref, "date")
    stats = common.groupBy("asset").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.corr("pct_change", "ref_pct").alias("_corr"),
        F.var_samp("pct_change").alias("_va"),
        F.var_samp("ref_pct").alias("_vb"),
    )
    out = pairs.join(stats, "asset", "left")
    ok = (F.col("n_common") >= min_common) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    return out.select(
        "asset",
        F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint").alias("n_common"),
        F.when(ok, F.col("_corr")).alias("correlation"),
    )


def volume_spikes(df: DataFrame, n: int = 30, factor: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds ``factor`` × the mean of up to n preceding bars."""
    w = _series().rowsBetween(-n, -1)
    prior = F.sum("volume").over(w).cast("double") / F.count("volume").over(w)
    rows = df.select(F.col("date").cast("date").alias("date"), *PAIR, "volume").withColumn("prior_avg", F.when(F.count("volume").over(w) > 0, prior))
    rows = rows.withColumn("ratio", F.col("volume").cast("double") / F.col("prior_avg"))
    flagged = rows.filter((F.col("prior_avg") > 0) & (F.col("volume").cast("double") > factor * F.col("prior_avg")))
    return flagged.select("date", "asset", "market", "volume", "prior_avg", "ratio")


def latest_bar(df: DataFrame, as_of: Column) -> DataFrame:
    """Each pair's most recent bar, with days_stale = as_of − its date."""
    day = F.col("date").cast("date")
    agg = df.groupBy(*PAIR).agg(
        F.max(day).alias("date"), F.max_by("close", day).alias("close"), F.max_by("volume", day).alias("volume")
    )
    return agg.select(*PAIR, "date", "close", "volume", F.datediff(as_of, F.col("date")).cast("int").alias("days_stale"))


def close_quantiles(df: DataFrame, qs: tuple[float, ...] = (0.05, 0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate close percentiles per pair with a mergeable quantile sketch."""
    agg = df.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("close", list(qs), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100)):02d}" for q in qs]
    return agg.select(*PAIR, "n_rows", *[F.col("_q")[i].cast("decimal(18,8)").alias(n) for i, n in enumerate(names)])


def approx_distinct_per(df: DataFrame, group: str, cols: list[str], lg_k: int = 14) -> DataFrame:
    """Approximate distinct count of ``cols`` per ``group`` with a mergeable HLL sketch."""
    key = F.concat_ws("\u0001", *[F.col(c) for c in cols])
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("approx"))


def running_product(df: DataFrame, time_col: str, value: str, name: str, slice_by: str = "year") -> DataFrame:
    """Add the product of ``value`` over all rows up to each one, along a single series with one row a time.

    Works in two levels: products of whole slices of time are carried forward on the driver (one number a slice),
    then each slice runs on from its start, so no task holds the whole series.  The input is read twice.
    """
    part = F.trunc(F.col(time_col).cast("date"), slice_by)
    totals = sorted(df.groupBy(part.alias("_slice")).agg(F.product(value).alias("p")).collect())
    starts, reached = [], 1.0
    for slice_, product in totals:
        starts.append((slice_, reached))
        reached *= product
    earlier = df.sparkSession.createDataFrame(starts, "_slice date, _before double")
    upto = Window.partitionBy("_slice").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    placed = df.withColumn("_slice", part).join(earlier, "_slice", "left")
    return placed.withColumn(name, F.col("_before") * F.product(value).over(upto)).drop("_slice", "_before")


def equal_weighted_index(df: DataFrame, base: float = 100.0) -> DataFrame:
    """Daily index over all series of ``df``: each day multiplies it by the mean growth of that day's closes.

    Growth is against the series' previous bar, however old; a series' first bar has none, and a day
    without any growth leaves the index where it was.
    """
    growth = ratio(F.col("close"), F.lag("close").over(_series()))
    days = df.withColumn("_growth", growth).groupBy(F.col("date").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("assets"), F.count("_growth").alias("movers"), F.coalesce(F.avg("_growth"), F.lit(1.0)).alias("day_factor")
    )
    return running_product(days, "date", "day_factor", "_level").select("*", (base * F.col("_level")).alias("index_level")).drop("_level")


def consolidate(df: DataFrame, base: str = "USD") -> DataFrame:
    """Each asset's daily volume, turnover and volume-weighted price over all markets, converted to ``base``.

    Rates are the day's median implied ones; bars of a market without a rate are counted but not converted.
    """
    rates = implied_fx(df, base).select("date", "market", F.col("fx_median").alias("_rate"))
    rows = df.filter((F.col("close") > 0) & (F.col("volume") > 0)).withColumn("date", F.col("date").cast("date"))
    rows = rows.join(rates, ["date", "market"], "left").withColumn("_rate", F.when(F.col("market") == base, 1.0).otherwise(F.col("_rate")))
    known = F.col("_rate").isNotNull()
    worth = F.col("volume").cast("double") * F.col("close").cast("double") / F.col("_rate")
    out = rows.groupBy("date", "asset").agg(
        F.count(F.lit(1)).alias("markets"), F.count("_rate").alias("converted"),
        F.sum(F.when(known, F.col("volume"))).alias("volume"), F.sum(worth).alias(f"turnover_{base.lower()}"),
    )
    return out.withColumn(f"price_{base.lower()}", F.col(f"turnover_{base.lower()}") / F.col("volume").cast("double"))


def scorecard(df: DataFrame, spans: tuple[int, ...] = (7, 30, 365), year: int = 365) -> DataFrame:
    """Each series' latest close, its change over spans of days back from there, and its range over the last year.

    The base of a change is the latest close at least that many days older; null if there is none.
    """
    day = F.col("date").cast("date")
    rows = df.withColumn("date", day).withColumn("last_date", F.max(day).over(Window.partitionBy(*PAIR)))
    recent = F.col("date") > F.date_sub("last_date", year)
    bases = {n: F.max_by("close", F.when(F.col("date") <= F.date_sub("last_date", n), F.col("date"))) for n in spans}
    out = rows.groupBy(*PAIR).agg(
        F.max("last_date").alias("last_date"), F.max_by("close", "date").alias("last_close"),
        *[b.alias(f"_base_{n}") for n, b in bases.items()],
        F.max(F.when(recent, F.col("high"))).alias(f"high_{year}d"), F.min(F.when(recent, F.col("low"))).alias(f"low_{year}d"),
    )
    changes = [pct_change(F.col(f"_base_{n}"), F.col("last_close")).alias(f"change_{n}d") for n in spans]
    return out.select(*PAIR, "last_date", "last_close", *changes, f"high_{year}d", f"low_{year}d")


def backtest_moving_average(df: DataFrame, n: int = 30) -> DataFrame:
    """Growth from holding each series only after closes above its trailing n-bar mean, beside holding it throughout.

    Signals compare sums of decimals exactly: a close equal to the mean is no signal.
    """
    w = _series()
    frame = w.rowsBetween(-(n - 1), 0)
    signal = F.col("close") * F.count("close").over(frame) > F.sum("close").over(frame)
    rows = df.select(*PAIR, "date", "close", signal.alias("_signal"), ratio(F.col("close"), F.lag("close").over(w)).alias("_growth"))
    rows = rows.withColumn("_held", F.coalesce(F.lag("_signal").over(w), F.lit(False)))
    rows = rows.withColumn("_bought", F.col("_held") & ~F.coalesce(F.lag("_held").over(w), F.lit(False)))
    return rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("bars"), F.count_if("_held").alias("held"), F.count_if("_bought").alias("trades"),
        F.coalesce(F.product(F.when(F.col("_held"), F.col("_growth"))), F.lit(1.0)).alias("signal_growth"),
        ratio(F.max_by("close", "date"), F.min_by("close", "date")).alias("hold_growth"),
    )

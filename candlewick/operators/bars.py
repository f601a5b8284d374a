"""Building OHLCV bars from ticks and rolling daily bars up to longer periods.

Open and close are picked with ``min``/``max`` over a struct whose first
fields are the ordering and whose last field is the price, so ties resolve
deterministically and the aggregate is partial-aggregation friendly: a hot
series is combined on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import period_start
from candlewick.schemas import PRICE, VOLUME


def _first_last(order: list[Column], price: Column) -> tuple[Column, Column]:
    key = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], price.alias("p"))
    return F.min(key)["p"], F.max(key)["p"]


def daily_bars(
    ticks: DataFrame,
    asset: Column,
    day: Column,
    price: Column,
    order: list[Column],
    market: str,
) -> DataFrame:
    """Daily bars: open/close by ``order`` (price breaks ties), high/low, volume = ticks.

    Rows with a null asset, day or price are ignored; an empty asset too.
    The price is cast to decimal(18,8) (half-up rounding) before anything else.
    """
    prepared = ticks.select(
        asset.alias("asset"),
        day.cast("date").alias("date"),
        price.cast(PRICE).alias("price"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
    ).filter(F.col("asset").isNotNull() & (F.col("asset") != "") & F.col("date").isNotNull() & F.col("price").isNotNull())
    open_, close = _first_last([F.col(f"_o{i}") for i in range(len(order))], F.col("price"))
    grouped = prepared.groupBy("date", "asset").agg(
        open_.alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        close.alias("close"),
        F.count(F.lit(1)).cast(VOLUME).alias("volume"),
    )
    return grouped.select("date", "open", "high", "low", "close", "volume", "asset", F.lit(market).alias("market"))


def event_bars(events: DataFrame, market: str = "EVT") -> DataFrame:
    """Daily bars per event type from timestamped event values.

    Open is the earliest event (ties: smallest event_id, then smallest value),
    close the latest (ties: largest event_id, then largest value).
    """
    return daily_bars(
        events,
        asset=F.col("event_type"),
        day=F.to_date(F.col("ts")),
        price=F.col("value"),
        order=[F.col("ts"), F.col("event_id")],
        market=market,
    ).filter(F.col("date").isNotNull())


def order_bars(orders: DataFrame, market: str = "ORD") -> DataFrame:
    """Daily bars per order-priority class (its first character) from order totals.

    Open is the smallest order key's total, close the largest's; equal keys
    take the smaller price for open and the larger for close.
    """
    return daily_bars(
        orders,
        asset=F.substring(F.col("o_orderpriority"), 1, 1),
        day=F.to_date(F.col("o_orderdate")),
        price=F.col("o_totalprice"),
        order=[F.col("o_orderkey")],
        market=market,
    )


def rollup_bars(bars: DataFrame, period: str, period_col: str) -> DataFrame:
    """Roll daily bars up to week (Monday start), month, quarter or year bars per pair.

    A pair has one bar per date, so ``min_by``/``max_by`` on the date pick
    the period's first open and last close unambiguously.

    open = the period's earliest open, close its latest close, high/low the
    extremes, volume the exact sum, bars the number of daily rows.
    """
    keyed = bars.withColumn(period_col, period_start(period, F.col("date")))
    return keyed.groupBy("asset", "market", period_col).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )

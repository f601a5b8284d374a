"""Staging and silver: tag, clean and standardise bars, then add daily moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import BAR_COLUMNS

SILVER_COLUMNS = BAR_COLUMNS + ["day_change", "day_range"]


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (default: the eight bar columns).

    Zero, negative and NaN values pass; only nulls make a bar incomplete.
    """
    cols = cols or BAR_COLUMNS
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def standardize(df: DataFrame) -> DataFrame:
    """Date as a midnight ``timestamp_ntz`` and the standard column order."""
    return df.select(F.col("date").cast("timestamp_ntz").alias("date"), *BAR_COLUMNS[1:])


def daily_moves(df: DataFrame) -> DataFrame:
    """Add ``day_change = close − open`` and ``day_range = high − low`` as exact decimals."""
    return df.withColumns({"day_change": F.col("close") - F.col("open"), "day_range": F.col("high") - F.col("low")})


def silver(bars: DataFrame) -> DataFrame:
    """Complete bars, standardised, with daily moves: the silver layer."""
    return daily_moves(standardize(drop_incomplete(bars)))

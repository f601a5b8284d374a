"""Generated helper tables: number series and calendar spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import dates as D


def series(spark: SparkSession, n: int) -> DataFrame:
    """The numbers 1 to n as ``generated_number``, generated in parallel; n must be positive."""
    if n <= 0:
        raise ValueError("a number series needs n >= 1")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, part: str, start: dt.date, end: dt.date, include_end: bool = False) -> DataFrame:
    """Calendar rows from ``start`` in steps of ``part``; the end is excluded unless asked."""
    lit_start, lit_end = F.lit(start), F.lit(end)
    n = spark.range(1).select(D.date_diff(lit_start, lit_end, part)).first()[0]
    n = max(int(n) + (1 if include_end else 0), 0)
    return spark.range(n).select(D.date_add(part, F.col("id").cast("int"), lit_start).alias(f"date_{part}"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows; with ``order_by`` a top-n in that order (no full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)

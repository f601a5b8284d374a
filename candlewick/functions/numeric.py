"""Exact decimal parsing and percentage arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number (no exponent, no spaces)."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal(text: Column, dtype: DataType) -> Column:
    """The text as an exact decimal, or null when it is not a decimal number."""
    return F.when(is_decimal_text(text), text.try_cast(dtype))


def pct_change(open_: Column, close: Column) -> Column:
    """(close - open) / open * 100 as double; null when open is 0 or null.

    The difference stays exact in decimal and is cast to double just before
    dividing, so the result does not lose digits to a widened decimal.
    """
    return F.when(open_ != 0, (close - open_).cast("double") / open_.cast("double") * 100)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))

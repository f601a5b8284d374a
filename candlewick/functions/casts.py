"""Strict and forgiving casts, and comparisons with optional null safety."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def cast(value: Column, dtype: DataType | str) -> Column:
    """A strict cast: bad input fails the job (ANSI mode)."""
    return value.cast(dtype)


def safe_cast(value: Column, dtype: DataType | str) -> Column:
    """A forgiving cast: bad input becomes null."""
    return value.try_cast(dtype)


def bool_to_text(value: Column) -> Column:
    return F.when(value, F.lit("true")).when(~value, F.lit("false"))


def equals(a: Column, b: Column, null_safe: bool = False) -> Column:
    """a = b; with ``null_safe`` two nulls are equal and null against a value is false."""
    return a.eqNullSafe(b) if null_safe else a == b

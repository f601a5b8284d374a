"""Deterministic hashes for surrogate keys and change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_text(value: Column) -> Column:
    """Lower-case hex MD5 of the value as text; null stays null."""
    return F.md5(value.cast("string"))


def decimal_text(value: Column, scale: int = 8) -> Column:
    """A decimal written plainly with exactly ``scale`` places, no exponent."""
    return F.call_function("format_number", value.cast(f"decimal(38,{scale})"), F.lit("0." + "0" * scale))


def pipe_key(*parts: Column) -> Column:
    """The parts joined by '|', a null part written as an empty string."""
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def md5_key(*parts: Column) -> Column:
    """Surrogate key: MD5 of the pipe-joined parts, nulls as empty strings."""
    return F.md5(pipe_key(*parts))

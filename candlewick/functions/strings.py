"""String helpers whose edge cases differ from Spark's defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def position(needle: str, haystack: Column) -> Column:
    """1-based position of a literal substring, 0 when absent."""
    return F.instr(haystack, needle)


def right(text: Column, n: int) -> Column:
    """The last n characters; a negative n drops the first |n| characters."""
    if n >= 0:
        return F.right(text, F.lit(n))
    return F.substring(text, -n + 1, 1 << 30)


def split_part(text: Column, delimiter: str, part: int) -> Column:
    """The part-th piece split on a literal delimiter; negative counts from the end."""
    return F.split_part(text, F.lit(delimiter), F.lit(part))


def strip_one_cr(text: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends."""
    return F.regexp_replace(text, r"\r\z", "")

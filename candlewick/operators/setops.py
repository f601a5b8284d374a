"""Set operations with SQL semantics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """All rows of every input, matched by column name; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both; nulls compare equal."""
    return a.intersect(b.select(*a.columns))


def except_(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``; nulls compare equal."""
    return a.subtract(b.select(*a.columns))

"""Aggregates with fixed semantics: ordered string lists, deterministic any-value, boolean or."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listagg(col: str, sep: str = ",", order_by: str | None = None, limit: int | None = None) -> Column:
    """Non-null values joined by ``sep`` in ``order_by`` order (the value itself by default).

    With ``limit`` only the first ``limit`` rows in that order are kept, and
    nulls among them are skipped afterwards.  Without a limit this is
    Spark's own ``listagg ... WITHIN GROUP``, which aggregates partially.
    """
    order = order_by or col
    if limit is None:
        return F.expr(f"listagg(`{col}`, '{sep}') WITHIN GROUP (ORDER BY `{order}`)")
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))
    kept = F.filter(F.transform(F.slice(pairs, 1, limit), lambda p: p["v"]), lambda v: v.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def any_value(col: str) -> Column:
    """A deterministic representative: the smallest value."""
    return F.min(col)


def bool_or(cond: Column) -> Column:
    """True if any row is true, false if none is but some are false, null if all are null."""
    return F.bool_or(cond)

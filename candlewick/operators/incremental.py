"""Incremental strategies: each returns the new table state, which a sink writes.

Keyed strategies are joins on the key (anti, outer), so they shuffle once by
key and never collect a batch on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch row added by the target's column names; no deduplication."""
    return target.unionByName(batch.select(*target.columns))


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str], predicate: Column | None = None) -> DataFrame:
    """Drop target rows whose key is in the batch (and meet ``predicate``), then add the whole batch.

    Null keys never match; batch repeats survive.
    """
    batch_keys = batch.select(*keys).distinct()
    if predicate is None:
        kept = target.join(batch_keys, keys, "left_anti").select(*target.columns)
    else:
        cond = [target[k] == batch_keys[k] for k in keys]
        marked = target.join(batch_keys.withColumn("_hit", F.lit(True)), cond, "left")
        kept = marked.filter(~F.coalesce(F.col("_hit") & predicate, F.lit(False))).select(*[target[c] for c in target.columns])
    return kept.unionByName(batch.select(*target.columns))


def replace_where(target: DataFrame, batch: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Drop target rows meeting ``predicate`` (all rows if none), then add the batch.

    Rows where the predicate is null stay.
    """
    kept = target.limit(0) if predicate is None else target.filter(~F.coalesce(predicate, F.lit(False)))
    return kept.unionByName(batch.select(*target.columns))


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str] | None,
    update_cols: list[str] | None = None,
    exclude_cols: list[str] | None = None,
    predicate: Column | None = None,
    check_single_match: bool = True,
) -> DataFrame:
    """Update matching target rows from the batch and insert the rest.

    With no key the batch is appended.  ``update_cols`` or ``exclude_cols``
    (not both) narrow the updated columns; updates copy nulls too.  A target
    row outside ``predicate`` never matches, so its key is inserted again.
    """
    if not keys:
        return append(target, batch)
    if update_cols and exclude_cols:
        raise ValueError("give update_cols or exclude_cols, not both")
    cols = target.columns
    updated = update_cols or [c for c in cols if c not in keys and c not in (exclude_cols or [])]
    eligible = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], eligible.alias("_eligible"), F.lit(True).alias("_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in cols]).withColumn("_b", F.lit(True))
    if check_single_match:
        # The window needs the batch partitioned by key, as the merge join below does.
        b = b.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*[f"b_{k}" for k in keys])))
    cond = [t[f"t_{k}"] == b[f"b_{k}"] for k in keys] + [t["_eligible"]]
    joined = t.join(b, cond, "full_outer")
    matched = F.coalesce(F.col("_t"), F.lit(False)) & F.coalesce(F.col("_b"), F.lit(False))
    if check_single_match:
        clash = matched & (F.col("_n") > 1)
        guard = F.when(clash, F.raise_error(F.lit("merge: several batch rows match one target row")))
        joined = joined.filter(F.coalesce(guard.cast("boolean"), F.lit(True)))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
        elif c in updated:
            out.append(F.when(matched | F.col("_t").isNull(), F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
    return joined.select(*out)


def merge_touched(target: DataFrame, batch: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """``merge``, joining only the target's rows of times that the batch holds; all others pass by unshuffled.

    ``time_col`` is part of the key, and has few distinct values (days, say).  The batch is read twice: store it first.
    """
    times = [r[0] for r in batch.select(time_col).distinct().dropna().collect()]
    touched = F.coalesce(F.col(time_col).isin(times), F.lit(False))
    return merge(target.filter(touched), batch, keys).unionByName(target.filter(~touched))


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the largest ``order`` per key; ``order`` must be unique within a key.

    ``max_by`` per column keeps this a hash aggregate with map-side combining,
    so a key with very many rows is reduced before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    agg = df.groupBy(*keys).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in rest])
    return agg.select(*df.columns)


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` per key; ``order`` must be unique within a key."""
    rest = [c for c in df.columns if c not in keys and c != order]
    agg = df.groupBy(*keys).agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in rest])
    return agg.select(*df.columns)


def backfill(target: DataFrame, source: DataFrame, keys: list[str], time_col: str, start, end, order: str | None = None) -> DataFrame:
    """Keyed merge of the half-open slice [start, end) of ``source`` on ``time_col``, which is part of the key."""
    if not keys:
        raise ValueError("a backfill needs a key")
    piece = source.filter((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)))
    if order:
        piece = latest_per_key(piece, keys, order)
    inside = F.coalesce((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)), F.lit(False))
    return merge(target.filter(inside), piece.select(*target.columns), keys).unionByName(target.filter(~inside))


POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def align(target: DataFrame, batch: DataFrame, policy: str = "ignore") -> tuple[DataFrame, DataFrame]:
    """Reconcile a batch's schema with the target's; returns (target, batch) aligned.

    ``ignore`` keeps the target's columns; ``fail`` raises on any difference;
    ``append_new_columns`` adds batch-only columns at the end; ``sync_all_columns``
    adds, drops and retypes to match the batch.  Unknown policies mean ``ignore``.
    """
    policy = policy if policy in POLICIES else "ignore"
    t_types = {f.name: f.dataType for f in target.schema.fields}
    b_types = {f.name: f.dataType for f in batch.schema.fields}
    if policy == "fail":
        if t_types != b_types:
            raise ValueError(f"schema change: target {sorted(t_types)} vs batch {sorted(b_types)}")
        return target, batch.select(*target.columns)
    if policy == "ignore":
        return target, _project(batch, target.schema)
    if policy == "append_new_columns":
        schema = T.StructType(list(target.schema.fields) + [f for f in batch.schema.fields if f.name not in t_types])
        return _project(target, schema), _project(batch, schema)
    schema = batch.schema
    return _project(target, schema), _project(batch, schema)


def _project(df: DataFrame, schema: T.StructType) -> DataFrame:
    have = set(df.columns)
    return df.select(
        *[(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


def align_and_append(target: DataFrame, batch: DataFrame, policy: str = "append_new_columns") -> DataFrame:
    t, b = align(target, batch, policy)
    return t.unionByName(b)

"""Type-2 row history (slowly changing dimensions) from periodic snapshots.

Each key's snapshots are ordered in one window partition; a key has one row
per snapshot date, so a partition is bounded by the number of snapshots,
however many keys there are.  Versions are the rows that start a change;
their end comes from the next start, or — when deletions are tracked — from
the first snapshot that lacks the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.hashing import md5_key


def _changed(check_cols: list[str]) -> Column:
    """True when any checked column differs from the previous row (null vs value counts)."""
    cond = F.lit(False)
    for c in check_cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return cond


def snapshot_calendar(snapshots: DataFrame, time_col: str) -> DataFrame:
    """Each distinct snapshot time with the next one (null for the latest).

    The set of snapshot times is small (one per extract), so it is gathered
    into one sorted array; joins against it are broadcast by Spark's size
    check.
    """
    ds = snapshots.agg(F.array_sort(F.collect_set(time_col)).alias("_ds"))
    exploded = ds.select(F.posexplode("_ds").alias("_pos", time_col), "_ds")
    return exploded.select(time_col, F.try_element_at("_ds", (F.col("_pos") + 2).cast("int")).alias("_next"))


def scd2_check(
    snapshots: DataFrame,
    keys: list[str],
    check_cols: list[str],
    carry_cols: list[str],
    time_col: str,
    hard_deletes: str = "ignore",
) -> DataFrame:
    """Versions of each key from snapshots, a change being any checked column differing.

    ``hard_deletes``: ``ignore`` leaves a vanished key open; ``invalidate``
    closes it at the first snapshot without it and reopens it on return;
    ``new_record`` also adds a tombstone version (``is_deleted``) for the absence.
    Output: keys, carry columns (from the row opening the version),
    valid_from, valid_to (null while open), is_deleted.
    """
    value_cols = list(dict.fromkeys(check_cols + carry_cols))
    rows = snapshots.select(*keys, time_col, *value_cols).dropDuplicates([*keys, time_col])
    w = Window.partitionBy(*keys).orderBy(time_col)
    rows = rows.withColumns({f"_prev_{c}": F.lag(c).over(w) for c in check_cols})
    first = F.lag(time_col).over(w).isNull()
    if hard_deletes == "ignore":
        rows = rows.withColumn("_start", first | _changed(check_cols))
        starts = rows.filter("_start")
        vw = Window.partitionBy(*keys).orderBy(time_col)
        versions = starts.select(
            *keys, *value_cols, F.col(time_col).alias("valid_from"), F.lead(time_col).over(vw).alias("valid_to")
        ).withColumn("is_deleted", F.lit(False))
        return versions.select(*keys, *carry_cols, "valid_from", "valid_to", "is_deleted")

    cal = snapshot_calendar(snapshots, time_col)
    rows = rows.join(cal, time_col)
    prev_next = F.lag("_next").over(w)
    returned = prev_next.isNotNull() & (prev_next < F.col(time_col))
    rows = rows.withColumn("_start", first | returned | _changed(check_cols))
    rows = rows.withColumn("_seg", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_lead_time", F.lead(time_col).over(w))
    opening = F.min(F.struct(F.col(time_col).alias("_t"), *[F.col(c) for c in value_cols]))
    closing = F.max(F.struct(F.col(time_col).alias("_t"), F.col("_next"), F.col("_lead_time")))
    segs = rows.groupBy(*keys, "_seg").agg(opening.alias("_o"), closing.alias("_c"))
    versions = segs.select(
        *keys,
        *[F.col(f"_o.{c}").alias(c) for c in value_cols],
        F.col("_o._t").alias("valid_from"),
        F.col("_c._next").alias("valid_to"),
        F.lit(False).alias("is_deleted"),
        F.col("_c._lead_time").alias("_returns"),
    )
    if hard_deletes == "new_record":
        gone = versions.filter(
            F.col("valid_to").isNotNull() & (F.col("_returns").isNull() | (F.col("_returns") > F.col("valid_to")))
        )
        tombstones = gone.select(
            *keys,
            *[F.lit(None).cast(snapshots.schema[c].dataType).alias(c) for c in value_cols],
            F.col("valid_to").alias("valid_from"),
            F.col("_returns").alias("valid_to"),
            F.lit(True).alias("is_deleted"),
            F.lit(None).cast(versions.schema["_returns"].dataType).alias("_returns"),
        )
        versions = versions.unionByName(tombstones)
    elif hard_deletes != "invalidate":
        raise ValueError(f"unknown hard_deletes mode: {hard_deletes}")
    return versions.select(*keys, *carry_cols, "valid_from", "valid_to", "is_deleted")


def scd2_timestamp(snapshots: DataFrame, keys: list[str], updated_at: str, carry_cols: list[str], order_col: str) -> DataFrame:
    """Versions where a row is a change only if its ``updated_at`` passes the open version's start.

    The open version always starts at the largest ``updated_at`` seen so far,
    so a row starts a version exactly when it beats the running maximum of
    the earlier rows.  ``scd_id`` is the MD5 of key and valid_from, pipe-joined.
    """
    rows = snapshots.select(*keys, order_col, updated_at, *carry_cols).dropDuplicates([*keys, order_col])
    w = Window.partitionBy(*keys).orderBy(order_col)
    prior = F.max(updated_at).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("_prior", prior).filter(F.col("_prior").isNull() | (F.col(updated_at) > F.col("_prior")))
    vw = Window.partitionBy(*keys).orderBy(updated_at)
    versions = starts.select(
        *keys, *carry_cols, F.col(updated_at).alias("valid_from"), F.lead(updated_at).over(vw).alias("valid_to")
    )
    stamp = F.date_format(F.col("valid_from"), "yyyy-MM-dd HH:mm:ss")
    return versions.withColumn("scd_id", md5_key(*[F.col(k) for k in keys], stamp))


def scd2_apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: list[str],
    check_cols: list[str],
    carry_cols: list[str],
    snapshot_time,
) -> DataFrame:
    """Merge one new snapshot into a tombstone-tracking history (``new_record`` mode).

    ``history`` has keys, carry columns, valid_from, valid_to and
    is_deleted.  Only open versions can change: one full outer join of the
    open versions with the snapshot closes changed or vanished versions at
    ``snapshot_time``, adds a tombstone for each vanished key and opens a
    version for each new, changed or returning key.  Closed versions pass
    through untouched.  A snapshot not newer than the history's latest
    version time changes nothing.
    """
    value_cols = list(dict.fromkeys(check_cols + carry_cols))
    at = F.lit(snapshot_time)
    latest = history.agg(F.max("valid_from")).first()[0]
    if latest is not None and snapshot_time <= latest:
        return history
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    snap = snapshot.select(*keys, *value_cols).dropDuplicates(keys)
    o = open_.select(*keys, *[F.col(c).alias(f"o_{c}") for c in value_cols], F.col("valid_from").alias("o_from"),
                     F.col("is_deleted").alias("o_deleted"), F.lit(True).alias("_o"))
    n = snap.select(*keys, *[F.col(c).alias(f"n_{c}") for c in value_cols], F.lit(True).alias("_n"))
    j = o.join(n, keys, "full_outer")
    in_o, in_n = F.col("_o").isNotNull(), F.col("_n").isNotNull()
    differs = F.lit(False)
    for c in check_cols:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    live = in_o & ~F.coalesce(F.col("o_deleted"), F.lit(False))
    unchanged = (live & in_n & ~differs) | (in_o & ~live & ~in_n)
    close_open = in_o & ~unchanged
    open_new = in_n & ~unchanged
    tombstone = live & ~in_n

    def version(prefix: str, start, end, deleted) -> list:
        return [*keys, *[F.col(f"{prefix}{c}").alias(c) for c in carry_cols], start.alias("valid_from"),
                end.alias("valid_to"), deleted.alias("is_deleted")]

    kept = j.filter(in_o & unchanged).select(*version("o_", F.col("o_from"), F.lit(None).cast(history.schema["valid_to"].dataType), F.col("o_deleted")))
    ended = j.filter(close_open).select(*version("o_", F.col("o_from"), at.cast(history.schema["valid_to"].dataType), F.col("o_deleted")))
    started = j.filter(open_new).select(*version("n_", at.cast(history.schema["valid_from"].dataType), F.lit(None).cast(history.schema["valid_to"].dataType), F.lit(False)))
    nulls = [F.lit(None).cast(history.schema[c].dataType).alias(c) for c in carry_cols]
    tombs = j.filter(tombstone).select(*keys, *nulls, at.cast(history.schema["valid_from"].dataType).alias("valid_from"),
                                        F.lit(None).cast(history.schema["valid_to"].dataType).alias("valid_to"), F.lit(True).alias("is_deleted"))
    cols = history.columns
    out = closed.select(*cols)
    for part in (kept, ended, started, tombs):
        out = out.unionByName(part.select(*[c for c in cols if c in part.columns]), allowMissingColumns=True)
    return out.select(*cols)

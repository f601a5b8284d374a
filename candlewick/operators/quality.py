"""Data tests.  A check returns its offending rows; no rows means it passes.

``run_checks`` tags every row with the checks it fails, stores those rows and
reports failures, should_warn and should_error per check from what it stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import scratch


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is null, whole."""
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, col: str | list[str], count_name: str = "n_records") -> DataFrame:
    """One row per repeated non-null value (per group columns + value) with its count."""
    cols = [col] if isinstance(col, str) else col
    value = cols[-1]
    return df.filter(F.col(value).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def positive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is zero or negative; null passes."""
    return df.filter(F.col(col) <= 0)


def accepted_values(df: DataFrame, col: str, values: list[str], count_name: str = "n_records") -> DataFrame:
    """One row per distinct non-null value outside the list, with its row count."""
    bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(F.col(col).alias("value_field")).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "n_records") -> DataFrame:
    """Composite keys seen more than once; null keys group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def orphans(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-null value has no parent row (compared exactly)."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).distinct()
    rows = child.filter(F.col(col).isNotNull())
    return rows.join(keys, rows[col] == keys["_parent_key"], "left_anti")


def nonpositive_measures(df: DataFrame, measures: list[str], id_cols: list[str], value_type: str = "decimal(28,8)") -> DataFrame:
    """One row per (row, measure) whose value is ≤ 0, in long form."""
    longs = df.select(*id_cols, *[F.col(m).cast(value_type).alias(m) for m in measures]).unpivot(
        id_cols, measures, "column_name", "value"
    )
    return longs.filter(F.col("value") <= 0)


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, its null count, from one scan; clean columns yield no row."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    longs = counts.unpivot([], cols, "column_name", "failures")
    return longs.filter(F.col("failures") > 0)


def column_report(df: DataFrame, cols: list[str], check: str = "not_null") -> DataFrame:
    """``not_null`` or ``unique`` over many columns in one pass, failures per column."""
    if check == "not_null":
        return null_counts(df, cols)
    if check == "unique":
        longs = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
        dup = longs.filter(F.col("value").isNotNull()).groupBy("column_name", "value").count().filter(F.col("count") > 1)
        return dup.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(f"unknown check: {check}")


def freshness(df: DataFrame, loaded_at: str, as_of: Column, group: list[str], where: Column | None = None) -> DataFrame:
    """Latest load time per group beside the check time, and the age in whole seconds."""
    rows = df if where is None else df.filter(where)
    latest = rows.groupBy(*group).agg(F.max(loaded_at).alias("max_loaded_at"))
    return latest.select(
        *group,
        "max_loaded_at",
        as_of.alias("snapshotted_at"),
        F.floor(
            (F.unix_micros(as_of.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp"))) / 1_000_000
        ).cast("bigint").alias("age_seconds"),
    )


def contract_violations(batch: DataFrame, schema: T.StructType, keys: list[str], code_cols: list[str], max_len: int) -> DataFrame:
    """Counts of each write-contract violation: schema_mismatch, null_key, repeated_key, long_code.

    The schema compares column names and types in any order (0 or 1);
    null_key counts rows with a null key; repeated_key counts rows whose key
    repeats; long_code counts rows with a code column longer than ``max_len``.
    One aggregate over the batch plus one grouped count; no join.
    """
    want = {f.name: f.dataType for f in schema.fields}
    have = {f.name: f.dataType for f in batch.schema.fields}
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    long_code = F.lit(False)
    for c in code_cols:
        long_code = long_code | F.coalesce(F.length(c) > max_len, F.lit(False))
    row_counts = batch.agg(
        F.lit(0 if want == have else 1).cast("bigint").alias("schema_mismatch"),
        F.count_if(null_key).alias("null_key"),
        F.count_if(long_code).alias("long_code"),
    ).unpivot([], ["schema_mismatch", "null_key", "long_code"], "violation", "failures")
    repeated = duplicate_keys(batch, keys).agg(
        F.lit("repeated_key").alias("violation"), F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("failures")
    )
    return row_counts.select("violation", F.col("failures").cast("bigint")).unionByName(repeated)


def enforce(batch: DataFrame, schema: T.StructType, keys: list[str], code_cols: list[str], max_len: int) -> DataFrame:
    """Refuse a batch that breaks its write contract; return it unchanged otherwise."""
    bad = [r for r in contract_violations(batch, schema, keys, code_cols, max_len).collect() if r["failures"] > 0]
    if bad:
        raise ValueError("write contract violated: " + ", ".join(f"{r['violation']}={r['failures']}" for r in bad))
    return batch


def table_diff(actual: DataFrame, expected: DataFrame, cols: list[str] | None = None, side_col: str = "side",
               labels: tuple[str, str] = ("actual_only", "expected_only")) -> DataFrame:
    """Rows found on one side only (multiset difference both ways), labelled by side.

    Rows compare on all listed columns; a null equals a null.  Each side is read once.
    """
    cols = cols or actual.columns
    sides = actual.select(*cols, F.lit(1).alias("_n")).unionByName(expected.select(*cols, F.lit(-1).alias("_n")))
    surplus = sides.groupBy(*cols).agg(F.sum("_n").cast("int").alias("_n")).filter("_n != 0")
    side = F.when(F.col("_n") > 0, labels[0]).otherwise(labels[1])
    return surplus.select(F.explode(F.array_repeat(side, F.abs("_n"))).alias(side_col), *cols)


def digests(df: DataFrame, part: Column, keys: list[str], cols: list[str], ranges: int = 64) -> DataFrame:
    """One row per part of a table and range of hashed keys: its row count and two sums of row hashes.

    Equal rows in any order give equal digests.  Rows are summed up where they lie, so only digests are shuffled.
    """
    row, again = F.xxhash64(*cols), F.xxhash64(F.lit(1), *cols)
    halves = [h for x in (row, again) for h in (x.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(x, 32))]
    grouped = df.groupBy(part.alias("_part"), F.pmod(F.xxhash64(*keys), F.lit(ranges)).alias("_range"))
    return grouped.agg(F.array(F.count(F.lit(1)), *[F.sum(h) for h in halves]).alias("_digest"))


def keyed_diff(before: DataFrame, after: DataFrame, keys: list[str], cols: list[str], part: Column, ranges: int = 64) -> DataFrame:
    """Keys whose rows differ between two tables: ``change`` (added, removed or changed), and both rows as structs.

    The tables are first compared by digests of their parts (a partition column, say) and key ranges; rows are read
    and joined only where those differ, so equal tables cost one scan each.  Keys are unique
    and not null in either table; in ``cols`` a null equals a null.
    """
    spark = before.sparkSession
    sides = [digests(df, part, keys, keys + cols, ranges).withColumnRenamed("_digest", name) for df, name in ((before, "_old"), (after, "_new"))]
    path = scratch(spark, "differing-ranges")
    differing = sides[0].join(sides[1], sides[0]["_part"].eqNullSafe(sides[1]["_part"]) & (sides[0]["_range"] == sides[1]["_range"]), "full_outer")
    differing = differing.filter(~F.col("_old").eqNullSafe(F.col("_new")))
    differing.select(*[F.coalesce(sides[0][c], sides[1][c]).alias(c) for c in ("_part", "_range")]).write.parquet(path)
    differing = spark.read.parquet(path)
    rows = []
    for df, name in ((before, "before"), (after, "after")):
        placed = df.select(*keys, F.struct(*cols).alias(name), part.alias("_p"), F.pmod(F.xxhash64(*keys), F.lit(ranges)).alias("_r"))
        if differing.isEmpty():
            placed = placed.limit(0)
        here = placed["_p"].eqNullSafe(differing["_part"]) & (placed["_r"] == differing["_range"])
        rows.append(placed.join(differing, here, "left_semi").select(*keys, name))
    both = rows[0].join(rows[1], keys, "full_outer").filter(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.select(*keys, change.alias("change"), "before", "after")


@dataclass
class Check:
    """One data test, told by the rows that fail it.

    A row fails when ``condition`` holds; with ``repeats`` set, when further rows that meet the condition are equal in
    those columns.  ``failures`` turns the failing rows into the number that counts (by default how
    many there are; any aggregate over the table's columns will do), ``where`` limits the rows tested
    and ``limit`` how many failing rows are stored and counted, in no fixed order.
    """

    name: str
    condition: Column
    repeats: list[str] | None = None
    failures: Column = field(default_factory=lambda: F.count(F.lit(1)))
    where: Column | None = None
    limit: int | None = None
    value: Column | None = None
    warn_if: Callable[[Column], Column] = field(default=lambda n: n > 0)
    error_if: Callable[[Column], Column] = field(default=lambda n: n > 0)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("should_warn", T.BooleanType()),
        T.StructField("should_error", T.BooleanType()),
    ]
)


def _and(*conditions: Column | None) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out if c is None else out & F.coalesce(c, F.lit(False))
    return out


def _pick(cases: list[tuple[Column, Column]]) -> Column:
    """The value of the first case that holds, as one flat expression however many cases there are."""
    return reduce(lambda out, case: out.when(*case), cases[1:], F.when(*cases[0]))


def failing_rows(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Every row that fails a check, once for each: ``check_name``, ``value`` and the table's own columns.

    Each row is tagged with all checks it fails in a single pass.  Only checks on repeated values need more: their
    columns are counted first, and only values that occur again are joined back.
    """
    tags = [F.when(_and(c.condition, c.where), F.struct(F.lit(c.name).alias("check_name"), (F.lit(None) if c.value is None else c.value)
                                                        .cast("decimal(28,8)").alias("value")))
            for c in checks if c.repeats is None]
    tested = df
    for i, c in enumerate(c for c in checks if c.repeats is not None):
        test = _and(c.condition, c.where)
        again = df.filter(test).groupBy(*c.repeats).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        again = again.select(*[F.col(k).alias(f"_k{i}_{k}") for k in c.repeats], F.lit(True).alias(f"_again{i}"))
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k{i}_{k}")) for k in c.repeats])
        tested = tested.join(again, same, "left")
        tags.append(F.when(test & F.col(f"_again{i}"), F.struct(F.lit(c.name).alias("check_name"), F.lit(None).cast("decimal(28,8)").alias("value"))))
    failed = tested.select(*df.columns, F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("_failed"))
    return failed.select("_failed.check_name", "_failed.value", *df.columns)


def stored_failures(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """The failing rows that a run left; with ``like``, also when there are none."""
    reader = spark.read if like is None else spark.read.schema(like.select(*[c for c in like.columns if c != "check_name"], "check_name").schema)
    return reader.parquet(path)


def run_checks(df: DataFrame, checks: list[Check], store_failures: str | None = None) -> DataFrame:
    """One report row per check: failures, should_warn, should_error.

    The failing rows are stored under ``store_failures`` (or a fresh folder), partitioned by check, in place of those
    of the last run; the report is worked out from them, so the table itself is read for them alone.
    """
    store_failures = store_failures or scratch(df.sparkSession, "check-failures")
    spark: SparkSession = df.sparkSession
    if not checks:
        return spark.createDataFrame([], REPORT_SCHEMA)
    limited = [c for c in checks if c.limit is not None]
    rows = failing_rows(df, checks)
    if limited:
        parts = [rows.filter(~F.col("check_name").isin([c.name for c in limited]))]
        parts += [rows.filter(F.col("check_name") == c.name).limit(c.limit) for c in limited]
        rows = reduce(DataFrame.unionByName, parts)
    rows.write.mode("overwrite").partitionBy("check_name").parquet(store_failures)
    stored = stored_failures(spark, store_failures, rows)
    number = _pick([(F.col("check_name") == c.name, F.col(f"_f{i}")) for i, c in enumerate(checks)])
    # A check's expression is worked out over its own rows; there are few checks, so every group computes all of them.
    counted = stored.groupBy("check_name").agg(*[c.failures.cast("long").alias(f"_f{i}") for i, c in enumerate(checks)]).select("check_name", number.alias("_n"))
    names = spark.createDataFrame([(i, c.name) for i, c in enumerate(checks)], "_at int, check_name string")
    report = names.join(counted, "check_name", "left").withColumn("failures", F.coalesce("_n", F.lit(0)).cast("long"))

    def verdict(which: str) -> Column:
        return _pick([(F.col("_at") == i, getattr(c, which)(F.col("failures"))) for i, c in enumerate(checks)])

    return report.select("check_name", "failures", verdict("warn_if").alias("should_warn"), verdict("error_if").alias("should_error"))


def not_null_check(col: str, **options) -> Check:
    return Check(f"not_null.{col}", F.col(col).isNull(), **options)


def positive_check(col: str, **options) -> Check:
    return Check(f"positive.{col}", F.col(col) <= 0, value=F.col(col), **options)


def accepted_values_check(col: str, values: list[str], **options) -> Check:
    """Counts the distinct values outside the list unless told otherwise; null passes."""
    return Check(f"accepted_values.{col}", ~F.col(col).isin(*values), **{"failures": F.count_distinct(F.col(col)), **options})


def duplicate_key_check(keys: list[str], **options) -> Check:
    """Counts the keys seen more than once unless told otherwise; null keys are equal to each other."""
    number = F.count_distinct(F.struct(*keys))
    return Check("duplicate_key." + "_".join(keys), F.lit(True), repeats=keys, **{"failures": number, **options})


def unique_check(col: str, within: list[str] | None = None, **options) -> Check:
    """Values that occur again, in rows with the same ``within`` columns if given; null passes and every copy fails.

    Counts the repeated values unless told otherwise.
    """
    cols = [*(within or []), col]
    return Check(f"unique.{col}", F.col(col).isNotNull(), repeats=cols, **{"failures": F.count_distinct(F.struct(*cols)), **options})

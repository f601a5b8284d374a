"""Seed files without a schema: a type for each column of each file, worked out from its values.

Every file becomes a table of its own, with the types found or those that the caller sets for named columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.strings import strip_one_cr
from candlewick.plans.loads import layer_database
from candlewick.sinks.publish import publish_table
from candlewick.sources.seeds import TEXT_FIELDS, parse_iso_date
from candlewick.sources.tables import read_table

# Tried in this order; a column that fits none is text.
PATTERNS = {"bigint": r"^-?[0-9]+\z", "decimal": r"^-?[0-9]+(\.[0-9]+)?\z"}
DEFAULT_TYPES = {"volume": "decimal"}


def _fits(value: Column, kind: str) -> Column:
    if kind == "string":
        return value.isNotNull()
    return parse_iso_date(value).isNotNull() if kind == "date" else F.coalesce(value.rlike(PATTERNS[kind]), F.lit(False))


def _fields(lines: DataFrame) -> DataFrame:
    """Seed lines with one carriage return removed from each field and empty fields as null."""
    return lines.withColumns({c: F.nullif(strip_one_cr(F.col(c)), F.lit("")) for c in TEXT_FIELDS})


def infer_types(lines: DataFrame, column_types: dict[str, str] | None = None) -> DataFrame:
    """Per file and column: the inferred and the loaded type, filled fields, and those that the loaded type rejects.

    The inferred type is the first of bigint, decimal, date and string that fits every filled field, and string for
    a column without any; ``column_types`` overrides it by column name.  One pass over the lines.
    """
    kinds = ["bigint", "decimal", "date", "string"]
    overrides = column_types or {}
    if unknown := set(overrides.values()) - set(kinds):
        raise ValueError(f"unknown column types: {sorted(unknown)}")
    long = _fields(lines).unpivot(["seed_file"], TEXT_FIELDS, "column_name", "value")
    counts = long.groupBy("seed_file", "column_name").agg(
        F.count("value").alias("filled"), *[F.count_if(_fits(F.col("value"), k)).alias(f"_{k}") for k in kinds],
        F.coalesce(F.max(F.length(F.regexp_extract("value", r"\.([0-9]+)\z", 1))), F.lit(0)).alias("scale"),
    )
    inferred = F.when(F.col("filled") == 0, "string")
    loaded, fitting = F.lit(None).cast("string"), F.lit(None).cast("long")
    for kind in kinds:
        inferred = inferred.when(F.col(f"_{kind}") == F.col("filled"), kind)
    for column, kind in overrides.items():
        loaded = F.when(F.col("column_name") == column, kind).otherwise(loaded)
    for kind in kinds:
        fitting = F.when(F.col("loaded_type") == kind, F.col(f"_{kind}")).otherwise(fitting)
    typed = counts.withColumn("inferred_type", inferred).withColumn("loaded_type", F.coalesce(loaded, "inferred_type"))
    return typed.select("seed_file", "column_name", "inferred_type", "loaded_type", "filled", (F.col("filled") - fitting).alias("rejected"), "scale")


def table_name(seed_file: str) -> str:
    """The table of a seed file: its path without the ending, other signs than letters and digits as underscores."""
    return re.sub(r"[^0-9a-z]+", "_", seed_file.lower().removesuffix(".csv")).strip("_")


def load_inferred(spark: SparkSession, lines: DataFrame, db: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """Load every seed file into its own table in ``db``, in place of its last load; returns the report of types.

    Fields that don't fit their column's type load as null.
    """
    report = infer_types(lines, column_types)
    files: dict[str, dict[str, tuple[str, int]]] = {}
    for r in report.collect():
        files.setdefault(r["seed_file"], {})[r["column_name"]] = (r["loaded_type"], r["scale"])
    fields = _fields(lines)
    for seed_file, types in files.items():
        columns = []
        for name in TEXT_FIELDS:
            kind, scale = types[name]
            value = F.when(_fits(F.col(name), kind), F.col(name))
            columns.append(value.try_cast(f"decimal(38,{min(scale, 18)})" if kind == "decimal" else kind).alias(name))
        publish_table(spark, fields.filter(F.col("seed_file") == seed_file).select("line_no", *columns), f"{db}.{table_name(seed_file)}")
    return report.drop("scale")


def seed_inferred_load(spark: SparkSession, base_dir: str, column_types: dict[str, str] | None = None, db: str | None = None) -> DataFrame:
    """Load the seed files with inferred types, ``volume`` as decimal unless told otherwise; returns the types."""
    lines = read_table(spark, base_dir, "seed_prices")
    return load_inferred(spark, lines, db or layer_database(spark), DEFAULT_TYPES if column_types is None else column_types)


SEED_INFERRED_LOAD_SQL = """
WITH f AS (SELECT seed_file, unnest(['timestamp', 'open', 'high', 'low', 'close', 'volume']) AS column_name,
                  nullif(regexp_replace(unnest([timestamp, open, high, low, close, volume]), '\\r$', ''), '') AS v FROM seed_prices),
t AS (SELECT seed_file, column_name, count(v) AS filled,
             count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+')) AS n_int,
             count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?')) AS n_dec,
             count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL) AS n_date
      FROM f GROUP BY 1, 2),
i AS (SELECT *, CASE WHEN filled = 0 THEN 'string' WHEN n_int = filled THEN 'bigint' WHEN n_dec = filled THEN 'decimal'
                     WHEN n_date = filled THEN 'date' ELSE 'string' END AS inferred_type FROM t)
SELECT seed_file, column_name, inferred_type, CASE WHEN column_name = 'volume' THEN 'decimal' ELSE inferred_type END AS loaded_type, filled,
       CASE WHEN column_name = 'volume' THEN filled - n_dec ELSE 0 END AS rejected FROM i
"""

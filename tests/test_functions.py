"""Column helpers: dates, strings, hashes, casts, arrays and the SQL function."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.functions import arrays, casts, dates, hashing, strings
from candlewick.functions.numeric import parse_decimal
from candlewick.operators.calendar import series
from candlewick.plans.market import define_range_pct


def _one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_boundary_differences(spark):
    a, b = F.lit(dt.date(2024, 1, 31)), F.lit(dt.date(2024, 2, 1))
    r = _one(spark, dates.date_diff(a, b, "month"), dates.date_diff(F.lit(dt.date(2024, 1, 6)), F.lit(dt.date(2024, 1, 7)), "week"))
    assert tuple(r) == (1, 1)
    back = _one(spark, dates.date_diff(F.lit(dt.date(2024, 1, 14)), F.lit(dt.date(2024, 1, 7)), "week"))
    assert back[0] == -1
    assert _one(spark, dates.date_diff(F.lit(dt.date(2023, 12, 31)), F.lit(dt.date(2024, 1, 1)), "quarter"))[0] == 1


def test_period_bounds_and_add(spark):
    x = F.lit(dt.date(2024, 5, 19))
    r = _one(spark, dates.period_start("week", x), dates.period_end("quarter", x), dates.date_add("month", 1, F.lit(dt.date(2024, 1, 31))))
    assert tuple(r) == (dt.date(2024, 5, 13), dt.date(2024, 6, 30), dt.date(2024, 2, 29))


def test_strings_and_hashes(spark):
    s = F.lit("seeds/btc/currency_daily_btc_eur.csv")
    r = _one(spark, strings.right(F.lit("abcdef"), -2), strings.split_part(s, "_", -1), strings.position("daily", s),
             hashing.hash_text(F.lit(None).cast("string")), hashing.md5_key(F.lit("a"), F.lit(None)), strings.strip_one_cr(F.lit("1.0\r")))
    assert r[0] == "cdef" and r[1] == "eur.csv" and r[2] == 20 and r[3] is None and len(r[4]) == 32 and r[5] == "1.0"


def test_casts_and_arrays(spark):
    r = _one(spark, casts.safe_cast(F.lit("abc"), "int"), casts.equals(F.lit(None), F.lit(None), null_safe=True),
             arrays.array_append(F.lit(None).cast("array<string>"), F.lit("x")), arrays.array_concat(F.array(F.lit("a")), F.lit(None).cast("array<string>")),
             parse_decimal(F.lit("n/a"), "decimal(18,8)"), parse_decimal(F.lit("-1.50"), "decimal(18,8)"))
    assert r[0] is None and r[1] is True and r[2] == ["x"] and r[3] == ["a"] and r[4] is None and str(r[5]) == "-1.50000000"


def test_named_sql_function_has_default(spark):
    define_range_pct(spark)
    r = spark.sql("SELECT range_pct(12, 8, 10) AS a, range_pct(12, 8, 10, 1) AS b, range_pct(1, 1, 0) AS c").first()
    assert (r["a"], r["b"], r["c"]) == (40.0, 0.4, None)


def test_number_series_rejects_non_positive(spark):
    import pytest

    assert [r[0] for r in series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        series(spark, 0)


def test_listagg_limit_applies_before_nulls_are_skipped(spark):
    from candlewick.operators.aggregates import any_value, bool_or, listagg

    df = spark.createDataFrame([("a", None, 1), ("a", "x", 2), ("a", "y", 3), ("b", None, 1)], "g string, v string, o int")
    out = {r["g"]: (r["two"], r["all"], r["first"], r["any"]) for r in df.groupBy("g").agg(
        listagg("v", ",", "o", limit=2).alias("two"),
        listagg("v", "|").alias("all"),
        any_value("o").alias("first"),
        bool_or(F.col("v") == "y").alias("any"),
    ).collect()}
    assert out == {"a": ("x", "x|y", 1, True), "b": (None, None, 1, None)}

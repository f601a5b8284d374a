"""Inferred seed types, the tables loaded with them, and schema changes that leave stored files alone."""

import os
from decimal import Decimal

import pytest

from candlewick.plans.loads import layer_database
from candlewick.plans.seed_types import load_inferred, table_name
from candlewick.schemas import SEED_LINE_SCHEMA
from candlewick.sinks.schema import append_aligned

FILE = "seeds/btc/currency_daily_btc_eur.csv"


def test_columns_get_the_first_type_that_fits_or_the_override(spark):
    rows = [(FILE, 2, "2024-01-01", "1", "1.25", "", "-7", "5\r"), (FILE, 3, "2024-02-29", "2\r", "3", None, "8.5", "n/a"),
            ("seeds/x.csv", 2, "2024-02-30", " 1", "1.", "1e3", "-", "\r\r")]
    lines, db = spark.createDataFrame(rows, SEED_LINE_SCHEMA), layer_database(spark, "st")
    report = load_inferred(spark, lines, db, {"volume": "bigint", "close": "string"})
    got = {(r["seed_file"], r["column_name"]): tuple(r)[2:] for r in report.collect()}
    assert got[FILE, "timestamp"] == ("date", "date", 2, 0) and got[FILE, "open"] == ("bigint", "bigint", 2, 0)
    assert got[FILE, "high"] == ("decimal", "decimal", 2, 0) and got[FILE, "low"] == ("string", "string", 0, 0)
    assert got[FILE, "close"] == ("decimal", "string", 2, 0) and got[FILE, "volume"] == ("string", "bigint", 2, 1)
    assert {v[0] for (f, _), v in got.items() if f == "seeds/x.csv"} == {"string"}
    table = spark.table(f"{db}.{table_name(FILE)}").orderBy("line_no")
    assert [t for _, t in table.dtypes] == ["int", "date", "bigint", "decimal(38,2)", "string", "string", "bigint"]
    assert [(r["high"], r["close"], r["volume"]) for r in table.collect()] == [(Decimal("1.25"), "-7", 5), (Decimal("3.00"), "8.5", None)]
    load_inferred(spark, lines.filter("line_no = 2"), db)
    assert spark.table(f"{db}.{table_name(FILE)}").count() == 1
    with pytest.raises(ValueError, match="unknown column types"):
        load_inferred(spark, lines, db, {"volume": "money"})


def test_new_columns_leave_stored_files_untouched(spark):
    table = f"{layer_database(spark, 'sc')}.t"
    spark.createDataFrame([(1, "a")], "k int, v string").write.saveAsTable(table)
    before = {f: os.stat(f.removeprefix("file:")).st_mtime_ns for f in spark.table(table).inputFiles()}
    assert append_aligned(spark, table, spark.createDataFrame([(2.5, 2)], "extra double, k int")) == ["extra"]
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a", None), (2, None, 2.5)]
    after = {f: os.stat(f.removeprefix("file:")).st_mtime_ns for f in spark.table(table).inputFiles()}
    assert before.items() <= after.items()
    assert append_aligned(spark, table, spark.createDataFrame([(3, 1)], "k int, other int"), "ignore") == []
    for policy in ("fail", "sync_all_columns"):
        with pytest.raises(ValueError):
            append_aligned(spark, table, spark.createDataFrame([(3, 1)], "k int, other int"), policy)
    assert spark.table(table).columns == ["k", "v", "extra"] and spark.table(table).count() == 3

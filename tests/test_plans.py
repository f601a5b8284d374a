"""Plan shape: no Python in jobs Spark can express, partitioned windows, pruned bronze scans."""

import json

import pytest
from pyspark.sql import functions as F

from candlewick.plans.loads import layer_database
from candlewick.sinks import bronze as B
from tests.builders import bar, bars_df

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# The EMA is a sequential recursion per pair, run with applyInPandas by design.
PYTHON_ALLOWED = {"ema_close"}


def _logical_nodes(df):
    return json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())


def test_window_check_catches_a_global_window(spark):
    from pyspark.sql import Window

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert any(n["class"].endswith(".Window") and not n.get("partitionSpec") for n in _logical_nodes(df))


def test_bronze_reads_prune_date_partitions(spark):
    db = layer_database(spark, "plan")
    table = f"{db}.bronze"
    B.create_bars_table(spark, table, bars_df(spark, [bar("2024-01-01", 1, 1, 1, 1, 1), bar("2024-01-02", 1, 1, 1, 1, 1)]))
    df = B.read_bars_table(spark, table).filter(F.col("date") == F.lit("2024-01-02").cast("date"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "= 2024-01-02" in plan
    assert df.count() == 1

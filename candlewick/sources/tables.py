"""Named tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import BAR_COLUMNS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def read_bars(spark: SparkSession, base_dir: str, name: str = "bronze_bars") -> DataFrame:
    """A bar table (bronze or landing) in the standard column order."""
    return read_table(spark, base_dir, name).select(*BAR_COLUMNS)


def query(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Run a SELECT over DataFrames bound as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

"""Publishing layers: views that store nothing, and tables swapped in whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """A named query over its inputs; nothing is stored."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Full rebuild under a temporary name, then a swap: a failed build keeps the old table.

    The old table is renamed aside before the swap and dropped after it, so a
    crash never leaves neither; the next build puts a table left aside back first.
    """
    building, aside = f"{name}__building", f"{name}__replaced"
    if spark.catalog.tableExists(aside) and not spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {aside} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {aside}")
    spark.sql(f"DROP TABLE IF EXISTS {building}")
    df.write.mode("overwrite").format("parquet").saveAsTable(building)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {aside}")
    spark.sql(f"ALTER TABLE {building} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {aside}")
    return spark.table(name)

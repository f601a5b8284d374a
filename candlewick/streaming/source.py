"""The payload landing area read as a file stream with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import PAYLOAD_SCHEMA


def payload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``landing_dir``, oldest first, as a stream of payload rows."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)

"""candlewick: daily market-bar analytics on Apache Spark.

Ingests open/high/low/close/volume (OHLCV) bars from raw API payloads and
seed CSV files, stores them as date-partitioned Parquet (bronze), refines
them into silver and gold tables, and checks their quality.  Every operator
is a plain function from DataFrames to DataFrames so that Catalyst plans
the whole job; I/O lives in ``sources`` and ``sinks``.
"""

__all__ = ["schemas", "session"]

"""Helpers of the corpus operators: tables between steps, and batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import scratch

SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes in each piece, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for start, stop in _cuts(sizes, limit):
            yield batch.slice(start, stop - start)


def series_slices(texts: pd.Series, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Cut a series of texts into lists of at most ``limit`` characters, or one text; null becomes empty."""
    values = ["" if t is None else t for t in texts]
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    for start, stop in _cuts(sizes, limit):
        yield values[start:stop]


def _cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back: later steps neither recompute nor lose it."""
    spark = df.sparkSession
    path = scratch(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema) -> DataFrame:
    """A few rows made in the driver as a table that needs no Python in the executors."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema))


def small(side: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Broadcast a side of at most ``most`` short rows; leave a larger one to Spark's choice of join."""
    return F.broadcast(side) if side.limit(most + 1).count() <= most else side


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins, with the end of the last; null is empty."""
    column = pc.fill_null(column, "")
    long = pa.types.is_large_string(column.type)
    bounds = np.frombuffer(column.buffers()[1], np.int64 if long else np.int32) if len(column) else np.zeros(1, np.int64)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def runs(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``data`` cut before each of ``starts`` (the first is 0) into an array of byte strings."""
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(np.ascontiguousarray(data))])


def numbered(df: DataFrame, name: str, *order) -> DataFrame:
    """Add ``at``, each row's place from 0 in the order given; rows are sorted in ranges, never in one task.

    Stored in between, since a range sort reads its input twice and may cut it differently when repeated.
    """
    ordered = stored(df, name).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    sizes = sorted(ordered.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0] + [r["count"] for r in sizes]).tolist()
    schema = pa.schema([("part", pa.int64()), ("before", pa.int64())])
    shifts = local_table(df.sparkSession, [(r["part"], n) for r, n in zip(sizes, before)], schema)
    placed = ordered.withColumn("part", part).join(F.broadcast(shifts), "part")
    return placed.withColumn("at", F.col("at").bitwiseAND((1 << 33) - 1) + F.col("before")).drop("part", "before")

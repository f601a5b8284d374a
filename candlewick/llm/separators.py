"""Token counts of the documents in flat token files.

A file holds token ids of fixed width, each document followed by a separator id, and no
index.  Files are read in blocks, each searched as one array; a prefix scan over the
blocks' last separators tells where a document that spans blocks began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.batches import stored

BLOCK = "file string, block int, ends array<long>"


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = 2 << 20) -> DataFrame:
    """One row per document in the folder's token files: file, doc_no, start and n_tokens.

    Token ids are little-endian unsigned integers of ``width`` bytes.  ``doc_no`` counts from 0
    within the file; ``start`` is the first token's place; the separator is not counted.  Two
    separators in a row enclose an empty document.  Tokens after the last separator are a
    document of their own; a last partial token is ignored; an empty file has no documents.
    """
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens"))
    blocks = files.where("tokens > 0").select("file", "tokens", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens).cast("int"))).alias("block"))
    dealt = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "block")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                at = row.block * block_tokens
                ids = _read(row.file, at * width, min(block_tokens, row.tokens - at) * width, width)
                yield pd.DataFrame({"file": [row.file], "block": [row.block], "ends": [np.flatnonzero(ids == separator) + at]})

    found = stored(dealt.mapInPandas(search, BLOCK), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    starts = found.select("file", "block", last.alias("last"), F.size("ends").alias("n")).select(
        "file", "block", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open_at"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("docs_before"))
    ends = found.join(starts, ["file", "block"]).select(
        "file", "open_at", "docs_before", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open_at")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    closed = ends.select("file", (F.col("docs_before") + F.col("i")).alias("doc_no"), start.alias("start"), "end")
    totals = found.groupBy("file").agg(F.max(last).alias("last"), F.sum(F.size("ends")).alias("doc_no"))
    rest = files.join(totals, "file").select("file", "doc_no", F.coalesce(F.col("last") + 1, F.lit(0)).alias("start"), F.col("tokens").alias("end"))
    return closed.union(rest.where("end > start")).select("file", "doc_no", "start", (F.col("end") - F.col("start")).alias("n_tokens"))


def _read(uri: str, start: int, size: int, width: int) -> np.ndarray:
    """Part of a file on any file system that Arrow reaches."""
    system, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    with system.open_input_file(path) as source:
        return np.frombuffer(source.read_at(size, start), f"<u{width}")

"""Importance resampling: draw the documents whose words and word pairs look most like a target text.

Features are hashed into buckets by their CRC-32.  A document's weight is the mean log ratio between
a bucket's share of the target and of the corpus; adding Gumbel noise to the weights and
keeping the highest draws without replacement, in proportion to them.

Checksums are computed for many features at once: distinct features of equal length stand in one matrix of
bytes, whose columns update all of its checksums together.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import numbered, runs, text_bytes, text_slices

LONG_FEATURE = 256
MATRIX_BYTES = 8 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[ord("0"):ord("9") + 1] = IN_WORD[ord("a"):ord("z") + 1] = IN_WORD[128:] = True
CRC_STEP = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def checksums(features: pa.Array) -> np.ndarray:
    """The CRC-32 of every byte string, in columns over strings of equal length; the few very long ones singly."""
    ends = np.frombuffer(features.buffers()[1], np.int32)[features.offset:features.offset + len(features) + 1].astype(np.int64)
    data = np.frombuffer(features.buffers()[2], np.uint8) if len(features) else np.zeros(0, np.uint8)
    starts, lengths = ends[:-1], np.diff(ends)
    found = np.zeros(len(features), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for length, group in zip(sizes.tolist(), np.split(order, firsts[1:])):
        if length > LONG_FEATURE:
            found[group] = [zlib.crc32(data[s:s + length]) for s in starts[group]]
            continue
        most = MATRIX_BYTES // max(length, 1)
        for rows in (group[i:i + most] for i in range(0, len(group), most)):
            matrix = data[starts[rows] + np.arange(length)[:, None]]
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in matrix:
                crc = CRC_STEP[(crc ^ column) & 0xFF] ^ (crc >> 8)
            found[rows] = ~crc
    return found


class _Features:
    """Words and word pairs of some texts: the bucket of each occurrence, in text order within each kind."""

    def __init__(self, texts: pa.Array, buckets: int):
        data, bounds = text_bytes(texts)
        data = LOWER[data]
        inside = IN_WORD[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = bounds[:-1][bounds[:-1] < len(data)]
        begins[firsts] = inside[firsts]
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))[begins]
        words = runs(data[inside], np.flatnonzero(begins[inside])).dictionary_encode()
        word, names = words.indices.to_numpy().astype(np.int64), words.dictionary
        paired = text_of[1:] == text_of[:-1]
        pairs = pa.array((word[:-1] * len(names) + word[1:])[paired]).dictionary_encode()
        one, two = np.divmod(pairs.dictionary.to_numpy(), max(len(names), 1))
        joined = pc.binary_join_element_wise(names.take(pa.array(one)), names.take(pa.array(two)), b" ")
        self.words = np.bincount(text_of, minlength=len(texts))
        self.text_of = text_of, text_of[1:][paired]
        self.buckets = (checksums(names) % buckets)[word], (checksums(joined) % buckets)[pairs.indices.to_numpy()]


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks add up their own before anything is sent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in text_slices(batches, text_col):
            for found in _Features(piece.column(text_col), buckets).buckets:
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("string").alias(text_col)).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares of target and corpus, rounded down."""
    size, corpus_all, target_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (corpus_all + size) / ((s + 1.0) * (target_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel variate, rounded down, fixed by the seed and the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = 20, buckets: int = 10_000,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_features, weight, score and, if drawn, its rank from 1.

    ``percent`` of the documents with ``least_words`` words or more are drawn, highest scores first,
    ties to the smaller id.  Null and empty texts have no features and weigh 0; equal texts weigh the same
    but draw their own noise; rows that share an id share its noise.  An empty target or corpus counts as uniform.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            found = _Features(piece.column("text"), buckets)
            total = np.zeros(piece.num_rows, np.int64)
            for texts, hits in zip(found.text_of, found.buckets):
                total += np.bincount(texts, gains[hits], piece.num_rows).astype(np.int64)
            features = np.maximum(2 * found.words - 1, 0)
            columns = [piece.column("id"), pa.array(found.words), pa.array(features), pa.array(total // np.maximum(features, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    weighed = rows.mapInArrow(weigh, f"id {rows.schema['id'].dataType.simpleString()}, words long, n_features long, weight long")
    scored = weighed.select("id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("id"), seed)).alias("score"),
                            (F.col("words") >= least_words).alias("eligible"))
    placed = numbered(scored, "importance", F.desc("eligible"), F.desc("score"), F.asc("id"))
    drawn = placed.where("eligible").count() * percent // 100
    rank = F.when(F.col("at") < drawn, F.col("at") + 1)
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))

"""Removal of long byte strings that occur more than once in a corpus.

A string start is repeated when the 400 bytes from it occur elsewhere too.  The
smallest hash among its first 200 places is the start's anchor, wherever the string
occurs, so equal strings have equal anchors at equal distance.  Neighbouring starts
with one anchor form a stretch.  Stretches are compared as wholes first; only where the
200 bytes after an anchor recur with different surroundings are starts compared singly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import small, stored

LENGTH = 400
REACH = LENGTH // 2
GRAM = 16
PLACE_BITS = np.uint64(30)
BASE = 0x5851F42D4C957F2D
STRETCH = "low array<int>, high array<int>, core array<long>, whole array<long>"
_rng = np.random.default_rng(20)
CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Hashes of any substring of one text, from running sums of its coded bytes."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(Hashes.powers) < n:
            size = 1 << n.bit_length()
            Hashes.powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE, np.uint64)])
            Hashes.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, pow(BASE, -1, 1 << 64), np.uint64)])
        coded = CODES[np.frombuffer(data, np.uint8)] * Hashes.powers[: n - 1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(coded, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        code = (self.sums[end] - self.sums[start]) * Hashes.inverses[start]
        code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return code ^ (code >> np.uint64(29))


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs low..high of string starts with one anchor; hashes of what follows the anchor and of all their strings."""
    starts = len(data) - LENGTH + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 4
    hashes = Hashes(data)
    place = np.arange(starts + REACH - 1)
    ranked = hashes.of(place, place + GRAM) >> PLACE_BITS << PLACE_BITS | place.astype(np.uint64)
    blocks = np.full(-(-len(ranked) // REACH) * REACH, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, REACH)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(back[:starts], ahead[REACH - 1: REACH - 1 + starts]) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    low = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    high = np.r_[low[1:] - 1, starts - 1]
    at = anchor[low]
    whole = hashes.of(low, high + LENGTH) ^ ((at - low) * 512 + high - low).astype(np.uint64)
    return low, high, hashes.of(at, at + REACH).view(np.int64), whole.view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans and kept, the bytes that remain.

    Removed is each byte inside a 400-byte string that also starts anywhere else, in any document
    or the same one, overlaps included; strings are judged on the input.  ``n_spans`` counts maximal
    removed runs.  Null texts are empty.  Texts under 400 bytes stay whole, and so can documents whose
    repeats are shorter.  All copies of a repeated string go, so repeated rows of 400 bytes or more end up empty.
    """
    pages = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text_key = F.xxhash64("text", F.length("text")).alias("text_key")
    long_texts = pages.where(F.octet_length("text") >= LENGTH).select(text_key, "text")

    @F.pandas_udf(STRETCH)
    def cut(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([stretches(_bytes(t)) for t in texts], columns=["low", "high", "core", "whole"])

    found = stored(_unnested(long_texts.select("text_key", cut("text").alias("s"))), "stretches")
    # Most stretches occur once: they go first, by their core alone, and take no part in the wider exchanges.
    # They are stored, so that Spark can split a core that holds many of the rows when it joins them.
    recurring = stored(found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "cores")
    found = stored(found.join(recurring, "core", "left_semi"), "recurring")
    kinds = found.groupBy("core", "whole").agg(F.count("*").alias("n"))
    mixed = kinds.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
    kinds = kinds.join(mixed, "core").select("core", "whole", "n", "mixed")
    shared = stored(found.join(kinds, ["core", "whole"]), "shared")

    one_each = shared.where("mixed").groupBy("core", "whole").agg(F.min(F.struct("text_key", "low", "high", "n")).alias("s"))
    to_read = stored(one_each.select("s.*").groupBy("text_key").agg(
        F.collect_list(F.struct("low", "high", "n")).alias("open")), "open")
    strings = long_texts.join(small(to_read, 100_000), "text_key").select(
        "text_key", _single_starts(F.col("text"), *[F.col(f"open.{c}") for c in ("low", "high", "n")]).alias("s"))
    strings = stored(_unnested(strings), "starts")
    # A stretch never holds a string twice, as equal strings have equal distances from their anchors.
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    single = strings.where("lone").join(again, "string").select("text_key", F.col("start").alias("low"), F.col("start").alias("high"))

    ranges = shared.where("n > 1").select("text_key", "low", "high").distinct().union(single)
    by_text = stored(ranges.groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("r")).select(
        "text_key", _merged(F.col("r.low"), F.col("r.high")).alias("r")).select("text_key", "r.*"), "ranges")
    held = pages.withColumn("text_key", text_key).join(small(by_text), "text_key", "left")
    return held.select(F.col("id").alias(id_col), _without(F.col("text"), F.col("start"), F.col("end")).alias("r")).select(id_col, "r.*")


def _unnested(df: DataFrame) -> DataFrame:
    """A row for each place of the arrays in the struct ``s``, beside ``text_key``."""
    names = df.schema["s"].dataType.names
    rows = df.select("text_key", F.explode_outer(F.arrays_zip(*[F.col(f"s.{c}").alias(c) for c in names])).alias("row"))
    return rows.select("text_key", *[F.col("row")[c].alias(c) for c in names])


def _single_starts(text: Column, low: Column, high: Column, n: Column) -> Column:
    """The strings from each start of the open stretches: start, hash, and whether the stretch occurs once."""

    @F.pandas_udf("start array<int>, string array<long>, lone array<boolean>")
    def read(texts: pd.Series, lows: pd.Series, highs: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, low, high, n in zip(texts, lows, highs, counts):
            sizes = high - low + 1
            start = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            codes = Hashes(_bytes(text)).of(start, start + LENGTH).view(np.int64)
            rows.append((start, codes, np.repeat(n == 1, sizes)))
        return pd.DataFrame(rows, columns=["start", "string", "lone"])

    return read(text, low, high, n)


def _merged(low: Column, high: Column) -> Column:
    """Ranges of starts as few sorted ranges of bytes to remove."""

    @F.pandas_udf("start array<int>, end array<int>")
    def merge(lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = []
        for low, high in zip(lows, highs):
            order = np.argsort(low)
            start, end = low[order], np.maximum.accumulate(high[order] + LENGTH)
            opens = np.r_[True, start[1:] > end[:-1]]
            rows.append((start[opens], end[np.r_[opens[1:], True]]))
        return pd.DataFrame(rows, columns=["start", "end"])

    return merge(low, high)


def _without(text: Column, start: Column, end: Column) -> Column:
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def take_out(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends):
            data, kept, at = _bytes(text), [], 0
            spans = [] if start is None else list(zip(start.tolist(), end.tolist()))
            for a, b in spans:
                kept.append(data[at:a])
                at = b
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), len(spans), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return take_out(text, start, end)

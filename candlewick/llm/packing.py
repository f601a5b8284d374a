"""Packing documents into training sequences of a fixed number of tokens.

Only the lengths of pieces matter to a packing, so it is planned on the driver over the number of pieces of each
length, which is bounded by the capacity however many documents there are.  Pieces longer
than a third of a sequence go in at most two together and are matched, longest first, with the
longest that still fits; shorter ones then fill the smallest gap that holds them.  Pieces take
their places in the plan by their number in order of length.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm.batches import numbered, runs, text_bytes, text_slices

CAPACITY = 4096
END_OF_TEXT = 1
KNOWN_WORDS = 1_000_000
SPACE, OTHER, SIGN, LETTER = range(4)
# Texts may be cut at ASCII white space, and where an ASCII letter meets an ASCII digit or sign.  Apostrophes
# and bars stay with their neighbours: they are parts of "'s" and of marks like "<|endoftext|>".
KIND = np.full(256, OTHER, np.uint8)
KIND[33:127] = SIGN
KIND[[ord(c) for c in "'|"]] = OTHER
KIND[ord("A"):ord("Z") + 1] = KIND[ord("a"):ord("z") + 1] = LETTER
KIND[[ord(c) for c in "\t\n\v\f\r "]] = SPACE


class WordTokenizer:
    """Token ids of texts, with each distinct word tokenized once.

    For vocabularies that drop white space and never join a letter with a digit or a sign in one token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.ends = {}, array("I"), array("q", [0])

    def _learn(self, words: list[bytes]) -> np.ndarray:
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        new = [w for w in words if w not in self.numbers]
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self.numbers[word] = len(self.numbers)
            self.ids.extend(found.ids)
            self.ends.append(len(self.ids))
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        data, bounds = text_bytes(texts)
        kind = KIND[data]
        inside = kind != SPACE
        begins = inside.copy()
        begins[1:] &= (kind[:-1] == SPACE) | (kind[:-1] + kind[1:] == SIGN + LETTER)
        firsts = bounds[:-1][bounds[:-1] < len(data)]
        begins[firsts] = inside[firsts]
        words = runs(data[inside], np.flatnonzero(begins[inside])).dictionary_encode()
        word = self._learn(words.dictionary.to_pylist())[words.indices.to_numpy()]
        ends = np.array(self.ends)
        starts, sizes = ends[word], ends[word + 1] - ends[word]
        after = np.cumsum(sizes)
        ids = np.array(self.ids, np.uint32)[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        words_before = np.searchsorted(np.flatnonzero(begins), bounds)
        return ids, np.diff(np.append(0, after)[words_before])


@lru_cache(maxsize=1)
def _word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's token ids and an end mark, cut into pieces of at most ``capacity``.

    Columns: the id, piece (from 0), start (ids before it), length, ids_crc32 (of its little-endian 32-bit ids)
    and, if asked for, the ids.  Null and empty texts are one piece that holds the end mark alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(tokenizer_path)
        for piece in text_slices(batches, "text"):
            ids, sizes = tokenizer.encode(piece.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            at = (np.cumsum(sizes) - sizes)[doc] + start
            parts = [ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = [piece.column("id").take(pa.array(doc)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length),
                       pa.array([zlib.crc32(p) for p in parts], pa.int64())]
            if keep_ids:
                columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kept = ", ids array<int>" if keep_ids else ""
    schema = f"{id_col} {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long{kept}"
    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    return rows.mapInArrow(cut, schema)


class _Gaps:
    """Sequences by the room left in them, as ranges of sequence numbers."""

    def __init__(self):
        self.rooms, self.ranges = [], {}

    def add(self, room: int, first: int, n: int) -> None:
        if room and n:
            if room not in self.ranges:
                insort(self.rooms, room)
            self.ranges.setdefault(room, []).append((first, n))

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to ``most`` sequences with this room, numbered in a row: the first and how many."""
        first, n = self.ranges[room].pop()
        if n > most:
            self.ranges[room].append((first + most, n - most))
        if not self.ranges[room]:
            del self.ranges[room], self.rooms[bisect_left(self.rooms, room)]
        return first, min(n, most)

    def smallest(self, least: int) -> int | None:
        at = bisect_left(self.rooms, least)
        return self.rooms[at] if at < len(self.rooms) else None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each length go: rows (length, n, first sequence, offset).

    A row puts the next n pieces of that length into n sequences numbered in a row, all at the same
    offset.  The number of rows depends on the lengths that occur, not on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    plan, gaps, opened = [], _Gaps(), 0
    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        at = bisect_left(large, capacity - length + 1) - 1
        partner = large[at] if at >= 0 else None
        n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
        if n == 0:
            partner, n = (large[at - 1], 1) if at > 0 else (None, 1)
        plan.append((length, n, opened, 0))
        left[length] -= n
        if partner is not None:
            plan.append((partner, n, opened, length))
            left[partner] -= n
        gaps.add(capacity - length - (partner or 0), opened, n)
        opened += n
        large = [x for x in large if left[x]]
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            room = gaps.smallest(length)
            if room is None:
                room, n = capacity, -(-left[length] // (capacity // length))
                gaps.add(room, opened, n)
                opened += n
            first, n = gaps.take(room, left[length])
            plan.append((length, n, first, capacity - room))
            left[length] -= n
            gaps.add(room - length, first, n)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: each piece's sequence, from 0, and its gapless place there.

    Pieces are at least 1 and at most ``capacity`` long.  The same pieces are packed alike whenever their columns tell them apart.
    """
    ties = [c for c, kind in pieces.dtypes if c != length_col and not kind.startswith(("array", "map", "struct"))]
    placed = numbered(pieces, "packing", length_col, *ties)
    counts = {r[length_col]: r["count"] for r in placed.groupBy(length_col).count().collect()}
    plan = np.array(sorted(plan_packing(counts, capacity), key=lambda row: row[0]), np.int64).reshape(-1, 4)
    begins = np.cumsum(plan[:, 1]) - plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(at: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(begins, at.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 2] + at.to_numpy() - begins[row], "offset": plan[row, 3]})

    return placed.withColumn("place", place("at")).select(*pieces.columns, "place.*")

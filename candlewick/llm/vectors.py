"""Near-duplicate vectors: an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie at most eps = sqrt(2 - 2c) apart.  They are
sorted by their grid cells of width eps on the leading principal axes and cut into
intervals.  Two intervals are compared only if the boxes around them come within eps;
inside a pair, halves are skipped in the same way before vectors are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from candlewick.llm.batches import stored
from candlewick.llm.components import components

AXES = 8
LEAF = 256
SLACK = 1e-9


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                 interval: int = 2048) -> DataFrame:
    """One row per vector: id, n_links, component_id and kept.

    Two vectors link when their cosine, in double precision, is at least ``least``; every link is
    found.  ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id
    reachable and ``kept`` marks the rows with that id.  Null, empty and zero vectors, and those with
    null or non-finite parts, link with nothing, nor do vectors of different lengths.  Equal
    vectors are compared once and counted as often as they occur.
    """
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType != ArrayType(FloatType()):
        vector = vector.cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("v"))
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("v", F.size("v"))))
    named, usable_rows = rows.select("id", "key"), rows.where("key is not null").select("key", "v")
    links = None
    for width, number in usable_rows.groupBy(F.size("v")).count().collect():
        found = _join(usable_rows.where(F.size("v") == width), width, number, least, interval)
        links = found if links is None else links.union(found)
    if links is None:
        return named.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                            F.col("id").isNotNull().alias("kept"))
    counts = links.where("n > 0").groupBy("key").agg(F.sum("n").alias("n_links"))
    groups = components(links.where("n = 0").select(F.col("key").alias("a"), F.col("other").alias("b")))
    classes = named.where("key is not null").groupBy("key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    classes = classes.join(groups, F.col("key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "key"))
    least_id = classes.groupBy("group").agg(F.min("first_id").alias("least_id"))
    classes = classes.join(least_id, "group").join(counts, "key", "left").select(
        "key", "least_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("least_id", "id")
    return named.join(classes, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def _principal_axes(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and leading axes of the unit vectors, from sums that each task makes of its rows."""
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for frame in frames:
            if len(frame):
                unit = np.column_stack([_unit(frame.v), np.ones(len(frame))])
                total += unit.T @ unit
        yield pd.DataFrame({"at": np.arange(total.size), "x": total.ravel()})

    parts = vectors.select("v").mapInPandas(sums, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).orderBy("at")
    total = parts.toPandas().x.to_numpy().reshape(width + 1, width + 1)
    mean = total[-1, :-1] / total[-1, -1]
    _, axes = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :AXES]


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    v = np.stack(list(vectors)).astype(float)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _join(vectors: DataFrame, width: int, number: int, least: float, interval: int) -> DataFrame:
    """Rows (key, other, n): a key's number of links where n is positive, else an edge between linked keys.

    An interval is one row.  Pairs of intervals are formed from the stored rows as they are
    read, so disk use grows with the vectors and not with the pairs.
    """
    eps = float(np.sqrt(2 - 2 * least)) + SLACK
    mean, axes = _principal_axes(vectors, width)
    one_type = vectors.schema["v"].dataType.simpleString()
    stored_as = np.float32 if one_type == "array<float>" else np.float64

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                copies = frame.groupby("key").key.transform("size")
                frame = frame.assign(copies=copies).drop_duplicates("key")
                yield frame.assign(cells=list(np.floor((_unit(frame.v) - mean) @ axes / eps).astype(np.int64)))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [frame for frame in frames if len(frame)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        rows["copies"] = rows.groupby("key").copies.transform("sum")
        rows = rows.drop_duplicates("key")
        at = (_unit(rows.v) - mean) @ axes
        order = np.lexsort(at.T[::-1])
        for some in np.array_split(order, max(1, round(len(order) / interval))):
            part = rows.iloc[some]
            yield pd.DataFrame({
                "low": [at[some].min(0)], "high": [at[some].max(0)], "keys": [part.key.to_numpy(np.int64).tobytes()],
                "copies": [part.copies.to_numpy(np.int64).tobytes()], "v": [np.stack(part.v.to_list()).astype(stored_as).tobytes()]})

    placed = vectors.mapInPandas(place, f"key long, v {one_type}, copies long, cells array<long>")
    ordered = placed.repartitionByRange(max(1, -(-number // interval)), "cells", "key").select("key", "v", "copies")
    blocks = ordered.mapInPandas(pack, "low array<double>, high array<double>, keys binary, copies binary, v binary")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "grid-order")

    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    apart = F.zip_with(F.zip_with("other_low", "high", lambda x, y: x - y), F.zip_with("low", "other_high", lambda x, y: x - y),
                       lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(apart, F.lit(0.0), lambda total, x: total + x * x) <= eps ** 2
    # This join reads the partitions of both sides pair by pair; others would first copy one side to every task.
    meet = blocks.hint("shuffle_replicate_nl").join(others, (F.col("block") <= F.col("other_block")) & near)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, name, one = _Links(least, eps), None, None
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.block != name:
                    name, one = row.block, _Side(row.keys, row.copies, row.v, stored_as, mean, axes)
                same = row.block == row.other_block
                two = one if same else _Side(row.other_keys, row.other_copies, row.other_v, stored_as, mean, axes)
                links.add(one, two, same)
            links.sum_up()
        yield links.rows()

    sides = meet.select("block", "keys", "copies", "v", "other_block", "other_keys", "other_copies", "other_v")
    return stored(sides.mapInPandas(compare, "key long, other long, n long"), "vector-links")


class _Side:
    """The vectors of one interval, in grid order."""

    def __init__(self, keys: bytes, copies: bytes, v: bytes, stored_as: type, mean: np.ndarray, axes: np.ndarray):
        self.keys, self.copies = np.frombuffer(keys, np.int64), np.frombuffer(copies, np.int64)
        self.unit = _unit(np.frombuffer(v, stored_as).reshape(len(self.keys), -1))
        self.place = (self.unit - mean) @ axes


class _Links:
    """The links that one task finds: how many each key has, and edges that connect the same keys as all of them."""

    def __init__(self, least: float, eps: float):
        self.least, self.eps = least, eps
        self.root: dict[int, int] = {}
        self.edges: list[tuple[int, int]] = []
        self.counts = pd.Series(dtype="int64")
        self.new_counts: list[pd.Series] = []

    def _top(self, x: int) -> int:
        root = self.root
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    def add(self, a: _Side, b: _Side, same: bool) -> None:
        counts = np.zeros(len(a.keys), np.int64), np.zeros(len(b.keys), np.int64)

        def meet(i0: int, i1: int, j0: int, j1: int) -> None:
            if i0 == i1 or j0 == j1 or same and j1 <= i0:
                return
            p, q = a.place[i0:i1], b.place[j0:j1]
            gap = np.maximum(0, np.maximum(q.min(0) - p.max(0), p.min(0) - q.max(0)))
            if (gap ** 2).sum() > self.eps ** 2:
                return
            if max(i1 - i0, j1 - j0) > LEAF:
                i, j = ((i0 + i1) // 2, (j0 + j1) // 2)
                for part in ((i0, i, j0, j), (i0, i, j, j1), (i, i1, j0, j), (i, i1, j, j1)):
                    meet(*part)
                return
            near = a.unit[i0:i1] @ b.unit[j0:j1].T >= self.least
            if same:
                near &= np.arange(j0, j1)[None, :] > np.arange(i0, i1)[:, None]
            if near.any():
                counts[0][i0:i1] += near @ b.copies[j0:j1]
                counts[1][j0:j1] += a.copies[i0:i1] @ near
                self._connect(a.keys[i0:i1], b.keys[j0:j1], near)

        meet(0, len(a.keys), 0, len(b.keys))
        self.new_counts += [pd.Series(c[c > 0], side.keys[c > 0]) for side, c in zip((a, b), counts) if c.any()]

    def _connect(self, a: np.ndarray, b: np.ndarray, near: np.ndarray) -> None:
        """Add edges until every linked pair is connected; pairs that are need none."""
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        a, b, near = a[rows].tolist(), b[columns].tolist(), near[np.ix_(rows, columns)]
        while True:
            near = near & (np.array([self._top(x) for x in a])[:, None] != np.array([self._top(y) for y in b]))
            open_rows = np.flatnonzero(near.any(1))
            if not len(open_rows):
                return
            for i, j in zip(open_rows.tolist(), near[open_rows].argmax(1).tolist()):
                x, y = self._top(a[i]), self._top(b[j])
                if x != y:
                    self.root[x] = y
                    self.edges.append((a[i], b[j]))

    def sum_up(self) -> None:
        if self.new_counts:
            counts = pd.concat([self.counts, *self.new_counts])
            self.counts, self.new_counts = counts.groupby(level=0).sum(), []

    def rows(self) -> pd.DataFrame:
        edges = pd.DataFrame(self.edges, columns=["key", "other"], dtype="int64").assign(n=0)
        counts = pd.DataFrame({"key": self.counts.index.astype("int64"), "other": 0, "n": self.counts.to_numpy()})
        return pd.concat([edges, counts]).astype("int64")

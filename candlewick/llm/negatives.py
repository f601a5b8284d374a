"""Hard-negative mining: vectors of other labels that score close to, but below, an anchor's positives.

Every anchor is scored against every vector, block by block.  Scores are exact inner products of integer
components.  A block's candidates are packed several to a number: their components, raised to be at least 0,
stand in separate bit fields of one wide integer, so that one multiplication per anchor
component serves all of them, and the fields of the sum are the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.batches import stored

ANCHOR_BLOCK = 4096
CANDIDATE_BLOCK = 4096
ANCHORS_AT_ONCE = 256
# Doubles hold integers of up to 53 bits exactly and multiply fastest.
EXACT_BITS = 53
LONGEST = (1 << 63) - 1


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
    """The inner products of each anchor in turn with every candidate, exact for integers of any size.

    Products beyond 64 bits count as the nearest 64-bit number.
    """
    low = int(candidates.min(initial=0))
    span = int(candidates.max(initial=0)) - low
    reach = max((sum(map(abs, row)) for row in anchors.tolist()), default=0) * span
    bits = reach.bit_length() + 1
    fields = max(1, EXACT_BITS // bits)
    kind, whole = (np.float64, np.int64) if bits <= EXACT_BITS else (object, object)
    size = -(-len(candidates) // fields)
    wide = np.zeros((candidates.shape[1], size), kind)
    for field in range(fields):
        part = (candidates[field * size:(field + 1) * size].T.astype(kind) - low) * (1 << bits * field)
        wide[:, :part.shape[1]] += part
    half = 1 << bits - 1
    halves = sum(half << bits * field for field in range(fields))
    raised = anchors.astype(whole).sum(1) * low - half
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        total = (anchors[start:start + ANCHORS_AT_ONCE].astype(kind) @ wide + halves).astype(whole)
        for row, lift in zip(total, raised[start:]):
            scores = np.concatenate([(row >> bits * field & (1 << bits) - 1) + lift for field in range(fields)])[:len(candidates)]
            yield scores if whole is np.int64 else np.clip(scores, -LONGEST - 1, LONGEST).astype(np.int64)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    found = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(found, vectors):
        row[:len(vector)] = vector
    return found


def _best(scores: np.ndarray, chosen: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` of the chosen places by score, highest first; equal scores keep their order."""
    if len(chosen) > most:
        least = np.partition(scores[chosen], len(chosen) - most)[len(chosen) - most]
        chosen = chosen[scores[chosen] >= least]
    return chosen[np.argsort(-scores[chosen], kind="stable")][:most]


def _scored(anchors: pd.DataFrame, candidates: pd.DataFrame):
    """Each anchor of a block with its scores; candidates must be in order of their ids."""
    width = max(anchors.v.map(len).max(), candidates.v.map(len).max())
    return zip(anchors.itertuples(index=False), packed_products(_matrix(anchors.v, width), _matrix(candidates.v, width)))


def _in_blocks(anchors: DataFrame, candidates: DataFrame, compare, schema: str) -> DataFrame:
    """Run ``compare`` on every pair of an anchor block and a candidate block, each pair a group of its own."""
    sides = []
    parts = [max(1, -(-side.count() // size)) for side, size in ((anchors, ANCHOR_BLOCK), (candidates, CANDIDATE_BLOCK))]
    for side, own, other, names in ((anchors, parts[0], parts[1], ("one", "two")), (candidates, parts[1], parts[0], ("two", "one"))):
        block = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        sides.append(side.withColumn(names[0], block).withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(other - 1)))))

    def ordered(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        rows = compare(one, two.sort_values("id", ignore_index=True)) if len(one) and len(two) else []
        return pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")])

    return sides[0].groupBy("one", "two").cogroup(sides[1].groupBy("one", "two")).applyInPandas(ordered, schema)


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(tie))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become floor(scale * x); a score is the inner product with the anchor.  An anchor's positives
    are its ``positives`` best other rows of the same label, and each one's negatives the ``negatives`` best rows of other
    labels that score from ``least`` to ``most`` percent of it; ties go to the smaller id.  Rows with a null
    id, label or vector or a null or non-finite component take no part; shorter vectors
    count as filled up with zeros; of rows that share an id, the one with the least label and vector stands for all.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(usable, F.lit(False)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).alias("label"), scaled.alias("v")).alias("row"), anchor.alias("anchor"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "row.*", "anchor")
    candidates = stored(rows, "vectors")
    anchors = stored(candidates.where("anchor").drop("anchor"), "anchors")

    def nearest(one: pd.DataFrame, two: pd.DataFrame) -> list[tuple]:
        ids, labels = two.id.to_numpy(), two.label.to_numpy()
        return [(a.id, ids[k], scores[k]) for a, scores in _scored(one, two)
                for k in _best(scores, np.flatnonzero((labels == a.label) & (ids != a.id)), positives)]

    found = _in_blocks(anchors, candidates, nearest, "id long, positive_id long, positive_score long")
    found = _first(found, ["id"], "positive_score", "positive_id", positives)
    found = found.groupBy("id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))

    def between(one: pd.DataFrame, two: pd.DataFrame) -> list[tuple]:
        ids, labels = two.id.to_numpy(), two.label.to_numpy()
        out = []
        for a, scores in _scored(one, two):
            other = labels != a.label
            for positive, score in zip(a.positive_ids.tolist(), a.positive_scores.tolist()):
                low, high = -(-least * score // 100), most * score // 100
                hits = np.flatnonzero(other & (scores >= low) & (scores <= high))
                out += [(a.id, positive, ids[k], score, scores[k]) for k in _best(scores, hits, negatives)]
        return out

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = _in_blocks(stored(anchors.join(found, "id"), "positives"), candidates, between, schema)
    hard = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

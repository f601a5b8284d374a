"""Mixing sources to target weights.

Each source is cut into blocks of documents by hash.  Whole passes over a source
take every block; the rest of its target takes blocks in a random order, the last
one only up to the exact word.  A splitting tree then deals the drawn blocks to
output shards: at each node, a multivariate hypergeometric draw divides the
source counts between two halves of the shards, so every shard gets an exact quota
from each source, and blocks are drawn without repeats within a pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.batches import local_table, stored

WORD = r"[^\x20\x09-\x0D]+"
PLAN = pa.schema({
    "mix_source": pa.string(), "mix_block": pa.int32(), "mix_source_words": pa.int64(), "mix_target": pa.float64(), "mix_passes": pa.int32(),
    "mix_cut_hash": pa.int64(), "mix_cut_words": pa.int64(), "mix_shards": pa.list_(pa.int32())})


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(words: np.ndarray, weights: np.ndarray, limit: float) -> np.ndarray:
    """Share all words by weight; no source gets over ``limit`` times its own, the rest is shared anew."""
    result, open_, left = np.zeros(len(words)), words > 0, float(words.sum())
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        full = open_ & (share > limit * words)
        if not full.any():
            return np.where(open_, share, result)
        result[full] = limit * words[full]
        left -= result[full].sum()
        open_ &= ~full
    return result


def split_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``counts[source]`` blocks to shards: shape (shards, sources), shard totals differ by one at most."""
    if shards == 1:
        return counts[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(counts - drawn, shards - left, rng)])


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (1, 2, 3), limit: float = 3, shards: int = 16, docs_per_block: int = 256,
             max_blocks: int = 4096, seed: int = 11) -> DataFrame:
    """``docs`` with what the mix takes of each row, in columns named ``mix_*``, which replace any of such names.

    Adds mix_size (words), mix_source_words, mix_target (its source's), mix_taken
    (words taken, repeats counted) and mix_draws, an array of (shard, words), one for each time the row is taken.
    Sources in code point order, null last, get the weights in turn.  Taken words
    meet each source's target to the word, up to equal rows at the one cut; no row is
    taken over ``limit`` times.  Rows without words are never taken.  All
    choices depend on ``seed``, the id and the size, so reruns agree; repeated rows are
    treated alike.  The plan has a row for each source and block: at most
    ``max_blocks`` for a source.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    sized = docs.withColumn("mix_size", word_count(F.col(text_col)))
    sized = sized.withColumn("mix_hash", F.xxhash64(F.lit(seed), F.col(id_col), F.col("mix_size")))
    # Texts are read once for the plan: its steps share this narrow table.
    keys = stored(sized.select(F.col(source_col).alias("source"), "mix_size", "mix_hash"), "sizes")
    sources = keys.groupBy("source").agg(F.sum("mix_size").alias("words"), F.count("*").alias("docs")).toPandas()
    sources = sources.sort_values("source", na_position="last", kind="stable").reset_index(drop=True)
    n = len(sources)
    sources["blocks"] = np.clip(-(-sources.docs // docs_per_block), 1, max_blocks)
    sources["target"] = targets(sources.words.to_numpy(float), np.resize(weights, n).astype(float), limit)
    lookup = local_table(
        spark, [(None if pd.isna(s) else s, int(b)) for s, b in zip(sources.source, sources.blocks)],
        pa.schema({"mix_source": pa.string(), "mix_blocks": pa.int32()}))
    block = F.pmod(F.shiftright("mix_hash", 20), F.col("mix_blocks")).cast("int")
    in_blocks = keys.join(F.broadcast(lookup), keys.source.eqNullSafe(lookup.mix_source)).withColumn("block", block)
    blocks = in_blocks.groupBy("mix_source", "block").agg(F.sum("mix_size").alias("words")).toPandas()

    draws, last = _draw_blocks(sources, blocks, shards, seed)
    cuts = _cut_points(in_blocks, last)
    rows = []
    for k, s in sources.iterrows():
        for b in range(int(s.blocks)):
            cut_hash, cut_words = cuts.get((k, b), (None, None))
            rows.append((None if pd.isna(s.source) else s.source, b, int(s.words), float(s.target),
                         len(draws[k][b]) - (cut_hash is not None), cut_hash, cut_words, draws[k][b]))
    plan = local_table(spark, rows, PLAN)
    small = F.broadcast(plan) if len(rows) <= 100_000 else plan

    placed = sized.join(F.broadcast(lookup), F.col(source_col).eqNullSafe(lookup.mix_source)).withColumn(
        "mix_at", block).drop("mix_source", "mix_blocks")
    joined = placed.join(small, F.col(source_col).eqNullSafe(plan.mix_source) & (F.col("mix_at") == plan.mix_block))
    part = (F.when(F.col("mix_cut_hash").isNull() | (F.col("mix_hash") > F.col("mix_cut_hash")), 0)
            .when(F.col("mix_hash") == F.col("mix_cut_hash"), F.col("mix_cut_words")).otherwise(F.col("mix_size")))
    words = F.transform("mix_shards", lambda shard, i: F.struct(
        shard.alias("shard"), F.when(i < F.col("mix_passes"), F.col("mix_size")).otherwise(part).alias("words")))
    drawn = F.filter(words, lambda d: d.words > 0)
    taken = F.aggregate("mix_draws", F.lit(0).cast("long"), lambda total, d: total + d.words)
    return joined.withColumn("mix_draws", drawn).withColumn("mix_taken", taken).select(
        *[docs[c] for c in docs.columns], "mix_size", "mix_source_words", "mix_target", "mix_taken", "mix_draws", "mix_hash")


def _draw_blocks(sources: pd.DataFrame, blocks: pd.DataFrame, shards: int, seed: int):
    """Shards of every draw of every block, and the block that each source takes in part with the words to take."""
    rng = np.random.default_rng(seed)
    by_source = {None if pd.isna(s) else s: g.set_index("block").words for s, g in blocks.groupby("mix_source", dropna=False)}
    order, last = [], {}
    for k, s in sources.iterrows():
        words = np.zeros(int(s.blocks))
        own = by_source.get(None if pd.isna(s.source) else s.source)
        if own is not None:
            words[own.index.to_numpy()] = own.to_numpy()
        passes, left = divmod(round(s.target), int(s.words)) if s.words else (0, 0)
        units = [rng.permutation(len(words)) for _ in range(passes)]
        if left:
            tail = rng.permutation(len(words))
            whole = int(np.searchsorted(np.cumsum(words[tail]), left, side="left"))
            last[k] = (int(tail[whole]), int(left - words[tail[:whole]].sum()))
            units.append(tail[: whole + 1])
        order.append(np.concatenate(units) if units else np.zeros(0, int))
    quotas = split_quotas(np.array([len(u) for u in order], np.int64), shards, rng) if len(order) else []
    draws = [[[] for _ in range(int(b))] for b in sources.blocks]
    for k, units in enumerate(order):
        for unit, shard in zip(units, np.repeat(np.arange(shards), quotas[:, k])):
            draws[k][unit].append(int(shard))
    return draws, {k: (sources.source[k], *v) for k, v in last.items()}


def _cut_points(in_blocks: DataFrame, last: dict) -> dict:
    """For each block taken in part, the hash of its row that is cut and the words taken of that row."""
    if not last:
        return {}
    spark = in_blocks.sparkSession
    wanted = local_table(
        spark, [(k, None if pd.isna(s) else s, b, w) for k, (s, b, w) in last.items()],
        pa.schema({"k": pa.int32(), "cut_source": pa.string(), "cut_block": pa.int32(), "wanted": pa.int64()}))
    rows = in_blocks.join(F.broadcast(wanted), F.col("mix_source").eqNullSafe(F.col("cut_source")) & (
        F.col("block") == F.col("cut_block"))).where("mix_size > 0")
    alike = rows.groupBy("k", "block", "wanted", "mix_hash").agg(F.sum("mix_size").alias("words"), F.count("*").alias("n"))
    upto = F.sum("words").over(Window.partitionBy("k").orderBy("mix_hash"))
    cut = alike.withColumn("before", upto - F.col("words")).where("before < wanted and before + words >= wanted")
    return {(r.k, r.block): (r.mix_hash, (r.wanted - r.before) // r.n) for r in cut.collect()}


def write_order(mixed: DataFrame, text_col: str = "text", seed: int = 11) -> DataFrame:
    """The rows of a planned mix as they are trained on: one for each draw, by shard and shuffled within it.

    A row that the plan takes in part keeps its first words.  Adds ``mix_shard``.
    """
    drawn = mixed.withColumn("mix_draw", F.explode("mix_draws"))
    cut = F.col("mix_draw.words") < F.col("mix_size")
    words = F.slice(F.regexp_extract_all(text_col, F.lit(f"({WORD})"), 1), 1, F.greatest(F.col("mix_draw.words").cast("int"), F.lit(1)))
    drawn = drawn.withColumn(text_col, F.when(cut, F.array_join(words, " ")).otherwise(F.col(text_col)))
    drawn = drawn.withColumn("mix_shard", F.col("mix_draw.shard"))
    return drawn.repartitionByRange("mix_shard", F.xxhash64(F.lit(seed + 1), "mix_hash")).sortWithinPartitions(
        "mix_shard", F.xxhash64(F.lit(seed + 1), "mix_hash")).drop("mix_draw", "mix_draws", "mix_hash")

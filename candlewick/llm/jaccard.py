"""Near-duplicate documents: a set similarity join on word shingles with adaptive prefixes.

Two sets with a Jaccard similarity of 0.8 share their rarest tokens: of each, the rarest
fifth plus ``l`` tokens hold ``l`` common ones at least.  Where a document's prefix
tokens are frequent, a longer prefix with more required matches leaves fewer candidates.

A first pass with prefixes in hash order, which needs no counts, drops the documents that
cannot have a partner.  The rest is joined by rarity.  Large groups of near copies are tied to
a few representatives first, so only pairs that could still connect two groups are listed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import series_slices, small, stored
from candlewick.llm.components import components

SHINGLE = 5
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
STAR_ROUNDS = 2


def shingles(texts: list[str]) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct five-word shingles; fewer words count as one shingle.

    Words are runs without ASCII white space, A-Z lower-cased.
    """
    words = [t.encode("utf-8", "replace").lower().split() for t in texts]
    flat = [w for doc in words for w in doc]
    codes = pd.util.hash_array(np.array(flat, dtype=object), categorize=False) if flat else np.zeros(0, np.uint64)
    result, at = [], 0
    for doc in words:
        own = codes[at:at + len(doc)]
        at += len(doc)
        n = max(len(own) - SHINGLE + 1, min(len(own), 1))
        mixed = np.full(n, len(own) if len(own) < SHINGLE else 0, np.uint64)
        for k in range(min(SHINGLE, len(own))):
            mixed = (mixed ^ own[k:k + n]) * MIX[k]
            mixed ^= mixed >> np.uint64(29)
        result.append(np.unique(mixed.view(np.int64)))
    return result


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "big", signed=True)


def _sets(text: Column, prefix_only: bool) -> Column:
    """A struct of set_id, n and tokens: the whole set, or its first quarter in hash order (see ``_required``)."""

    @F.pandas_udf("set_id long, n long, tokens array<long>")
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in series_slices(texts, 1 << 20):
            for tokens in shingles(part):
                n = len(tokens)
                kept = n - (4 * n + 4) // 5 + _required(n) if prefix_only else n
                rows.append((_set_id(tokens), n, tokens[:kept]))
        return pd.DataFrame(rows, columns=["set_id", "n", "tokens"])

    return read(text)


def _required(n):
    """Common tokens that the first pass asks for in prefixes in hash order."""
    return F.floor(n / 20) + 1 if isinstance(n, Column) else n // 20 + 1


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id.

    Documents link when 100 x the size of their sets' intersection reaches 80 x that of the union;
    ``component_id`` is the smallest id reachable by links, the document's own included.  Null
    and empty texts have no shingles and link with nothing.  Repeated rows each keep their row.
    Null ids are reachable but never name a component.
    """
    rows = _grouped(docs, id_col, text_col)
    names = rows.where("n > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return rows.join(names, "group", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    Ids that are null come last; of rows equal in id and text one stays.  Documents without
    shingles all stay.  Columns are unchanged.
    """
    rows = _grouped(docs, id_col, text_col)
    order = F.struct(F.col("id").isNull(), "id", "text_key")
    best = rows.where("n > 0").groupBy("group").agg(F.min_by(F.struct("id", "text_key"), order).alias("best")).select("best.*")
    copies = rows.where("n > 0").groupBy("id", "text_key").agg(F.count("*").alias("copies"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    best = stored(copies.join(best.select(F.col("id").alias("kept_id"), F.col("text_key").alias("kept_key")), same).select(
        "kept_id", "kept_key", "copies"), "kept")
    empty = rows.where("n = 0").select(F.col("id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    once = best.where("copies = 1").drop("copies").union(empty)
    again = best.where("copies > 1").drop("copies")

    def named(rows: DataFrame) -> DataFrame:
        rows = small(rows)
        same = docs[id_col].eqNullSafe(rows["kept_id"]) & (_text_key(docs[text_col]) == rows["kept_key"])
        return docs.join(rows, same, "left_semi")

    return named(once).union(named(again).dropDuplicates([id_col, text_col]))


def _text_key(text: Column) -> Column:
    return F.xxhash64(text, F.length(text))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, n, group) of every document; documents linked directly or through others share a group."""
    pages = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text_key = _text_key(F.col("text")).alias("text_key")
    first = pages.select("id", text_key, F.monotonically_increasing_id().alias("row"), _sets(F.col("text"), True).alias("s"))
    first = stored(first.select("id", "text_key", "row", "s.*"), "prefixes")

    # One row stands for all copies of a set; exchanges carry two numbers a token and nothing else.
    originals = stored(first.where("n > 0").groupBy("set_id").agg(F.min("row").alias("row")).select("row"), "originals")
    prefixes = first.join(small(originals), "row", "left_semi").select("row", F.explode("tokens").alias("token"))
    repeated = prefixes.groupBy("token").agg(F.count("*").alias("df")).where("df > 1").select("token")
    found = prefixes.join(repeated, "token").groupBy("row").agg(F.count("*").alias("found"))
    suspects = first.select("row", "n", "text_key").join(found, "row").where(F.col("found") >= _required(F.col("n")))
    suspects = stored(suspects.select("text_key"), "suspects")
    near = pages.where("text is not null").select(text_key, "text").join(small(suspects), "text_key", "left_semi")
    sets = stored(near.select(_sets(F.col("text"), False).alias("s")).select("s.*").dropDuplicates(["set_id"]), "sets")

    groups = _connect(sets)
    return first.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "id", "text_key", "n", F.coalesce("component", "set_id").alias("group"))


def _rare_tokens(sets: DataFrame) -> DataFrame:
    """(token, place, set_id, n, alone, matches): each set's rarest tokens that occur in other sets too.

    ``place`` is the token's rank by rarity in its set, ``alone`` the number of tokens that no other
    set has, and ``matches`` how many common tokens the prefix must bring.
    ``matches`` grows with the frequency of the last token of the plain prefix, an estimate of its candidates.
    """
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    shared = tokens.join(counts, "token").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("shared"))
    shared = shared.join(sets.select("set_id", "n"), "set_id")
    # Tokens of no other set come first in the order of rarity and bring no candidates.
    alone = (F.col("n") - F.size("shared")).cast("int")
    plain = (F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1 - alone).cast("int")
    cost = F.get("shared", F.col("plain") - 1).df
    matches = F.when(cost > 256, 4).when(cost > 16, 2).otherwise(1)
    ranked = shared.withColumn("plain", plain).withColumn("alone", alone).where("plain > 0").withColumn(
        "matches", F.least(matches, F.ceil(F.col("n") * 4 / 5).cast("int")))
    kept = F.slice("shared", F.lit(1), F.col("plain") + F.col("matches") - 1)
    rows = ranked.select("set_id", "n", "alone", "matches", F.posexplode_outer(kept).alias("at", "t"))
    return stored(rows.select("t.token", (F.col("alone") + F.col("at") + 1).alias("place"), "set_id", "n", "alone", "matches"), "rare")


def _connect(sets: DataFrame) -> DataFrame:
    """Components (node, component) of the sets under the similarity.

    The first steps compare the sets of a token and size with one of them only: first the one
    with the fewest tokens of its own, which is nearest to the common original of edited copies, then one
    by chance.  The last step compares all sets that share a token but not yet a group.
    """
    rare = _rare_tokens(sets).withColumn("size_class", F.floor(F.log(1.25, "n")))
    # Similar sets have ``common`` tokens at least, so their matches lie this far up in both orders of rarity.
    common, least = "(4 * (n + other.n) + 8) div 9", "least(matches, other.matches)"
    close = (f"group != other.group and 5 * least(n, other.n) >= 4 * greatest(n, other.n) and "
             f"place <= n - {common} + {least} and other.place <= other.n - {common} + {least}")
    edges, groups = None, None
    for step in range(STAR_ROUNDS + 1):
        placed = rare.withColumn("group", F.col("set_id")) if groups is None else rare.join(
            groups, F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_id")).drop("node", "component")
        member = F.struct("set_id", "n", "place", "matches", "group")
        if step < STAR_ROUNDS:
            order = F.struct(F.lit(0) if step else F.col("alone"), F.xxhash64(F.lit(step), "set_id"))
            chosen = placed.groupBy("token", "size_class").agg(F.min_by(member, order).alias("other"))
        else:
            split = placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
            placed = stored(placed.join(split, "token"), "open")
            chosen = placed.select("token", member.alias("other"))
        pairs = placed.join(chosen, ["token", "size_class"] if step < STAR_ROUNDS else "token").where(close)
        if step == STAR_ROUNDS:
            pairs = pairs.where("set_id < other.set_id")
            # Every common token of these pairs is listed, so the required matches can be counted.
            pairs = pairs.groupBy("set_id", F.col("other.set_id").alias("other_id"), F.least("matches", "other.matches").alias("least")).count().where("count >= least")
        else:
            pairs = pairs.select("set_id", F.col("other.set_id").alias("other_id")).distinct()
        links = stored(_verified(pairs.select("set_id", "other_id"), sets), "links")
        edges = links if edges is None else edges.union(links)
        groups = components(edges)
    return groups


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the similarity by their whole sets."""
    one = sets.select("set_id", "n", "tokens")
    two = sets.select(F.col("set_id").alias("other_id"), F.col("n").alias("m"), F.col("tokens").alias("others"))
    both = pairs.join(one, "set_id").join(two, "other_id")
    common = F.size(F.array_intersect("tokens", "others"))
    return both.where(100 * common >= 80 * (F.col("n") + F.col("m") - common)).select(F.col("set_id").alias("a"), F.col("other_id").alias("b"))

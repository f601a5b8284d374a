"""Benchmark decontamination by winnowing.

Texts are compared by hashes of eight consecutive words.  Of every three neighbouring
hashes the smallest is kept as a fingerprint, so any shared run of ten words shares at
least one.  Documents that share a fingerprint with the benchmark are extended: their
ten-word windows are matched against the benchmark's.  All steps are built-in
DataFrame functions.  Arrays are unnested with ``explode_outer``: for ``explode`` Spark
adds a filter on the array and computes the array's whole expression again for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import small, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GROUPS = 1 << 20


def exact_words(text: Column) -> Column:
    """Words with A-Z lower-cased: runs of a-z, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")


def _coarse_words(text: Column) -> Column:
    """As ``exact_words``, faster, with all letters lower-cased; equal exact words stay equal."""
    return F.array_remove(F.split(F.lower(F.replace(text, F.lit("Σ"), F.lit("σ"))), BETWEEN_WORDS), "")


def fingerprints(words: Column, short: list[int]) -> Column:
    """The winnowed hashes of a word array, one for each ten-word window, and the hashes of all its runs of each ``short`` length."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    # Four of the eight words stand for a run: fewer look-ups, and extension checks every word.
    runs = _bound(hashed, lambda h: F.transform(h, lambda a, i: F.xxhash64(a, *[F.get(h, i + k) for k in (2, 5, 7)])))
    least = _bound(runs, lambda r: F.transform(r, lambda a, i: F.least(a, F.get(r, i + 1), F.get(r, i + 2))))
    # Behind the last window, runs lack words: there, texts would match that only end in the same word.
    least = F.slice(least, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    whole = [F.transform(_runs(words, n), lambda r: r.a) for n in short]
    return F.array_distinct(F.concat(least, *whole))


def _bound(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _runs(words: Column, length: int) -> Column:
    """Every run of ``length`` words as (start, length, two hashes), which together stand for the words."""
    def mark(array: Column) -> Column:
        rest = range(1, length)
        every = F.transform(array, lambda w, i: F.struct(
            i.alias("start"), F.lit(length).alias("length"), F.xxhash64(w, *[F.get(array, i + k) for k in rest]).alias("a"),
            F.xxhash64(F.lit(length), w, *[F.get(array, i + k) for k in rest]).alias("b")))
        return F.slice(every, F.lit(1), F.greatest(F.size(array) - (length - 1), F.lit(0)))

    return _bound(words, mark)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_hit and item_ids.

    ``n_hit`` counts the words inside any occurrence of a benchmark window: ten
    consecutive words of an item, or all words of a shorter one.  ``item_ids`` lists the
    items with such windows, as sorted strings; items without an id hit words but are not
    listed.  Null and empty texts have no words; repeated rows each keep their result.
    """
    texts, found = _match(docs, benchmark, text_col, item_col, item_text_col)
    results = texts.select("text_key", "n_words").join(found, "text_key", "left")
    pages = docs.select(F.col(id_col), _text_key(F.col(text_col)).alias("text_key"))
    return pages.join(results, "text_key", "left").select(
        id_col, F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    _, found = _match(docs, benchmark, text_col, item_col, item_text_col)
    hit = small(stored(found.select("text_key"), "contaminated"))
    return docs.join(hit, _text_key(docs[text_col]) == hit["text_key"], "left_anti")


def _text_key(text: Column) -> Column:
    return F.xxhash64(text, F.length(text))


def _group(text_key: Column) -> Column:
    """One of a fixed number of groups of texts, so that a list of groups stays small however many texts there are."""
    return F.pmod(text_key, F.lit(GROUPS))


def _match(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str) -> tuple[DataFrame, DataFrame]:
    """All texts (text_key, n_words, suspect), and those with benchmark windows (text_key, n_hit, item_ids)."""
    pages = docs.select(F.col(text_col).alias("text"))
    text_key = _text_key(F.col("text")).alias("text_key")
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    items = items.select("item_id", exact_words(F.col("text")).alias("words"), _coarse_words(F.col("text")).alias("coarse"))
    short = sorted(r.n for r in items.select(F.size("words").alias("n")).where(f"n between 1 and {WINDOW - 1}").distinct().collect())
    of_items = items.where(F.size("words") >= WINDOW).select("item_id", F.explode_outer(_runs(F.col("words"), WINDOW)).alias("w"))
    for n in short:
        of_items = of_items.union(items.where(F.size("words") == n).select("item_id", F.explode_outer(_runs(F.col("words"), n)).alias("w")))
    of_items = of_items.select("w.a", "w.b", "item_id").distinct()

    marks = items.select(F.explode_outer(fingerprints(F.col("coarse"), short)).alias("mark")).distinct().withColumn("known", F.lit(True))
    marked = pages.where("text is not null").select(text_key, _coarse_words(F.col("text")).alias("words"))
    marked = marked.select("text_key", F.size("words").alias("n_words"), F.explode_outer(fingerprints(F.col("words"), short)).alias("mark"))
    texts = stored(marked.join(small(marks), "mark", "left").groupBy("text_key").agg(
        F.first("n_words").cast("long").alias("n_words"), F.max("known").alias("suspect")), "texts")

    # Texts are picked by group where they lie, not shuffled: the few that only share a suspect's group hold no window anyway.
    suspects = texts.where("suspect").select(_group(F.col("text_key")).alias("group")).distinct()
    close = pages.select(text_key, "text").withColumn("group", _group(F.col("text_key"))).join(F.broadcast(suspects), "group", "left_semi")
    close = close.select("text_key", exact_words(F.col("text")).alias("words"))
    spans = close.select("text_key", F.explode_outer(F.concat(*[_runs(F.col("words"), n) for n in [*short, WINDOW]])).alias("w"))
    hits = spans.select("text_key", "w.*").join(small(of_items.select("a", "b").distinct()), ["a", "b"])
    by_text = hits.groupBy("text_key").agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                                           F.collect_set(F.struct("a", "b")).alias("windows"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1))))
    found = by_text.select("text_key", F.size(covered).cast("long").alias("n_hit"), F.explode_outer("windows").alias("w"))
    found = found.select("text_key", "n_hit", "w.*").join(of_items, ["a", "b"])
    found = found.groupBy("text_key").agg(F.first("n_hit").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return texts, found

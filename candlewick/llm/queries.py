"""Corpus preparation queries: each applies one operator to its whole table under ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import contamination, importance, jaccard, language, mixture, negatives, packing, repeats, secrets, toxicity, urls, vectors
from candlewick.llm.batches import small
from candlewick.sources.tables import read_table

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BASE_SECRETS = ("assign", "access", "hex")
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"


def _held_out():
    """A fixed quarter of the documents, by id, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model of ``labels.toxic`` learned from the documents that are not held out."""
    known = labels.select("doc_id", "toxic").dropna().distinct()
    return toxicity.fit(docs.select("doc_id", "text").where(~_held_out()).join(small(known), "doc_id"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, whether it reaches 0.3, and the offending words' offsets."""
    docs = read_table(spark, base_dir, "documents")
    found = toxicity.toxic_spans(F.col("text"), toxicity_model(docs, read_table(spark, base_dir, "labels")))
    docs = docs.select("doc_id", _held_out().alias("held_out"), found.alias("found"))
    score = F.col("found.score")
    return docs.select("doc_id", "held_out", score.alias("score"), (score >= 0.3).cast("int").alias("predicted"),
                       F.col("found.spans").alias("spans"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix with weights 1, 2, 3 in turn takes of every document, and the shards that get it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = mixture.plan_mix(docs)
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_words").alias("source_size"),
                        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"),
                        F.col("mix_draws.shard").alias("shards"))


def document_languages(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    pieces = language.read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE))
    docs = read_table(spark, base_dir, "documents")
    model = language.fit(docs.where(~_held_out()), pieces)
    found = docs.select("doc_id", _held_out().alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and offsets of the secrets in every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("found", lambda s: s.kind.isin(*BASE_SECRETS))

    def number(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(number, BASE_SECRETS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark: words hit and the items they come from."""
    found = contamination.find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the host and path rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.filter_urls(read_table(spark, base_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest id."""
    return jaccard.near_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.9 and its group, named by its smallest id."""
    return vectors.near_vectors(read_table(spark, base_dir, "embeddings"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is inside repeated 400-byte strings, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def importance_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of the quarter drawn by it."""
    return importance.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels are shifted, to stand for label noise."""
    vectors = read_table(spark, base_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens in pieces of at most 4096, and each piece's place in a training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack(packing.token_pieces(read_table(spark, base_dir, "documents"), path))

"""The corpus pipeline and its stages on the smallest shared tables, with columns whose names operators use inside."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm import queries
from candlewick.sources.tables import read_table

CLASHING = ["kept_id", "kept_key", "hit_key", "text_key", "group", "copies", "id", "row", "score", "at", "part", "component", "size"]


@pytest.fixture(scope="module")
def corpus(spark, sf001, tmp_path_factory):
    """The documents with further columns, some texts missing or blank, and one planted benchmark passage."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name in ("labels", "benchmark"):
        read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    passage = read_table(spark, sf001, "benchmark").where("text is not null").orderBy(F.desc(F.length("text"))).first()["text"]
    text = F.when(F.col("doc_id") % 41 == 0, None).when(F.col("doc_id") % 41 == 1, " ").when(F.col("doc_id") == 7, F.concat("text", F.lit(f" {passage} "))).otherwise(F.col("text"))
    docs = read_table(spark, sf001, "documents").withColumn("text", text)
    docs.withColumns({c: F.lit("x") for c in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_columns_and_clean_documents(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, corpus)
        assert out.columns == docs.columns, name
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
        assert kept[name] <= ids and len(kept[name]) > len(ids) / 2, name
    assert 7 not in kept["decontamination"] and kept["secrets"] == ids
    groups = {r.component_id for r in queries.near_duplicate_groups(spark, corpus).collect()}
    assert kept["near_duplicates"] == groups
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, corpus).collect() if r.contaminated}
    assert kept["decontamination"] == ids - leaks


def test_pipeline_runs_over_its_own_results_and_empty_tables(spark, corpus, tmp_path):
    assert corpus_pipeline.run(spark, corpus).count() > 0
    for name in ("labels", "benchmark", "documents"):
        read_table(spark, corpus, name).where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("query, columns", [
    (queries.importance_sample, ["doc_id", "n_features", "weight", "score", "rank"]),
    (queries.packed_documents, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]),
])
def test_queries_cover_every_document(spark, corpus, query, columns):
    got = query(spark, corpus)
    assert got.columns == columns
    assert got.select("doc_id").distinct().count() == read_table(spark, corpus, "documents").count()


def test_hard_negatives_have_ten_ranks_at_most(spark, sf001):
    got = queries.hard_negatives(spark, sf001)
    assert got.count() > 0 and got.agg(F.max("rank")).first()[0] <= 10

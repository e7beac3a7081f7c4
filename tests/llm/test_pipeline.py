"""The corpus pipeline on stored, odd and empty documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewire.llm import decontaminate, secrets


def test_corpus_is_free_of_what_the_stages_remove(spark, small_dir):
    corpus = corpus_pipeline.run(spark, small_dir).cache()
    stored = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert set(stored.columns) <= set(corpus.columns) and 0 < corpus.select("doc_id").distinct().count() < stored.count()
    assert decontaminate.leaked_items(corpus, spark.read.parquet(f"{small_dir}/benchmark.parquet")).count() == 0
    assert secrets.secret_report(corpus).filter("n_assign + n_access + n_hex > 0").count() == 0
    assert corpus.filter(F.length("text") != F.col("n_chars")).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_documents(spark, small_dir, name, stage):
    good = "The quick brown fox jumps over the lazy dog while nobody in the village is watching it."
    rows = [(1, good, "en", "a", 88, 1, "x"), (1, good, "en", "a", 88, 1, "x"), (None, None, None, None, None, None, None), (2, "", "en", None, 0, 2, "y"),
            (3, "word " * 100_000, None, "", None, 3, None), (None, good + " Again and again.", None, "a", 0, 0, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, row string")
    out = stage(spark, docs, small_dir)
    assert set(out.columns) >= {"doc_id", "text", "lang", "source", "n_chars"}
    assert {1, None} <= {r.doc_id for r in out.collect()}
    assert stage(spark, docs.limit(0), small_dir).count() == 0

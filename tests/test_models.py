"""Classifiers beat the majority class, reload identically, and fall back as promised."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewire.learn.classifier import fit_text_classifier, labels_of, score
from tidewire.learn.labelling import attach_category
from tidewire.learn.vectors import embed_tokens, fit_word_vectors, pool_embeddings
from tidewire.plans import models as M


def _beats_majority(spark, trained):
    counts = spark.read.parquet(f"{trained.folder}/label_counts")
    major = counts.filter("split = 'train'").orderBy(F.desc("rows"), "label").first().label
    holdout = trained.holdout
    n = holdout.count()
    acc = holdout.filter("label = prediction").count() / n
    share = holdout.filter(F.col("label") == major).count() / n
    assert acc > share, (acc, share)
    allowed = set(labels_of(trained.model))
    assert {r.prediction for r in holdout.select("prediction").distinct().collect()} <= allowed


@pytest.mark.parametrize("train", [M.train_bias, M.train_sentiment, M.train_category],
                         ids=["bias", "sentiment", "category"])
def test_beats_majority(spark, mid_dir, train):
    _beats_majority(spark, train(spark, mid_dir))


def test_reload_scores_same(spark, mid_dir):
    rows = M.reload_model_scores_same(spark, mid_dir)
    assert rows.count() > 0
    assert rows.filter("before <=> after").count() == rows.count()


def test_category_fallback(spark):
    train = spark.createDataFrame([("sports", "playoff game win"), ("arts", "gallery painting show")] * 5,
                                  "label string, text string")
    model = fit_text_classifier(train, head="naive_bayes")
    rows = spark.createDataFrame([(None,), ("",), ("!!! ...",), ("playoff tonight",)], "text string")
    got = [r.category for r in attach_category(rows, model).collect()]
    assert got == ["General", "General", "General", "sports"]


@pytest.mark.parametrize("head", ["naive_bayes", "logistic", "perceptron"])
def test_heads_learn_an_easy_task(spark, head):
    rows = [("sports", f"playoff game {i} win team") for i in range(30)] + \
           [("arts", f"gallery painting {i} show museum") for i in range(30)]
    df = spark.createDataFrame(rows, "label string, text string")
    model = fit_text_classifier(df, head=head)
    acc = score(model, df).filter("label = prediction").count() / df.count()
    assert acc >= 0.9


def test_vectors_lookup_and_pool(spark):
    texts = spark.createDataFrame([("Rome hosts talks in Rome",), ("Talks stall",), ("",), (None,)] * 3,
                                  "text string")
    model = fit_word_vectors(texts, min_count=1, vector_size=8).checkpoint()
    table = {r.word: np.array(r.vector) for r in model.collect()}
    tokens = embed_tokens(texts.distinct(), model).collect()
    assert all(np.allclose(np.array(r.vector), table[r.token]) for r in tokens)
    pooled = {r.text: r for r in pool_embeddings(texts, model, vector_size=8).collect()}
    expected = np.mean([table[w] for w in ["rome", "hosts", "talks", "in", "rome"]], axis=0)
    assert np.allclose(pooled["Rome hosts talks in Rome"].vector, expected, atol=1e-6)
    assert pooled[""].n_tokens == 0 and pooled[None].n_tokens == 0


def test_score_with_callers_model(spark):
    from tidewire.learn.classifier import score_with

    def make_predict_fn():
        def predict(texts):
            return np.array(["long" if len(t) > 5 else "short" for t in texts])
        return predict

    df = spark.createDataFrame([("tiny",), ("a longer text",), (None,)], "text string")
    assert [r.prediction for r in score_with(df, make_predict_fn).collect()] == ["short", "long", "short"]


def test_save_and_reload_in_new_session(spark, tmp_path):
    from tidewire.learn.classifier import save_and_reload
    rows = [("sports", f"playoff game {i} win") for i in range(10)] + [("arts", f"gallery show {i}") for i in range(10)]
    df = spark.createDataFrame(rows, "label string, text string")
    model = fit_text_classifier(df)
    again = save_and_reload(model, str(tmp_path / "m"), spark.newSession())
    before = [r.prediction for r in score(model, df).orderBy("text").collect()]
    after = [r.prediction for r in score(again, df).orderBy("text").collect()]
    assert before == after


def test_predict_with_saved_model(spark, small_dir):
    trained = M.train_sentiment(spark, small_dir)
    from_saved = M.predict_sentiment(spark, small_dir, model=f"{trained.folder}/model")
    labels = set(labels_of(trained.model))
    rows = from_saved.collect()
    assert rows and all(len(r.sentiment) == 1 and r.sentiment[0] in labels for r in rows)


def test_shared_tokens_give_the_same_labels(spark, small_dir):
    from tidewire.learn.labelling import attach_bias, attach_labels, attach_sentiment
    sentiment = M.train_sentiment(spark, small_dir).model
    bias = M.train_bias(spark, small_dir).model
    category = M.train_category(spark, small_dir).model
    heads = M.wire_headlines(spark, small_dir, non_null=False)
    one = attach_labels(heads, sentiment, bias, category)
    three = attach_category(attach_bias(attach_sentiment(heads, sentiment), bias), category)
    cols = ["source", "text", "sentiment", "bias_rating", "category"]
    assert one.columns == three.columns
    assert sorted(map(repr, one.select(*cols).collect())) == sorted(map(repr, three.select(*cols).collect()))


def test_token_lookup_same_by_broadcast_or_shuffle(spark, tmp_path):
    texts = spark.createDataFrame([("Rome hosts talks in Rome",), ("Talks stall",), ("unknown words",)], "text string")
    fit_word_vectors(texts.limit(2), min_count=1, vector_size=4).write.parquet(str(tmp_path / "vectors"))
    table = spark.read.parquet(str(tmp_path / "vectors"))

    def rows(df):
        return sorted((r.text, r.position, r.token, None if r.vector is None else tuple(r.vector))
                      for r in df.collect())

    by_broadcast = embed_tokens(texts, table)
    assert "BroadcastHashJoin" in by_broadcast._jdf.queryExecution().executedPlan().toString()
    broadcast_rows = rows(by_broadcast)
    # without Spark's size-based broadcast, the lookup is a shuffle join
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by_shuffle = embed_tokens(texts, table)
        assert "BroadcastHashJoin" not in by_shuffle._jdf.queryExecution().executedPlan().toString()
        shuffle_rows = rows(by_shuffle)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert broadcast_rows == shuffle_rows
    assert any(r[3] is None for r in shuffle_rows)


def test_scoring_with_a_callers_model_writes_nothing(spark, small_dir, tmp_path):
    from tidewire.session import shared_dir
    before = sorted(os.listdir(f"{shared_dir(spark).removeprefix('file:')}/tidewire")) if os.path.isdir(
        f"{shared_dir(spark).removeprefix('file:')}/tidewire") else []
    by_length = F.pandas_udf(lambda texts: texts.str.len().gt(40).map({True: "long", False: "short"}), "string", F.PandasUDFType.SCALAR)
    for job, column in ((M.predict_sentiment, "sentiment"), (M.predict_bias, "bias_rating"), (M.predict_category, "category")):
        rows = job(spark, small_dir, model=by_length).filter(F.length("heading") > 0).collect()
        label = lambda r: r[column] if column == "category" else r[column][0]
        assert all(label(r) in ("long" if len(r.heading) > 40 else "short", "General") for r in rows)
    after = sorted(os.listdir(f"{shared_dir(spark).removeprefix('file:')}/tidewire")) if before else []
    assert after == before


def test_topic_model_reads_whole_texts(spark):
    filler = " ".join(f"word{i % 50}" for i in range(600))
    rows = [(t, f"{filler} {w} {w} {w}") for t, w in (("ARTS", "gallery"), ("SPORTS", "playoff")) for _ in range(30)]
    model = fit_text_classifier(spark.createDataFrame(rows, "label string, text string"))
    got = {r.text[-7:]: r.prediction for r in score(model, spark.createDataFrame([(r[1],) for r in rows], "text string")).collect()}
    assert got == {"gallery": "ARTS", "playoff": "SPORTS"}

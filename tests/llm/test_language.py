"""Accuracy on documents that the model has not learned from."""

from pyspark.sql import functions as F

from tidewire.llm import language


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    rows = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 150 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_a_rare_language_is_learned(spark):
    common = F.concat(F.lit("the children walk to the old house near the river "), F.col("id").cast("string"))
    rare = F.concat(F.lit("lapset kävelevät vanhalle talolle joen rannalla "), F.col("id").cast("string"))
    is_rare = F.col("id") % 10_000 == 77
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(is_rare, rare).otherwise(common).alias("text"),
                                      F.when(is_rare, "fi").otherwise("en").alias("lang"))
    model = language.fit_language_model(docs)
    assert model.labels == ["en", "fi"]
    asked = spark.createDataFrame([("vanhalle talolle kävelevät lapset",), ("the old house near the children",)], "text string")
    assert [r.language.label for r in language.with_language(asked, model).collect()] == ["fi", "en"]


def test_odd_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(None, "the and of", None), (-5, None, "en"), (-6, "", "en"), (-7, "12 !?", "en"), (-8, "the " * 200_000, "en")], docs.schema)
    got = language.language_report(docs.unionByName(odd).withColumn("language", F.lit(1)))
    assert got.count() == docs.count() + 5
    assert {r.doc_id: r.lang_pred for r in got.filter("doc_id < -4").collect()} == {-5: "und", -6: "und", -7: "und", -8: "en"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.language_report(docs).first().lang_pred == "und"
    assert language.language_report(docs.limit(0)).count() == 0


def test_number_signs_are_no_letters():
    assert not language.has_letter("\u00bd \u00b2 7 _ \u2460")
    assert language.has_letter("\u00bd \u0436")

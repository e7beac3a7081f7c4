"""Headline-topic jobs against their DuckDB statements, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewire.functions.text import entity_words, punctuated_entities
from tidewire.operators.entities import count_entity_words, extract_entities
from tidewire.plans import headlines as H

CASES = [
    (H.decode_wire_records, H.DECODE_WIRE_RECORDS_SQL),
    (H.extract_headline_entities, H.EXTRACT_ENTITIES_SQL),
    (H.entity_word_counts, H.ENTITY_WORD_COUNTS_SQL),
    (H.top_entity_words, H.TOP_ENTITY_WORDS_SQL),
    (H.entity_word_counts_by_source, H.ENTITY_WORDS_BY_SOURCE_SQL),
    (H.word_count_messages, H.WORD_COUNT_MESSAGES_SQL),
    (H.first_headlines, H.FIRST_HEADLINES_SQL),
    (H.duplicate_headline_rate_by_source, H.DUPLICATE_HEADLINE_RATE_SQL),
    (H.top_sources_by_headlines, H.TOP_SOURCES_SQL),
    (H.word_counts_by_tagger, H.WORD_COUNTS_BY_TAGGER_SQL),
    (H.feed_sentiment_by_model, H.FEED_SENTIMENT_BY_MODEL_SQL),
    (H.headline_spread, H.HEADLINE_SPREAD_SQL),
    (H.late_record_report, H.LATE_RECORD_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert assert_same_rows(job(spark, mid_dir), sql, mid_dir) > 0


def test_entity_words_edge_cases(spark):
    rows = [("New York and Rome talks",), ("São Paulo meets G7 leaders",), ("no entities here",), (None,),
            ("Paris and Paris and Rome",), ("Jean-Luc visits AT&T",)]
    df = spark.createDataFrame(rows, "text string")
    got = {r.word: r["count"] for r in count_entity_words(df).collect()}
    assert got == {"new": 1, "york": 1, "rome": 2, "so": 1, "paulo": 1, "g7": 1, "paris": 1,
                   "jean": 1, "luc": 1, "at": 1, "t": 1}
    ents = [r.entities for r in extract_entities(df).collect()]
    assert ents[3] is None and ents[2] == [] and ents[4] == ["Paris", "Rome"]


def test_entity_normalisation(spark):
    df = spark.createDataFrame([(["New York", "U.S.", "São Paulo", "Jean-Luc", "AT&T", "G7", "..."],)],
                               "e array<string>")
    words = df.select(entity_words(F.col("e")).alias("w")).first().w
    assert words == ["new", "york", "us", "so", "paulo", "jeanluc", "att", "g7"]


def test_heavy_hitters_bounds(spark, mid_dir):
    exact = {r.word: r["count"] for r in H.entity_word_counts(spark, mid_dir).collect()}
    n = sum(exact.values())
    approx = {r.word: r.est_count for r in H.approx_entity_word_counts(spark, mid_dir).collect()}
    assert len(approx) <= 1000
    for word, c in exact.items():
        if c * 500 >= n:
            assert word in approx
    for word, est in approx.items():
        assert exact[word] <= est <= exact[word] + n / 1000


def test_approx_distinct_within_error(spark, mid_dir):
    exact = {r.source: r.distinct_headlines for r in H.duplicate_headline_rate_by_source(spark, mid_dir).collect()}
    approx = {r.source: r.est_distinct for r in H.approx_distinct_headlines_by_source(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    good = sum(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
    assert good >= 0.95 * len(exact) and min(approx.values()) >= 1


def test_dedupe_is_idempotent(spark, mid_dir):
    first = H.first_headlines(spark, mid_dir)
    assert first.groupBy("source", "text").count().filter(F.col("count") > 1).count() == 0


def test_callers_extractor(spark):
    df = spark.createDataFrame([("alpha beta alpha",)], "text string")
    got = extract_entities(df, extractor=lambda c: F.split(c, " ")).first().entities
    assert got == ["alpha", "beta"]


def test_tables_are_dealt_out_anew_only_on_request(spark, small_dir):
    from tidewire.sources.tables import read_table
    assert read_table(spark, small_dir, "wire_records").rdd.getNumPartitions() == 1
    assert read_table(spark, small_dir, "wire_records", 5).rdd.getNumPartitions() == 5


def test_heavy_hitters_of_very_many_words(spark):
    from tidewire.operators.sketches import heavy_hitters
    rare = spark.range(300_000).selectExpr("concat('w', id % 150000) AS word")
    common = spark.range(1, 400).selectExpr("concat('c', id) AS word", "explode(sequence(1, cast(200000 / id AS int)))").select("word")
    words = rare.unionByName(common).repartition(7)
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in heavy_hitters(words, "word").collect()}
    assert len(exact) > 100_000 and len(got) <= 1000
    assert {w for w, c in exact.items() if c * 500 >= n} <= set(got)
    assert all(exact[w] <= est <= exact[w] + n / 1000 for w, est in got.items())


def test_very_long_runs_of_capitalised_words(spark):
    from tidewire.streaming.operators import entity_count_updates
    wire = spark.createDataFrame([(None, ("Word " * 50_000).encode())], "key binary, value binary")
    assert [(r.word, r["count"]) for r in entity_count_updates(wire).collect()] == [("word", 50_000)]


def test_callers_tagger_feeds_the_counts(spark):
    text = spark.createDataFrame([("U.S. and K&M Freight meet Jean-Luc; K&M Freight waits",)], "text string")
    got = {r.word: r["count"] for r in count_entity_words(text, extractor=punctuated_entities).collect()}
    assert got == {"us": 1, "km": 1, "freight": 1, "jeanluc": 1}

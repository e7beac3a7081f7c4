"""Collector and corpus jobs against their DuckDB statements, plus round trips and edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_rows
from tidewire.functions.dates import parse_mixed_date
from tidewire.functions.text import source_host
from tidewire.operators.wire import dedupe_first, filter_valid_articles
from tidewire.plans import articles as A
from tidewire.plans import corpus as C

CASES = [
    (A.extract_source_host, A.EXTRACT_SOURCE_HOST_SQL),
    (A.valid_articles, A.VALID_ARTICLES_SQL),
    (A.article_rejection_counts, A.REJECTION_COUNTS_SQL),
    (A.preview_articles, A.PREVIEW_ARTICLES_SQL),
    (A.headline_edits, A.HEADLINE_EDITS_SQL),
    (A.collect_news_headlines, A.COLLECT_NEWS_HEADLINES_SQL),
    (A.publish_reddit_headlines, A.PUBLISH_REDDIT_SQL),
    (A.publish_wire_records, A.PUBLISH_WIRE_RECORDS_SQL),
    (C.clean_article_corpus, C.CLEAN_ARTICLE_CORPUS_SQL),
    (C.parse_mixed_dates, C.PARSE_MIXED_DATES_SQL),
    (C.corpus_bias_by_source, C.CORPUS_BIAS_BY_SOURCE_SQL),
    (C.tag_frequency, C.TAG_FREQUENCY_SQL),
    (C.distinct_headline_pool, C.DISTINCT_HEADLINE_POOL_SQL),
    (C.replay_corpus_headlines, C.REPLAY_CORPUS_HEADLINES_SQL),
    (C.label_distribution, C.LABEL_DISTRIBUTION_SQL),
    (C.count_rows, C.COUNT_ROWS_SQL),
    (C.train_test_split, C.TRAIN_TEST_SPLIT_SQL),
    (C.seeded_shuffle, C.SEEDED_SHUFFLE_SQL),
    (C.topic_label_dictionary, C.LABEL_DICTIONARY_SQL),
    (C.encode_topic_labels, C.ENCODE_LABELS_SQL),
    (C.tokenize_topic_texts, C.TOKENIZE_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert assert_same_rows(job(spark, mid_dir), sql, mid_dir) > 0


def test_host_rule(spark):
    urls = ["https://www.a.com/x", "http://m.a.com:80/x", "a.com", "/r/news/1", "", "https://a.com?q=1",
            "HTTPS://A.com/x", "ftp://a.com", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.h for r in df.select(source_host("url").alias("h")).collect()]
    assert got == ["a.com", "m.a.com", "a.com", "user", "user", "a.com?q=1", "HTTPS", "ftp", None]


def test_validation_and_pair_dedupe(spark):
    df = spark.createDataFrame([(1, "u", "ok"), (2, "u", "[removed]"), (3, "u", "x [Removed]"), (4, "u", None),
                                (5, None, "ok")], "id int, url string, title string")
    assert sorted(r.id for r in filter_valid_articles(df).collect()) == [1, 2]
    pairs = spark.createDataFrame([("a", "t", 1), ("a", "t", 2), ("b", "t", 3), ("a_b", "c", 4), ("a", "b_c", 5)],
                                  "source string, text string, n int")
    firsts = dedupe_first(pairs, ["source", "text"], ["n"], ["n"])
    assert sorted(r.n for r in firsts.collect()) == [1, 3, 4, 5]


def test_mixed_dates(spark):
    texts = ["June 30th, 2024", "6/2/2024", "Jul 1, 2024", "junk", "", "unknown", "2024-06-02",
             "February 30, 2024", "May 5, 2024", "Jun 2nd, 2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_mixed_date("t").alias("d")).collect()]
    d = datetime.date
    assert got == [d(2024, 6, 30), d(2024, 6, 2), d(2024, 7, 1), None, None, None, d(2024, 6, 2), None,
                   d(2024, 5, 5), None]


def _blank_as_null(rows):
    """Rows with empty strings read as null: the CSV reader may return either."""
    return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)


def test_corpus_csv_round_trip(spark, mid_dir):
    back = C.corpus_csv_round_trip(spark, mid_dir)
    _, expected = duck_rows("""SELECT shard, unnamed_0, url, date, title, to_json(tags)::VARCHAR, heading,
        source, text, bias_rating FROM corpus_shards""", mid_dir)
    got = [tuple(r) for r in back.collect()]
    assert _blank_as_null(got) == _blank_as_null(expected)
    assert any("\n" in (r[8] or "") for r in got) and any('"' in (r[6] or "") for r in got)


def test_sentiment_csv_round_trip(spark, mid_dir):
    back = C.read_sentiment_csv(spark, mid_dir)
    _, expected = duck_rows("SELECT sentiment, text FROM sentiment_rows", mid_dir)
    assert sorted(map(repr, (tuple(r) for r in back.collect()))) == sorted(map(repr, expected))


def test_category_csv_round_trip(spark, mid_dir):
    back = C.read_category_csv(spark, mid_dir)
    _, expected = duck_rows("SELECT split, label, text FROM category_rows", mid_dir)
    assert _blank_as_null(tuple(r) for r in back.collect()) == _blank_as_null(expected)


def test_unseen_label_fails(spark):
    from tidewire.operators.labels import build_label_dictionary, encode_labels
    train = spark.createDataFrame([("a",), ("b",)], "label string")
    rows = spark.createDataFrame([("a",), ("c",)], "label string")
    with pytest.raises(Exception):
        encode_labels(rows, build_label_dictionary(train)).collect()


def test_split_ignores_partitioning(spark, mid_dir):
    from tidewire.operators.ordering import with_split
    rows = C.sentiment_rows(spark, mid_dir)
    one = {(r.text, r.split) for r in with_split(rows.repartition(1), "text").collect()}
    many = {(r.text, r.split) for r in with_split(rows.repartition(7, "label"), "text").collect()}
    assert one == many
    texts_by_split = {}
    for text, split in one:
        texts_by_split.setdefault(text, set()).add(split)
    assert all(len(s) == 1 for s in texts_by_split.values())


def test_collector_rerun_on_own_output(spark, mid_dir):
    first = A.collect_news_headlines(spark, mid_dir)
    again = dedupe_first(first, ["source", "text"], ["fetch_id"], ["fetch_id"])
    assert sorted(tuple(r) for r in again.select("source", "text", "fetch_id").collect()) == \
        sorted(tuple(r) for r in first.select("source", "text", "fetch_id").collect())


def test_numbering_splits_a_hot_row(spark):
    from tidewire.operators.ordering import number_rows
    rows = [("hot",)] * 3000 + [(f"k{i:04d}",) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string").repartition(8)
    # keep the small range partitions apart so the split of the hot value is visible
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, [F.col("k").asc()])
        got = [(r.position, r.k) for r in numbered.orderBy("position").collect()]
        by_partition = numbered.filter("k = 'hot'").rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [p for p, _ in got] == list(range(1, 4001))
    assert [k for _, k in got] == sorted(k for (k,) in rows)
    assert sum(1 for n in by_partition if n) > 1

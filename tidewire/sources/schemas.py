"""Declared schemas of the landed tables, so no job depends on inference."""

from __future__ import annotations

from pyspark.sql import types as T

WIRE_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
])

RAW_ARTICLES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

CORPUS_SHARDS = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("unnamed_0", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("heading", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("bias_rating", T.StringType()),
])

SENTIMENT_ROWS = T.StructType([
    T.StructField("sentiment", T.StringType()),
    T.StructField("text", T.StringType()),
])

CATEGORY_ROWS = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
])

RESULT_MESSAGES = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

HOLDOUT_PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("predicted", T.ArrayType(T.StringType())),
    T.StructField("scores", T.ArrayType(T.FloatType())),
    T.StructField("scored_at", T.TimestampType()),
])

TABLES: dict[str, T.StructType] = {
    "wire_records": WIRE_RECORDS,
    "raw_articles": RAW_ARTICLES,
    "article_pages": ARTICLE_PAGES,
    "corpus_shards": CORPUS_SHARDS,
    "sentiment_rows": SENTIMENT_ROWS,
    "category_rows": CATEGORY_ROWS,
    "result_messages": RESULT_MESSAGES,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
}

# The record shape on the headline topic: what a Kafka source yields.
HEADLINE_RECORD = WIRE_RECORDS

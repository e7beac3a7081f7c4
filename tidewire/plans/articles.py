"""Jobs over fetched API and forum articles (``raw_articles``): the collector side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators.corpus import preview
from tidewire.operators.wire import (
    filter_valid_articles,
    publish_records,
    rejection_counts,
    rejection_reason,
    to_wire_records,
    with_source_host,
)
from tidewire.operators.versions import value_versions
from tidewire.session import run_dir
from tidewire.sources.tables import read_table


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_articles")


def extract_source_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source host of each fetched article's URL by the collector's rule."""
    return with_source_host(articles(spark, tables_dir)).select("fetch_id", "source")


def valid_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with a URL and a usable title, both feeds."""
    return filter_valid_articles(articles(spark, tables_dir)).select("fetch_id", "title", "url")


def article_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many fetched articles each feed loses, by first failed rule."""
    return rejection_counts(articles(spark, tables_dir))


def preview_articles(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` fetched articles by fetch id."""
    return preview(articles(spark, tables_dir).select("fetch_id", "feed", "title", "url"), n, ["fetch_id"])


def collect_news_headlines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The collector: validate API articles, derive hosts, keep each (host, title) once, publish.

    Writes three folders under ``out_dir``: ``rejected`` (invalid articles and
    the rule they failed), ``headlines`` (the kept pairs with their first
    fetch id) and ``wire`` (key = host, value = title, UTF-8). Returns the
    written headlines, so the result is read once rather than recomputed.
    """
    out = out_dir or run_dir(spark, "collect_news_headlines")
    api = articles(spark, tables_dir).filter(F.col("feed") == "newsapi")
    checked = api.withColumn("reason", rejection_reason())
    (checked.filter(F.col("reason") != "valid")
     .select("fetch_id", "feed", "url", "title", "reason")
     .write.parquet(f"{out}/rejected"))
    kept = with_source_host(checked.filter(F.col("reason") == "valid")).withColumnRenamed("title", "text")
    firsts = kept.groupBy("source", "text").agg(F.min("fetch_id").alias("fetch_id"))
    firsts.write.parquet(f"{out}/headlines")
    headlines = spark.read.parquet(f"{out}/headlines")
    publish_records(to_wire_records(headlines), path=f"{out}/wire")
    return headlines


def publish_reddit_headlines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forum fallback: every forum title under its link's host, repeats kept."""
    out = out_dir or run_dir(spark, "publish_reddit_headlines")
    forum = (articles(spark, tables_dir)
             .filter((F.col("feed") == "reddit") & F.col("title").isNotNull() & F.col("url").isNotNull()))
    posts = with_source_host(forum).select("fetch_id", "source", F.col("title").alias("text"))
    posts.write.parquet(f"{out}/posts")
    posts = spark.read.parquet(f"{out}/posts")
    publish_records(to_wire_records(posts), path=f"{out}/wire")
    return posts


def publish_wire_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(host, title) of every article as binary key/value records; titleless rows dropped."""
    out = out_dir or run_dir(spark, "publish_wire_records")
    rows = with_source_host(articles(spark, tables_dir)).withColumnRenamed("title", "text")
    to_wire_records(rows, keep=("fetch_id",)).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    publish_records(records, path=f"{out}/wire")
    return records


def headline_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of an article's title over successive polls, for articles whose title changed or was withdrawn."""
    title = F.trim(F.regexp_replace("title", "[ \\t\\r\\n\\x{A0}]+", " "))
    polls = articles(spark, tables_dir).filter("feed = 'newsapi' AND url IS NOT NULL AND title IS NOT NULL").withColumn("title", title)
    versions = value_versions(polls, "url", "title", "fetched_at", "fetch_id")
    edited = F.max("version").over(Window.partitionBy("url")) > 1
    return versions.withColumn("edited", edited).filter("edited").drop("edited")


_HOST_SQL = ("CASE WHEN url IS NULL THEN NULL "
             "WHEN regexp_extract(url, '^(?:https?://)?(?:www\\.)?([^/:]+)', 1) = '' THEN 'user' "
             "ELSE regexp_extract(url, '^(?:https?://)?(?:www\\.)?([^/:]+)', 1) END")

EXTRACT_SOURCE_HOST_SQL = f"SELECT fetch_id, {_HOST_SQL} AS source FROM raw_articles"

VALID_ARTICLES_SQL = """SELECT fetch_id, title, url FROM raw_articles
WHERE url IS NOT NULL AND title IS NOT NULL AND NOT contains(title, '[Removed]')"""

REJECTION_COUNTS_SQL = """SELECT feed, CASE WHEN url IS NULL THEN 'null_url' WHEN title IS NULL THEN 'null_title'
  WHEN contains(title, '[Removed]') THEN 'removed' ELSE 'valid' END AS reason, count(*) AS rows
FROM raw_articles GROUP BY ALL"""

PREVIEW_ARTICLES_SQL = "SELECT fetch_id, feed, title, url FROM raw_articles ORDER BY fetch_id LIMIT 20"

COLLECT_NEWS_HEADLINES_SQL = f"""SELECT {_HOST_SQL} AS source, title AS text, min(fetch_id) AS fetch_id
FROM raw_articles
WHERE feed = 'newsapi' AND url IS NOT NULL AND title IS NOT NULL AND NOT contains(title, '[Removed]')
GROUP BY ALL"""

PUBLISH_REDDIT_SQL = f"""SELECT fetch_id, {_HOST_SQL} AS source, title AS text FROM raw_articles
WHERE feed = 'reddit' AND title IS NOT NULL AND url IS NOT NULL"""

PUBLISH_WIRE_RECORDS_SQL = f"""SELECT fetch_id, encode(coalesce({_HOST_SQL}, 'key')) AS key, encode(title) AS value
FROM raw_articles WHERE title IS NOT NULL"""

HEADLINE_EDITS_SQL = """WITH polls AS (
  SELECT url, trim(regexp_replace(title, '[ \\t\\r\\n\\x{A0}]+', ' ', 'g')) AS title, fetched_at, fetch_id
  FROM raw_articles WHERE feed = 'newsapi' AND url IS NOT NULL AND title IS NOT NULL
),
marked AS (
  SELECT *, lag(title) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) IS DISTINCT FROM title AS changed FROM polls
),
numbered AS (
  SELECT *, CAST(sum(changed::INT) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS INTEGER) AS version FROM marked
)
SELECT url, version, title, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetches
FROM numbered GROUP BY url, version, title QUALIFY max(version) OVER (PARTITION BY url) > 1"""

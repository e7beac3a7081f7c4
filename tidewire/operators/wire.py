"""Headline records on the wire: decoding, validation, de-duplication, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import DEFAULT_KEY, source_host, utf8_bytes, utf8_text

# Title text the news API puts in place of a withdrawn article.
REMOVED_MARKER = "[Removed]"


def decode_records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Binary key/value records to (source, text) strings, plus any kept columns."""
    return df.select(*keep, utf8_text("key").alias("source"), utf8_text("value").alias("text"))


def with_source_host(df: DataFrame, url_col: str = "url", out_col: str = "source") -> DataFrame:
    return df.withColumn(out_col, source_host(url_col))


def rejection_reason(url_col: str = "url", title_col: str = "title"):
    """The first validation rule an article fails, or 'valid'."""
    url, title = F.col(url_col), F.col(title_col)
    return (F.when(url.isNull(), "null_url")
            .when(title.isNull(), "null_title")
            .when(title.contains(REMOVED_MARKER), "removed")
            .otherwise("valid"))


def filter_valid_articles(df: DataFrame, url_col: str = "url", title_col: str = "title") -> DataFrame:
    """Keep articles with a URL and a title that does not contain '[Removed]'.

    The test is case-sensitive, so '[removed]' and empty titles pass.
    """
    url, title = F.col(url_col), F.col(title_col)
    return df.filter(url.isNotNull() & title.isNotNull() & ~title.contains(REMOVED_MARKER))


def rejection_counts(df: DataFrame, group_col: str = "feed") -> DataFrame:
    """Rows per (feed, first failed rule); the rows of a feed sum to its input."""
    return (df.select(group_col, rejection_reason().alias("reason"))
            .groupBy(group_col, "reason").agg(F.count(F.lit(1)).alias("rows")))


def dedupe_first(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per distinct key: the ``keep`` columns of the row smallest in ``order``.

    ``min_by`` over a struct is a declarative aggregate, so it is combined
    map-side: a headline repeated a million times by one host costs one
    partial row per task before the shuffle.
    """
    picked = F.min_by(F.struct(*keep), F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*")


def with_pair_key(wire: DataFrame) -> DataFrame:
    """Records that have a headline, with the columns that tell its pair: ``source`` and ``digest``.

    Pairs are compared as decoded text, so records that read the same are
    one pair even if their undecodable bytes differ. The digest is the
    SHA-256 of the text: shuffles and state carry a fixed size however
    long the headline is.
    """
    return (wire.filter(F.col("value").isNotNull())
            .withColumn("source", utf8_text("key")).withColumn("digest", F.sha2(utf8_text("value"), 256)))


def dedupe_headlines(wire: DataFrame) -> DataFrame:
    """First record of each (source, headline) pair on the wire.

    Case and white space matter; a null key is its own source. The first
    record is the one with the smallest (kafka_ts, kafka_partition,
    kafka_offset). Rows that landed twice are equal and collapse.
    """
    firsts = dedupe_first(
        with_pair_key(wire),
        keys=["source", "digest"],
        order=["kafka_ts", "kafka_partition", "kafka_offset"],
        keep=["value", "kafka_partition", "kafka_offset"],
    )
    return firsts.select("source", utf8_text("value").alias("text"), "kafka_partition", "kafka_offset")


def headline_counts_by_source(wire: DataFrame) -> DataFrame:
    """Per source: records on the wire and distinct headlines among them.

    Two partial-aggregated stages (by (source, headline), then by source)
    instead of COUNT(DISTINCT): a source holding a third of all rows still
    reaches the second stage as one partial row per task.
    """
    per_pair = with_pair_key(wire).groupBy("source", "digest").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("source").agg(F.sum("n").alias("records"),
                                          F.count(F.lit(1)).alias("distinct_headlines"))


def approx_distinct_headlines(wire: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct headlines per source, at fixed memory per group.

    A 2% relative standard deviation (4096 registers, a few KB per source)
    keeps a 5% error bound at 2.5 standard deviations; small sources are
    counted almost exactly by the sketch's sparse mode.
    """
    return (wire.filter(F.col("value").isNotNull())
            .groupBy(utf8_text("key").alias("source")).agg(F.approx_count_distinct(utf8_text("value"), rsd).alias("est"))
            .select("source", F.greatest(F.col("est"), F.lit(1)).cast("double").alias("est_distinct")))


def to_wire_records(df: DataFrame, source_col: str = "source", text_col: str = "text",
                    keep: tuple[str, ...] = (), default_key: str = DEFAULT_KEY) -> DataFrame:
    """(source, headline) rows as binary key/value records.

    Rows without text are dropped, as the producer cannot send them; a
    missing source is sent under ``default_key``.
    """
    return (df.filter(F.col(text_col).isNotNull())
            .select(*keep,
                    utf8_bytes(F.coalesce(F.col(source_col), F.lit(default_key))).alias("key"),
                    utf8_bytes(text_col).alias("value")))


def publish_records(records: DataFrame, fmt: str = "parquet", path: str | None = None,
                    topic: str | None = None, **options: str) -> None:
    """Write key/value records to a topic (``fmt='kafka'``) or to a folder of files."""
    writer = records.select("key", "value").write
    if fmt == "kafka":
        writer = writer.format("kafka").option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    writer.mode("errorifexists").format(fmt).options(**options).save(path)

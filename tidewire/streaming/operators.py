"""Stateful stream transformations over the headline topic.

Each function takes a streaming (or batch) DataFrame of topic records and
returns the transformed frame; the caller picks the sink and checkpoint. State
lives in the state store (RocksDB by default in ``build_session``), keyed and
partitioned by the grouping key, and is checkpointed with the offsets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import utf8_text
from tidewire.learn.labelling import Labeller, attach_labels
from tidewire.operators.entities import Extractor, explode_entity_words
from tidewire.operators.results import decode_results, encode_json
from tidewire.operators.wire import decode_records, with_pair_key

ENRICHED_FIELDS = ["source", "heading", "sentiment", "category", "bias_rating"]


def entity_count_updates(records: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """All-time count per entity word; in update mode each batch emits only changed words.

    Also carries the update as the result topic's JSON message in ``value``.
    """
    words = explode_entity_words(decode_records(records), extractor=extractor)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return encode_json(counts, ["word", "count"], keep=("word", "count"))


def hourly_count_updates(records: DataFrame, lateness: str) -> DataFrame:
    """Count per hour of event time and entity word; in update mode each batch emits only changed counts.

    An hour leaves the state once the latest event time is past it by more
    than ``lateness``; records of such an hour are dropped.
    """
    words = explode_entity_words(decode_records(records.withWatermark("kafka_ts", lateness), keep=("kafka_ts",)), keep=("kafka_ts",))
    counts = words.groupBy(F.window("kafka_ts", "1 hour").alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("hour"), "word", "count")


def dedupe_pairs(records: DataFrame) -> DataFrame:
    """Each (source, headline) pair the first time it arrives; the seen pairs stay in state forever.

    Pairs are compared as decoded text, by a digest of the headline: exact in
    practice, and the state holds a fixed-size key however long the headlines
    are. The emitted row carries the full headline.
    """
    firsts = with_pair_key(records).dropDuplicates(["source", "digest"])
    return decode_records(firsts, keep=("kafka_partition", "kafka_offset", "kafka_ts"))


def dedupe_pairs_within(records: DataFrame, horizon: str, event_time: str = "kafka_ts") -> DataFrame:
    """Each pair once per ``horizon`` of event time; state older than the watermark is dropped.

    Records later than the watermark are dropped too, which is what bounds
    the state.
    """
    firsts = (with_pair_key(records)
              .withWatermark(event_time, horizon)
              .dropDuplicatesWithinWatermark(["source", "digest"]))
    return decode_records(firsts, keep=("kafka_partition", "kafka_offset", "kafka_ts"))


def _join_gap(silence: timedelta) -> timedelta:
    """The longest gap inside a run. Session windows also join records that are exactly their gap apart."""
    return silence - timedelta(microseconds=1)


def headline_runs(records: DataFrame, silence: timedelta, lateness: str) -> DataFrame:
    """Runs of each (source, headline) pair that ``silence`` or more separates, with their number of ``records``.

    A run is emitted, and leaves the state, once the latest event time is past its end by more
    than ``lateness``, so that no record can join it any more. Records that land twice count once.
    """
    once = (records.filter(F.col("value").isNotNull()).withWatermark("kafka_ts", lateness)
            .dropDuplicatesWithinWatermark(["topic", "kafka_partition", "kafka_offset"]))
    gap = f"{_join_gap(silence) // timedelta(microseconds=1)} microseconds"
    return (decode_records(once, keep=("kafka_ts",)).groupBy(F.session_window("kafka_ts", gap), "source", "text")
            .agg(F.count(F.lit(1)).alias("count")))


def run_report(runs: DataFrame, silence: timedelta) -> DataFrame:
    """When each run began and ended, and how many repeats of its headline it held back."""
    return runs.select("source", "text", F.col("session_window.start").alias("first_seen"),
                       (F.col("session_window.end") - F.lit(_join_gap(silence))).alias("last_seen"), (F.col("count") - 1).alias("suppressed"))


def source_volume(records: DataFrame) -> DataFrame:
    """Running records and distinct headlines per source.

    Distinct aggregation is not allowed on streams, so the distinct count is
    a second branch: deduplicated pairs (state keyed by pair, never by
    source) each add one headline to their source.
    """
    every = records.select(utf8_text("key").alias("source"), F.lit(1).alias("r"), F.lit(0).alias("h"))
    firsts = (with_pair_key(records).dropDuplicates(["source", "digest"])
              .select("source", F.lit(0).alias("r"), F.lit(1).alias("h")))
    return every.unionByName(firsts).groupBy("source").agg(F.sum("r").cast("long").alias("records"),
                                                           F.sum("h").cast("long").alias("headlines"))


def label_headlines(records: DataFrame, sentiment: Labeller, bias: Labeller,
                    category: Labeller) -> DataFrame:
    """Sentiment, bias and topic labels for each headline, plus its JSON message in ``value``.

    Null text is dropped; the three models share one tokenization of the
    decoded text and run in the JVM, so the whole branch is stateless and
    pipelined.
    """
    heads = decode_records(records).filter(F.col("text").isNotNull())
    labelled = attach_labels(heads, sentiment, bias, category)
    enriched = labelled.withColumnRenamed("text", "heading").select(*ENRICHED_FIELDS)
    return encode_json(enriched, ENRICHED_FIELDS, keep=tuple(ENRICHED_FIELDS))


def union_results(enriched: DataFrame, counts: DataFrame) -> DataFrame:
    """One result stream from the two JSON branches, each message tagged with its kind."""
    return (enriched.select(F.lit("headline").alias("kind"), "value")
            .unionByName(counts.select(F.lit("count").alias("kind"), "value")))


def analyze_headlines(records: DataFrame, sentiment: Labeller, bias: Labeller,
                      category: Labeller, extractor: Extractor | None = None) -> DataFrame:
    """The analysis query: labelled headline messages and word-count updates as one JSON stream."""
    return union_results(label_headlines(records, sentiment, bias, category), entity_count_updates(records, extractor))


def parsed_results(messages: DataFrame) -> DataFrame:
    """Result-topic messages as typed fields with their offset and time."""
    return decode_results(messages, keep=("kafka_offset", "kafka_partition", "kafka_ts", "value"))

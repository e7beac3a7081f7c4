"""Streaming jobs over the headline and result topics, plus the batch analysis feed.

Each job reads its table as a stream of files (a Kafka topic in production,
through ``sources.wire.read_headline_stream``), runs until it has caught up,
and returns what its sink holds, reduced to the job's final answer. Offsets
and state are checkpointed under the job's folder, and every sink is
idempotent per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.learn.labelling import Labeller
from tidewire.plans.corpus import bias_rows, sentiment_rows
from tidewire.plans.headlines import DECODED_SQL, tone_of
from tidewire.plans.models import fit_labeller, topic_rows
from tidewire.session import run_dir
from tidewire.sources.tables import read_table, stream_table
from tidewire.streaming import operators as S
from tidewire.streaming.runner import batch_folder_sink, index_sink, read_batches, run_to_end
from tidewire.streaming.state import state_rows
from tidewire.streaming.totals import current_totals, since_snapshot, snapshot_totals, write_snapshot

WORD_UPDATE = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
                            T.StructField("value", T.StringType())])
PAIR = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
                     T.StructField("kafka_ts", T.TimestampType()), T.StructField("source", T.StringType()),
                     T.StructField("text", T.StringType())])
VOLUME = T.StructType([T.StructField("source", T.StringType()), T.StructField("records", T.LongType()),
                       T.StructField("headlines", T.LongType())])
HOURLY = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("word", T.StringType()),
                       T.StructField("count", T.LongType())])
MESSAGE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
ENRICHED = T.StructType([T.StructField("source", T.StringType()), T.StructField("heading", T.StringType()),
                         T.StructField("sentiment", T.ArrayType(T.StringType())),
                         T.StructField("category", T.StringType()),
                         T.StructField("bias_rating", T.ArrayType(T.StringType())),
                         T.StructField("value", T.StringType())])
INDEXED = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
                        T.StructField("kafka_ts", T.TimestampType()),
                        T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
                        T.StructField("source", T.StringType()), T.StructField("heading", T.StringType()),
                        T.StructField("sentiment", T.ArrayType(T.StringType())),
                        T.StructField("category", T.StringType()),
                        T.StructField("bias_rating", T.ArrayType(T.StringType()))])


def count_entity_words_stream(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Run the entity-count stream into ``out`` and return the current count of every word."""
    run_to_end(S.entity_count_updates(records), batch_folder_sink(f"{out}/updates"), f"{out}/checkpoint", "update")
    return current_totals(spark, out, WORD_UPDATE, ["word"], ["count"])


def stream_entity_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running entity word counts of the headline stream; the final totals per word."""
    out = out_dir or run_dir(spark, "stream_entity_word_counts")
    return count_entity_words_stream(spark, stream_table(spark, tables_dir, "wire_records"), out)


def compact_word_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the running word counts up to date and snapshot them; the current count of each word.

    Run between the runs of the stream that writes to ``out_dir``, it keeps
    reads of the current counts from growing with every past update.
    """
    out = out_dir or run_dir(spark, "compact_word_updates")
    count_entity_words_stream(spark, stream_table(spark, tables_dir, "wire_records"), out)
    snapshot_totals(spark, out, WORD_UPDATE, ["word"], ["count"])
    return current_totals(spark, out, WORD_UPDATE, ["word"], ["count"])


def checkpointed_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current entity word counts as the count stream's checkpoint holds them, without a read of its updates."""
    out = out_dir or run_dir(spark, "checkpointed_word_counts")
    updates = S.entity_count_updates(stream_table(spark, tables_dir, "wire_records"))
    run_to_end(updates, batch_folder_sink(f"{out}/updates"), f"{out}/checkpoint", "update")
    return state_rows(spark, f"{out}/checkpoint").select("key.word", "value.count")


def record_span(spark: SparkSession, tables_dir: str) -> str:
    """The time between the first and the last stored record: a lateness limit under which each of them counts."""
    seconds = read_table(spark, tables_dir, "wire_records").select(
        F.max("kafka_ts").cast("double") - F.min("kafka_ts").cast("double")).first()[0]
    return f"{int(seconds or 0) + 1} seconds"


def entity_words_by_hour(spark: SparkSession, tables_dir: str, lateness: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Entity word counts per hour of event time.

    ``lateness`` says how far a record may lag behind the latest time read so
    far; it bounds the state. Without it, the span of the stored records is
    taken, so that each of them counts in whatever order it is read.
    """
    out = out_dir or run_dir(spark, "entity_words_by_hour")
    updates = S.hourly_count_updates(stream_table(spark, tables_dir, "wire_records"), lateness or record_span(spark, tables_dir))
    run_to_end(updates, batch_folder_sink(f"{out}/updates"), f"{out}/checkpoint", "update")
    return current_totals(spark, out, HOURLY, ["hour", "word"], ["count"])


def stream_dedupe_headlines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First arrival of every (source, headline) pair, with no time limit."""
    out = out_dir or run_dir(spark, "stream_dedupe_headlines")
    records = stream_table(spark, tables_dir, "wire_records")
    run_to_end(S.dedupe_pairs(records), batch_folder_sink(f"{out}/pairs"), f"{out}/checkpoint", "append")
    return read_batches(spark, f"{out}/pairs", PAIR).select("source", "text")


def stream_dedupe_within_horizon(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 horizon: str = "24 hours") -> DataFrame:
    """First arrival of each pair within an event-time horizon; state is bounded by the watermark."""
    out = out_dir or run_dir(spark, "stream_dedupe_within_horizon")
    records = stream_table(spark, tables_dir, "wire_records")
    run_to_end(S.dedupe_pairs_within(records, horizon), batch_folder_sink(f"{out}/pairs"), f"{out}/checkpoint",
               "append")
    return read_batches(spark, f"{out}/pairs", PAIR).drop("batch_id")


def stream_headline_runs(spark: SparkSession, tables_dir: str, silence: timedelta = timedelta(hours=24),
                         lateness: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Runs of repeats of each headline: after a ``silence`` it is news again.

    ``lateness`` is as for ``entity_words_by_hour``. Finished runs come from the stream's
    output, and those still open from its state.
    """
    out = out_dir or run_dir(spark, "stream_headline_runs")
    runs = S.headline_runs(stream_table(spark, tables_dir, "wire_records"), silence, lateness or record_span(spark, tables_dir))
    run_to_end(runs, batch_folder_sink(f"{out}/runs"), f"{out}/checkpoint", "append")
    finished = read_batches(spark, f"{out}/runs", runs.schema).drop("batch_id")
    still_open = state_rows(spark, f"{out}/checkpoint").select("value.*")
    return S.run_report(finished.unionByName(still_open), silence)


def stream_source_volume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running records and distinct headlines per source host; the final totals."""
    out = out_dir or run_dir(spark, "stream_source_volume")
    records = stream_table(spark, tables_dir, "wire_records")
    run_to_end(S.source_volume(records), batch_folder_sink(f"{out}/updates"), f"{out}/checkpoint", "update")
    return current_totals(spark, out, VOLUME, ["source"], ["records", "headlines"])


def labelling_models(spark: SparkSession, tables_dir: str):
    """Fit the sentiment, bias and topic models; their Spark jobs are submitted concurrently."""
    tables = (sentiment_rows, bias_rows, topic_rows)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return tuple(pool.map(lambda rows: fit_labeller(spark, tables_dir, rows), tables))


def stream_label_headlines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every streamed headline with its three labels and its enriched JSON message."""
    out = out_dir or run_dir(spark, "stream_label_headlines")
    sentiment, bias, category = labelling_models(spark, tables_dir)
    labelled = S.label_headlines(stream_table(spark, tables_dir, "wire_records"), sentiment, bias, category)
    run_to_end(labelled, batch_folder_sink(f"{out}/enriched"), f"{out}/checkpoint", "append")
    return read_batches(spark, f"{out}/enriched", ENRICHED).drop("batch_id")


def analyze_headline_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis job: labelled headlines and word-count updates published as one JSON stream."""
    out = out_dir or run_dir(spark, "analyze_headline_stream")
    sentiment, bias, category = labelling_models(spark, tables_dir)
    messages = S.analyze_headlines(stream_table(spark, tables_dir, "wire_records"), sentiment, bias, category)
    run_to_end(messages, batch_folder_sink(f"{out}/published"), f"{out}/checkpoint", "update")
    return read_batches(spark, f"{out}/published", MESSAGE)


def label_headline_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch version of the analysis job over the stored topic: enriched messages plus final word counts."""
    out = out_dir or run_dir(spark, "label_headline_feed")
    sentiment, bias, category = labelling_models(spark, tables_dir)
    messages = S.analyze_headlines(read_table(spark, tables_dir, "wire_records"), sentiment, bias, category)
    messages.write.parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def build_index(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Index the result topic under ``out``, or what came in since the last run, and read the index."""
    parsed = S.parsed_results(stream_table(spark, tables_dir, "result_messages"))
    run_to_end(parsed, index_sink(f"{out}/index", f"{out}/quarantine", INDEXED.fieldNames()),
               f"{out}/checkpoint", "append")
    return read_index(spark, out)[0].drop("batch_id")


def read_index(spark: SparkSession, out: str) -> tuple[DataFrame, int]:
    """What readers see of the index: its newest rewritten copy, if there is one, and the batches after it."""
    return since_snapshot(spark, out, INDEXED, INDEXED.fieldNames(), "index")


def index_result_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The indexer: parse the result topic and append typed rows to a table, quarantining bad messages."""
    return build_index(spark, tables_dir, out_dir or run_dir(spark, "index_result_stream")).drop("kafka_partition")


def compact(index: DataFrame) -> DataFrame:
    """The index without superseded word counts: all headlines, and the latest count message of each word."""
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    latest = (index.filter(F.col("word").isNotNull()).groupBy("word").agg(F.max_by(F.struct(*index.columns), order).alias("row"))
              .select("row.*"))
    return index.filter(F.col("word").isNull()).unionByName(latest)


def rewrite_index(spark: SparkSession, out: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write a changed copy of the index for readers to start from, and read the index again.

    The copy is listed, with the last batch that it covers, once it is whole. So a failed run
    changes nothing, and messages indexed meanwhile are read from their own batches.
    """
    rows, through = read_index(spark, out)
    newest = rows.agg(F.max("batch_id")).first()[0]
    newest = through if newest is None else newest
    changed = change(rows.filter(F.col("batch_id") <= newest).drop("batch_id"))
    write_snapshot(spark, out, changed, newest)
    return read_index(spark, out)[0].drop("batch_id")


def compact_result_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the index up to date and remove superseded word counts from what its readers see.

    It can run again and again with the same ``out_dir``, also while messages are being indexed.
    """
    out = out_dir or run_dir(spark, "compact_result_index")
    build_index(spark, tables_dir, out)
    return rewrite_index(spark, out, compact)


def relabel(index: DataFrame, sentiment: Labeller | None = None, bias: Labeller | None = None, category: Labeller | None = None) -> DataFrame:
    """New labels for all headings of the index from the given models; labels without a model stay."""
    is_headline = F.col("word").isNull() & F.col("heading").isNotNull()
    heading = F.coalesce("heading", F.lit(""))
    changed = {name: F.array(model(heading)) for name, model in (("sentiment", sentiment), ("bias_rating", bias)) if model}
    changed |= {"category": category(heading)} if category else {}
    return index.withColumns({name: F.when(is_headline, new).otherwise(F.col(name)) for name, new in changed.items()})


def relabel_result_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None, sentiment: Labeller = tone_of,
                         bias: Labeller | None = None, category: Labeller | None = None) -> DataFrame:
    """After a change of models, label all headlines of the index anew; word counts stay as they are."""
    out = out_dir or run_dir(spark, "relabel_result_index")
    build_index(spark, tables_dir, out)
    return rewrite_index(spark, out, lambda index: relabel(index, sentiment, bias, category))


def indexed_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard read: the current count of each word from the index, without the topic or its JSON."""
    index = build_index(spark, tables_dir, out_dir or run_dir(spark, "indexed_word_counts"))
    return compact(index.select("kafka_ts", "kafka_partition", "kafka_offset", "word", "count").filter(
        F.col("word").isNotNull())).select("word", "count")


HEADLINE_RUNS_SQL = f"""WITH {DECODED_SQL},
once AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, source, text FROM decoded WHERE text IS NOT NULL),
marked AS (
  SELECT *, coalesce(kafka_ts - lag(kafka_ts) OVER w >= INTERVAL 24 HOUR, true) AS starts
  FROM once WINDOW w AS (PARTITION BY source, text ORDER BY kafka_ts)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY source, text ORDER BY kafka_ts) AS run FROM marked)
SELECT source, text, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen, count(*) - 1 AS suppressed
FROM numbered GROUP BY source, text, run"""

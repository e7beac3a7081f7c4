"""Running streaming queries against replayable sinks.

Sinks are ``foreachBatch`` writers that overwrite one folder per micro-batch
id. A batch replayed after a failure or restart rewrites the same folder, so
the sink holds each batch exactly once even though the engine delivers it at
least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


def batch_folder_sink(path: str, fmt: str = "parquet") -> BatchWriter:
    """Write each micro-batch to ``<path>/batch_id=<id>``, replacing an earlier attempt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def index_sink(table: str, quarantine: str, columns: list[str], fmt: str = "parquet") -> BatchWriter:
    """Split each micro-batch of parsed messages: parsed rows to ``table``, bad ones to ``quarantine``.

    Both are written per batch id, so a replayed batch replaces its own rows
    and a restart never duplicates them. Bad messages keep their offset and
    raw value for inspection.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.filter(F.col("kind") != "bad").select(*columns)
             .write.mode("overwrite").format(fmt).save(f"{table}/batch_id={batch_id}"))
            (batch.filter(F.col("kind") == "bad").select("kafka_offset", "kafka_partition", "kafka_ts", "value")
             .write.mode("overwrite").format(fmt).save(f"{quarantine}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def kafka_sink(topic: str, **options: str) -> BatchWriter:
    """Write each micro-batch's ``value`` (and ``key`` if present) to a Kafka topic."""
    def write(batch: DataFrame, batch_id: int) -> None:
        cols = [c for c in ("key", "value") if c in batch.columns]
        writer = batch.select(*cols).write.format("kafka").option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
    return write


def start(stream: DataFrame, sink: BatchWriter, checkpoint: str, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its offsets and state checkpointed at ``checkpoint``.

    Restarting with the same checkpoint resumes where the last committed
    micro-batch ended; a new, empty checkpoint starts from scratch.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(stream: DataFrame, sink: BatchWriter, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = start(stream, sink, checkpoint, output_mode)
    query.awaitTermination()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet files under ``path``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything a batch-folder sink holds, with its ``batch_id``; empty when nothing was written."""
    return read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))

"""The headline and result topics as streams: Kafka in production, files of the same schema offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewire.sources.schemas import HEADLINE_RECORD


def read_headline_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                         **options: str) -> DataFrame:
    """Subscribe to the headline topic.

    ``fmt='kafka'`` takes the usual connector options (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``...). Any other format reads files with
    the topic's record schema from ``path``, one micro-batch per new file set.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    return spark.readStream.schema(HEADLINE_RECORD).format(fmt).options(**options).load(path)


def write_result_stream(messages: DataFrame, checkpoint: str, fmt: str = "kafka", path: str | None = None,
                        output_mode: str = "update", available_now: bool = False, **options: str) -> StreamingQuery:
    """Publish the ``value`` column of a result stream with offsets and state kept at ``checkpoint``.

    Kafka output is at-least-once; the file formats accept append mode only,
    so update-mode results go through ``streaming.runner.batch_folder_sink``.
    ``available_now`` processes what is there and stops, for scheduled runs.
    """
    writer = (messages.select("value").writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).format(fmt))
    for key, value in options.items():
        writer = writer.option(key, value)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start() if path is None else writer.start(path)

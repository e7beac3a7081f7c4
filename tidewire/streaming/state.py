"""Reading what a stopped stream holds in its state, straight from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def state_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The ``key`` and ``value`` of each row in the state of a stream's last stateful step.

    The rows are those of the last finished micro-batch. They cost one read of the
    state, however many updates the stream has sent out since it first started.
    """
    return spark.read.format("statestore").load(checkpoint).select("key", "value")

"""Current values of streams that emit running totals, and snapshots that keep reading them cheap.

Such a stream writes a new total for every key that a micro-batch changed, to
``<out>/updates``. The latest total of a key is its current value. A snapshot
holds the current values up to some micro-batch; readers take the newest
snapshot and the updates after it. Older updates are not read any more and can
be archived by the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.streaming.runner import read_batches, read_or_empty

_SNAPSHOT = T.StructType([T.StructField("number", T.LongType()), T.StructField("through", T.LongType()), T.StructField("folder", T.StringType())])


def latest_per_key(updates: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The most recent update of each key, by micro-batch id."""
    latest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def since_snapshot(spark: SparkSession, out: str, schema: T.StructType, cols: list[str],
                   written: str = "updates") -> tuple[DataFrame, int]:
    """The newest snapshot with the batches after it, and the last micro-batch that the snapshot covers (-1: none).

    ``written`` is the folder under ``out`` that the stream writes its batches to.
    """
    updates = read_batches(spark, f"{out}/{written}", schema).select(*cols, "batch_id")
    newest = F.max(F.struct("number", "through", "folder")).alias("newest")
    _, through, folder = read_or_empty(spark, f"{out}/snapshots/list", _SNAPSHOT).agg(newest).first()["newest"] or (0, None, None)
    if through is None:
        return updates, -1
    snapshot = spark.read.parquet(f"{out}/snapshots/{folder}").withColumn("batch_id", F.lit(through))
    return snapshot.unionByName(updates.filter(F.col("batch_id") > through)), through


def write_snapshot(spark: SparkSession, out: str, rows: DataFrame, through: int) -> None:
    """Write what readers should see of all micro-batches up to ``through``; it is listed once it is whole."""
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{out}/snapshots/{folder}")
    number = (read_or_empty(spark, f"{out}/snapshots/list", _SNAPSHOT).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, through, folder)], _SNAPSHOT).coalesce(1).write.mode("append").parquet(f"{out}/snapshots/list")


def current_totals(spark: SparkSession, out: str, schema: T.StructType, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The current values of each key of the stream that writes under ``out``."""
    rows, _ = since_snapshot(spark, out, schema, [*keys, *value_cols])
    return latest_per_key(rows, keys, value_cols)


def snapshot_totals(spark: SparkSession, out: str, schema: T.StructType, keys: list[str], value_cols: list[str],
                    running: bool = False) -> None:
    """Write a snapshot of the current values, for later reads to start from.

    With ``running`` the newest micro-batch is left to the next snapshot, as
    the stream may still be writing it. A snapshot is listed once it is
    whole, so a failed attempt changes nothing for readers.
    """
    rows, through = since_snapshot(spark, out, schema, [*keys, *value_cols])
    newest = rows.agg(F.max("batch_id")).first()[0]
    if newest is None or newest - running <= through:
        return
    kept = rows.filter(F.col("batch_id") <= newest - running)
    write_snapshot(spark, out, latest_per_key(kept, keys, value_cols), newest - running)

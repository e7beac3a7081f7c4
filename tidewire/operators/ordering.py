"""Distributed ordering helpers: stable splits, seeded order, and dense row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import seeded_sort_key, split_bucket
from tidewire.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def with_split(df: DataFrame, text_col: str, seed: int = 2018, train_share: int = 90) -> DataFrame:
    """Add ``bucket`` (0-99, a hash of the text) and ``split`` ('train' below the share, else 'test').

    Equal texts always land in the same split, and the split does not depend
    on partitioning or row order, unlike ``randomSplit``.
    """
    bucket = split_bucket(text_col, seed)
    return (df.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < train_share, "train").otherwise("test")))


def at_most(df: DataFrame, rows: int, cols: list[str]) -> DataFrame:
    """About ``rows`` rows of a larger frame, or all of a smaller one, chosen by a hash of the given columns."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.filter(F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) < F.lit(round(share * (1 << 30))))


def number_rows(df: DataFrame, order: list, position_col: str = "position") -> DataFrame:
    """Number rows 1..n in the given order without funnelling them through one task.

    The frame is range-partitioned and sorted on the order, then checkpointed
    so that every later read sees the same partitions. Each row's number is
    its partition's offset (a running sum over one count per partition, so
    at most a few thousand rows) plus its place inside the partition.

    Rows equal on the whole order get a per-row tie-breaker last, so range
    bounds can split even a value repeated across a third of the table over
    many partitions; such rows are interchangeable, so the numbering of the
    distinct values is unchanged.
    """
    shared_dir(df.sparkSession)
    order = [*order, F.col("_tie").asc()]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie"))
    ranged = ranged.withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = (ranged.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(position_col, F.coalesce(F.col("_offset"), F.lit(0)) + local + F.lit(1)))
    return numbered.drop("_rid", "_part", "_offset")


def seeded_order(df: DataFrame, text_col: str, seed: int, tie_cols: list[str]) -> DataFrame:
    """Rows in a repeatable random order: by md5(seed:text), then the tie columns, numbered from 1.

    A null text shares its key with the empty string; nulls sort after
    values, so the two stay in a fixed order.
    """
    keyed = df.withColumn("sort_key", seeded_sort_key(text_col, seed))
    order = [F.col("sort_key").asc()] + [F.col(c).asc_nulls_last() for c in tie_cols]
    return number_rows(keyed, order)

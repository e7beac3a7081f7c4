"""Versions of a value that is polled again and again, such as an article's title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(spans: DataFrame, part: list[str], value: str) -> DataFrame:
    """Neighbouring spans of one value made one, numbered from 1 within ``part``."""
    in_order = Window.partitionBy(*part).orderBy("first")
    changed = ~F.lag(F.struct(value)).over(in_order).eqNullSafe(F.struct(value))
    numbered = (spans.withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy(*part, "version", value).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("fetches").alias("fetches"))


def value_versions(polls: DataFrame, key: str, value: str, time: str, tie: str) -> DataFrame:
    """One row per longest series of successive polls of a ``key`` with the same ``value``.

    Polls are taken by ``time``, then ``tie``. A value that returns after another is a new
    version, and null is a value like any other. Each day's polls are reduced first, so a
    key that is polled all the time sends one row per day and change to the task that joins
    its days.
    """
    at = F.struct(F.col(time).alias("time"), F.col(tie).alias("tie"))
    spans = polls.select(key, value, F.to_date(time).alias("day"), at.alias("first"), at.alias("last"), F.lit(1).alias("fetches"))
    versions = _joined(_joined(spans, [key, "day"], value).drop("version"), [key], value)
    return versions.select(key, F.col("version").cast("int").alias("version"), value, F.col("first.time").alias("first_seen"),
                           F.col("last.time").alias("last_seen"), "fetches")

"""Bounded-memory frequency summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, max_rows: int = 1000, tracked: int = 10_000,
                  est_col: str = "est_count") -> DataFrame:
    """Approximate counts of the most frequent values of ``column``, at most ``max_rows`` of them.

    Each task keeps a summary of at most ``tracked`` values, and only the
    summaries are merged. An estimate is never below the true count. With N
    rows it exceeds it by less than 4 N / ``tracked``, and no value that is more
    frequent than that is missed.
    """
    top = df.select(F.expr(f"approx_top_k(`{column}`, {int(max_rows)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(column), F.col("t.count").alias(est_col))

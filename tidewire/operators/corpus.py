"""Corpus cleaning steps: completeness, projection, date cut-off and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_incomplete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.dropna(how="any", subset=cols)


def project_corpus(df: DataFrame, rename: dict[str, str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Rename columns (e.g. heading -> text, bias_rating -> label) and drop leftovers such as an index column."""
    out = df.withColumnsRenamed(rename) if rename else df
    return out.drop(*[c for c in (drop or []) if c in out.columns])


def filter_before_date(df: DataFrame, col: str, cutoff: str) -> DataFrame:
    """Keep rows whose date is strictly before ``cutoff``; a null date fails."""
    return df.filter(F.col(col) < F.lit(cutoff).cast("date"))


def preview(df: DataFrame, n: int, order_cols: list[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n sort, never a full sort)."""
    return df.orderBy(*order_cols).limit(n)

"""Jobs that apply the text-corpus operators to the stored tables.

Each takes the session and the folder that holds the tables, reads a whole table
and returns one row per row of it, unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import decontaminate, html_text, language, mixing, passages, quality, secrets, simhash, tokens


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that readers rated good and not toxic."""
    labels = table(spark, tables_dir, "labels")
    return labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they are."""
    return secrets.secret_report(table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    mix = mixing.with_mix(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def find_leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in documents: one row per document and item."""
    return decontaminate.leaked_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of word pieces of every document."""
    return tokens.token_report(table(spark, tables_dir, "documents"), tokens.read_vocabulary(tokenizer_dir))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality.quality_report(table(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_report(table(spark, tables_dir, "documents"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return html_text.page_texts(table(spark, tables_dir, "pages"))


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_report(table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that an earlier one already has, in strings of fifty bytes or more."""
    return passages.repeat_spans(table(spark, tables_dir, "documents"))

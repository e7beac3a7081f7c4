"""Turn the raw documents into a mixed training corpus, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of the other tables. ``run`` writes every
stage's result as Parquet in the shared folder before the next one reads it, so
a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.llm import decontaminate, jobs, mixing, quality, secrets, simhash
from tidewire.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or read unlike trusted text."""
    return quality.keep_good(docs, jobs.trusted_ids(spark, tables_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first_of_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a test item."""
    return decontaminate.without_leaks(docs, jobs.table(spark, tables_dir, "benchmark"))


def secret_masks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials inside the texts."""
    return secrets.without_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's budget of words, with repeats where the budget asks for them."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("secret scans", secret_masks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus made from all documents."""
    docs, folder = jobs.table(spark, tables_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

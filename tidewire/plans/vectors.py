"""Word-vector jobs: learn vectors from the training texts, embed and pool headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.learn import vectors as V
from tidewire.operators.wire import decode_records
from tidewire.plans.corpus import category_rows, sentiment_rows, shards
from tidewire.session import run_dir
from tidewire.sources.tables import read_table


def training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training text: corpus headings, sentiment sentences and topic texts."""
    return (shards(spark, tables_dir).select(F.col("heading").alias("text"))
            .unionByName(sentiment_rows(spark, tables_dir).select("text"))
            .unionByName(category_rows(spark, tables_dir).select("text"))
            .filter(F.col("text").isNotNull()))


def headline_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct headlines of the corpus (headings) and of the wire, with where each came from."""
    corpus = shards(spark, tables_dir).select(F.lit("corpus").alias("origin"), F.col("heading").alias("text"))
    wire = decode_records(read_table(spark, tables_dir, "wire_records")).select(F.lit("wire").alias("origin"), "text")
    return corpus.unionByName(wire).filter(F.col("text").isNotNull()).distinct()


def fit_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn the vectors from all training texts, save them and read them back."""
    out = out_dir or run_dir(spark, "fit_word_vectors")
    V.fit_word_vectors(training_texts(spark, tables_dir)).write.parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def fit_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned vector of every word seen at least twice in the training texts."""
    return fit_vectors(spark, tables_dir)


def embed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token of each distinct headline with its learned vector (null outside the vocabulary)."""
    return V.embed_tokens(headline_texts(spark, tables_dir), fit_vectors(spark, tables_dir), keep=("origin",))


def pool_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One averaged vector per distinct headline."""
    return V.pool_embeddings(headline_texts(spark, tables_dir), fit_vectors(spark, tables_dir), keep=("origin",))

"""Static word vectors: fit, per-token lookup and per-text pooling.

Words that appear near the same words get near vectors. How often two words stand
close together is counted over all texts; a pair's weight is how much more often that is
than by chance (positive pointwise mutual information). The vectors are the
leading eigenvectors of this table of weights, found by randomised subspace
iteration: multiplying the table with a few dozen vectors per word is a join and a
sum, so no vocabulary is ever held in one place. The driver sees only square
matrices as wide as a vector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import word_tokens
from tidewire.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

# Words up to this far apart count as neighbours.
WINDOW = 5
# Vectors beyond the wanted ones, which make the leading ones more exact, and rounds of multiplication.
SPARE, ROUNDS = 8, 2
# Bytes of text in a partition of embedded tokens: half of what a Parquet dictionary holds by default.
PARTITION_TEXT = 1 << 19


def tokenize(df: DataFrame, text_col: str = "text", out_col: str = "tokens", max_tokens: int | None = None) -> DataFrame:
    """Lower-case word tokens of a text, optionally cut to the first ``max_tokens``; null text gives none."""
    tokens = F.coalesce(word_tokens(text_col), F.array().cast("array<string>"))
    return df.withColumn(out_col, F.slice(tokens, 1, max_tokens) if max_tokens else tokens)


def neighbour_weights(texts: DataFrame, text_col: str = "text", window: int = WINDOW, min_count: int = 2) -> tuple[DataFrame, DataFrame]:
    """All words seen at least ``min_count`` times, and ``(word, other, weight)`` for pairs that are close more often than by chance.

    The table of weights is symmetric. Only distinct pairs are shuffled after a partial count, so
    the most frequent words cost one row per partner.
    """
    tokens = tokenize(texts, text_col).select("tokens")
    words = tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = words.filter(F.col("n") >= min_count).select("word").checkpoint()
    near = tokens.select("tokens", F.explode(F.array(*map(F.lit, range(1, window + 1)))).alias("lag")).filter(F.size("tokens") > F.col("lag"))
    rest = F.size("tokens") - F.col("lag")
    pair = F.zip_with(F.slice("tokens", F.lit(1), rest), F.slice("tokens", F.col("lag") + 1, rest),
                      lambda a, b: F.struct(F.least(a, b).alias("word"), F.greatest(a, b).alias("other")))
    pairs = near.select(F.explode(pair).alias("pair")).groupBy("pair.word", "pair.other").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.join(words, "word").join(words.withColumnRenamed("word", "other"), "other")
    # A word next to itself is its own neighbour on both sides.
    both = F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))
    pairs = pairs.select(F.inline(both), "n").groupBy("word", "other").agg(F.sum("n").alias("n")).checkpoint()
    totals = pairs.groupBy("word").agg(F.sum("n").alias("total")).checkpoint()
    everything = float(totals.agg(F.sum("total")).first()[0] or 1)
    weight = F.log(F.col("n") * F.lit(everything) / F.col("total") / F.col("other_total"))
    weights = (pairs.join(totals, "word").join(totals.toDF("other", "other_total"), "other")
               .select("word", "other", weight.alias("weight")).filter("weight > 0"))
    return words, weights.checkpoint()


def _multiplied(weights: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """The table of weights times the vectors ``(word, vector)``."""
    sums = [F.sum(F.col("weight") * F.col("vector")[k]) for k in range(size)]
    near = weights.join(vectors.withColumnRenamed("word", "other"), "other")
    return near.groupBy("word").agg(*(s.alias(f"v{k}") for k, s in enumerate(sums))).select(
        "word", F.array(*(f"v{k}" for k in range(size))).alias("vector")).checkpoint()


def _products(rows: DataFrame, one: str, other: str, size: int) -> np.ndarray:
    """Sum over all rows of the outer product of two vector columns: one small matrix per task, added up by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            a, b = (np.reshape(column.flatten().to_numpy(), (-1, size)) for column in batch.columns)
            total += a.T @ b
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["place", "value"])

    sums = rows.select(F.col(one).alias("a"), F.col(other).alias("b")).mapInArrow(partial, "place long, value double")
    found = sums.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()
    return found["value"].to_numpy().reshape(size, size) if len(found) else np.zeros((size, size))


def _turned(vector: str, matrix: np.ndarray, kind: str = "double") -> Column:
    """Each vector times a small matrix."""
    def turn(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vectors) @ matrix) if len(vectors) else [], dtype="object")

    return F.pandas_udf(turn, f"array<{kind}>")(F.col(vector))


def fit_word_vectors(texts: DataFrame, text_col: str = "text", vector_size: int = 64, min_count: int = 2,
                     window: int = WINDOW, seed: int = 42) -> DataFrame:
    """``(word, vector as array<float>)`` for every word seen at least ``min_count`` times in the texts.

    All texts count. A word that never stands near another one has a vector of zeros.
    """
    shared_dir(texts.sparkSession)
    words, weights = neighbour_weights(texts, text_col, window, min_count)
    size = vector_size + SPARE
    # Random starting vectors come from hashes of the words, so every task makes the same ones.
    start = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda k: F.xxhash64(F.lit(seed), "word", k) / F.lit(2.0 ** 63))
    table = _multiplied(weights, words.select("word", start.alias("vector")), size)
    for _ in range(ROUNDS):
        lengths, axes = np.linalg.eigh(_products(table, "vector", "vector", size))
        useful = lengths > max(lengths.max(), 1e-300) * 1e-12
        basis = table.select("word", _turned("vector", np.where(useful, axes / np.sqrt(np.where(useful, lengths, 1)), 0)).alias("vector")).checkpoint()
        table = _multiplied(weights, basis, size)
    images = basis.withColumnRenamed("vector", "base").join(table, "word")
    inner = _products(images, "base", "vector", size)
    strength, axes = np.linalg.eigh((inner + inner.T) / 2)
    leading = np.argsort(-np.abs(strength))[:vector_size]
    found = basis.select("word", _turned("vector", axes[:, leading] * np.sqrt(np.abs(strength[leading])), "float").alias("vector"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), vector_size)
    return words.join(found, "word", "left").select("word", F.coalesce("vector", zeros).alias("vector"))


def embed_tokens(texts: DataFrame, vectors: DataFrame, text_col: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each text with its vector; tokens outside the vocabulary get null.

    Every row has its whole text, but tokens meet their vectors without it, by broadcast if the vectors
    are below the session's size limit. A partition gets no more texts than fit in a Parquet dictionary,
    so that files hold a text once and not with each token.
    """
    shared_dir(texts.sparkSession)
    numbered = texts.select(*keep, text_col, F.monotonically_increasing_id().alias("_row")).checkpoint()
    size = numbered.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    rows = numbered.repartition(size // PARTITION_TEXT + 1, "_row")
    tokens = tokenize(rows, text_col).select("_row", F.posexplode("tokens").alias("position", "token"))
    found = tokens.join(vectors.withColumnRenamed("word", "token"), "token", "left")
    # A broadcast of the texts would leave the tokens of a text in many partitions.
    return found.join(rows.hint("merge"), "_row").select(*keep, text_col, "position", "token", "vector")


def pool_embeddings(texts: DataFrame, vectors: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (),
                    vector_size: int = 64) -> DataFrame:
    """The average of each distinct text's token vectors over all its tokens (zeros when none has a vector).

    Texts equal in ``text_col`` and the ``keep`` columns give one row.
    """
    key = F.sha2(F.to_json(F.struct(*keep, text_col)), 256)
    # All tokens of a text are in one partition before they meet the vectors, so no sums of vectors are shuffled.
    rows = tokenize(texts.select(*keep, text_col).distinct().withColumn("key", key).repartition("key"), text_col)
    tokens = rows.select("key", F.explode("tokens").alias("word")).groupBy("key", "word").agg(F.count(F.lit(1)).alias("n"))
    sums = tokens.join(vectors, "word").groupBy("key").agg(*(F.sum(F.col("n") * F.col("vector")[k]).alias(f"v{k}") for k in range(vector_size)))
    total = F.array(*(F.coalesce(f"v{k}", F.lit(0.0)) for k in range(vector_size)))
    return rows.join(sums, "key", "left").select(
        *keep, text_col, F.size("tokens").alias("n_tokens"),
        F.transform(total, lambda v: v / F.greatest(F.size("tokens"), F.lit(1))).alias("vector"))

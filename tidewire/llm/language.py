"""Identify the language of whole texts by their character sequences.

A text is a TF-IDF vector of its hashed sequences of one to three characters.
Document frequencies are counted over all training documents. A multinomial
logistic regression is then fitted to a sample with a quota for each label, so
that rare languages are learned too, by the follow-the-regularised-leader rule, whose elastic-net penalty leaves most
weights at exactly zero. Last, one temperature is fitted to training documents
held back from the regression, so that scores are probabilities.

Null texts and texts without a letter are ``und`` with score 0. Rows with a
null label or id are not learned from. Of equally likely languages the first by
name is taken.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

BUCKET_BITS = 15
MAX_SEQUENCE = 3
# Training documents per label that the regression takes; labels with fewer give all of theirs.
LABEL_ROWS = 1_000
PASSES = 3
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 0.02, 0.002
UNKNOWN = "und"

_WORD_CHARACTER = re.compile(r"[^\W\d_]")
_CHUNK = 1 << 20


class LanguageModel(NamedTuple):
    labels: list[str]
    weights: np.ndarray  # bucket by label, document weights included
    idf: np.ndarray
    temperature: float


def sequence_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Used buckets of a text and how often each occurs."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    for at in range(0, len(chars), _CHUNK):
        part = chars[at:at + _CHUNK + MAX_SEQUENCE - 1]
        value = np.zeros(len(part), np.uint32)
        for size in range(1, MAX_SEQUENCE + 1):
            if len(part) < size:
                break
            value = value[:len(part) - size + 1] * np.uint32(0x01000193) + part[size - 1:] + np.uint32(size)
            last = len(value) if at + _CHUNK >= len(chars) else _CHUNK
            mixed = value[:last] ^ (value[:last] >> np.uint32(15))
            total += np.bincount((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), minlength=len(total))
    used = np.flatnonzero(total)
    return used, total[used]


def has_letter(text: str) -> bool:
    """Whether any character is a letter; number signs such as fractions are none."""
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used, counts = sequence_counts(text)
    values = (1 + np.log(counts)) * idf[used]
    return used, values / max(float(np.sqrt((values * values).sum())), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max())
    return power / power.sum()


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents = np.zeros(1 << BUCKET_BITS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                counts[sequence_counts(text.as_py())[0]] += 1
                documents += 1
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], documents))], names=["bucket", "n"])


def _fit_weights(vectors: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_labels: int) -> np.ndarray:
    """Weights by the follow-the-regularised-leader rule with per-weight learning rates."""
    z, n = np.zeros((1 << BUCKET_BITS, n_labels)), np.zeros((1 << BUCKET_BITS, n_labels))

    def weights(used) -> np.ndarray:
        near = np.abs(z[used]) <= L1
        return np.where(near, 0.0, -(z[used] - np.sign(z[used]) * L1) / ((SMOOTH + np.sqrt(n[used])) / RATE + L2))

    for number in range(PASSES):
        for k in np.random.default_rng(number).permutation(len(vectors)):
            used, values = vectors[k]
            w = weights(used)
            error = _softmax(values @ w)
            error[classes[k]] -= 1
            gradient = values[:, None] * error
            squared = gradient * gradient
            z[used] += gradient - (np.sqrt(n[used] + squared) - np.sqrt(n[used])) / RATE * w
            n[used] += squared
    return weights(slice(None))


def _fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The temperature, from 1/32 to 4, with the highest likelihood on texts that the weights were not fitted to."""
    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), classes]).sum())

    return min((2 ** (k / 4) for k in range(-20, 9)), key=loss) if len(scores) else 1.0


def fit_language_model(train: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       label_rows: int = LABEL_ROWS) -> LanguageModel:
    """Fit on labelled rows. Frequencies and the list of labels take all of them.

    The regression takes each row of a label with the same chance, by hash, so
    that about ``label_rows`` of it are expected, or all if there are no more.
    """
    rows = train.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")).dropna()
    sums = (rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # one row per bucket, of which there is a fixed number
    counts = np.zeros((1 << BUCKET_BITS) + 1)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_vector(t, idf) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([u.astype(np.int32) for u, _ in found], pa.list_(pa.int32())),
                                   pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32())), batch.column(2)],
                                  names=["id", "used", "values", "label"])

    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    labels = sorted(sizes)
    if not labels:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), idf, 1.0)
    shares = rows.sparkSession.createDataFrame([(x, label_rows / n) for x, n in sizes.items()], "label string, share double")
    place = F.pmod(F.xxhash64(F.lit(29), "id", "text"), F.lit(1 << 30)) / (1 << 30)
    chosen = rows.join(F.broadcast(shares), "label").filter(place < F.col("share")).select("id", "text", "label")
    kind = chosen.schema["id"].dataType.simpleString()
    sample = chosen.mapInArrow(vectors, f"id {kind}, used array<int>, values array<float>, label string").toArrow()
    sample = sample.sort_by([("label", "ascending"), ("id", "ascending")])
    number = {x: k for k, x in enumerate(labels)}
    classes = np.array([number[x] for x in sample["label"].to_pylist()])
    data = [(u.values.to_numpy(), v.values.to_numpy()) for u, v in zip(sample["used"], sample["values"], strict=True)]
    # Every fifth row of a label is held back, so that a label with few rows is still learned.
    held = (np.arange(len(data)) - np.searchsorted(classes, classes)) % 5 == 4
    weights = _fit_weights([v for v, h in zip(data, held, strict=True) if not h], classes[~held], len(labels))
    scores = np.array([v @ weights[u] for (u, v), h in zip(data, held, strict=True) if h])
    return LanguageModel(labels, weights, idf, _fit_temperature(scores, classes[held]))


def with_language(df: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """Add a struct of ``label`` and ``score``; an input column of that name is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # of fixed size: buckets by labels

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labels, weights, idf, temperature = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                if not text or not labels or not has_letter(text):
                    rows.append((UNKNOWN, 0.0))
                    continue
                used, values = _vector(text, idf)
                chances = _softmax(values @ weights[used] / temperature)
                rows.append((labels[int(chances.argmax())], float(chances.max())))
            yield pd.DataFrame(rows, columns=["label", "score"])

    return df.withColumn(out_col, F.pandas_udf(predict, "label string, score double").asNondeterministic()(F.col(text_col)))


def language_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Train on three quarters of the ids and predict all rows; ``held_out`` marks the quarter not learned from."""
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.filter(~held_out), id_col, text_col, label_col)
    rows = docs.select(F.col(id_col), held_out.alias("held_out"), F.col(text_col).alias("text"))
    return with_language(rows, model).select(id_col, "held_out", F.col("language.label").alias("lang_pred"),
                                             F.col("language.score").alias("score"))

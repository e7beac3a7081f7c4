r"""Score documents by how much they read like trusted text, and reject the rest.

A document is represented by the hashed four-byte sequences of its text. Two
multinomials are counted over these buckets: one over all documents, one over
trusted ones. A document's score is its log-likelihood ratio between the two,
divided by its number of sequences and a fixed number of neutral ones, which
keep chance from deciding about a very short text. It is near 0 for text like the trusted part, well
below 0 for text full of sequences that trusted documents lack. One fixed
threshold decides for every document.

Base rules come first: too few words, or too many words in repeated passages.

Null and empty texts have no words and fail the base rules. Rows are judged one
by one, so repeated rows, null ids and extra columns pass through unchanged.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

BUCKET_BITS = 14
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEATED_WINDOW = 5
THRESHOLD = -0.3
NEUTRAL_SEQUENCES = 60

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
# Bytes that do not start a character outside white space: white space and the continuation bytes of UTF-8.
_NOT_STARTS = _SPACE + bytes(range(0x80, 0xC0))
_CHUNK = 1 << 20

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words which occurs at least twice in the text."""
    windows = len(words) - REPEATED_WINDOW + 1
    if windows < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    ids ^= ids >> np.uint64(29)
    key = np.zeros(windows, np.uint64)
    for k in range(REPEATED_WINDOW):
        key = key * np.uint64(0xD6E8FEB86659FD93) + ids[k:k + windows]
        key ^= key >> np.uint64(32)
    order = np.argsort(key)
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    if not len(same):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate((order[same], order[same + 1])))
    change[starts] += 1
    np.subtract.at(change, starts + REPEATED_WINDOW, 1)
    return int((np.cumsum(change)[:-1] > 0).sum())


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(_SPACE):
            seen.add(line)
    return (len(words), len(text.translate(None, _NOT_STARTS)), len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines, _repeated_words(words))


def _buckets(text: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of all four-byte sequences, in pieces of bounded size."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - 3, 0), _CHUNK):
        part = data[at:at + _CHUNK + 3].astype(np.uint32)
        value = part[:-3] | part[1:-2] << np.uint32(8) | part[2:-1] << np.uint32(16) | part[3:] << np.uint32(24)
        value ^= value >> np.uint32(15)
        yield (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = 1 << BUCKET_BITS
    counts = np.zeros((2, size), np.int64)
    for batch in batches:
        for text, trusted in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            if text.is_valid:
                for part in _buckets(text.as_py()):
                    found = np.bincount(part, minlength=size)
                    counts[0] += found
                    if trusted:
                        counts[1] += found
    used = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                          names=["bucket", "everywhere", "trusted"])


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log-ratio per bucket of trusted to all text, both counted over every document.

    ``trusted_ids`` is one column of ids, repeats and nulls allowed. Without
    trusted text all ratios are 0.
    """
    trusted = trusted_ids.toDF("trusted_id").dropna().distinct().withColumn("trusted", F.lit(True))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # Rows without an id match nothing and stay out of the join, which would send them all to one task.
    # A hash join, since a merge join would sort, and on large inputs spill, all texts.
    rows = (rows.filter("id is not null").join(trusted.hint("shuffle_hash"), F.col("id") == F.col("trusted_id"), "left")
            .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
            .union(rows.filter("id is null").select("text", F.lit(False))))
    # One row per bucket, of which there is a fixed number.
    sums = (rows.mapInArrow(_count_buckets, "bucket long, everywhere long, trusted long").groupBy("bucket")
            .agg(F.sum("everywhere").alias("everywhere"), F.sum("trusted").alias("trusted")).toPandas())
    counts = np.zeros((2, 1 << BUCKET_BITS))
    counts[:, sums["bucket"].to_numpy(np.int64)] = sums[["everywhere", "trusted"]].to_numpy(float).T
    if not counts[1].sum():
        return np.zeros(1 << BUCKET_BITS)
    # Each bucket starts with its share of all text, weighted as little as one sequence in each bucket.
    everywhere = (counts[0] + 1) / (counts[0] + 1).sum()
    share = (counts[1] + everywhere * len(everywhere)) / (counts[1].sum() + len(everywhere))
    return np.log(share / everywhere)


def with_quality(df: DataFrame, ratios: np.ndarray, text_col: str = "text", out_col: str = "quality",
                 threshold: float = THRESHOLD) -> DataFrame:
    """Add a struct of the measures, ``score``, ``base_failed`` and ``kept``; a column of that name is replaced."""
    kinds = ", ".join(f"{m} long" for m in MEASURES)
    ratios = ratios.astype(np.float32)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                text = text or b""
                measures = _measure(text)
                total = sum(float(ratios[part].sum(dtype=np.float64)) for part in _buckets(text))
                score = total / (max(len(text) - 3, 0) + NEUTRAL_SEQUENCES)
                failed = measures[0] < MIN_WORDS or 100 * measures[4] > MAX_REPEATED_PERCENT * measures[0]
                rows.append((*measures, score, failed, not failed and score >= threshold))
            yield pd.DataFrame(rows, columns=[*MEASURES, "score", "base_failed", "kept"])

    # Marked as not deterministic so that a filter on the result does not run it a second time.
    judged = F.pandas_udf(judge, f"{kinds}, score double, base_failed boolean, kept boolean").asNondeterministic()
    return df.withColumn(out_col, judged(F.col(text_col).cast("binary")))


def quality_report(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the measures, whether a base rule failed, and whether it is kept."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return with_quality(rows, log_ratios(docs, trusted_ids, id_col, text_col), "text", "judged").select(
        id_col, *(f"judged.{m}" for m in (*MEASURES, "base_failed", "kept", "score")))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are kept, with their own columns."""
    held = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), docs[text_col].alias("text"))
    judged = with_quality(held, log_ratios(docs, trusted_ids, id_col, text_col), "text", "judged")
    return judged.filter("judged.kept").select(*(F.col("row")[c].alias(c) for c in docs.columns))

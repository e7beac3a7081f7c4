r"""Find periodic runs of words: passages that say the same words over and over.

A run is a stretch of neighbouring words with a smallest period of q words, at
least ``min_times`` periods and ``min_words`` words long, that no word next to
it continues. Periods of a few words are found by comparing the text with itself
at each such lag. Longer ones are found by scale: for sequences of k words,
the smallest hash of each window of k/2 places is marked. Inside a run of a
period between k/2 and k, marks return exactly one period later, so neighbouring
equal marks name the period and a place to extend from. Words are compared
themselves when a run is extended, so a hash can never make one up.

Null and empty texts have no words and no runs. Rows are independent, so
repeated rows, null ids and extra columns pass through. Runs may overlap.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

MIN_WORDS = 6
MIN_TIMES = 4
SHORT_PERIOD = 8

_REPEATS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbouring values; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch of places around ``at`` whose word returns ``lag`` words later."""
    end, size = at, 64
    while len(part := words[end:min(end + size, len(words) - lag)]):
        differs = part != words[end + lag:end + lag + len(part)]
        if differs.any():
            end += int(differs.argmax())
            break
        end, size = end + len(part), 2 * size
    start, size = at, 64
    while len(part := words[max(start - size, 0):start]):
        differs = part != words[start - len(part) + lag:start + lag]
        if differs.any():
            start -= int(differs[::-1].argmax())
            break
        start, size = start - len(part), 2 * size
    return start, end


def _is_smallest(block: np.ndarray) -> bool:
    """Whether a run's first period is not itself a shorter passage repeated."""
    rest, factor = len(block), 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        shorter = len(block) // factor
        if (block[shorter:] == block[:-shorter]).all():
            return False
        while rest % factor == 0:
            rest //= factor
    return True


def _places_by_mark(words: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """``(lag, place)`` of equal neighbouring marks, scale by scale."""
    size, grams = 1, _mixed(words + np.uint64(0x9E3779B97F4A7C15))
    while size < 2 * SHORT_PERIOD or size // 2 < longest:
        if size >= 2 * SHORT_PERIOD and len(grams) > size // 2:
            least = _sliding(grams, size // 2, np.minimum)
            # A place is marked if its value is the smallest of some window that holds it.
            edge = np.zeros(size // 2 - 1, np.uint64)
            marks = np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), size // 2, np.maximum) == grams)
            marks = marks[np.argsort(grams[marks], kind="stable")]
            lags = np.diff(marks)
            pairs = np.flatnonzero((grams[marks[1:]] == grams[marks[:-1]]) & (lags > size // 2) & (lags <= size))
            lags, places = lags[pairs], marks[pairs]
            order = np.lexsort((places, lags))
            yield from zip(lags[order].tolist(), places[order].tolist(), strict=True)
        if len(grams) <= size:
            return
        grams = _mixed(grams[:-size] * np.uint64(0x94D049BB133111EB) + grams[size:])
        size *= 2


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start, then period; ``words`` numbers equal words alike.

    Longer periods rely on runs of at least four periods, so ``min_times`` cannot be less.
    """
    if min_times < 4:
        raise ValueError("runs have at least four periods")
    words = words.astype(np.uint64)
    longest, found = len(words) // min_times, set()

    def add(start: int, end: int, period: int) -> None:
        length = end - start + period
        if length >= max(min_words, min_times * period) and _is_smallest(words[start:start + period]):
            found.add((start, length, period))

    for period in range(1, min(SHORT_PERIOD, longest) + 1):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2]
        for k in np.flatnonzero(ends - starts >= (min_times - 1) * period):
            add(int(starts[k]), int(ends[k]), period)
    if longest > SHORT_PERIOD:
        last, covered = 0, 0
        for lag, place in _places_by_mark(words, longest):
            if lag != last or place >= covered:
                start, covered = _extent(words, place, lag)
                last = lag
                add(start, covered, lag)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeats(text: bytes | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, the runs, and the words left if each run keeps only its first period."""
    words = (text or b"").split()
    n_words, numbers = len(words), {}
    runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, n_words))
    if runs:
        gone = np.zeros(n_words + 1, np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [w for w, g in zip(words, np.cumsum(gone)[:-1].tolist(), strict=True) if not g]
    return n_words, runs, b" ".join(words).decode("utf-8", "replace")


def with_repeats(df: DataFrame, text_col: str = "text", out_col: str = "repeats") -> DataFrame:
    """Add a struct of ``n_words``, ``runs`` and ``collapsed``, the text without what runs repeat.

    Words in ``collapsed`` have one space between them. An input column named ``out_col`` is replaced.
    """
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                n_words, runs, collapsed = repeats(text)
                rows.append((n_words, [{"start": s, "length": n, "period": p} for s, n, p in runs], collapsed))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    # Marked as not deterministic so that several uses of the result do not run it again.
    return df.withColumn(out_col, F.pandas_udf(read, _REPEATS).asNondeterministic()(F.col(text_col).cast("binary")))


def repeat_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    found = with_repeats(df.select(F.col(id_col), F.col(text_col).alias("text")), "text", "found").select(id_col, "found.*")
    # The greatest of these structs has the greatest length, then the smallest start, then the smallest period.
    rows = found.withColumn("best", F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))))
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return rows.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")

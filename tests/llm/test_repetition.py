"""Runs against a search over all lags."""

import hashlib

import numpy as np
import pytest

from tidewire.llm import repetition


def plain_runs(words, min_words=6, min_times=4):
    found = {}
    for period in range(1, len(words) // min_times + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                length = k - start + period
                if length >= max(min_words, min_times * period):
                    found.setdefault((start, length), period)  # the smallest period comes first
                start = k + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_report(words):
    runs = plain_runs(words)
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return (len(runs), start, length, period, 1000 * length // period if runs else None,
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(" ".join(w for k, w in enumerate(words) if k not in gone)))


def numbered(words):
    numbers = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64)


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_of_random_texts(letters):
    random = np.random.default_rng(letters)
    for _ in range(150):
        parts = []
        for _ in range(random.integers(1, 4)):
            passage = random.integers(0, letters, random.integers(1, 45)).tolist()
            parts += passage * int(random.integers(1, 7)) + passage[:random.integers(0, len(passage) + 1)]
        assert repetition.find_runs(numbered(parts)) == plain_runs(parts)


def test_odd_rows(spark):
    long = [f"w{k % 1717}" for k in range(60_000)]  # one run of a long period
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "Ä b\tÄ b Ä b\nÄ b", " ".join(long), "a a a a a a"]
    rows = spark.createDataFrame([(k if k else None, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: tuple(r)[1:8] for r in repetition.repeat_report(rows).collect()}
    want = {k if k else None: plain_report((t or "").split()) for k, t in enumerate(texts) if k != 7}
    assert got.pop(7)[:5] == (1, 0, 60_000, 1717, 1000 * 60_000 // 1717)
    assert got == want
    assert repetition.with_repeats(rows, out_col="runs").columns == rows.columns
    assert repetition.repeat_report(rows.limit(0)).count() == 0

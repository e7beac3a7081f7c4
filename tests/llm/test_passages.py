"""Removed bytes against a table of all strings in memory."""

import hashlib

import numpy as np
import pytest

from tidewire.llm import passages


def plain_removals(rows, size=50):
    """Number of bytes, of removed ones, of spans, and the digest of the rest, for each row ``(id, text)``."""
    last = float("inf")
    least = {}
    texts = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for k in range(len(text) - size + 1):
            string = text[k:k + size]
            least[string] = min(i, least.get(string, last))
    out = []
    for i, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - size + 1):
            if least[text[k:k + size]] < i:
                gone[k + 1:k + 1 + size] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        out.append((len(text), int(gone.sum()), int((gone[1:] > gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def results(df):
    return sorted((tuple(r) for r in passages.repeat_spans(df).collect()), key=str)


def expected(rows):
    return sorted(((i, *found) for (i, _), found in zip(rows, plain_removals(rows))), key=str)


def test_stored_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = results(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert got == expected(rows)
    assert sum(r[2] for r in got) > 10_000


@pytest.mark.parametrize("common", [2, 20_000])
def test_made_up_texts(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(passages, "_CHUNK", 1_000)
    random = np.random.default_rng(5)
    passage = "".join(random.choice(list("abcd "), 300))
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 200, "ab" * 60, "ab" * 61, "Ä" * 40, "Ä" * 25, passage, passage, "a" * 5_000]
    for _ in range(40):
        a, b = sorted(random.integers(0, 300, 2))
        texts.append("".join(random.choice(list("xyz"), random.integers(0, 60))) + passage[a:b] + "".join(random.choice(list("abcd "), 20)))
    ids = random.permutation(len(texts)).tolist()
    rows = [(None if k in (8, 11) else i - 20, t) for k, (i, t) in enumerate(zip(ids, texts))]
    rows += rows[9:14]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string").repartition(4)
    assert results(frame) == expected(rows)
    assert results(frame.limit(0)) == []


def test_suffixes_are_sorted_within_groups():
    random = np.random.default_rng(1)
    text = random.integers(97, 99, 4_000).astype(np.uint8)
    start, group = random.integers(0, 3_900, 700), np.sort(random.integers(0, 40, 700))
    size = random.integers(0, 90, 700)
    order, common = passages.sort_suffixes(text, start, size, group)
    suffix = [text[a:a + n].tobytes() for a, n in zip(start, size)]
    assert order.tolist() == sorted(range(700), key=lambda k: (group[k], suffix[k], k))
    for k in range(1, 700):
        a, b = suffix[order[k - 1]], suffix[order[k]]
        shared = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert common[k] == (shared if group[k] == group[k - 1] else 0)

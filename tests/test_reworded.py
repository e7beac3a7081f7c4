"""Earlier wordings of headlines against a comparison of all pairs."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
import regex
from tidewire.plans import headlines as H


def _all_pairs(rows, least=0.7):
    """The similarity of every pair of a text and an earlier one of another source, by text."""
    words = [set(regex.findall(r"[\p{L}\p{N}]+", r[0])) for r in rows]
    column = {w: k for k, w in enumerate(set().union(*words))}
    has = np.zeros((len(rows), len(column)), dtype=np.float32)
    for k, own in enumerate(words):
        has[k, [column[w] for w in own]] = 1
    size, sources, times = has.sum(axis=1), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    found = {}
    for k, row in enumerate(rows):
        shared = has @ has[k]
        alike = shared / np.maximum(size + size[k] - shared, 1)
        partners = np.flatnonzero((alike >= least - 1e-6) & (times < times[k]) & (sources != sources[k]))
        if len(partners):
            found[row[0]] = {rows[p][0]: alike[p] for p in partners}
    return found


def _check(got, rows):
    wanted = _all_pairs(rows)
    for r in got:
        assert wanted[r[0]][r.earlier] == pytest.approx(r.similarity)
    texts = [r[0] for r in got]
    assert len(texts) == len(set(texts)) >= 0.9 * len(wanted) > 0
    return len(texts) / len(wanted)


def test_headlines_equal_a_comparison_of_all_pairs(spark, mid_dir):
    rows = [tuple(r) for r in H.carried_headlines(spark, mid_dir).drop("sources").collect()]
    _check(H.reworded_headlines(spark, mid_dir).withColumnRenamed("earlier_headline", "earlier").collect(), rows)

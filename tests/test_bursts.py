"""Bursts against all courses of states, and on planted spells."""

from __future__ import annotations

import itertools
import math

import numpy as np

from tidewire.operators.bursts import find_bursts
from tidewire.plans import headlines as P


def plain_bursts(records, named):
    """Bursts of the cheapest of all courses of states."""
    usual, n = sum(named) / sum(records), len(records)
    if not 0 < 2 * usual < 1:
        return []

    def cost(course):
        total = 0.0
        for k, state in enumerate(course):
            q = usual * (2 if state else 1)
            total -= named[k] * math.log(q) + (records[k] - named[k]) * math.log(1 - q)
            total += math.log(n) * (state and not (k and course[k - 1]))
        return round(total, 7), sum(course)

    best, found = min(itertools.product([0, 1], repeat=n), key=cost), []
    for state, run in itertools.groupby(range(n), key=lambda k: best[k]):
        if state:
            hours = list(run)
            found.append((hours[0], len(hours), sum(named[k] for k in hours)))
    return found


def test_cheapest_course_is_found():
    random, total = np.random.default_rng(0), 0
    for _ in range(60):
        records = random.integers(1, 60, 8)
        named = random.binomial(records, random.choice([0.05, 0.1, 0.5], 8, p=[0.5, 0.25, 0.25]))
        want = plain_bursts(records.tolist(), named.tolist())
        assert [b[:3] for b in find_bursts(records.astype(float), named.astype(float))] == want
        total += len(want)
    assert total > 20


def test_planted_spell_is_found_and_steady_words_are_not():
    records = np.full(700, 100.0)
    steady = np.full(700, 10.0)
    planted = np.full(700, 2.0)
    planted[300:306] = 30.0
    assert find_bursts(records, steady) == []
    assert [b[:3] for b in find_bursts(records, planted)] == [(300, 6, 180)]


def test_stored_headlines(spark, small_dir):
    bursts = P.entity_word_bursts(spark, small_dir).collect()
    assert all(r.hours > 0 and r.headlines > 0 and r.weight > 0 and r.start.minute == 0 for r in bursts)
    assert len({(r.word, r.start) for r in bursts}) == len(bursts)

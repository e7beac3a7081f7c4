"""Versions of polled titles on hand-made polls."""

from __future__ import annotations

import datetime

from tidewire.operators.versions import value_versions


def test_a_returning_title_is_a_new_version_and_days_are_joined(spark):
    start = datetime.datetime(2024, 5, 1, 22)
    titles = ["a", "a", "a", "b", "b", "a", None, None]  # the third poll is on the next day
    polls = spark.createDataFrame([("u", t, start + datetime.timedelta(hours=k), k) for k, t in enumerate(titles)],
                                  "url string, title string, at timestamp, id long")
    rows = value_versions(polls.repartition(3), "url", "title", "at", "id").orderBy("version").collect()
    assert [(r.version, r.title, r.fetches) for r in rows] == [(1, "a", 3), (2, "b", 2), (3, "a", 1), (4, None, 2)]
    assert (rows[0].last_seen - rows[0].first_seen).seconds == 7200


def test_polls_at_the_same_time_go_by_the_tie_breaker(spark):
    at = datetime.datetime(2024, 5, 1)
    polls = spark.createDataFrame([("u", "b", at, 2), ("u", "a", at, 1), ("u", "b", at, 3)], "url string, title string, at timestamp, id long")
    rows = value_versions(polls, "url", "title", "at", "id").orderBy("version").collect()
    assert [(r.title, r.fetches) for r in rows] == [("a", 1), ("b", 2)]

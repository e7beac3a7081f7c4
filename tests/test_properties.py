"""Spark expressions against brute-force Python versions on generated inputs."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewire.functions.dates import parse_mixed_date
from tidewire.functions.text import HOST_PATTERN, NO_HOST, source_host

URL_PARTS = st.sampled_from(["http://", "https://", "HTTPS://", "ftp://", "www.", "m.", "/", ":", "?", "#", "a",
                             "b.example", "news", "8080", "-", "é", " ", "_", "/r/news/comments/"])
URLS = st.lists(st.lists(URL_PARTS, max_size=8).map("".join), min_size=1, max_size=60)


def brute_host(url):
    if url is None:
        return None
    match = re.search(HOST_PATTERN, url)
    return match.group(1) if match else NO_HOST


@settings(max_examples=8, deadline=None)
@given(URLS)
def test_host_rule_matches_python(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls] + [(None,)], "url string")
    got = [r.h for r in df.select(source_host("url").alias("h")).collect()]
    assert got == [brute_host(u) for u in urls] + [None]


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]
DATES = st.dates(min_value=datetime.date(1990, 1, 1), max_value=datetime.date(2030, 12, 31))


def render(date, shape, suffix):
    if shape == 0:
        ordinal = {1: "st", 2: "nd", 3: "rd"}.get(date.day % 10 if date.day not in (11, 12, 13) else 0, "th")
        return f"{MONTHS[date.month - 1]} {date.day}{ordinal if suffix else ''}, {date.year}"
    if shape == 1:
        return f"{date.month}/{date.day}/{date.year}"
    if shape == 2:
        return f"{MONTHS[date.month - 1][:3]} {date.day}, {date.year}"
    return date.isoformat()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(DATES, st.integers(0, 3), st.booleans()), min_size=1, max_size=60),
       st.lists(st.text(max_size=12), max_size=10))
def test_dates_match_python(spark, dated, junk):
    texts = [render(d, shape, suffix) for d, shape, suffix in dated]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_mixed_date("t").alias("d")).collect()]
    assert got == [d for d, _, _ in dated]
    noise = spark.createDataFrame([(t,) for t in junk if not re.search(r"\d{4}", t)] + [("",), ("unknown",)],
                                  "t string")
    assert all(r.d is None for r in noise.select(parse_mixed_date("t").alias("d")).collect())

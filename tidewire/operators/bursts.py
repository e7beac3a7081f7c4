"""Spells in which a word is named far more often than usual.

Each hour is calm or part of a burst, in which a word is ``FACTOR`` times as
frequent. Counts far above the usual speak for a burst, but entering one has a price, so
single busy hours do not count. The cheapest course of states is found word by
word in one pass over the hours.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

FACTOR = 2.0


def find_bursts(records: np.ndarray, named: np.ndarray, factor: float = FACTOR) -> list[tuple[int, int, int, float]]:
    """``(first hour, hours, headlines, weight)`` of each burst.

    ``records`` has the number of records of each hour and ``named`` that of those with the word. The
    weight is how much cheaper the burst is than calm hours. Of equally cheap courses the one with
    the fewest burst hours is taken. A word that ``factor`` would put into all records has no bursts.
    """
    usual = named.sum() / records.sum()
    if usual * factor >= 1 or not usual:
        return []
    calm, burst = (-(named * math.log(q) + (records - named) * math.log1p(-q)) for q in (usual, factor * usual))
    price, states = math.log(len(records)), []
    # Costs come with the number of burst hours, which decides between equal costs.
    low, high = (0.0, 0), (price, 0)
    for a, b in zip(calm.tolist(), burst.tolist(), strict=True):
        enter, leave = (low[0] + price, low[1]), high
        came = (_is_less(leave, low), not _is_less(enter, high)) if states else (False, True)
        states.append(came)
        low, high = (high if came[0] else low), (high if came[1] else enter)
        low, high = (low[0] + a, low[1]), (high[0] + b, high[1] + 1)
    state, hours = _is_less(high, low), []
    for k in range(len(states) - 1, -1, -1):
        if state:
            hours.append(k)
        state = states[k][1] if state else states[k][0]
    found = []
    for run in np.split(np.array(hours[::-1], int), np.flatnonzero(np.diff(hours[::-1]) > 1) + 1):
        if len(run):
            found.append((int(run[0]), len(run), int(named[run].sum()), float((calm - burst)[run].sum())))
    return found


def _is_less(one: tuple[float, int], other: tuple[float, int]) -> bool:
    """Whether a cost is lower, or equal with fewer burst hours; sums in another order may differ in their last digits."""
    if math.isclose(one[0], other[0], rel_tol=1e-12, abs_tol=1e-9):
        return one[1] < other[1]
    return one[0] < other[0]


def word_bursts(hourly: DataFrame, totals: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Bursts of each word: ``start``, ``hours``, ``headlines`` and ``weight``.

    ``hourly`` has ``(word, hour, named)``, and ``totals`` has ``(hour, records)``, one row for each hour with
    records; hours are timestamps. Hours without records count too. The totals are as many as the hours
    covered, so they go to every task.
    """
    rows = totals.select((F.col("hour").cast("long") / 3600).cast("long").alias("hour"), "records").toPandas()
    if not len(rows):
        return hourly.sparkSession.createDataFrame([], "word string, start timestamp, hours int, headlines long, weight double")
    first = int(rows["hour"].min())
    records = np.zeros(int(rows["hour"].max()) - first + 1)
    records[rows["hour"] - first] = rows["records"]

    def bursts(words: pd.DataFrame) -> pd.DataFrame:
        named = np.zeros(len(records))
        named[words["hour"] - first] = words["named"]
        return pd.DataFrame([(words["word"].iloc[0], first + a, b, c, d) for a, b, c, d in find_bursts(records, named, factor)],
                            columns=["word", "hour", "hours", "headlines", "weight"])

    numbered = hourly.select("word", (F.col("hour").cast("long") / 3600).cast("long").alias("hour"), "named")
    found = numbered.groupBy("word").applyInPandas(bursts, "word string, hour long, hours int, headlines long, weight double")
    return found.select("word", F.timestamp_seconds(F.col("hour") * 3600).alias("start"), "hours", "headlines", "weight")

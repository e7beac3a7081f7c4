"""Bootstrap intervals against a plain bootstrap of rows, and how often they hold the true accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from tidewire.operators.intervals import metric_intervals
from tidewire.plans import results as R


def _metrics(label, prediction, classes):
    f1 = []
    for c in classes:
        hits, total = np.sum((label == c) & (prediction == c)), np.sum(label == c) + np.sum(prediction == c)
        f1.append(2 * hits / total if total else 0.0)
    return np.mean(label == prediction), np.mean(f1)


def test_intervals_equal_a_bootstrap_of_rows(spark, mid_dir):
    rows = R.scored_rows(spark, mid_dir).select("task", "label", "prediction").toPandas().fillna({"prediction": ""})
    got = {(r.task, r.metric): r for r in R.evaluation_intervals(spark, mid_dir).collect()}
    rng = np.random.default_rng(1)
    for task, group in rows.groupby("task"):
        label, prediction = group["label"].to_numpy(str), group["prediction"].to_numpy(str)
        classes = sorted((set(label) | set(prediction)) - {""})
        draws = [_metrics(label[i], prediction[i], classes) for i in rng.integers(0, len(label), (3000, len(label)))]
        for k, metric in enumerate(("accuracy", "macro f1")):
            row = got.pop((task, metric))
            low, high = np.percentile([d[k] for d in draws], [2.5, 97.5])
            assert row.value == pytest.approx(_metrics(label, prediction, classes)[k])
            near = (high - low) / 10 + 1 / len(label)
            assert abs(row.low - low) <= near and abs(row.high - high) <= near
    assert not got


def test_intervals_hold_the_true_accuracy_at_the_stated_rate(spark):
    right = np.random.default_rng(5).random((200, 300)) < 0.8  # 200 made-up tests of a model that is right in 80%
    rows = [(test, "a", "a" if hit else None) for test in range(200) for hit in right[test].tolist()]
    df = spark.createDataFrame(rows, "test int, label string, prediction string")
    held = [r.low <= 0.8 <= r.high for r in metric_intervals(df, "label", "prediction", "test", draws=400).filter("metric = 'accuracy'").collect()]
    assert len(held) == 200 and 0.9 <= np.mean(held) <= 0.99


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([("t", "a", None)], "task string, label string, prediction string")
    assert {(r.metric, r.value, r.low, r.high) for r in metric_intervals(df, "label", "prediction", "task").collect()} == {
        ("accuracy", 0, 0, 0), ("macro f1", 0, 0, 0)}
    assert metric_intervals(df.limit(0), "label", "prediction", "task").count() == 0

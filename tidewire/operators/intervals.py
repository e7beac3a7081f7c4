"""How far a measured quality can be trusted: bootstrap intervals for accuracy and macro F1.

Scored rows with the same true and predicted label are interchangeable, so a
draw of n rows with replacement is a multinomial draw of the counts of those
pairs. Only the counts are drawn from; their number depends on the classes,
not on the rows.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.operators.evaluate import accuracy, classification_report, confusion_counts

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

DRAWS_PER_TASK = 100


def drawn_metrics(pairs: pd.DataFrame, draws: int, seed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy and macro F1 of ``draws`` samples, each as large as all ``rows`` together."""
    pairs = pairs.sort_values(["label", "prediction"])
    codes, classes = pd.factorize(pd.concat([pairs["label"], pairs["prediction"]]))
    label, prediction = np.split(codes, 2)
    rows = pairs["rows"].to_numpy()
    sample = np.random.default_rng(seed).multinomial(rows.sum(), rows / rows.sum(), size=draws).T
    hit = (label == prediction) & (label >= 0)
    true, named, right = (np.zeros((len(classes) + 1, draws)) for _ in range(3))  # the last row takes the nulls
    np.add.at(true, label, sample)
    np.add.at(named, prediction, sample)
    np.add.at(right, label[hit], sample[hit])
    f1 = 2 * right[:-1] / np.maximum(true[:-1] + named[:-1], 1)
    return right.sum(axis=0) / rows.sum(), f1.mean(axis=0) if len(classes) else np.zeros(draws)


def metric_intervals(df: DataFrame, label_col: str, prediction_col: str, by: str, draws: int = 4000,
                     level: float = 0.95, seed: int = 2018) -> DataFrame:
    """Accuracy and macro F1 per group, each with the interval that holds ``level`` of its bootstrap draws.

    Classes are those of the whole group in every draw, and 0/0 is 0. Reruns give the same intervals.
    """
    def draw(pairs: pd.DataFrame) -> pd.DataFrame:
        block, group = int(pairs["block"].iloc[0]), repr(pairs[by].iloc[0])
        right, f1 = drawn_metrics(pairs, DRAWS_PER_TASK, [seed, block, zlib.crc32(group.encode())])
        return pd.DataFrame({by: pairs[by].iloc[0], "accuracy": right, "macro f1": f1})

    pairs = confusion_counts(df.select(by, F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")),
                             "label", "prediction", by=(by,))
    blocks = F.explode(F.sequence(F.lit(1), F.lit(-(-draws // DRAWS_PER_TASK))))
    schema = T.StructType([df.schema[by], T.StructField("accuracy", T.DoubleType()), T.StructField("macro f1", T.DoubleType())])
    drawn = pairs.withColumn("block", blocks).groupBy(by, "block").applyInPandas(draw, schema)
    bounds = drawn.unpivot(by, ["accuracy", "macro f1"], "metric", "value").groupBy(by, "metric").agg(
        F.percentile("value", (1 - level) / 2).alias("low"), F.percentile("value", (1 + level) / 2).alias("high"))
    values = accuracy(df, label_col, prediction_col, by=(by,)).select(by, F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
    macro = classification_report(df, label_col, prediction_col, by=(by,)).filter(F.col("class") == "macro avg")
    values = values.unionByName(macro.select(by, F.lit("macro f1").alias("metric"), F.col("f1").alias("value")))
    return values.join(bounds, [by, "metric"]).select(by, "metric", "value", "low", "high")

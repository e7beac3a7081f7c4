"""Model evaluation as aggregations: confusion counts, accuracy, per-class report.

Everything reduces to one partial-aggregated ``groupBy`` over the scored
rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_label(predicted: Column | str) -> Column:
    """First element of a label array; null for a null or empty array."""
    c = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.get(c, 0)


def argmax_position(scores: Column | str) -> Column:
    """0-based position of the greatest score (the first one on ties); null for null or empty."""
    c = F.col(scores) if isinstance(scores, str) else scores
    return F.when(F.size(c) > 0, F.array_position(c, F.array_max(c)) - 1)


def confusion_counts(df: DataFrame, label_col: str, prediction_col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per (group, label, prediction); a null prediction is its own value."""
    return df.groupBy(*by, label_col, prediction_col).agg(F.count(F.lit(1)).alias("rows"))


def accuracy(df: DataFrame, label_col: str, prediction_col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows, correct rows and their share per group; a null prediction is wrong."""
    correct = F.coalesce(F.col(label_col) == F.col(prediction_col), F.lit(False)).cast("long")
    return (df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(correct).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def classification_report(df: DataFrame, label_col: str, prediction_col: str,
                          by: tuple[str, ...] = ()) -> DataFrame:
    """Precision, recall, F1 and support per class, plus 'macro avg' and 'weighted avg' rows.

    Classes are the union of true labels and non-null predictions. Each row
    is counted once as its true class and once as its predicted class, so a
    single aggregation yields support, predicted count and true positives;
    any 0/0 is 0.
    """
    label, pred = F.col(label_col), F.col(prediction_col)
    hit = F.coalesce(label == pred, F.lit(False)).cast("long")
    roles = F.array(
        F.struct(label.alias("cls"), F.lit(1).cast("long").alias("t"), F.lit(0).cast("long").alias("p"),
                 hit.alias("tp")),
        F.struct(pred.alias("cls"), F.lit(0).cast("long").alias("t"), F.lit(1).cast("long").alias("p"),
                 F.lit(0).cast("long").alias("tp")))
    per_class = (df.select(*by, F.explode(roles).alias("r")).filter(F.col("r.cls").isNotNull())
                 .groupBy(*by, F.col("r.cls").alias("class"))
                 .agg(F.sum("r.t").alias("support"), F.sum("r.p").alias("predicted"), F.sum("r.tp").alias("tp")))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    scored = (per_class.withColumn("precision", precision.cast("double"))
              .withColumn("recall", recall.cast("double"))
              .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                       2 * F.col("precision") * F.col("recall")
                                       / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))
              .select(*by, "class", "precision", "recall", "f1", "support"))
    total = F.sum("support")
    macro = scored.groupBy(*by).agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), total.alias("support"))
    weighted = scored.groupBy(*by).agg(
        F.lit("weighted avg").alias("class"),
        *[(F.sum(F.col(m) * F.col("support")) / total).alias(m) for m in ("precision", "recall", "f1")],
        total.alias("support"))
    return scored.unionByName(macro).unionByName(weighted)

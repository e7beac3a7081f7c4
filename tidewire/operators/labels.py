"""Label dictionaries and label encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def build_label_dictionary(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Distinct labels with dense ids from 0 in code-point order.

    The ids come from a window over the distinct labels only, whose number is
    the label domain of a classifier, not the data size.
    """
    distinct = df.select(F.col(label_col).alias("label")).filter(F.col("label").isNotNull()).distinct()
    ids = F.row_number().over(Window.orderBy(F.col("label").asc())) - 1
    return distinct.select("label", ids.cast("int").alias("label_id"))


def encode_labels(df: DataFrame, dictionary: DataFrame, label_col: str = "label") -> DataFrame:
    """Replace each label by its dictionary id; an unseen label fails the job."""
    joined = df.join(dictionary.withColumnRenamed("label", label_col), label_col, "left")
    checked = F.when(F.col("label_id").isNull(),
                     F.raise_error(F.concat(F.lit("label not in dictionary: "),
                                            F.coalesce(F.col(label_col), F.lit("NULL")))))
    return joined.withColumn("label_id", F.coalesce(F.col("label_id"), checked.cast("int")))


def label_counts(df: DataFrame, dims: list[str]) -> DataFrame:
    """Rows per combination of the given columns (nulls form their own group)."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias("rows"))

"""Attaching model labels to headlines in the shape the result topic carries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import TOKEN_PATTERN
from tidewire.learn.classifier import INTERMEDIATES, score

# A fitted classifier, or any function from a text column to a label column, such as a pandas UDF.
Labeller = PipelineModel | Callable[[Column], Column]

# Topic given to a headline the topic model cannot score.
FALLBACK_CATEGORY = "General"


def _predict(model: Labeller, df: DataFrame) -> DataFrame:
    return score(model, df) if isinstance(model, PipelineModel) else df.withColumn("prediction", model(F.col("text")))


def attach_sentiment(df: DataFrame, model: Labeller) -> DataFrame:
    """Add ``sentiment`` as a one-label array, keeping the wire shape of the result topic."""
    return _predict(model, df).withColumn("sentiment", F.array("prediction")).drop("prediction")


def attach_bias(df: DataFrame, model: Labeller) -> DataFrame:
    """Add ``bias_rating`` as a one-label array."""
    return _predict(model, df).withColumn("bias_rating", F.array("prediction")).drop("prediction")


def attach_category(df: DataFrame, model: Labeller, fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Add the top ``category``; text that is null or has no letter or digit gets the fallback."""
    scorable = F.col("text").isNotNull() & F.col("text").rlike(TOKEN_PATTERN)
    scored = _predict(model, df)
    return (scored.withColumn("category", F.when(scorable, F.coalesce("prediction", F.lit(fallback)))
                              .otherwise(F.lit(fallback))).drop("prediction"))


def _tokenizer_index(model: PipelineModel) -> int | None:
    for i, stage in enumerate(model.stages):
        if isinstance(stage, RegexTokenizer):
            return i
    return None


def _tokenizes_alike(models: list[PipelineModel], positions: list[int | None]) -> bool:
    """True when every model reads the text the same way up to and including an identical tokenizer."""
    if any(p is None for p in positions):
        return False

    def signature(model: PipelineModel, i: int) -> tuple:
        tok = model.stages[i]
        before = tuple(s.getStatement() if isinstance(s, SQLTransformer) else type(s).__name__
                       for s in model.stages[:i])
        return before, tok.getPattern(), tok.getGaps(), tok.getToLowercase(), tok.getMinTokenLength()

    first = signature(models[0], positions[0])
    return all(signature(m, p) == first for m, p in zip(models[1:], positions[1:]))


def attach_labels(df: DataFrame, sentiment: Labeller, bias: Labeller, category: Labeller,
                  fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Add ``sentiment``, ``bias_rating`` and ``category`` with one tokenization per headline.

    When the three models read and tokenize text identically (as every model
    from ``fit_text_classifier`` does), the text is tokenized once and each
    model runs only its stages after the tokenizer, on the shared tokens.
    Otherwise each model scores the text on its own. The labels are the same
    either way.
    """
    models = [sentiment, bias, category]
    positions = [_tokenizer_index(m) if isinstance(m, PipelineModel) else None for m in models]
    if not _tokenizes_alike(models, positions):
        return attach_category(attach_bias(attach_sentiment(df, sentiment), bias), category, fallback)
    shared = "_shared_tokens"
    first = positions[0]
    tokenized = PipelineModel(stages=sentiment.stages[: first + 1]).transform(df)
    tokenized = tokenized.withColumnRenamed(sentiment.stages[first].getOutputCol(), shared).drop("_text")
    out = tokenized
    for model, i, target in zip(models, positions, ["sentiment", "bias_rating", "_category"]):
        fed = out.withColumn(model.stages[i].getOutputCol(), F.col(shared))
        scored = PipelineModel(stages=model.stages[i + 1:]).transform(fed)
        scored = scored.drop(*[c for c in INTERMEDIATES if c in scored.columns])
        out = scored.withColumnRenamed("prediction", target)
    scorable = F.col("text").isNotNull() & F.col("text").rlike(TOKEN_PATTERN)
    return (out.withColumn("sentiment", F.array("sentiment")).withColumn("bias_rating", F.array("bias_rating"))
            .withColumn("category", F.when(scorable, F.coalesce("_category", F.lit(fallback))).otherwise(F.lit(fallback)))
            .drop("_category", shared))

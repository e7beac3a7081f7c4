"""Training, evaluation and scoring jobs for the sentiment, bias and topic classifiers.

Each training job fits on its training rows only, evaluates on held-out rows,
writes the label counts, the report and the fitted model under its output
folder, and returns the scored hold-out rows. The scoring jobs fit the same
models, without the evaluation, or load a saved or a caller's own one, and
label the decoded headlines of the wire.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.learn.classifier import fit_text_classifier, score
from tidewire.learn.labelling import Labeller, attach_bias, attach_category, attach_sentiment
from tidewire.operators.evaluate import accuracy, classification_report
from tidewire.operators.labels import build_label_dictionary, label_counts
from tidewire.operators.ordering import with_split
from tidewire.operators.wire import decode_records
from tidewire.plans.corpus import SPLIT_SEED, bias_rows, category_rows, sentiment_rows
from tidewire.session import run_dir
from tidewire.sources.tables import read_table

@dataclass
class Trained:
    model: PipelineModel
    holdout: DataFrame  # text, label, prediction
    folder: str


def _split(rows: DataFrame) -> DataFrame:
    """Labelled rows with their split: the stored one if there is one, else by a hash of the text."""
    rows = rows.filter(F.col("label").isNotNull())
    return rows if "split" in rows.columns else with_split(rows, "text", SPLIT_SEED)


def topic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_rows(spark, tables_dir).select("split", "label", F.coalesce("text", F.lit("")).alias("text"))


def fit_labeller(spark: SparkSession, tables_dir: str, rows) -> PipelineModel:
    """Fit on the training split of ``bias_rows``, ``sentiment_rows`` or ``topic_rows``, and write nothing."""
    return fit_text_classifier(_split(rows(spark, tables_dir)).filter(F.col("split") == "train"))


def train_on(spark: SparkSession, rows: DataFrame, job: str, out_dir: str | None,
                        head: str = "logistic") -> Trained:
    """Fit on the training split, score the held-out split, write counts, report and model."""
    out = out_dir or run_dir(spark, job)
    split = _split(rows)
    label_counts(split, ["split", "label"]).write.parquet(f"{out}/label_counts")
    model = fit_text_classifier(split.filter(F.col("split") == "train"), head=head)
    model.write().save(f"{out}/model")
    scored = score(model, split.filter(F.col("split") == "test")).select("text", "label", "prediction")
    scored.write.parquet(f"{out}/holdout")
    holdout = spark.read.parquet(f"{out}/holdout")
    classification_report(holdout, "label", "prediction").write.parquet(f"{out}/report")
    accuracy(holdout, "label", "prediction").write.parquet(f"{out}/accuracy")
    return Trained(model, holdout, out)


def train_bias(spark: SparkSession, tables_dir: str, out_dir: str | None = None, head: str = "logistic") -> Trained:
    return train_on(spark, bias_rows(spark, tables_dir), "train_bias_classifier", out_dir, head=head)


def train_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    head: str = "logistic") -> Trained:
    return train_on(spark, sentiment_rows(spark, tables_dir), "train_sentiment_classifier", out_dir,
                               head=head)


def train_category(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   head: str = "logistic") -> Trained:
    out = out_dir or run_dir(spark, "train_category_classifier")
    rows = category_rows(spark, tables_dir)
    build_label_dictionary(rows.filter(F.col("split") == "train")).write.parquet(f"{out}/dictionary")
    return train_on(spark, topic_rows(spark, tables_dir), "train_category_classifier", out, head=head)


def train_bias_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias model on corpus headings: scored 10% hold-out as (heading, label, prediction)."""
    return train_bias(spark, tables_dir).holdout.withColumnRenamed("text", "heading")


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment model on company-news sentences: scored 10% hold-out."""
    return train_sentiment(spark, tables_dir).holdout


def train_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic model: scored rows of the separate test split."""
    return train_category(spark, tables_dir).holdout


def reload_model_scores_same(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score distinct sentiment texts with the fitted model and with its saved copy loaded in a new session."""
    trained = train_sentiment(spark, tables_dir)
    texts = sentiment_rows(spark, tables_dir).select("text").filter(F.col("text").isNotNull()).distinct()
    before = score(trained.model, texts).select("text", F.col("prediction").alias("before"))
    before.write.parquet(f"{trained.folder}/before")
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(f"{trained.folder}/model")
    again = fresh.read.parquet(f"{trained.folder}/before").select("text")
    score(reloaded, again).select("text", F.col("prediction").alias("after")).write.parquet(f"{trained.folder}/after")
    return (spark.read.parquet(f"{trained.folder}/before")
            .join(spark.read.parquet(f"{trained.folder}/after"), "text"))


def wire_headlines(spark: SparkSession, tables_dir: str, non_null: bool = True) -> DataFrame:
    wire = decode_records(read_table(spark, tables_dir, "wire_records"))
    return wire.filter(F.col("text").isNotNull()) if non_null else wire


def _model(spark: SparkSession, tables_dir: str, rows, model: Labeller | str | None) -> Labeller:
    """The caller's own model or the one saved at the given path, else one fitted now on the training table."""
    if isinstance(model, str):
        return PipelineModel.read().session(spark).load(model)
    return model or fit_labeller(spark, tables_dir, rows)


def predict_sentiment(spark: SparkSession, tables_dir: str, model: Labeller | str | None = None) -> DataFrame:
    """Each decoded headline with a sentiment label array."""
    model = _model(spark, tables_dir, sentiment_rows, model)
    return attach_sentiment(wire_headlines(spark, tables_dir), model).select(
        "source", F.col("text").alias("heading"), "sentiment")


def predict_bias(spark: SparkSession, tables_dir: str, model: Labeller | str | None = None) -> DataFrame:
    """Each decoded headline with a bias label array."""
    model = _model(spark, tables_dir, bias_rows, model)
    return attach_bias(wire_headlines(spark, tables_dir), model).select(
        "source", F.col("text").alias("heading"), "bias_rating")


def predict_category(spark: SparkSession, tables_dir: str, model: Labeller | str | None = None) -> DataFrame:
    """Each decoded headline (null text included) with its top topic or 'General'."""
    model = _model(spark, tables_dir, topic_rows, model)
    return attach_category(wire_headlines(spark, tables_dir, non_null=False), model).select(
        "source", F.col("text").alias("heading"), "category")

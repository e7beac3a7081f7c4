"""From stored pages to a saved model in one job: the offline half of the system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.corpus import drop_incomplete_rows
from tidewire.operators.pages import article_cards, read_story_pages, servable
from tidewire.plans.corpus import clean_corpus
from tidewire.plans.models import train_on
from tidewire.plans.pages import STORY_PATH, crawl_links
from tidewire.session import run_dir
from tidewire.sources.delimited import write_corpus_csv
from tidewire.sources.tables import read_table


def pages_to_bias_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow the listing pages' links, read the linked stories, and train the bias model on their articles.

    Writes the link list, the cleaned corpus (Parquet, and '|'-separated text with a
    header), the classification report and the model under ``out_dir``. Returns the
    held-out articles with their predicted rating.
    """
    out = out_dir or run_dir(spark, "pages_to_bias_model")
    links = crawl_links(spark, tables_dir, f"{out}/crawl").select(F.col("link").alias("url"))
    pages = servable(read_table(spark, tables_dir, "article_pages"), STORY_PATH).join(links, "url", "left_semi")
    articles = clean_corpus(article_cards(read_story_pages(pages)))
    drop_incomplete_rows(articles, ["bias_rating"]).write.parquet(f"{out}/corpus")
    corpus = spark.read.parquet(f"{out}/corpus")
    write_corpus_csv(corpus, f"{out}/csv", sep="|")
    rows = corpus.select(F.col("heading").alias("text"), F.col("bias_rating").alias("label"))
    return train_on(spark, rows, "pages_to_bias_model", f"{out}/training").holdout.withColumnRenamed("text", "heading")

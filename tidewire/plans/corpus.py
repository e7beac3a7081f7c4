"""Jobs that turn the scraped corpus and training files into clean, split, encoded sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.dates import parse_mixed_date
from tidewire.functions.text import word_tokens
from tidewire.learn.subwords import learn_joins
from tidewire.operators.corpus import drop_incomplete_rows, filter_before_date, project_corpus
from tidewire.operators.labels import build_label_dictionary, encode_labels, label_counts
from tidewire.operators.ordering import seeded_order, with_split
from tidewire.operators.wire import publish_records, to_wire_records
from tidewire.session import run_dir
from tidewire.sources.delimited import (
    read_corpus_shards,
    read_delimited_corpus,
    read_headerless_csv,
    read_inferred_csv,
    write_corpus_csv,
    write_delimited,
)
from tidewire.sources.tables import read_table

# Articles dated on or after this day are left out of the training corpus.
CUTOFF = "2024-07-01"
# Seed of the 90/10 train/test split and of the repeatable training order.
SPLIT_SEED = 2018
SHUFFLE_SEED = 12
# Token budget of one topic-model input; longer texts are cut.
MAX_TOPIC_TOKENS = 512

CORPUS_COLUMNS = ["url", "date", "title", "tags", "heading", "source", "text", "bias_rating"]


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged corpus shards; columns a shard lacks are null."""
    return read_table(spark, tables_dir, "corpus_shards")


def merge_scraped_shards(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """Merge the scraper's CSV files by column name and save the corpus as Parquet and as '|'-separated text."""
    names = ["url", "date", "title", "tags", "heading", "source", "text", "bias_rating"]
    schema = T.StructType([T.StructField("unnamed_0", T.LongType()), *(T.StructField(n, T.StringType()) for n in names)])
    merged = read_corpus_shards(spark, paths, schema).withColumnRenamed("tags", "tags_json")
    merged.write.parquet(f"{out}/corpus")
    corpus = spark.read.parquet(f"{out}/corpus")
    write_corpus_csv(corpus, f"{out}/csv", sep="|")
    return corpus


def clean_corpus(corpus: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Drop rows without a heading, parse dates, keep rows dated before the cutoff."""
    with_heading = drop_incomplete_rows(corpus, ["heading"]).filter(F.col("heading") != "")
    dated = filter_before_date(with_heading.withColumn("date", parse_mixed_date("date")), "date", cutoff)
    return project_corpus(dated, drop=["shard", "unnamed_0"]).select(*CORPUS_COLUMNS)


def clean_article_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The preprocessing job: cleaned corpus saved as Parquet and as '|'-separated text with a header."""
    out = out_dir or run_dir(spark, "clean_article_corpus")
    clean_corpus(shards(spark, tables_dir)).write.parquet(f"{out}/corpus")
    cleaned = spark.read.parquet(f"{out}/corpus")
    write_corpus_csv(cleaned, f"{out}/csv", sep="|")
    return cleaned


def parse_mixed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct display date string with the date it denotes."""
    texts = shards(spark, tables_dir).select(F.col("date").alias("date_text")).filter(
        F.col("date_text").isNotNull()).distinct()
    return texts.withColumn("parsed", parse_mixed_date("date_text"))


ROUND_TRIP_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("unnamed_0", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("tags_json", T.StringType()),
    T.StructField("heading", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("bias_rating", T.StringType()),
])


def corpus_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus as '|'-separated text with a header and read it back by column name."""
    out = out_dir or run_dir(spark, "corpus_csv_round_trip")
    rows = shards(spark, tables_dir).withColumn("tags", F.to_json("tags")).withColumnRenamed("tags", "tags_json")
    write_delimited(rows.select(*ROUND_TRIP_SCHEMA.fieldNames()), out, sep="|")
    return read_delimited_corpus(spark, out, ROUND_TRIP_SCHEMA, sep="|")


def read_sentiment_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sentiment rows written as headerless comma CSV (label, text) and read back by position."""
    out = out_dir or run_dir(spark, "read_sentiment_csv")
    write_delimited(read_table(spark, tables_dir, "sentiment_rows").select("sentiment", "text"),
                    out, sep=",", header=False)
    return read_headerless_csv(spark, out, ["sentiment", "text"])


def read_category_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topic rows written as one comma CSV with a header per split, read back by position."""
    out = out_dir or run_dir(spark, "read_category_csv")
    write_delimited(read_table(spark, tables_dir, "category_rows").select("split", "label", "text"),
                    out, sep=",", partition_by=["split"])
    return read_inferred_csv(spark, out, names=["label", "text"], text=("label", "text")).select("split", "label", "text")


def corpus_bias_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per (outlet, bias label), repeats counted."""
    return label_counts(shards(spark, tables_dir), ["source", "bias_rating"]).withColumnRenamed("rows", "articles")


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying each tag; a tag repeated within one row counts once."""
    tags = shards(spark, tables_dir).select(F.explode(F.array_distinct("tags")).alias("tag"))
    return tags.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("articles"))


def headline_pool(corpus: DataFrame, cols: tuple[str, ...] = ("heading", "title")) -> DataFrame:
    """Distinct non-null values of several text columns pooled in one scan."""
    pooled = corpus.select(F.explode(F.array(*cols)).alias("text"))
    return pooled.filter(F.col("text").isNotNull()).distinct()


def distinct_headline_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus headings and page titles together."""
    return headline_pool(shards(spark, tables_dir))


def replay_corpus_headlines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The replay feeder: each distinct corpus headline as a wire record under the key 'key'."""
    out = out_dir or run_dir(spark, "replay_corpus_headlines")
    pool = headline_pool(shards(spark, tables_dir)).select(F.lit("key").alias("source"), "text")
    pool.write.parquet(f"{out}/pool")
    pool = spark.read.parquet(f"{out}/pool")
    publish_records(to_wire_records(pool), path=f"{out}/wire")
    return pool


def bias_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows usable for the bias model: heading and label present, renamed to text and label."""
    complete = drop_incomplete_rows(shards(spark, tables_dir).select("heading", "bias_rating"),
                                    ["heading", "bias_rating"])
    return project_corpus(complete, rename={"heading": "text", "bias_rating": "label"})


def sentiment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "sentiment_rows")
            .select(F.col("text"), F.col("sentiment").alias("label")))


def category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_rows")


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias label counts in the train and test splits."""
    split = with_split(bias_rows(spark, tables_dir), "text", SPLIT_SEED)
    return label_counts(split, ["split", "label"])


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (corpus, split) of the three training sets."""
    bias = with_split(bias_rows(spark, tables_dir), "text", SPLIT_SEED).select(F.lit("bias").alias("corpus"), "split")
    sent = with_split(sentiment_rows(spark, tables_dir), "text", SPLIT_SEED).select(
        F.lit("sentiment").alias("corpus"), "split")
    cat = category_rows(spark, tables_dir).select(F.lit("category").alias("corpus"), "split")
    return label_counts(bias.unionByName(sent).unionByName(cat), ["corpus", "split"])


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 90/10 split of the sentiment rows by a hash of the text."""
    rows = read_table(spark, tables_dir, "sentiment_rows")
    return with_split(rows, "text", SPLIT_SEED).select("sentiment", "text", "bucket", "split")


def seeded_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic training rows in a repeatable random order, numbered from 1."""
    train = category_rows(spark, tables_dir).filter(F.col("split") == "train").select("label", "text")
    ordered = seeded_order(train, "text", SHUFFLE_SEED, ["label", "text"])
    return ordered.select("position", "sort_key", "label", "text")


def topic_label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic labels of the training split with dense ids in code-point order."""
    return build_label_dictionary(category_rows(spark, tables_dir).filter(F.col("split") == "train"))


def encode_topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic row with its label replaced by the training dictionary id."""
    encoded = encode_labels(category_rows(spark, tables_dir), topic_label_dictionary(spark, tables_dir))
    return encoded.select("split", "label_id", "text")


def tokenize_topic_texts(spark: SparkSession, tables_dir: str, max_tokens: int = MAX_TOPIC_TOKENS) -> DataFrame:
    """Lower-case word tokens of each distinct topic text, cut to ``max_tokens``."""
    texts = category_rows(spark, tables_dir).select("text").filter(F.col("text").isNotNull()).distinct()
    tokens = word_tokens("text")
    return texts.select("text", F.slice(tokens, 1, max_tokens).alias("tokens"),
                        F.size(tokens).cast("int").alias("n_tokens"))


def learn_subword_vocabulary(spark: SparkSession, tables_dir: str, joins: int = 500, out_dir: str | None = None) -> DataFrame:
    """Learn the subword vocabulary of the topic training texts and save it: one row per join of two pieces."""
    out = out_dir or run_dir(spark, "learn_subword_vocabulary")
    train = category_rows(spark, tables_dir).filter(F.col("split") == "train").select("text")
    rows = [(step, *join) for step, join in enumerate(learn_joins(train, joins=joins), 1)]
    spark.createDataFrame(rows, "step int, left_piece string, right_piece string, count bigint").write.parquet(out)
    return spark.read.parquet(out)


def load_joins(spark: SparkSession, path: str) -> list[tuple[str, str, int]]:
    """A saved vocabulary, as ``learn.subwords`` takes it."""
    return [tuple(r)[1:] for r in spark.read.parquet(path).orderBy("step").collect()]


_BUCKET_SQL = "CAST(('0x' || substr(md5('2018:' || coalesce({c}, '')), 1, 8))::UBIGINT % 100 AS INTEGER)"

_DATE_SQL = """coalesce(
  CASE WHEN regexp_full_match({c}, '(January|February|March|April|May|June|July|August|September|October|November|December) \\d{{1,2}}(st|nd|rd|th)?, \\d{{4}}')
       THEN try_strptime(regexp_replace({c}, '(\\d)(st|nd|rd|th),', '\\1,'), '%B %d, %Y')::DATE END,
  CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE END,
  CASE WHEN regexp_full_match({c}, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \\d{{1,2}}, \\d{{4}}')
       THEN try_strptime({c}, '%b %d, %Y')::DATE END,
  CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"""

CLEAN_ARTICLE_CORPUS_SQL = f"""SELECT url, {_DATE_SQL.format(c='date')} AS date, title, tags, heading, source, text, bias_rating
FROM corpus_shards
WHERE heading IS NOT NULL AND heading <> '' AND {_DATE_SQL.format(c='date')} < DATE '2024-07-01'"""

PARSE_MIXED_DATES_SQL = f"""SELECT date_text, {_DATE_SQL.format(c='date_text')} AS parsed
FROM (SELECT DISTINCT date AS date_text FROM corpus_shards WHERE date IS NOT NULL)"""

CORPUS_BIAS_BY_SOURCE_SQL = "SELECT source, bias_rating, count(*) AS articles FROM corpus_shards GROUP BY ALL"

TAG_FREQUENCY_SQL = """SELECT tag, count(*) AS articles
FROM (SELECT unnest(list_distinct(tags)) AS tag FROM corpus_shards) WHERE tag IS NOT NULL GROUP BY tag"""

DISTINCT_HEADLINE_POOL_SQL = """SELECT DISTINCT text FROM (
  SELECT heading AS text FROM corpus_shards UNION ALL SELECT title FROM corpus_shards) WHERE text IS NOT NULL"""

REPLAY_CORPUS_HEADLINES_SQL = """SELECT DISTINCT 'key' AS source, text FROM (
  SELECT heading AS text FROM corpus_shards UNION ALL SELECT title FROM corpus_shards) WHERE text IS NOT NULL"""

LABEL_DISTRIBUTION_SQL = f"""SELECT CASE WHEN {_BUCKET_SQL.format(c='heading')} < 90 THEN 'train' ELSE 'test' END AS split,
  bias_rating AS label, count(*) AS rows
FROM corpus_shards WHERE heading IS NOT NULL AND bias_rating IS NOT NULL GROUP BY ALL"""

COUNT_ROWS_SQL = f"""SELECT corpus, split, count(*) AS rows FROM (
  SELECT 'bias' AS corpus, CASE WHEN {_BUCKET_SQL.format(c='heading')} < 90 THEN 'train' ELSE 'test' END AS split
  FROM corpus_shards WHERE heading IS NOT NULL AND bias_rating IS NOT NULL
  UNION ALL
  SELECT 'sentiment', CASE WHEN {_BUCKET_SQL.format(c='text')} < 90 THEN 'train' ELSE 'test' END FROM sentiment_rows
  UNION ALL
  SELECT 'category', split FROM category_rows) GROUP BY ALL"""

TRAIN_TEST_SPLIT_SQL = f"""SELECT sentiment, text, {_BUCKET_SQL.format(c='text')} AS bucket,
  CASE WHEN {_BUCKET_SQL.format(c='text')} < 90 THEN 'train' ELSE 'test' END AS split FROM sentiment_rows"""

SEEDED_SHUFFLE_SQL = """SELECT row_number() OVER (ORDER BY sort_key, label NULLS LAST, text NULLS LAST) AS position,
  sort_key, label, text
FROM (SELECT md5('12:' || coalesce(text, '')) AS sort_key, label, text FROM category_rows WHERE split = 'train')"""

LABEL_DICTIONARY_SQL = """SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
FROM (SELECT DISTINCT label FROM category_rows WHERE split = 'train' AND label IS NOT NULL)"""

ENCODE_LABELS_SQL = f"""SELECT c.split, d.label_id, c.text
FROM category_rows c JOIN ({LABEL_DICTIONARY_SQL}) d ON c.label = d.label"""

TOKENIZE_TEXT_SQL = """SELECT text, list_slice(toks, 1, 512) AS tokens, CAST(len(toks) AS INTEGER) AS n_tokens
FROM (SELECT text, list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}]+'), lambda t: lower(t)) AS toks
      FROM (SELECT DISTINCT text FROM category_rows WHERE text IS NOT NULL))"""

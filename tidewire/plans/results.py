"""Dashboard reads over the result topic and evaluation of scored hold-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions.text import entities, entity_words
from tidewire.operators.evaluate import (
    accuracy,
    argmax_position,
    classification_report,
    confusion_counts,
    first_label,
)
from tidewire.operators.intervals import metric_intervals
from tidewire.operators.labels import build_label_dictionary
from tidewire.operators.results import decode_results, headline_breakdown, latest_word_counts
from tidewire.sources.tables import read_table


def decoded_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table(spark, tables_dir, "result_messages")
    return decode_results(messages, keep=("kafka_offset", "kafka_partition", "kafka_ts"))


def decode_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result message as typed columns with its kind."""
    return decoded_results(spark, tables_dir).select(
        "kafka_offset", "kind", "word", "count", "source", "heading", "sentiment", "category", "bias_rating")


def current_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest count of each word and how many updates it had."""
    return latest_word_counts(decoded_results(spark, tables_dir))


def label_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched headlines per (source, category)."""
    return headline_breakdown(decoded_results(spark, tables_dir), ["source", "category"])


def sentiment_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched headlines per (category, first sentiment label)."""
    decoded = decoded_results(spark, tables_dir).withColumn("sentiment", first_label("sentiment"))
    return headline_breakdown(decoded, ["category", "sentiment"])


def source_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of each source's labelled headlines falls to each topic, for the outlet profile."""
    pairs = headline_breakdown(decoded_results(spark, tables_dir), ["source", "category"])
    of_source = F.sum("headlines").over(Window.partitionBy("source"))
    return pairs.withColumn("share", F.col("headlines") / of_source)


def sentiment_by_entity_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled headlines per name and sentiment; a headline counts once for each word of its names."""
    heads = decoded_results(spark, tables_dir).filter((F.col("kind") == "headline") & F.col("heading").isNotNull())
    words = F.array_distinct(entity_words(entities("heading")))
    return (heads.select(F.explode(words).alias("word"), first_label("sentiment").alias("sentiment"))
            .groupBy("word", "sentiment").agg(F.count(F.lit(1)).alias("headlines")))


def outlet_bias_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of each outlet's articles in the corpus beside the labels predicted for its headlines."""
    outlet = lambda name: F.regexp_replace(F.lower(name), "[^a-z0-9]", "").alias("outlet")
    rated = read_table(spark, tables_dir, "corpus_shards").select(
        outlet(F.col("source")), "bias_rating", F.lit(1).alias("rated"), F.lit(0).alias("predicted"))
    predicted = decoded_results(spark, tables_dir).filter("kind = 'headline'").select(
        outlet(F.substring_index("source", ".", 1)), first_label("bias_rating").alias("bias_rating"),
        F.lit(0).alias("rated"), F.lit(1).alias("predicted"))
    counts = (rated.unionByName(predicted).filter("outlet <> '' AND bias_rating IS NOT NULL").groupBy("outlet", "bias_rating")
              .agg(F.sum("rated").alias("rated_articles"), F.sum("predicted").alias("predicted_headlines")))
    of_outlet = Window.partitionBy("outlet")
    both = (F.sum("rated_articles").over(of_outlet) > 0) & (F.sum("predicted_headlines").over(of_outlet) > 0)
    return counts.withColumn("both", both).filter("both").drop("both")


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows with a true label, and their first predicted label."""
    return (read_table(spark, tables_dir, "holdout_predictions").filter(F.col("label").isNotNull())
            .withColumn("prediction", first_label("predicted")))


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of hold-out rows predicted correctly, per task."""
    return accuracy(scored_rows(spark, tables_dir), "label", "prediction", by=("task",))


def holdout_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (task, true label, prediction)."""
    return confusion_counts(scored_rows(spark, tables_dir), "label", "prediction", by=("task",))


def holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per task, with macro and weighted means."""
    return classification_report(scored_rows(spark, tables_dir), "label", "prediction", by=("task",))


def evaluation_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and macro F1 of each task with their 95% intervals: how far the measured quality can be trusted."""
    return metric_intervals(scored_rows(spark, tables_dir), "label", "prediction", by="task")


def top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model output flattened to one label: from the label array and from the score array.

    Score i belongs to the i-th label of the topic model's dictionary (its
    training labels in code-point order), so the argmax position is looked up
    in that dictionary.
    """
    dictionary = build_label_dictionary(
        read_table(spark, tables_dir, "category_rows").filter(F.col("split") == "train"))
    preds = read_table(spark, tables_dir, "holdout_predictions").select(
        "pred_id", first_label("predicted").alias("from_array"), argmax_position("scores").alias("_pos"))
    lookup = dictionary.select(F.col("label_id").alias("_pos"), F.col("label").alias("from_scores"))
    return preds.join(lookup, "_pos", "left").select("pred_id", "from_array", "from_scores")


_PARSED_SQL = """parsed AS (
  SELECT kafka_offset, kafka_partition, kafka_ts,
         json_valid(value) AND json_type(value::JSON) = 'OBJECT' AS ok, value::JSON AS j
  FROM (SELECT kafka_offset, kafka_partition, kafka_ts,
               CASE WHEN json_valid(value) THEN value END AS value FROM result_messages)
),
typed AS (
  SELECT kafka_offset, kafka_partition, kafka_ts,
         CASE WHEN ok IS NOT TRUE THEN 'bad' WHEN j->>'$.word' IS NOT NULL THEN 'count' ELSE 'headline' END AS kind,
         j->>'$.word' AS word, TRY_CAST(j->>'$.count' AS BIGINT) AS count,
         j->>'$.source' AS source, j->>'$.heading' AS heading,
         from_json(j->'$.sentiment', '["VARCHAR"]') AS sentiment, j->>'$.category' AS category,
         from_json(j->'$.bias_rating', '["VARCHAR"]') AS bias_rating
  FROM parsed
)"""

DECODE_RESULT_MESSAGES_SQL = f"""WITH {_PARSED_SQL}
SELECT kafka_offset, kind,
  CASE WHEN kind = 'count' THEN word END AS word, CASE WHEN kind = 'count' THEN count END AS count,
  CASE WHEN kind = 'headline' THEN source END AS source, CASE WHEN kind = 'headline' THEN heading END AS heading,
  CASE WHEN kind = 'headline' THEN sentiment END AS sentiment,
  CASE WHEN kind = 'headline' THEN category END AS category,
  CASE WHEN kind = 'headline' THEN bias_rating END AS bias_rating
FROM typed"""

LATEST_WORD_COUNTS_SQL = f"""WITH {_PARSED_SQL}
SELECT word, arg_max(count, (kafka_ts, kafka_partition, kafka_offset)) AS count, count(*) AS updates
FROM typed WHERE kind = 'count' GROUP BY word"""

LABEL_BREAKDOWN_SQL = f"""WITH {_PARSED_SQL}
SELECT source, category, count(*) AS headlines FROM typed WHERE kind = 'headline' GROUP BY ALL"""

SENTIMENT_BY_CATEGORY_SQL = f"""WITH {_PARSED_SQL}
SELECT category, sentiment[1] AS sentiment, count(*) AS headlines FROM typed WHERE kind = 'headline' GROUP BY ALL"""

_SCORED_SQL = "scored AS (SELECT task, label, predicted[1] AS prediction FROM holdout_predictions WHERE label IS NOT NULL)"

ACCURACY_SQL = f"""WITH {_SCORED_SQL}
SELECT task, count(*) AS rows, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM scored GROUP BY task"""

CONFUSION_MATRIX_SQL = f"""WITH {_SCORED_SQL}
SELECT task, label, prediction, count(*) AS rows FROM scored GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_SCORED_SQL},
classes AS (SELECT task, label AS class FROM scored UNION SELECT task, prediction FROM scored WHERE prediction IS NOT NULL),
stats AS (
  SELECT c.task, c.class,
    (SELECT count(*) FROM scored s WHERE s.task = c.task AND s.label = c.class) AS support,
    (SELECT count(*) FROM scored s WHERE s.task = c.task AND s.prediction = c.class) AS predicted,
    (SELECT count(*) FROM scored s WHERE s.task = c.task AND s.label = c.class AND s.prediction = c.class) AS tp
  FROM classes c
),
per_class AS (
  SELECT task, class,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support
  FROM stats
),
with_f1 AS (
  SELECT task, class, precision, recall,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, support
  FROM per_class
)
SELECT task, class, precision, recall, f1, support FROM with_f1
UNION ALL
SELECT task, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM with_f1 GROUP BY task
UNION ALL
SELECT task, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM with_f1 GROUP BY task"""

TOP_LABEL_SQL = """WITH dict AS (
  SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_id
  FROM (SELECT DISTINCT label FROM category_rows WHERE split = 'train' AND label IS NOT NULL)
),
p AS (
  SELECT pred_id, predicted[1] AS from_array,
         CASE WHEN len(scores) > 0 THEN list_position(scores, list_max(scores)) - 1 END AS pos
  FROM holdout_predictions
)
SELECT pred_id, from_array, dict.label AS from_scores FROM p LEFT JOIN dict ON dict.label_id = p.pos"""

_ONE_OBJECT_SQL = """m AS (
  SELECT value::JSON AS j FROM (SELECT CASE WHEN json_valid(value) THEN value END AS value FROM result_messages)
  WHERE json_type(value::JSON) = 'OBJECT' AND value::JSON->>'word' IS NULL)"""

SOURCE_CATEGORY_SHARE_SQL = f"""WITH {_ONE_OBJECT_SQL}
, p AS (SELECT j->>'source' AS source, j->>'category' AS category, count(*) AS headlines FROM m GROUP BY ALL)
SELECT source, category, headlines, headlines / sum(headlines) OVER (PARTITION BY source) AS share FROM p"""

SENTIMENT_BY_ENTITY_WORD_SQL = f"""WITH {_ONE_OBJECT_SQL},
e AS (SELECT row_number() OVER () AS id, j->>'$.sentiment[0]' AS sentiment,
             unnest(regexp_extract_all(j->>'heading', '\\p{{Lu}}[\\p{{L}}\\p{{N}}]*(?: \\p{{Lu}}[\\p{{L}}\\p{{N}}]*)*')) AS ent FROM m),
w AS (SELECT DISTINCT id, sentiment, unnest(string_split(regexp_replace(lower(ent), '[^a-z0-9 ]', '', 'g'), ' ')) AS word FROM e)
SELECT word, sentiment, count(*) AS headlines FROM w WHERE word <> '' GROUP BY ALL"""

OUTLET_BIAS_COMPARISON_SQL = f"""WITH {_ONE_OBJECT_SQL},
r AS (SELECT regexp_replace(lower(source), '[^a-z0-9]', '', 'g') AS outlet, bias_rating, 1 AS rated, 0 AS predicted FROM corpus_shards
      UNION ALL SELECT regexp_replace(lower(split_part(j->>'source', '.', 1)), '[^a-z0-9]', '', 'g'), j->>'$.bias_rating[0]', 0, 1 FROM m),
c AS (SELECT outlet, bias_rating, sum(rated) AS rated_articles, sum(predicted) AS predicted_headlines
      FROM r WHERE outlet <> '' AND bias_rating IS NOT NULL GROUP BY ALL)
SELECT outlet, bias_rating, CAST(rated_articles AS BIGINT) AS rated_articles, CAST(predicted_headlines AS BIGINT) AS predicted_headlines
FROM c WHERE outlet IN (SELECT outlet FROM c GROUP BY outlet HAVING sum(rated_articles) > 0 AND sum(predicted_headlines) > 0)"""

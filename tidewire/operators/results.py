"""Reading the mixed JSON result topic: typed fields, current counts, breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_FIELDS = ["word", "count", "source", "heading", "sentiment", "category", "bias_rating"]


def encode_json(df: DataFrame, cols: list[str], out_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Pack the given columns, in order, as one compact JSON object per row; null fields are left out."""
    return df.select(*keep, F.to_json(F.struct(*cols)).alias(out_col))


def decode_results(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each message into typed fields and a ``kind``.

    ``kind`` is 'count' for an object with a non-null ``word``, 'headline' for
    any other object and 'bad' when the value is not one JSON object; every field
    of a bad message is null. Parsing goes through the VARIANT type, so JSON
    escapes decode and an absent field is simply null.

    The parser stops after the first value and ignores what follows. The
    message is therefore parsed inside an array and inside an object: text
    after the value breaks at least one of the two.
    """
    value = F.col(value_col)
    in_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    v = F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    obj = F.when(is_object, v)

    def field(name: str, dtype: str):
        return F.try_variant_get(obj, f"$.{name}", dtype)

    word = field("word", "string")
    kind = F.when(~is_object | v.isNull(), "bad").when(word.isNotNull(), "count").otherwise("headline")
    parsed = df.select(*keep, kind.alias("kind"), word.alias("word"), field("count", "bigint").alias("count"),
                       field("source", "string").alias("source"), field("heading", "string").alias("heading"),
                       field("sentiment", "array<string>").alias("sentiment"),
                       field("category", "string").alias("category"),
                       field("bias_rating", "array<string>").alias("bias_rating"))
    is_count = F.col("kind") == "count"
    is_headline = F.col("kind") == "headline"
    return parsed.select(
        *keep, "kind",
        *[F.when(is_count, F.col(c)).alias(c) for c in ("word", "count")],
        *[F.when(is_headline, F.col(c)).alias(c) for c in ("source", "heading", "sentiment", "category",
                                                             "bias_rating")])


def latest_word_counts(decoded: DataFrame) -> DataFrame:
    """One current count per word: the value of its latest update, not the sum of updates.

    Latest is the greatest (kafka_ts, kafka_partition, kafka_offset). ``max_by``
    aggregates partially, so a word updated a million times costs one partial
    row per task.
    """
    counts = decoded.filter(F.col("kind") == "count")
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    return counts.groupBy("word").agg(F.max_by("count", order).alias("count"),
                                      F.count(F.lit(1)).alias("updates"))


def headline_breakdown(decoded: DataFrame, dims: list) -> DataFrame:
    """Enriched-headline messages per combination of ``dims`` (nulls their own group)."""
    return (decoded.filter(F.col("kind") == "headline")
            .groupBy(*dims).agg(F.count(F.lit(1)).alias("headlines")))

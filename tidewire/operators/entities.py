"""Named-entity word counting over headlines.

The pipeline is entities -> words -> count, all native expressions feeding one
``Generate`` and a partial-plus-final hash aggregate, so repeated words are
combined map-side before the shuffle on ``word``. A hot word therefore costs
one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import entities, normalize_entity_text
from tidewire.operators.results import encode_json

# An entity extractor maps a text column to an array<string> column of entities.
Extractor = Callable[[Column], Column]


def extract_entities(df: DataFrame, text_col: str = "text", out_col: str = "entities",
                     extractor: Extractor | None = None) -> DataFrame:
    """Add the distinct entity mentions of each text, in order of first appearance.

    The default extractor is the capitalised-run pattern, a native
    expression. A caller's own tagger can be passed as any function from a
    text column to an array column, for example a ``pandas_udf`` that runs a
    model over Arrow batches. It never sees null: a null text has null entities.
    """
    if extractor is None:
        return df.withColumn(out_col, entities(text_col))
    found = F.array_distinct(extractor(F.coalesce(text_col, F.lit(""))))
    return df.withColumn(out_col, F.when(F.col(text_col).isNotNull(), found))


def explode_entity_words(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (),
                         extractor: Extractor | None = None) -> DataFrame:
    """One row per (row, distinct entity, word position); ``extractor`` as in ``extract_entities``.

    Two ``explode``s (entities, then the words of each) rather than one over
    a nested array expression, so the whole stage stays in generated code.
    """
    found = entities(text_col) if extractor is None else F.array_distinct(extractor(F.coalesce(text_col, F.lit(""))))
    ents = df.filter(F.col(text_col).isNotNull()).select(*keep, F.explode(found).alias("_entity"))
    words = ents.select(*keep, F.explode(F.split(normalize_entity_text(F.col("_entity")), " ")).alias("word"))
    return words.filter(F.col("word") != "")


def count_entity_words(df: DataFrame, text_col: str = "text", extractor: Extractor | None = None) -> DataFrame:
    """Occurrences of each entity word over all rows: (word, count)."""
    return explode_entity_words(df, text_col, extractor=extractor).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def entity_words_by_source(df: DataFrame, text_col: str = "text", source_col: str = "source",
                           extractor: Extractor | None = None) -> DataFrame:
    """Occurrences of each entity word per source: (source, word, count)."""
    return (explode_entity_words(df, text_col, keep=(source_col,), extractor=extractor)
            .groupBy(source_col, "word").agg(F.count(F.lit(1)).alias("count")))


def rank_by_count(df: DataFrame, key: str, count_col: str = "count", k: int | None = 20) -> DataFrame:
    """Top ``k`` rows by count descending, ties broken by key ascending, with a 1-based rank.

    ``orderBy(..).limit(k)`` plans as a TakeOrderedAndProject: each task keeps
    its own top k and only k rows per task reach the final merge, so the
    ranking window runs over at most k rows.
    """
    ordered = df.orderBy(F.col(count_col).desc(), F.col(key).asc())
    if k is not None:
        ordered = ordered.limit(k)
    ranked = ordered.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(count_col).desc(), F.col(key).asc())).cast("int"))
    return ranked.select("rank", key, count_col)


def encode_word_counts(counts: DataFrame) -> DataFrame:
    """Pack each (word, count) as the compact JSON message of the result topic."""
    return encode_json(counts, ["word", "count"], keep=("word",))

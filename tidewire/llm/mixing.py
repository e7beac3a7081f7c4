r"""Mix the sources of a corpus to target weights, with DataFrame operations only.

Every row gets a random but repeatable key, a hash of its id and text. The
high bits of the key divide each source into ranges of about equal size, so a
source with a third of all rows is spread over many tasks. The sum of words
per range, summed over the ranges before it, gives each range its place in its
source; a running sum within the range then places each row. A source's
budget is cut at that exact word count: whole passes over the source first,
then the rows up to the budget, the last of them in part.

The budget of a source is its share of all words by weight, at most
``max_epochs`` times its own words; what a full source cannot take goes to
the others by weight.

Null texts have no words; a null source is a source of its own, the last one.
Rows equal in id and text are interchangeable: each counts, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Words to take from each source, from one row ``(source_key, source, source_size)`` per source.

    Sources take the weights in turn, in code-point order. Full sources are
    found in one pass: sorted by the weight unit at which each is full, the
    level of the others is the largest quotient of the words and weights left.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sizes = sizes.withColumn("weight", weight).withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sizes = sizes.withColumn("level", left / weight_left)
    return sizes.select("source_key", "source_size",
                        F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """``size``, ``source_size``, ``target`` and ``taken`` of each row, in words, after the row itself as the struct ``row``."""
    source, key = df[source_col], F.xxhash64(F.lit(seed), df[id_col], df[text_col])
    rows = df.select(
        F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"),
        # A prefix tells an empty source from a missing one and keeps the join key free of nulls.
        F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias("source_key"),
        F.shiftrightunsigned(key, 64 - _RANGE_BITS).alias("range"), key.alias("key"), word_count(df[text_col]).alias("size"))
    ranges = rows.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")).withColumn(
        "source", F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30)))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(source_targets(sizes, weights, max_epochs), "source_key")
              .select("source_key", "range", "before", "source_size", "target"))
    within = Window.partitionBy("source_key", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - passes * F.col("source_size") - F.col("start")
    taken = F.col("size") * passes + F.greatest(F.lit(0), F.least("size", rest))
    return (rows.join(placed, ["source_key", "range"])
            .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .select("row", "size", "source_size", "target", taken.cast("bigint").alias("taken")))


def with_mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken``, in words; input columns of these names are replaced."""
    added = ("size", "source_size", "target", "taken")
    mix = _mix(df, id_col, text_col, source_col, **options)
    return mix.select(*(F.col("row")[c].alias(c) for c in df.columns if c not in added), *added)


def mixed_corpus(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 chars_col: str = "n_chars", **options) -> DataFrame:
    """The rows of the mix: each document once per pass that takes it, numbered by ``epoch`` from 1.

    An input column named ``epoch`` is replaced; all others stay.
    Where a budget ends inside a document, its last copy ends at that word.
    Documents without words and those beyond the budget are not in the mix.
    """
    mix = _mix(df, id_col, text_col, source_col, **options).filter(F.col("taken") > 0)
    whole, part, text = F.expr("taken div size"), F.expr("taken % size"), F.col("row")[text_col]
    copies = mix.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    first_words = F.concat(F.lit(f"^(?:[{SPACE}]*+[^{SPACE}]++){{"), part.cast("string"), F.lit("}+"))
    cut = F.call_function("regexp_extract", text, first_words, F.lit(0))
    copies = copies.withColumn("text", F.when((part > 0) & (F.col("epoch") > whole), cut).otherwise(text))
    changed = {text_col: F.col("text")}
    if chars_col in df.columns:
        changed[chars_col] = F.length("text").cast(df.schema[chars_col].dataType)
    return copies.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in df.columns if c != "epoch"), "epoch")

"""A subword vocabulary learned from texts, so that rare and unseen words get tokens too.

Words start as single characters. The most frequent pair of neighbouring pieces is
joined wherever it occurs, again and again. Pairs are counted by Spark over the
distinct words; the driver sees only the few most frequent ones. One count serves for
several joins, as long as none of them can have changed the next pair's count or
made a pair that comes before it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import word_tokens
from tidewire.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

Pair = tuple[str, str]
# Most frequent pairs that one count returns.
_LISTED = 256


def pieces_of(word: str, ranks: dict[Pair, int]) -> list[str]:
    """A word cut into pieces by the joins, earlier ones first."""
    pieces = list(word)
    while len(pieces) > 1:
        best = min(zip(pieces, pieces[1:], strict=False), key=lambda pair: ranks.get(pair, len(ranks)))
        if best not in ranks:
            break
        joined, k = [], 0
        while k < len(pieces):
            both = tuple(pieces[k:k + 2]) == best
            joined.append("".join(best) if both else pieces[k])
            k += 1 + both
        pieces = joined
    return pieces


def next_joins(pairs: list[tuple[str, str, int]], complete: bool, known: set[str], most: int) -> list[tuple[str, str, int]]:
    """The joins that follow from one count; ``pairs`` are the most frequent ones, in order, and all there are if ``complete``."""
    joins: list[tuple[str, str, int]] = []

    def is_touched(left: str, right: str) -> bool:
        return any(left == b or right == a for a, b, _ in joins)

    def made_from(left: str, right: str) -> Iterator[Pair]:
        """What a touched pair can have become."""
        for before in [left, *(a + b for a, b, _ in joins if b == left)]:
            for after in [right, *(a + b for a, b, _ in joins if a == right)]:
                yield before, after

    for k, (left, right, count) in enumerate(pairs[:most]):
        if joins:
            ties = [(a, b) for a, b, n in pairs[k + 1:] if n == count and is_touched(a, b)]
            if (is_touched(left, right) or count == pairs[-1][2] and not complete
                    or any(made < (left, right) for tie in ties for made in made_from(*tie) if made != tie)):
                break
        joins.append((left, right, count))
        if left + right in known:  # now there are more of a piece that was there before
            break
        known.add(left + right)
    return joins


def learn_joins(texts: DataFrame, text_col: str = "text", joins: int = 500) -> list[tuple[str, str, int]]:
    """``(left, right, count)`` of each join, in order; ``count`` is the pair's frequency just before it.

    Every occurrence of every lower-cased word counts. Of equally frequent pairs the first in code-point order is taken.
    """
    shared_dir(texts.sparkSession)
    words = texts.select(F.explode(word_tokens(text_col)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    found: list[tuple[str, str, int]] = []
    known: set[str] = set()
    while len(found) < joins:
        pieces = split_words(found)(F.array("word"))
        pair = F.zip_with(pieces, F.slice(pieces, 2, 1 << 30), lambda a, b: F.struct(a.alias("left"), b.alias("right")))
        counts = (words.select(F.explode(pair).alias("pair"), "n").filter("pair.right is not null")
                  .groupBy("pair.left", "pair.right").agg(F.sum("n").alias("n")))
        top = [tuple(r) for r in counts.orderBy(F.desc("n"), "left", "right").limit(_LISTED).collect()]
        if not top:
            break
        found += next_joins(top, len(top) < _LISTED, known, joins - len(found))
    return found


def split_words(joins: list[tuple[str, str, int]]):
    """A function from a column of word lists to the pieces of all their words, in order."""
    ranks = {(left, right): k for k, (left, right, _) in enumerate(joins)}

    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield pd.Series([None if words is None else [p for w in words for p in pieces_of(w, ranks)] for words in lists], dtype="object")

    return lambda words: F.pandas_udf(split, "array<string>").asNondeterministic()(words)


def subword_tokens(text: Column | str, joins: list[tuple[str, str, int]]) -> Column:
    """The subword pieces of a text's lower-cased words; null stays null."""
    return split_words(joins)(word_tokens(text))

"""A tagger for names that learns from the feed itself which words are names.

In a headline in sentence case, capitals after the first word mark names. Counted
over all such headlines, they say how often each word is part of a name, and how
often names go on from one word to the next. With both, the most likely labelling of
a headline's words is found by the Viterbi algorithm, also where capitals prove
nothing: at the start, and in headlines in Title Case.

Only words that also occur as ordinary ones are kept; any other word is most
likely a name. So the tagger's size follows the language, not the number of names.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

# Words are separated by these characters.
SPACE = " \t\r\n "
WORD = f"[^{SPACE}]+"
# A headline with so many words in lower case is in sentence case.
SENTENCE_WORDS = 3
# Ordinary words that the tagger keeps, the most frequent first: several times the words of a large dictionary.
MAX_WORDS = 1_000_000
# What a capital adds to the odds of a name in sentence case.
CAPITAL = 6.0

_FIRST_LETTER = re.compile(r"[^\W\d_]")
_SPLIT = re.compile(WORD)


class Tagger(NamedTuple):
    """Log-odds of being part of a name, by word and for other words; and log-chances of a name going on, ending, beginning, or not."""
    words: dict[str, float]
    unknown: float
    goes_on: float
    ends: float
    begins: float
    stays_out: float


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def lower_case_words(text: Column) -> Column:
    """Number of words that start with a lower-case letter."""
    return F.regexp_count(text, F.lit(rf"(?<![^{SPACE}])\p{{Ll}}"))


def fit_tagger(texts: DataFrame, text_col: str = "text", max_words: int = MAX_WORDS) -> Tagger:
    """Learn from all texts in sentence case; the others say nothing about which words are names."""
    text = F.col(text_col)
    words = texts.filter(lower_case_words(text) >= SENTENCE_WORDS).select(F.slice(words_of(text), 2, 1 << 30).alias("words"))
    is_name = lambda word: word.rlike(r"^\p{Lu}")
    pairs = words.select(F.explode(F.zip_with("words", F.slice("words", 2, 1 << 30), lambda a, b: F.struct(
        is_name(a).alias("before"), is_name(b).alias("name")))).alias("pair")).select("pair.*").filter("name is not null")
    steps = {(r["before"], r["name"]): r["count"] for r in pairs.groupBy("before", "name").count().collect()}
    counts = (words.select(F.explode("words").alias("word")).groupBy(F.lower("word").alias("word"))
              .agg(F.count_if(is_name(F.col("word"))).alias("names"), F.count_if(~is_name(F.col("word"))).alias("others")))
    # All words that are not kept count as one: how often a part of a name is such a word, and how often an ordinary word is a new one.
    n_names, n_others, other_names, new_others = (float(x or 0) + 1 for x in counts.agg(
        F.sum("names"), F.sum("others"), F.sum(F.expr("if(others = 0, names, 0)")), F.count_if(F.expr("names = 0 and others = 1"))).first())
    odds = F.log((F.col("names") + 0.1) / n_names) - F.log((F.col("others") + 0.1) / n_others)
    kept = counts.filter("others > 0").orderBy(F.desc("others"), "word").limit(max_words).select("word", odds.alias("odds"))

    def chance(before: bool, name: bool) -> float:
        same = steps.get((before, name), 0) + 1
        return math.log(same / (same + steps.get((before, not name), 0) + 1))

    return Tagger(dict(map(tuple, kept.toLocalIterator())), math.log(other_names / n_names) - math.log(new_others / n_others),
                  chance(True, True), chance(True, False), chance(False, True), chance(False, False))


def save_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Write the tagger as a Parquet table; what is not about one word has an empty word."""
    rows = [("", kind, value) for kind, value in tagger._asdict().items() if kind != "words"]
    rows += [(word, "word", odds) for word, odds in tagger.words.items()]
    spark.createDataFrame(rows, "word string, kind string, odds double").write.parquet(path)


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    rows = spark.read.parquet(path).collect()  # at most MAX_WORDS short rows
    return Tagger({r.word: r.odds for r in rows if r.kind == "word"}, **{r.kind: r.odds for r in rows if r.kind != "word"})


def name_flags(tagger: Tagger, text: str) -> list[tuple[str, bool]]:
    """Each word of a text and whether it is part of a name."""
    words = _SPLIT.findall(text)
    sentence = sum(w[0].islower() for w in words) >= SENTENCE_WORDS
    name, other, choices = 0.0, 0.0, []
    for k, word in enumerate(words):
        # Nothing but a capital letter can begin a word of a name.
        odds = tagger.words.get(word.lower(), tagger.unknown) if word[0].isupper() else -math.inf
        if sentence and k:
            odds += CAPITAL
        if k:
            ways = ((name + tagger.goes_on, other + tagger.begins), (name + tagger.ends, other + tagger.stays_out))
            choices.append([from_name > from_other for from_name, from_other in ways])
            name, other = map(max, ways)
        name += odds
    flags = [name > other][:len(words)]
    for from_name, from_other in reversed(choices):
        flags.append(from_name if flags[-1] else from_other)
    return list(zip(words, reversed(flags), strict=True))


def title_case(text: str) -> str:
    """The text with the first letter of every word in upper case."""
    return _SPLIT.sub(lambda word: _FIRST_LETTER.sub(lambda letter: letter[0].upper(), word[0], count=1), text)


def tagged_words(tagger: Tagger, text: Column, as_title: bool = False) -> Column:
    """Array of ``(word, name)``; with ``as_title`` the tagger sees the text in Title Case. Null stays null."""
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else [{"word": w, "name": n} for w, n in name_flags(tagger, title_case(t) if as_title else t)]
                             for t in texts], dtype="object")

    return F.pandas_udf(tag, "array<struct<word:string,name:boolean>>")(text)


def names_by(tagger: Tagger):
    """An extractor for the entity operators: neighbouring words of a name make one entity."""
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([names(t) for t in texts], dtype="object")

    def names(text: str | None) -> list[str]:
        found, run = [], []
        for word, name in [*(name_flags(tagger, text) if text else []), ("", False)]:
            if name:
                run.append(word)
            elif run:
                found.append(" ".join(run))
                run = []
        return found

    return lambda text: F.pandas_udf(extract, "array<string>")(text)

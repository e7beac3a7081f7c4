r"""Find and mask credentials in whole texts, with built-in column functions only.

Four kinds of finds, each leftmost and non-overlapping within its kind:

- ``assign``: a key word such as ``password``, then ``:`` or ``=``, then a value of 12 or more characters;
- ``access``: ``AKIA`` and at least 14 capitals or digits;
- ``hex``: 16 or more lower-case hexadecimal digits;
- ``entropy``: a run of 20 or more token characters in which some window of 20
  characters has a high Shannon entropy for its character class. Parts of the
  run that are on the allow-list do not count.

Spark has no function for the positions of all matches. A text is therefore
cut at its matches, and the lengths of the pieces between them are summed.

Null and empty texts have no finds. Rows are independent of each other, so
repeated rows, null ids and extra columns pass through unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
MASK = "[SECRET]"

_KEY = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
ASSIGN = _KEY + r"([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
MIN_VALUE = 12

WINDOW = 20
# Bits per character that a window must reach, by character class. About 99 in 100 random windows of
# capital hexadecimal digits, of digits and letters of one case, and of all letters and digits reach theirs.
HEX_BITS = 2.9
ONE_CASE_BITS = 3.3
DENSE_BITS = 3.6
# Digits alone, and joined words with capitals and digits, come close to random ones and need more.
DIGIT_BITS = 3.0
TOKEN_BITS = 3.9
ONE_CASE = r"(?<![A-Za-z0-9])(?:[a-z0-9]{20,}+|[A-Z0-9]{20,}+)(?![A-Za-z0-9])"
# Capitals, small letters and digits that take turns more often than in words.
DENSE_MIX = r"(?:[a-z]{1,5}+(?![a-z])|[A-Z]{1,5}+(?![A-Z])|[0-9]{1,5}+(?![0-9])){7}"

# Series of one kind of character, a capital before small letters included. Random keys of all letters and digits
# have more of them than names in code and paths do, for their length.
SERIES = r"[A-Z]?[a-z]++|[A-Z]++|[0-9]++"
SERIES_SHARE = 0.3

# Candidates that are known not to be credentials: samples, alphabets, digit series and UUIDs.
ALLOW_LIST = (
    r"(?i)example|sample|placeholder|xxxx",
    r"(?i)abcdefgh|0123456789|1234567890",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
)

_SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"
_BLOCK = 512  # matches summed at a time, so that a text with very many finds costs no square of them


def _steps(count: Column) -> Column:
    """log2-weighted size of a character's share of a window: n * log2(n), 0 for an absent character."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def window_entropy(text: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``width`` neighbouring characters.

    The window moves by one character at a time. Only the counts of the
    character that leaves and of the one that enters change, so the entropy
    is updated from these two counts. A text shorter than the window gives 0.
    """
    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def move(state: Column, char: Column) -> Column:
        full = F.length(state["window"]) == width
        gone = F.substring(state["window"], 1, 1)
        leaving = count(state["window"], gone)
        rest = F.when(full, F.substring(state["window"], 2, width)).otherwise(state["window"])
        entering = count(rest, char)
        total = (state["total"] + F.when(full, _steps(leaving - 1) - _steps(leaving)).otherwise(F.lit(0.0))
                 + _steps(entering + 1) - _steps(entering))
        bits = F.when(F.length(rest) == width - 1, F.lit(math.log2(width)) - total / width).otherwise(F.lit(0.0))
        return F.struct(F.concat(rest, char).alias("window"), total.alias("total"),
                        F.greatest(state["best"], bits).alias("best"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(text, ""), start, move, lambda state: state["best"])


def _unlisted(found: Column, allow_list: tuple[str, ...]) -> Column:
    """A candidate's pieces between the parts that are on the allow-list.

    The candidate or a path part is listed if too little for a key is left of it
    without a match, and a single word if a pattern matches it.
    """
    def any_of(test: Callable[[str], Column]) -> Column:
        return reduce(lambda one, other: one | other, map(test, allow_list), F.lit(False))

    def is_used_up(part: Column) -> Column:
        return any_of(lambda p: part.rlike(p) & (F.length(F.regexp_replace(part, p, "")) < WINDOW))

    def cut(text: Column, separators: str, is_listed: Callable[[Column], Column]) -> Column:
        parts = F.split(text, f"(?<={separators})|(?={separators})")
        return F.array_join(F.transform(parts, lambda part: F.when(is_listed(part), "\n").otherwise(part)), "")

    rest = cut(cut(found, "[/+=]", is_used_up), "[/+=_\n-]", lambda word: any_of(word.rlike))
    return (F.when(~any_of(found.rlike), F.array(found)).when(is_used_up(found), F.array().cast("array<string>"))
            .otherwise(F.split(rest, "\n")))


def _is_random(found: Column, allow_list: tuple[str, ...]) -> Column:
    """Whether a candidate string holds something that looks generated and is not on the allow-list."""
    def is_random_run(run: Column) -> Column:
        bits = (F.when(run.rlike("^[0-9]+$"), DIGIT_BITS).when(run.rlike("^[0-9A-F]+$"), HEX_BITS)
                .when(run.rlike("[0-9][A-Za-z]") & ~run.rlike("^[0-9a-f]+$"), ONE_CASE_BITS))
        return F.when(bits.isNull(), F.lit(False)).otherwise(window_entropy(run) >= bits)

    def is_random_mix(piece: Column) -> Column:
        bits = F.when(piece.rlike(DENSE_MIX), DENSE_BITS).when(piece.rlike("[0-9]"), TOKEN_BITS)
        plain = ~(piece.rlike("[a-z]") & piece.rlike("[A-Z]")) | (F.regexp_count(piece, F.lit(SERIES)) < SERIES_SHARE * F.length(piece))
        return F.when(plain | bits.isNull(), F.lit(False)).otherwise(window_entropy(piece) >= bits)

    return F.exists(_unlisted(found, allow_list), lambda piece: F.exists(
        F.regexp_extract_all(piece, F.lit(ONE_CASE), 0), is_random_run) | is_random_mix(piece)
        | F.exists(F.when(piece.contains("/"), F.split(piece, "/")), is_random_mix))


def _is_long_value(found: Column) -> Column:
    return F.length(F.regexp_extract(found, ASSIGN, 2)) >= MIN_VALUE


def _rules(allow_list: tuple[str, ...]) -> list[tuple[str, Callable[[Column], Column]]]:
    """Pattern and test of each kind, in the order of ``KINDS``."""
    return [(ASSIGN, _is_long_value), (ACCESS, lambda found: F.lit(True)), (HEX, lambda found: F.lit(True)),
            (CANDIDATE, lambda found: _is_random(found, allow_list))]


def _located(kind: int, matches: Column, pieces: Column, test: Callable[[Column], Column]) -> Column:
    """Spans of the matches that pass the test; ``pieces`` is the text between the matches."""
    found = F.zip_with(
        F.slice(pieces, 1, F.size(matches)), matches,
        lambda piece, match: F.struct(F.length(piece).alias("gap"), F.length(match).alias("size"),
                                      test(match).alias("kept")))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + match["size"]).alias("end")))
        return F.struct((start + match["size"]).alias("at"),
                        F.when(match["kept"], F.concat(state["spans"], span.cast(_SPAN)))
                        .otherwise(state["spans"]).alias("spans"))

    def begin(at: Column) -> Column:
        return F.struct(at.cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))

    def block(state: Column, number: Column) -> Column:
        inner = F.aggregate(F.slice(found, number * _BLOCK + 1, F.lit(_BLOCK)), begin(state["at"]), step)
        return F.struct(inner["at"].alias("at"), F.concat(state["spans"], inner["spans"]).alias("spans"))

    blocks = F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / _BLOCK).cast("int"))
    return (F.when(F.size(matches) > 0, F.aggregate(blocks, begin(F.lit(0)), block, lambda state: state["spans"]))
            .otherwise(F.array().cast(_SPAN)))


def find_secrets(df: DataFrame, text_col: str = "text", spans_col: str = "spans",
                 allow_list: tuple[str, ...] = ALLOW_LIST) -> DataFrame:
    """Add an array of ``(start, kind, end)`` by start, then kind.

    Positions count code points from 0 and the end is exclusive; ``kind`` is
    the place in ``KINDS``. An input column named ``spans_col`` is replaced.
    """
    rules = _rules(allow_list)
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    held = df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"))
    held = held.select("row", *(F.regexp_extract_all(text, F.lit(p), 0).alias(f"m{i}")
                                for i, (p, _) in enumerate(rules)))
    held = held.select("*", *(F.when(F.size(f"m{i}") > 0, F.split(text, p, -1)).alias(f"p{i}")
                              for i, (p, _) in enumerate(rules)))
    held = held.select("row", *(_located(i, F.col(f"m{i}"), F.col(f"p{i}"), test).alias(f"s{i}")
                                for i, (_, test) in enumerate(rules)))
    spans = F.array_sort(F.concat(*(F.col(f"s{i}") for i in range(len(rules)))))
    return held.select(*(F.col("row")[c].alias(c) for c in df.columns if c != spans_col), spans.alias(spans_col))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: finds per kind, all finds as text, and a digest of those of the first three kinds."""
    found = find_secrets(df.select(F.col(id_col), F.col(text_col).alias("text")), "text", "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    patterns = F.filter("found", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select(
        id_col, *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(span_list(patterns), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"),
        count("entropy").alias("n_entropy"))


def _masked(text: Column, pattern: str, test: Callable[[Column], Column], mask: Callable[[Column], Column]) -> Column:
    """The text with the matches that pass the test replaced."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0), lambda piece, match: F.concat(
        piece, F.when(match.isNull(), "").when(test(match), mask(match)).otherwise(match)))
    return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def without_secrets(df: DataFrame, text_col: str = "text", chars_col: str = "n_chars",
                    allow_list: tuple[str, ...] = ALLOW_LIST) -> DataFrame:
    """All rows, with the finds in their texts masked and the length column, if there is one, kept true.

    The key word of an assignment stays. Null stays null.
    """
    text = F.col(text_col)
    key_word = lambda match: F.concat(F.regexp_extract(match, ASSIGN, 1), F.lit(MASK))
    out = df.withColumn(text_col, _masked(text, ASSIGN, _is_long_value, key_word))
    out = out.withColumn(text_col, F.regexp_replace(F.regexp_replace(text, ACCESS, MASK), HEX, MASK))
    out = out.withColumn(text_col, _masked(text, CANDIDATE, lambda match: _is_random(match, allow_list), lambda match: F.lit(MASK)))
    if chars_col not in df.columns:
        return out
    return out.withColumn(chars_col, F.length(text_col).cast(df.schema[chars_col].dataType))

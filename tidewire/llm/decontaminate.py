"""Find test items inside training documents, small edits included.

An item may appear with up to one edit per ``CHARS_PER_EDIT`` of its characters.
If an item of budget k is split into k+1 pieces, every such appearance contains
at least one piece unchanged. One automaton finds all exact pieces in a single
pass over a text; around each hit, Myers' bit-parallel algorithm computes the
edit distance between the whole item and the closest part of the text.

Letters are compared in lower case and white space as single spaces. Null and
empty items are ignored, and repeated items count once; null and empty texts
contain nothing. The items are a stated query set: they are sent to the tasks in
blocks of bounded size, and every document is compared with every block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

CHARS_PER_EDIT = 16
BLOCK_CHARS = 4_000_000
_FOUND = "array<struct<item:string,distance:int>>"


def normalize(text: str) -> str:
    return " ".join(text.lower().split())


def edit_budget(item: str, chars_per_edit: int = CHARS_PER_EDIT) -> int:
    return max(len(item) // chars_per_edit - 1, 0)


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item in ``budget + 1`` parts of about equal length, each with its offset."""
    bounds = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


def closest(item: str, text: str) -> int:
    """Smallest edit distance between the item and any part of the text."""
    places: dict[str, int] = {}
    for k, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best = distance
    for char in text:
        same = places.get(char, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus), plus & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal & full
        best = min(best, distance)
    return best


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether neither end of the passage cuts a word."""
    return not (start and text[start - 1].isalnum() and text[start].isalnum()
                or end < len(text) and text[end].isalnum() and text[end - 1].isalnum())


def _finder(items: list[str], chars_per_edit: int):
    """A function from a text to the items in it, each with the distance of its closest appearance."""
    budgets = [edit_budget(i, chars_per_edit) for i in items]
    places: dict[str, list[tuple[int, int]]] = {}
    for number, item in enumerate(items):
        for offset, piece in pieces(item, budgets[number]):
            places.setdefault(piece, []).append((number, offset))
    automaton = ahocorasick.Automaton()
    for piece, where in places.items():
        automaton.add_word(piece, (len(piece), where))
    automaton.make_automaton()

    def find(text: str) -> list[tuple[str, int]]:
        text = normalize(text)
        found: dict[int, int] = {}
        seen: set[tuple[int, int]] = set()
        for end, (size, where) in automaton.iter(text):
            for number, offset in where:
                start = end + 1 - size - offset
                if found.get(number) == 0 or (number, start) in seen:
                    continue
                seen.add((number, start))
                item, budget = items[number], budgets[number]
                if start >= 0 and text.startswith(item, start):
                    if _stands_alone(text, start, start + len(item)):
                        found[number] = 0
                        continue
                    if not budget:  # an item without edits is not found inside a longer word
                        continue
                distance = closest(item, text[max(start - budget, 0):start + len(item) + budget])
                if distance <= budget:
                    found[number] = min(distance, found.get(number, distance))
        return [(items[number], distance) for number, distance in sorted(found.items())]

    return find


def _blocks(items: DataFrame, text_col: str) -> Iterator[list[str]]:
    """Distinct normalized items, in blocks of bounded size."""
    block, size = [], 0
    texts = items.select(_normalized(F.col(text_col)).alias("item")).filter("item <> ''").distinct().orderBy("item")
    for (item,) in texts.toLocalIterator():
        block.append(item)
        size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def found_items(text: Column, items: DataFrame, text_col: str = "text", chars_per_edit: int = CHARS_PER_EDIT) -> Column:
    """Array of the items found in a text: normalized ``item`` and ``distance``."""
    def search(block: list[str]) -> Column:
        def find_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            find = _finder(block, chars_per_edit)
            for texts in batches:
                yield pd.Series([[{"item": i, "distance": d} for i, d in find(t)] if t else [] for t in texts])

        return F.pandas_udf(find_all, _FOUND).asNondeterministic()(text)

    found = [search(block) for block in _blocks(items, text_col)]
    return F.concat(*found) if found else F.array().cast(_FOUND)


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``(doc_id, item_id, distance)`` for every test item found in a document."""
    hits = docs.select(F.col(id_col).alias("doc"), found_items(F.col(text_col), items, item_text_col, chars_per_edit).alias("found"))
    hits = hits.select("doc", F.explode("found").alias("hit")).select("doc", "hit.item", "hit.distance")
    # The same normalization in SQL would have to match Python's letter by letter, so the ids take the same function.
    named = items.select(F.col(item_id_col).alias("named"), _normalized(F.col(item_text_col)).alias("item")).distinct()
    return hits.join(named, "item").select(F.col("doc").alias(id_col), F.col("named").alias(item_id_col), "distance")


def _normalized(text: Column) -> Column:
    def each(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: normalize(t) if t else None)

    return F.pandas_udf(each, "string")(text)


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text",
                  chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """The documents that contain no test item, with their own columns."""
    held = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       found_items(docs[text_col], items, item_text_col, chars_per_edit).alias("found"))
    return held.filter(F.size("found") == 0).select(*(F.col("row")[c].alias(c) for c in docs.columns))

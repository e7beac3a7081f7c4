"""Edit matching against dynamic programming, and leaks planted by the tests."""

import random

import pytest

from tidewire.llm import decontaminate as d


def plain_closest(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


@pytest.mark.parametrize("seed", range(30))
def test_distance_matches_dynamic_programming(seed):
    rng = random.Random(seed)
    item, text = ("".join(rng.choices("abc ", k=rng.randint(1, n))) for n in (90, 140))
    assert d.closest(item, text) == plain_closest(item, text)


def edited(rng, text, edits):
    chars = list(text)
    for at in rng.sample(range(1, len(chars) - 1), edits):
        # A one-letter word is not deleted: its space would go with it, which is a second edit.
        alone = text[at - 1].isspace() and text[at + 1].isspace()
        chars[at] = rng.choice(["#" if alone else "", "#", chars[at] + "#"])
    return "".join(chars)


def test_edited_items_are_found_and_clean_documents_are_not(spark, small_dir):
    rng = random.Random(5)
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    texts = {r.item_id: r.text for r in items.collect()}
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    inside = lambda text: {i for i, t in texts.items() if d.normalize(t) in d.normalize(text or "")}
    clean = [r.text for r in stored if not inside(r.text)][:50]
    docs, want = [(None, None), (-1, "")], set()
    for k, text in enumerate(clean):
        item = k % len(texts)
        budget = d.edit_budget(d.normalize(texts[item]))
        docs += [(k, text), (1000 + k, f"{text} {edited(rng, texts[item], budget).replace(' ', ' \n')}\n{text}")]
        want.add((1000 + k, item))
    found = d.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= want
    assert {r.doc_id for r in found} == {k for k, _ in want}
    rows = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, found string")
    assert d.without_leaks(rows, items).count() == len(clean) + 2


def test_odd_items_and_empty_tables(spark):
    items = spark.createDataFrame([(1, None), (2, " "), (3, "The  Answer is 42"), (4, "the answer is 42"), (None, "x")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so THE answer\nis 42!"), (1, "so THE answer\nis 42!"), (2, "no")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in d.leaked_items(docs, items).collect()) == [(1, 3), (1, 3), (1, 4), (1, 4)]
    assert d.leaked_items(docs.limit(0), items).count() == 0 and d.leaked_items(docs, items.limit(0)).count() == 0


def test_items_once_and_at_word_ends(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_CHARS", 1)  # every item in a block of its own
    docs = spark.createDataFrame([(1, "The art of war"), (2, "A party"), (3, "art")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Art"), (2, "ART "), (3, "war and peace")], "item_id long, text string")
    found = sorted(map(tuple, d.leaked_items(docs, items).collect()))
    assert found == [(1, 1, 0), (1, 2, 0), (3, 1, 0), (3, 2, 0)]

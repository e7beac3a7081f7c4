"""Mix plans against targets found by repeated resharing."""

import re

import pytest

from tidewire.llm import mixing


def brute_targets(sizes):
    """Reshare what full sources leave, by weight, until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / total for s in order}
        above = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


ROWS = [(1, "a b c", "b"), (2, "d\u00a0e f", "b"), (2, "d\u00a0e f", "b"), (3, None, "b"), (4, "", ""), (None, "x y", None),
        (None, "x y", None), (5, "one", "tiny"), *((k, "w " * k, "hot") for k in range(10, 60)), (70, "z " * 3000, "c")]


@pytest.mark.parametrize("stored", [False, True])
def test_plan_meets_the_targets(spark, small_dir, stored):
    docs = (spark.read.parquet(f"{small_dir}/documents.parquet") if stored else
            spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, text string, source string, size string"))
    got = mixing.with_mix(docs).select("doc_id", "source", "text", "size", "source_size", "target", "taken").collect()
    assert len(got) == docs.count()
    sizes = {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = brute_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.taken for r in own) - want[source]) <= 1
    again = mixing.with_mix(docs.repartition(7)).select("doc_id", "taken").collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mixing.with_mix(docs).select("doc_id", "taken").collect())


def test_mixed_corpus_has_exactly_the_taken_words(spark):
    docs = spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, text string, source string, n_chars long")
    taken = {r[0]: r[1] for r in mixing.with_mix(docs).groupBy("source").sum("taken").collect() if r[1]}
    out = mixing.mixed_corpus(docs).collect()
    words = {}
    for r in out:
        assert r.n_chars == len(r.text)
        words[r.source] = words.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == taken and out[0].asDict().keys() == {"doc_id", "text", "source", "n_chars", "epoch"}


def test_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert mixing.with_mix(docs.limit(0)).count() == 0
    assert [(r.target, r.taken) for r in mixing.with_mix(docs).collect()] == [(0.0, 0), (0.0, 0)]
    assert mixing.mixed_corpus(docs).count() == 0


def test_columns_of_the_input_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", "one", 2, 3, 4)], "doc_id long, text string, source string, size string, source_size int, target int, taken int")
    assert [tuple(r) for r in mixing.mixed_corpus(docs).collect()] == [(1, "a b c", "x", "one", 2, 3, 4, 1)]

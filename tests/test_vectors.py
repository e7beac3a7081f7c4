"""Word vectors against a factorisation in memory, and the jobs that use them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewire.learn.vectors import embed_tokens, fit_word_vectors, neighbour_weights, pool_embeddings
from tidewire.plans import vectors as P


def plain_weights(texts, window=5):
    pairs = Counter()
    for text in texts:
        words = text.lower().split()
        for k, word in enumerate(words):
            for other in words[k + 1:k + 1 + window]:
                pairs[word, other] += 1
                pairs[other, word] += 1
    words = sorted({w for w, _ in pairs})
    table = np.array([[pairs[a, b] for b in words] for a in words], float)
    with np.errstate(divide="ignore"):
        return words, np.maximum(np.log(table * table.sum() / np.outer(table.sum(0), table.sum(0))), 0)


def made_up_texts(n=600):
    """Made-up headlines of two subjects, whose words never meet."""
    random = np.random.default_rng(3)
    subjects = ["rain storm flood wind coast snow".split(), "bank rate loan market share bond".split()]
    return [" ".join(random.choice([*subjects[k % 2], "the", "as"], 7)) for k in range(n)]


def test_same_as_in_memory(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame([(t,) for t in [*texts, None, "", "alone", "alone", "once"]], "text string").repartition(5)
    words, table = plain_weights(texts)
    _, weights = neighbour_weights(frame)
    got = {(r.word, r.other): r.weight for r in weights.collect()}
    want = {(a, b): table[i, j] for i, a in enumerate(words) for j, b in enumerate(words) if table[i, j] > 0}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)

    vectors = {r.word: np.array(r.vector) for r in fit_word_vectors(frame, vector_size=4).collect()}
    assert vectors.keys() == {*words, "alone"} and not vectors["alone"].any()
    strength, axes = np.linalg.eigh(table)
    leading = np.argsort(-np.abs(strength))[:4]
    want = (axes[:, leading] * np.abs(strength[leading])) @ axes[:, leading].T
    found = np.array([vectors[w] for w in words])
    assert np.allclose(found @ found.T, want, atol=1e-3)  # the vectors themselves are free up to a rotation


def test_related_words_are_close(spark):
    frame = spark.createDataFrame([(t,) for t in made_up_texts()], "text string")
    vectors = {r.word: np.array(r.vector) / np.linalg.norm(r.vector) for r in fit_word_vectors(frame, vector_size=3).collect()}
    weather, money = ["rain", "storm", "flood"], ["bank", "rate", "loan"]
    within = min(vectors[a] @ vectors[b] for group in (weather, money) for a in group for b in group)
    across = max(abs(vectors[a] @ vectors[b]) for a in weather for b in money)
    assert within > across + 0.3


def test_jobs_over_stored_headlines(spark, small_dir):
    vectors = {r.word: np.array(r.vector) for r in P.fit_word_vectors(spark, small_dir).collect()}
    seen = Counter(w for r in P.V.tokenize(P.training_texts(spark, small_dir)).select("tokens").collect() for w in r.tokens)
    assert vectors.keys() == {w for w, n in seen.items() if n > 1}
    assert {v.shape for v in vectors.values()} == {(64,)}
    headlines = P.headline_texts(spark, small_dir)
    tokens = P.embed_tokens(spark, small_dir)
    assert tokens.count() == sum(len(r.tokens) for r in P.V.tokenize(headlines).select("tokens").collect())
    assert tokens.filter("vector is not null").count() > 0
    pooled = P.pool_embeddings(spark, small_dir).collect()
    assert len(pooled) == headlines.count()


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string")
    assert fit_word_vectors(empty).count() == 0
    texts = spark.createDataFrame([("a b",), ("",), (None,)], "text string")
    assert [r.vector for r in pool_embeddings(texts, fit_word_vectors(empty), vector_size=64).collect()] == [[0.0] * 64] * 3


def test_pooling_shuffles_no_sums_of_vectors(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 4.0])], "word string, vector array<float>")
    texts = spark.createDataFrame([("a b",), ("a a b c",), ("",), (None,)] * 2, "text string")
    pooled = pool_embeddings(texts, F.broadcast(vectors), vector_size=2)
    plan = pooled._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("partial_sum" in line for line in plan)
    assert not any("Exchange" in line and "partial_sum" in below for line, below in zip(plan, plan[1:], strict=False))
    assert {r.text: r.vector for r in pooled.collect()} == {"a b": [2.0, 3.0], "a a b c": [1.25, 2.0], "": [0.0, 0.0], None: [0.0, 0.0]}


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["broadcast", "shuffle"])
def test_files_hold_a_text_once(spark, tmp_path, limit):
    random = np.random.default_rng(5)
    texts = [" ".join(random.bytes(750).hex() for _ in range(20)) for _ in range(100)]  # made-up long words
    spark.createDataFrame([(texts[0].split()[0], [1.0, 2.0])], "word string, vector array<float>").write.parquet(str(tmp_path / "vectors"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        rows = embed_tokens(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), spark.read.parquet(str(tmp_path / "vectors")))
        rows.write.parquet(str(tmp_path / "tokens"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "tokens").glob("*.parquet")]
    groups = [m.row_group(g) for m in files for g in range(m.num_row_groups)]
    assert sum(g.column(0).total_compressed_size for g in groups) < 1.5 * sum(map(len, texts))
    found = [(r.text, r.position, r.token) for r in spark.read.parquet(str(tmp_path / "tokens")).collect()]
    assert sorted(found) == sorted((t, k, w) for t in texts for k, w in enumerate(t.split()))

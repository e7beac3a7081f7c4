"""The learned vocabulary against a plain version that counts anew for every join."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidewire.learn.subwords import learn_joins, subword_tokens
from tidewire.plans import corpus as C


def plain_joins(texts, joins):
    words = Counter(w.lower() for t in texts if t for w in re.findall(r"[^\W_]+", t))
    pieces, found = {w: list(w) for w in words}, []
    for _ in range(joins):
        pairs = Counter()
        for word, n in words.items():
            for pair in zip(pieces[word], pieces[word][1:]):
                pairs[pair] += n
        if not pairs:
            break
        (left, right), n = min(pairs.items(), key=lambda item: (-item[1], item[0]))
        found.append((left, right, n))
        for word, old in pieces.items():
            new, k = [], 0
            while k < len(old):
                both = old[k:k + 2] == [left, right]
                new.append(left + right if both else old[k])
                k += 1 + both
            pieces[word] = new
    return found, pieces


def test_same_as_plain_version(spark):
    made = random.Random(2)
    texts = [" ".join("".join(made.choice("aabcé") for _ in range(made.randint(1, 9))) for _ in range(6)) for _ in range(40)]
    for some in (texts, texts[:5], ["aaa aaaa aaaaa", "abab ababab", None, ""]):
        joins, pieces = plain_joins(some, 80)
        frame = spark.createDataFrame([(t,) for t in some], "text string")
        assert learn_joins(frame, joins=80) == joins
        text = " ".join(list(pieces)[:20])
        row = frame.limit(1).select(subword_tokens("text", joins).alias("p")) if text is None else spark.createDataFrame(
            [(text,)], "text string").select(subword_tokens("text", joins).alias("p"))
        assert row.first().p == [p for w in list(pieces)[:20] for p in pieces[w]]


def test_vocabulary_of_stored_topic_texts(spark, small_dir, tmp_path):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/category_rows.parquet").filter("split = 'train'").collect()]
    got = C.learn_subword_vocabulary(spark, small_dir, joins=60, out_dir=str(tmp_path / "out")).orderBy("step").collect()
    assert [tuple(r)[1:] for r in got] == plain_joins(texts, 60)[0]
    assert [r.step for r in got] == list(range(1, 61))
    reloaded = C.load_joins(spark, str(tmp_path / "out"))
    unseen = spark.createDataFrame([("Unseenwörd x9",), (None,)], "text string").select(subword_tokens("text", reloaded).alias("p")).collect()
    assert "".join(unseen[0].p) == "unseenwördx9" and unseen[1].p is None

"""Measures against a plain count, and scores against readers' labels."""

import re

from pyspark.sql import functions as F

from tidewire.llm import quality

TEXTS = [None, "", " \t", "a b c d e " * 2, "one two three four five six one two three four five seven eight nine ten", "x\n\n\nx\nx y\nx y\n x",
         "é😀 #1 *|* & <b> ", "ab " * 100_000, "z" * 300_000, "a b c d e f a b c d e"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    covered = {k + i for k, w in enumerate(windows) if count[w] > 1 for i in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark, small_dir):
    stored = [r[0] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate([*TEXTS, *stored])], "doc_id long, text string, judged int")
    trusted = spark.createDataFrame([(20,), (None,), (20,)], "id long")
    rows = quality.quality_report(docs, trusted).collect()
    assert len(rows) == len(TEXTS) + len(stored)
    for row in rows:
        want = plain([*TEXTS, *stored][row.doc_id])
        assert tuple(row[m] for m in quality.MEASURES) == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row.kept and row.base_failed)


def test_documents_rated_bad_go_and_good_ones_stay(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    trusted = labels.filter("quality = 1").select("doc_id")
    rows = quality.quality_report(docs, trusted).join(labels, "doc_id").filter("not base_failed").collect()
    good, bad = [r.kept for r in rows if r.quality], [r.kept for r in rows if not r.quality]
    assert sum(good) == len(good) and sum(bad) <= 0.05 * len(bad)
    kept = quality.keep_good(docs.withColumn("row", F.lit(1)), trusted)
    assert kept.columns == [*docs.columns, "row"] and 0 < kept.count() < docs.count()


def test_rare_trusted_documents_stay_in_a_large_corpus(spark):
    common = "The quick brown fox jumps over the lazy dog while nobody in the village is watching it."
    # Twenty rare scripts with four documents each.
    rare = [(-k, "".join(c if c == " " else chr(ord(c) + 256 * (k // 4 + 1)) for c in common)) for k in range(80)]
    docs = spark.range(1, 60_000).select("id", F.lit(common)).union(spark.createDataFrame(rare, "id long, text string")).toDF("doc_id", "text")
    assert quality.quality_report(docs, docs.select("doc_id")).filter("doc_id <= 0 and kept").count() == 80


def test_no_rows_and_no_trusted_rows(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "doc_id long, text string")
    none = spark.createDataFrame([], "id long")
    assert quality.quality_report(docs, none).first().kept
    assert quality.quality_report(docs.limit(0), none).count() == 0

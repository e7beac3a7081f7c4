"""Names found by a tagger learned from the feed."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tidewire.functions.text import entities
from tidewire.learn.tagger import Tagger, fit_tagger, load_tagger, name_flags, names_by, save_tagger, title_case
from tidewire.operators.entities import count_entity_words, extract_entities
from tidewire.plans import headlines as P
from tidewire.sources.tables import read_table
from tidewire.streaming.operators import entity_count_updates
from tidewire.streaming.runner import batch_folder_sink, run_to_end


@pytest.fixture(scope="module")
def tagger(spark, mid_dir):
    return fit_tagger(P.decoded_wire(spark, mid_dir).select("text").distinct())


def shares(rows):
    """Share of the found words that are names, and of the names that are found."""
    names, found, both = (sum(map(len, x)) for x in zip(*((r.names, r.found, set(r.names) & set(r.found)) for r in rows)))
    return both / found, both / names


def test_unseen_title_case_headlines(spark, mid_dir):
    rows = P.learn_entity_tagger(spark, mid_dir).collect()
    assert len(rows) > 100 and len({r.text for r in rows}) == len(rows)
    precision, recall = shares(rows)
    assert precision > 0.9 and recall > 0.9
    pattern = spark.createDataFrame([(r.text, title_case(r.text), r.names) for r in rows], "text string, title string, names array<string>")
    words = F.array_distinct(F.transform(F.split(F.array_join(entities("title"), " "), " "), lambda w: F.lower(w)))
    assert precision > shares(pattern.select("names", words.alias("found")).collect())[0] + 0.3  # capitals alone prove little


def test_best_labelling_is_found():
    tagger = Tagger({"rail": -0.5, "link": -3.0, "cuts": -4.0, "bank": 0.4}, 2.0, -0.4, -1.1, -1.6, -0.2)

    def score(words, flags):
        steps = {(True, True): tagger.goes_on, (True, False): tagger.ends, (False, True): tagger.begins, (False, False): tagger.stays_out}
        return (sum(tagger.words.get(w.lower(), tagger.unknown) for w, f in zip(words, flags) if f)
                + sum(steps[pair] for pair in itertools.pairwise(flags)))

    for words in itertools.product(["Rail", "Link", "Cuts", "Bank", "Norvale"], repeat=4):
        best = max(itertools.product([True, False], repeat=4), key=lambda flags: score(words, flags))
        got = [f for _, f in name_flags(tagger, " ".join(words))]
        assert abs(score(words, got) - score(words, best)) < 1e-9
    assert name_flags(tagger, "  ") == []


def test_saved_tagger_and_odd_texts(spark, tagger, tmp_path):
    save_tagger(spark, tagger, str(tmp_path / "tagger"))
    assert load_tagger(spark, str(tmp_path / "tagger")) == tagger
    texts = spark.createDataFrame([("Lumen Labs Halts Climate Pact",), ("",), (None,), ("75% of 3",)], "text string")
    got = {r.text: r.entities for r in extract_entities(texts, extractor=names_by(tagger)).collect()}
    assert got == {"Lumen Labs Halts Climate Pact": ["Lumen Labs"], "": [], None: None, "75% of 3": []}
    assert fit_tagger(texts.limit(0)).words == {}


def test_entity_counts_in_batch_and_stream(spark, tagger, small_dir, tmp_path):
    records = read_table(spark, small_dir, "wire_records")
    batch = {tuple(r) for r in count_entity_words(P.decoded_wire(spark, small_dir), extractor=names_by(tagger)).collect()}
    stream = spark.readStream.schema(records.schema).parquet(f"{small_dir}/wire_records.parquet*")
    run_to_end(entity_count_updates(stream, names_by(tagger)), batch_folder_sink(str(tmp_path / "out")), str(tmp_path / "state"), "update")
    assert batch == {(r.word, r["count"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert len(batch) > 20


def test_a_callers_tagger_never_sees_null(spark):
    plain = F.udf(lambda text: text.split(), "array<string>")
    texts = spark.createDataFrame([("A b",), (None,)], "text string")
    assert {r.text: r.entities for r in extract_entities(texts, extractor=plain).collect()} == {"A b": ["A", "b"], None: None}
    assert sorted(r.word for r in count_entity_words(texts, extractor=plain).collect()) == ["a", "b"]

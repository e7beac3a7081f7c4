"""Result-topic reads and hold-out evaluation against DuckDB, plus a hand-worked report."""

from __future__ import annotations

from fractions import Fraction

import pytest

from tests.oracle import assert_same_rows
from tidewire.operators.evaluate import accuracy, classification_report
from tidewire.operators.results import decode_results
from tidewire.plans import results as R

CASES = [
    (R.decode_result_messages, R.DECODE_RESULT_MESSAGES_SQL),
    (R.current_word_counts, R.LATEST_WORD_COUNTS_SQL),
    (R.label_breakdown, R.LABEL_BREAKDOWN_SQL),
    (R.sentiment_by_category, R.SENTIMENT_BY_CATEGORY_SQL),
    (R.holdout_accuracy, R.ACCURACY_SQL),
    (R.holdout_confusion, R.CONFUSION_MATRIX_SQL),
    (R.holdout_report, R.CLASSIFICATION_REPORT_SQL),
    (R.top_labels, R.TOP_LABEL_SQL),
    (R.source_category_share, R.SOURCE_CATEGORY_SHARE_SQL),
    (R.sentiment_by_entity_word, R.SENTIMENT_BY_ENTITY_WORD_SQL),
    (R.outlet_bias_comparison, R.OUTLET_BIAS_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert assert_same_rows(job(spark, mid_dir), sql, mid_dir) > 0


def test_report_worked_example(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "label string, prediction string")
    rows = {r["class"]: r for r in classification_report(df, "label", "prediction").collect()}
    assert rows["a"].precision == 1 and rows["a"].recall == 0.5 and rows["a"].f1 == pytest.approx(2 / 3)
    assert rows["b"].precision == pytest.approx(1 / 3) and rows["b"].recall == 1 and rows["b"].f1 == 0.5
    assert rows["c"].f1 == 0 and rows["c"].support == 1
    assert rows["macro avg"].f1 == pytest.approx(float(Fraction(7, 18)))
    assert rows["weighted avg"].f1 == pytest.approx(float(Fraction(11, 24)))
    assert accuracy(df, "label", "prediction").first().accuracy == 0.5


def test_decode_kinds(spark):
    values = ['{"word":"rome","count":3}', '{"source":"a","heading":"S\\u00e3o","sentiment":[],"category":"General"}',
              '{"word":"x","cou', '[1,2]', '{"heading":"H"}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = decode_results(df).collect()
    assert [r.kind for r in rows] == ["count", "headline", "bad", "bad", "headline"]
    assert rows[1].heading == "São" and rows[1].sentiment == [] and rows[1].source == "a"
    assert rows[4].source is None and rows[0]["count"] == 3


def test_encode_json_leaves_out_null_fields(spark):
    from tidewire.operators.results import encode_json
    df = spark.createDataFrame([(None, "Rome hosts talks", ["neutral"], "General", ["center"])],
                               "source string, heading string, sentiment array<string>, category string, "
                               "bias_rating array<string>")
    value = encode_json(df, ["source", "heading", "sentiment", "category", "bias_rating"]).first().value
    assert value == '{"heading":"Rome hosts talks","sentiment":["neutral"],"category":"General","bias_rating":["center"]}'


def test_only_single_objects_are_messages(spark):
    one = '{"word":"a","count":1}'
    good = [one, f" {one}\n", '{"heading":"} ] x"}']
    bad = [f"{one} trailing", f"{one}{one}", f"{one},{one}", f"{one}] x", f"{one}}} x", f'{one},"k":1', "", "null", "3", None]
    df = spark.createDataFrame([(k, v) for k, v in enumerate([*good, *bad])], "id int, value string")
    kinds = {r.id: r.kind for r in decode_results(df, keep=("id",)).collect()}
    assert [kinds[k] for k in range(len(kinds))] == ["count", "count", "headline"] + ["bad"] * len(bad)

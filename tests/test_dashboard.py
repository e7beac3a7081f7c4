"""The end-to-end job against the collector and a batch count of its headlines."""

from __future__ import annotations

from tidewire.operators.entities import count_entity_words
from tidewire.plans.articles import collect_news_headlines
from tidewire.plans.dashboard import articles_to_dashboard


def test_store_holds_every_headline_and_current_count(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    store = articles_to_dashboard(spark, small_dir, out_dir=out)
    headlines = collect_news_headlines(spark, small_dir)
    pairs = lambda df: sorted(map(repr, map(tuple, df.collect())))
    assert pairs(store.filter("word is null").select("source", "heading")) == pairs(headlines.select("source", "text"))
    counts = pairs(store.filter("word is not null").select("word", "count"))
    assert counts == pairs(count_entity_words(headlines).select("word", "count"))
    assert store.filter("word is null and (size(sentiment) <> 1 or size(bias_rating) <> 1 or category is null)").count() == 0
    assert spark.read.parquet(f"{out}/rejected").count() > 0
    # a second run over the same input finds nothing new
    assert pairs(articles_to_dashboard(spark, small_dir, out_dir=out).select("source", "heading", "word", "count")) == pairs(
        store.select("source", "heading", "word", "count"))

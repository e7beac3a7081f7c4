"""Runs of repeated headlines in a stream, and reads of a stream's state."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewire.plans import headlines as H
from tidewire.plans import streams as P
from tidewire.sources.schemas import WIRE_RECORDS

START = datetime(2024, 5, 1)


def _records(spark, tables, rows, first_offset):
    """Add made-up records, given as text and hours since the start, to the topic's folder as one file."""
    data = [(None, t.encode(), "t", 0, first_offset + k, START + timedelta(hours=h), 0) for k, (t, h) in enumerate(rows)]
    spark.createDataFrame(data, WIRE_RECORDS).coalesce(1).write.mode("append").parquet(f"{tables}/wire_records.parquet")


def _runs(df):
    hours = lambda at: (at - START) / timedelta(hours=1)
    return sorted((r.text, hours(r.first_seen), hours(r.last_seen), r.suppressed) for r in df.collect())


def test_runs_match_sql(spark, mid_dir):
    assert assert_same_rows(P.stream_headline_runs(spark, mid_dir), P.HEADLINE_RUNS_SQL, mid_dir) > 0


def test_runs_go_on_after_a_restart_and_leave_the_state(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    again = lambda: P.stream_headline_runs(spark, tables, lateness="2 hours", out_dir=out)
    _records(spark, tables, [("a", 0), ("a", 23), ("b", 0), ("b", 24)], 0)
    assert _runs(again()) == [("a", 0, 23, 1), ("b", 0, 0, 0), ("b", 24, 24, 0)]
    _records(spark, tables, [("b", 24), ("a", 46), ("a", 46.5)], 3)  # the first record lands a second time
    assert _runs(again()) == [("a", 0, 46.5, 3), ("b", 0, 0, 0), ("b", 24, 24, 0)]
    _records(spark, tables, [("c", 500)], 10)
    assert _runs(again()) == [("a", 0, 46.5, 3), ("b", 0, 0, 0), ("b", 24, 24, 0), ("c", 500, 500, 0)]
    assert [r.text for r in P.state_rows(spark, f"{out}/checkpoint").select("value.text").collect()] == ["c"]
    _records(spark, tables, [("a", 47)], 11)  # too late to join its run, which has left the state
    assert len(_runs(again())) == 4


def test_counts_in_the_checkpoint_equal_the_batch_counts(spark, mid_dir, tmp_path):
    counts = P.checkpointed_word_counts(spark, mid_dir, str(tmp_path / "out"))
    wanted = H.entity_word_counts(spark, mid_dir)
    assert counts.exceptAll(wanted.select("word", "count")).count() == 0 and counts.count() == wanted.count()


def test_empty_topic(spark, tmp_path):
    spark.createDataFrame([], WIRE_RECORDS).write.parquet(str(tmp_path / "wire_records.parquet"))
    assert P.stream_headline_runs(spark, str(tmp_path)).filter(F.col("text").isNotNull()).count() == 0

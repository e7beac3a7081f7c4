"""The command-line runner saves a job's result."""

from __future__ import annotations

from tidewire.__main__ import main


def test_cli_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "top")
    main(["headlines.top_entity_words", small_dir, out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 20

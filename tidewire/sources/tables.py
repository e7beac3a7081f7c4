"""Batch and streaming reads of the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.sources.schemas import TABLES

# Files that a stream takes at once, so that a failure repeats little work and a batch fits the cluster.
FILES_PER_BATCH = 200


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one table with its declared schema (no inference, pruned scans).

    ``partitions`` deals the rows out anew, for a table that is stored in
    fewer row groups than the cluster has cores. It shuffles the whole table.
    """
    table = spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
    return table.repartition(partitions) if partitions else table


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read a table as a stream of its files, at most ``files_per_batch`` of them in one micro-batch.

    The path is given as a one-name glob, so the same call works for a table
    stored as a folder of files or as a single file (the file source refuses a
    bare file path).
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")

r"""Reading large CSV files with many tasks, although their fields hold line breaks.

A line break ends a record only outside of quotes, so a task that starts in the
middle of a file cannot tell what it sees. The number of quotes before its block
says so: if it is odd, the block starts inside a quoted field. These numbers are
counted in a first pass, one per block, and summed up. In the second pass each task
joins the lines of its block to records. Only records that reach over the end of a
block are put together from several tasks' pieces.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

_RECORD = "file string, block long, place long, part string, text string"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records, and the pieces (``end``, ``middle``, ``begin``) of those that reach into other blocks."""
    here, inside, lines, place, out = None, False, [], 0, []

    def ended(part: str) -> None:
        out.append((*here, place, part, "\n".join(lines)))
        lines.clear()

    def rest() -> None:
        if lines:
            ended("middle" if place == 0 and from_before else "begin")

    from_before = False
    for batch in batches:
        for file, block, opened, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (file, block) != here:
                rest()
                here, inside, from_before, place = (file, block), opened, opened, 0
            lines.append(line)
            if line.count('"') % 2:
                inside = not inside
            if not inside:
                ended("end" if place == 0 and from_before else "whole")
                place += 1
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names=["file", "block", "place", "part", "text"])
            out = []
    rest()
    if out:
        yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names=["file", "block", "place", "part", "text"])


def csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    r"""``(file, first, text)`` of each record; ``first`` marks the first one of its file. Blank lines are no records.

    Lines end with ``\n``; the ``\r`` of a file with Windows line ends stays at the end of its records.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n")).select(
        "file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1).alias("opened"))
    # One short row per block of spark.sql.files.maxPartitionBytes; a broadcast keeps the lines in order.
    pieces = lines.join(F.broadcast(opened), ["file", "block"]).select("file", "block", "opened", "value").mapInArrow(_join_lines, _RECORD)
    in_order = Window.partitionBy("file").orderBy("block", "place")
    split = pieces.filter("part != 'whole'").withColumn("record", F.sum((F.col("part") == "begin").cast("int")).over(in_order))
    joined = split.groupBy("file", "record").agg(
        F.min(F.struct("block", "place")).alias("at"), F.array_sort(F.collect_list(F.struct("block", "place", "text"))).alias("parts"))
    joined = joined.select("file", "at.block", "at.place", F.array_join("parts.text", "\n").alias("text"))
    records = pieces.filter("part = 'whole'").drop("part").unionByName(joined)
    return records.select("file", ((F.col("block") == 0) & (F.col("place") == 0)).alias("first"), "text").filter("text not in ('', '\r')")


def read_cells(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """``(header, cells)`` of each record below the header of its file, both as arrays of text.

    Files may have any number of columns, other headers than each other, and either kind of line
    end. An empty cell without quotes is null.
    """
    records = csv_records(spark, paths)
    headers = records.filter("first").select("file", F.col("text").alias("top"))
    names = {row.top: next(csv.reader([row.top.removesuffix("\r")], delimiter=sep)) for row in headers.select("top").distinct().collect()}
    width = max(map(len, names.values()), default=1)
    schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(width)])
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "\u0001",
               "maxColumns": str(width + 1), "mode": "PERMISSIVE"}

    def cells(text: str):
        row = F.from_csv(text, schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options)
        return F.array(*(row[f"c{k}"] for k in range(width)))

    rows = records.filter("not first").join(headers, "file")
    own = F.when(F.endswith("top", F.lit("\r")), F.regexp_replace("text", "\r$", "")).otherwise(F.col("text"))
    rows = rows.select(F.regexp_replace("top", "\r$", "").alias("top"), own.alias("text"))
    return rows.select(cells("top").alias("header"), cells("text").alias("cells"))

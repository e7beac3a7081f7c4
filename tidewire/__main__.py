"""Run one job from the command line and save its result.

    python -m tidewire headlines.top_entity_words /data/tables /data/out/top_words
    spark-submit --py-files tidewire.zip tidewire/__main__.py corpus.clean_article_corpus /data/tables /data/out/corpus --format csv

JOB is ``<module>.<function>`` under ``tidewire.plans``; the result is written
to OUTPUT in the given format (Parquet by default). The session comes from
the environment (spark-submit or a local default).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewire", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under tidewire.plans, e.g. headlines.top_entity_words")
    parser.add_argument("tables_dir", help="folder holding one Parquet table per name")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidewire.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tidewire {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.save(args.output)


if __name__ == "__main__":
    main()

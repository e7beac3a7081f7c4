"""The whole system in one job: from fetched articles to the dashboard's store.

Three streams follow each other, each with its own checkpoint, so that a new
run with the same folder takes only what came in since:

1. valid articles become key/value records of the headline topic, each headline
   of a source once, and rejected articles are set aside with the reason;
2. headlines are labelled and the words of their entities counted, and both are
   published as JSON to the result topic;
3. the result topic is parsed into the store.

Topics are folders of files here; on a cluster with a broker, ``sources.wire``
reads and writes the same records through Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.operators.results import decode_results
from tidewire.operators.wire import rejection_reason, to_wire_records, with_source_host
from tidewire.plans.streams import labelling_models
from tidewire.session import run_dir
from tidewire.sources.tables import FILES_PER_BATCH, stream_table
from tidewire.sources.wire import read_headline_stream, write_result_stream
from tidewire.streaming import operators as S
from tidewire.streaming.runner import batch_folder_sink, read_batches, run_to_end

_FIELDS = ["source", "heading", "sentiment", "category", "bias_rating", "word", "count"]
STORED = T.StructType([
    *(T.StructField(n, T.ArrayType(T.StringType()) if n in ("sentiment", "bias_rating") else T.StringType()) for n in _FIELDS[:-1]),
    T.StructField("count", T.LongType())])


def publish_articles(articles: DataFrame, out: str) -> None:
    """Write the headline records of valid articles, and the rejected articles."""
    checked = articles.withColumn("reason", rejection_reason())
    rejected = checked.filter(F.col("reason") != "valid").select("fetch_id", "url", "title", "reason")
    records = to_wire_records(with_source_host(checked.filter(F.col("reason") == "valid")), text_col="title")
    firsts = records.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["key", "digest"]).select("key", "value")
    for name, rows in (("rejected", rejected), ("headlines", firsts)):
        (rows.writeStream.option("checkpointLocation", f"{out}/checkpoints/{name}").trigger(availableNow=True)
         .format("parquet").start(f"{out}/{name}").awaitTermination())


def articles_to_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store's content: one row per labelled headline and one per word with its current count."""
    out = out_dir or run_dir(spark, "articles_to_dashboard")
    publish_articles(stream_table(spark, tables_dir, "raw_articles").filter(F.col("feed") == "newsapi"), out)

    records = read_headline_stream(spark, "parquet", f"{out}/headlines", maxFilesPerTrigger=str(FILES_PER_BATCH))
    labelled = S.label_headlines(records, *labelling_models(spark, tables_dir))
    write_result_stream(labelled, f"{out}/checkpoints/labelled", "parquet", f"{out}/results/labelled", output_mode="append",
                        available_now=True).awaitTermination()
    run_to_end(S.entity_count_updates(records), batch_folder_sink(f"{out}/results/counts"), f"{out}/checkpoints/counts", "update")

    topics = [spark.readStream.schema("value string").option("maxFilesPerTrigger", str(FILES_PER_BATCH))
              .parquet(f"{out}/results/{name}").select("value") for name in ("labelled", "counts")]
    run_to_end(decode_results(topics[0].unionByName(topics[1])), batch_folder_sink(f"{out}/store"), f"{out}/checkpoints/store")
    store = read_batches(spark, f"{out}/store", STORED)
    # Counts are running totals, so the largest one of a word is the latest.
    counts = store.filter("word IS NOT NULL").groupBy("word").agg(F.max("count").alias("count"))
    return store.filter("word IS NULL AND heading IS NOT NULL").select(*_FIELDS).unionByName(counts, allowMissingColumns=True)

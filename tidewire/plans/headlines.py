"""Jobs over the headline topic (``wire_records``).

Each job takes the session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions.text import entities, entity_words, punctuated_entities, split_bucket, utf8_text
from tidewire.learn.labelling import Labeller, attach_sentiment
from tidewire.learn.tagger import SENTENCE_WORDS, WORD, fit_tagger, load_tagger, lower_case_words, save_tagger, tagged_words
from tidewire.operators.bursts import word_bursts
from tidewire.operators.entities import (
    Extractor,
    count_entity_words,
    encode_word_counts,
    entity_words_by_source,
    explode_entity_words,
    extract_entities,
    rank_by_count,
)
from tidewire.operators.reworded import earlier_wordings
from tidewire.operators.sketches import heavy_hitters
from tidewire.operators.wire import (
    approx_distinct_headlines,
    decode_records,
    dedupe_headlines,
    headline_counts_by_source,
)
from tidewire.session import run_dir
from tidewire.sources.tables import read_table


def decoded_wire(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_records(read_table(spark, tables_dir, "wire_records"), keep=keep)


def decode_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the topic with key and value decoded to source and text."""
    return decoded_wire(spark, tables_dir, keep=("kafka_partition", "kafka_offset"))


def extract_headline_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct entity mentions of each record's headline, in order."""
    wire = decoded_wire(spark, tables_dir, keep=("kafka_partition", "kafka_offset"))
    return extract_entities(wire).select("kafka_partition", "kafka_offset", "entities")


def entity_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of each entity word over every record, repeats included."""
    return count_entity_words(decoded_wire(spark, tables_dir))


def learn_entity_tagger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn which words are names, save the tagger, and try it on unseen headlines put in Title Case.

    One row per held-out headline: the ``names`` that its own capitals show after the first
    word, and those that the tagger ``found`` without them.
    """
    out = out_dir or run_dir(spark, "learn_entity_tagger")
    text = F.col("value").cast("string")
    texts = read_table(spark, tables_dir, "wire_records").select(text.alias("text")).filter(F.is_valid_utf8("text")).distinct()
    held_out = (lower_case_words(F.col("text")) >= SENTENCE_WORDS) & (split_bucket("text", 2018) >= 90)
    save_tagger(spark, fit_tagger(texts.filter(~held_out)), f"{out}/tagger")
    tagged = tagged_words(load_tagger(spark, f"{out}/tagger"), F.col("text"), as_title=True)
    rows = texts.filter(held_out).select("text", tagged.alias("tagged")).select(
        "text", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"), F.slice("tagged", 2, 1 << 30).alias("tagged"))
    names = F.filter(F.slice("words", 2, 1 << 30), lambda w: w.rlike(r"^\p{Lu}"))
    found = F.transform(F.filter("tagged", lambda w: w["name"]), lambda w: w["word"])
    return rows.select("text", *(F.array_distinct(F.transform(x, lambda w: F.lower(w))).alias(n) for x, n in ((names, "names"), (found, "found"))))


def top_entity_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent entity words, ranked by count then word."""
    return rank_by_count(entity_word_counts(spark, tables_dir), key="word", k=k)


def entity_word_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity word counts per source host."""
    return entity_words_by_source(decoded_wire(spark, tables_dir)).select("source", "word", "count")


def word_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity word count packed as its result-topic JSON message."""
    return encode_word_counts(entity_word_counts(spark, tables_dir))


def approx_entity_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter entity words with overestimated counts at bounded memory."""
    words = explode_entity_words(decoded_wire(spark, tables_dir))
    return heavy_hitters(words, "word", max_rows=1000)


def first_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First record of each (source, headline) pair."""
    return dedupe_headlines(read_table(spark, tables_dir, "wire_records"))


def duplicate_headline_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct headlines and the share of repeats per source."""
    counts = headline_counts_by_source(read_table(spark, tables_dir, "wire_records"))
    return counts.withColumn(
        "repeat_share", F.lit(1.0) - F.col("distinct_headlines") / F.col("records"))


def approx_distinct_headlines_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct headlines per source."""
    return approx_distinct_headlines(read_table(spark, tables_dir, "wire_records"))


def top_sources_by_headlines(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k sources with the most distinct headlines."""
    wire = read_table(spark, tables_dir, "wire_records").filter(F.col("key").isNotNull())
    counts = headline_counts_by_source(wire).select("source", F.col("distinct_headlines").alias("headlines"))
    return rank_by_count(counts, key="source", count_col="headlines", k=k)


def word_counts_by_tagger(spark: SparkSession, tables_dir: str, tagger: Extractor = punctuated_entities) -> DataFrame:
    """Entity word counts with the caller's own tagger; the default keeps names such as 'K&M Freight' whole."""
    return count_entity_words(decoded_wire(spark, tables_dir), extractor=tagger)


def tone_of(text: Column) -> Column:
    """'positive' if a headline has more words of progress than of setback, 'negative' if fewer, else 'neutral'."""
    count = lambda words: F.regexp_count(text, F.lit(f"(?i)(?<![a-z])(?:{words})(?![a-z])"))
    good, bad = count("approves|backs|boosts|expands|revives"), count("cuts|delays|halts|rejects|scraps")
    return F.when(good > bad, "positive").when(good < bad, "negative").otherwise("neutral")


def feed_sentiment_by_model(spark: SparkSession, tables_dir: str, model: Labeller = tone_of) -> DataFrame:
    """Every headline with a sentiment from the caller's own model; the default is a word list."""
    wire = decoded_wire(spark, tables_dir).filter(F.col("text").isNotNull())
    return attach_sentiment(wire, model).select("source", F.col("text").alias("heading"), "sentiment")


def carried_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every headline of an outlet: who was first, when, and how many sources carried it."""
    wire = decoded_wire(spark, tables_dir, keep=("kafka_ts",)).filter(
        ~F.col("text").contains("[Removed]") & ~F.col("source").isin("key", "user"))
    headline = F.trim(F.regexp_replace(F.lower("text"), "[ \\t\\r\\n\\x{A0}]+", " "))
    pairs = (wire.select(headline.alias("headline"), F.lower("source").alias("source"), "kafka_ts").filter("headline <> ''")
             .groupBy("headline", "source").agg(F.min("kafka_ts").alias("ts")))
    first = F.min(F.struct("ts", "source"))
    spread = pairs.groupBy("headline").agg(first.alias("first"), F.count(F.lit(1)).alias("sources"))
    return spread.select("headline", F.col("first.source").alias("first_source"), F.col("first.ts").alias("first_seen"), "sources")


def headline_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines that several outlets carry: who was first, when, and how many carried them."""
    return carried_headlines(spark, tables_dir).filter("sources > 1")


def reworded_headlines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headlines that another outlet had earlier in slightly different words, to trace how a story spreads."""
    out = out_dir or run_dir(spark, "reworded_headlines")
    headlines = carried_headlines(spark, tables_dir).drop("sources")
    found = earlier_wordings(headlines, "headline", "first_source", "first_seen", out)
    return found.select("headline", "first_source", "first_seen", F.col("earlier_text").alias("earlier_headline"), "earlier_source", "similarity")


def entity_word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of hours in which an entity word is named at twice its usual rate: what the news is suddenly about."""
    records = read_table(spark, tables_dir, "wire_records").filter(F.col("value").isNotNull()).dropDuplicates(
        ["topic", "kafka_partition", "kafka_offset"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("kafka_ts") / 3600) * 3600)
    hours = decode_records(records, keep=("kafka_ts",)).select(hour.alias("hour"), "text")
    totals = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("records"))
    words = hours.select("hour", F.explode(F.array_distinct(entity_words(entities("text")))).alias("word"))
    return word_bursts(words.groupBy("word", "hour").agg(F.count(F.lit(1)).alias("named")), totals)


def late_record_report(spark: SparkSession, tables_dir: str, offsets_per_block: int = 1_000_000) -> DataFrame:
    """Late records per source and band of lateness, to size watermarks.

    A record is late if a record with a smaller offset of its partition has a
    later time. Offsets are taken in blocks: the latest time before a block
    comes from one row per block, so a long partition is not one task's work.
    """
    ids = ["topic", "kafka_partition"]
    records = (read_table(spark, tables_dir, "wire_records").select(*ids, "kafka_offset", "kafka_ts", utf8_text("key").alias("source"))
               .dropDuplicates([*ids, "kafka_offset"])
               .withColumn("block", F.floor(F.col("kafka_offset") / offsets_per_block)))
    before = Window.partitionBy(*ids).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (records.groupBy(*ids, "block").agg(F.max("kafka_ts").alias("latest"))
              .select(*ids, "block", F.max("latest").over(before).alias("latest_before")))
    within = Window.partitionBy(*ids, "block").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, -1)
    late_by = F.greatest("latest_before", F.max("kafka_ts").over(within)) - F.col("kafka_ts")
    hours = lambda n: F.expr(f"INTERVAL '{n}' HOUR")
    band = (F.when(F.col("late_by") < F.expr("INTERVAL '1' MINUTE"), "under 1 minute").when(F.col("late_by") < hours(1), "1 minute to 1 hour")
            .when(F.col("late_by") < hours(24), "1 to 24 hours").when(F.col("late_by") < hours(72), "24 to 72 hours").otherwise("over 72 hours"))
    return (records.join(blocks, [*ids, "block"]).withColumn("late_by", late_by).filter(F.col("late_by") > F.expr("INTERVAL '0' SECOND"))
            .groupBy("source", band.alias("band")).agg(F.count(F.lit(1)).alias("records")))


# DuckDB has no lenient UTF-8 decoder, so the check SQL repairs bytes itself:
# each well-formed sequence is kept and each other byte becomes U+FFFD.
def _duck_utf8(col: str) -> str:
    return (
        "decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex(" + col + "), "
        "'([0-7][0-9A-F]|[C-D][0-9A-F][89AB][0-9A-F]|E[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
        "|F[0-4][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})', '<\\1|\\2>', 'g'), "
        "'<\\|[0-9A-F]{2}>', 'EFBFBD', 'g'), '<([0-9A-F]*)\\|>', '\\1', 'g')))"
    )


_ENTITY_RE = r"\p{Lu}[\p{L}\p{N}]*(?: \p{Lu}[\p{L}\p{N}]*)*"

DECODED_SQL = f"""
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, key, value,
         {_duck_utf8('key')} AS source, {_duck_utf8('value')} AS text
  FROM wire_records
)"""

_WORDS_SQL = f"""{DECODED_SQL},
ents AS (
  SELECT source, unnest(list_distinct(regexp_extract_all(text, '{_ENTITY_RE}'))) AS ent
  FROM decoded WHERE text IS NOT NULL
),
words AS (
  SELECT source, unnest(string_split(regexp_replace(lower(ent), '[^a-z0-9 ]', '', 'g'), ' ')) AS word
  FROM ents
)"""

DECODE_WIRE_RECORDS_SQL = f"WITH {DECODED_SQL} SELECT kafka_partition, kafka_offset, source, text FROM decoded"

EXTRACT_ENTITIES_SQL = f"""WITH {DECODED_SQL},
m AS (SELECT kafka_partition, kafka_offset, regexp_extract_all(text, '{_ENTITY_RE}') AS found FROM decoded)
SELECT kafka_partition, kafka_offset,
       CASE WHEN found IS NULL THEN NULL
            ELSE list_filter(found, lambda x, i: list_position(found, x) = i) END AS entities
FROM m"""

ENTITY_WORD_COUNTS_SQL = f"""WITH {_WORDS_SQL}
SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word"""

TOP_ENTITY_WORDS_SQL = f"""WITH {_WORDS_SQL},
c AS (SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20"""

ENTITY_WORDS_BY_SOURCE_SQL = f"""WITH {_WORDS_SQL}
SELECT source, word, count(*) AS count FROM words WHERE word <> '' GROUP BY source, word"""

WORD_COUNT_MESSAGES_SQL = f"""WITH {_WORDS_SQL},
c AS (SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word)
SELECT word, '{{"word":' || to_json(word) || ',"count":' || count || '}}' AS value FROM c"""

FIRST_HEADLINES_SQL = f"""WITH {DECODED_SQL}
SELECT source, text,
       arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_offset
FROM decoded WHERE text IS NOT NULL GROUP BY source, text"""

DUPLICATE_HEADLINE_RATE_SQL = f"""WITH {DECODED_SQL}
SELECT source, count(*) AS records, count(DISTINCT text) AS distinct_headlines,
       1.0 - count(DISTINCT text) / count(*) AS repeat_share
FROM decoded WHERE value IS NOT NULL GROUP BY source"""

TOP_SOURCES_SQL = f"""WITH {DECODED_SQL},
c AS (SELECT source, count(DISTINCT text) AS headlines
      FROM decoded WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY source)
SELECT CAST(row_number() OVER (ORDER BY headlines DESC, source) AS INTEGER) AS rank, source, headlines
FROM c ORDER BY headlines DESC, source LIMIT 20"""

WORD_COUNTS_BY_TAGGER_SQL = ENTITY_WORD_COUNTS_SQL.replace(r"[\p{L}\p{N}]*", r"[\p{L}\p{N}.&''-]*")

FEED_SENTIMENT_BY_MODEL_SQL = f"""WITH {DECODED_SQL},
w AS (SELECT source, text, list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)) AS words FROM decoded WHERE text IS NOT NULL),
n AS (SELECT source, text, len(list_filter(words, lambda x: x IN ('approves', 'backs', 'boosts', 'expands', 'revives')))
             - len(list_filter(words, lambda x: x IN ('cuts', 'delays', 'halts', 'rejects', 'scraps'))) AS tone FROM w)
SELECT source, text AS heading, [CASE WHEN tone > 0 THEN 'positive' WHEN tone < 0 THEN 'negative' ELSE 'neutral' END] AS sentiment FROM n"""

HEADLINE_SPREAD_SQL = f"""WITH {DECODED_SQL},
h AS (SELECT trim(regexp_replace(lower(text), '[ \\t\\r\\n\\x{{A0}}]+', ' ', 'g')) AS headline, lower(source) AS source, kafka_ts
      FROM decoded WHERE text NOT LIKE '%[Removed]%' AND source NOT IN ('key', 'user'))
SELECT headline, arg_min(source, (kafka_ts, source)) AS first_source, min(kafka_ts) AS first_seen, count(DISTINCT source) AS sources
FROM h WHERE headline <> '' GROUP BY headline HAVING count(DISTINCT source) > 1"""

LATE_RECORD_REPORT_SQL = f"""WITH r AS (
  SELECT topic, kafka_partition, kafka_offset, any_value(kafka_ts) AS ts, first(key) AS key FROM wire_records GROUP BY ALL),
l AS (SELECT {_duck_utf8('key')} AS source, max(ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS late FROM r)
SELECT source, CASE WHEN late < INTERVAL 1 MINUTE THEN 'under 1 minute' WHEN late < INTERVAL 1 HOUR THEN '1 minute to 1 hour'
       WHEN late < INTERVAL 24 HOUR THEN '1 to 24 hours' WHEN late < INTERVAL 72 HOUR THEN '24 to 72 hours' ELSE 'over 72 hours' END AS band,
       count(*) AS records
FROM l WHERE late > INTERVAL 0 SECOND GROUP BY ALL"""

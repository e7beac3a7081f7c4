r"""Judge URLs by a list of host and path rules, with DataFrame operations only.

A rule such as ``block example.org/private/`` fits its host, all subdomains,
and every path that starts with its path. Each distinct URL is expanded into
the host suffixes and path prefixes that a rule could have; these meet the
rules in an equi-join on the first digits of a digest, and the whole digest
confirms the match. The longest fitting rule decides.

A null URL, or one without ``://``, has an empty host and path and no rule.
URLs without a rule get the default verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHORT = 8  # hexadecimal digits of a digest that the join compares


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; input columns of these names are replaced.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. Of equally
    long rules the one with the longer host wins, then ``block``. Rules with a
    null column are ignored. Rules of the same number of host labels and
    path characters share one expansion; these pairs are few however many
    rules there are, and only they are collected.
    """
    rules = rules.select("host", F.col("path").alias("prefix"), "verdict").dropna().withColumn(
        "digest", F.sha2(F.concat("host", "prefix"), 256)).withColumn("short", F.substring("digest", 1, _SHORT))
    shapes = sorted(map(tuple, rules.select(_labels(F.col("host")), F.length("prefix")).distinct().collect()))

    added = ("host", "path", "rule", "verdict")
    rows = df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"), df[url_col].alias("url"))
    urls = rows.select("url").filter(F.col("url").contains("://")).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expressions = F.array_compact(F.array(*(
        F.when((_labels(F.col("host")) >= labels) & (F.length("path") >= chars),
               F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)))
        for labels, chars in shapes))) if shapes else F.array().cast("array<string>")
    expanded = urls.select("url", F.explode(expressions).alias("rule")).withColumn("own", F.sha2("rule", 256))
    fitting = (expanded.withColumn("short", F.substring("own", 1, _SHORT)).join(rules, "short")
               .filter(F.col("own") == F.col("digest")))
    decided = fitting.groupBy("url").agg(F.max(F.struct(
        F.length("rule").alias("size"), F.length("host").alias("host_size"), "verdict", "rule")).alias("best"))
    return rows.join(decided, "url", "left").select(
        *(F.col("row")[c].alias(c) for c in df.columns if c not in added),
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

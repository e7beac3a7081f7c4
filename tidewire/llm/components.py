"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import shared_dir


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node among itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _through_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them; ``a`` is the larger end."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(others).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)`` that is not itself the smallest of its component.

    Each round halves the depth of the components or better, so the number of
    rounds grows with the logarithm of the longest chain. Every round is
    written to the shared checkpoint folder, so a lost executor costs at most
    one round.
    """
    shared_dir(edges.sparkSession)
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = lambda e: tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = state(edges)
    while before[0]:
        edges = _through_smallest(_toward_smallest(edges)).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

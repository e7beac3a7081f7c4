r"""Manifest of a dataset as hash trees, and verification of copies against it.

Every document is a leaf: a digest of its columns. The leaves of a group, in the
order of their ids, are combined by sixteens until one digest, the group's
subroot, is left; the subroots give the root in the same way. A copy of a
document is verified with the digests beside its path to the root alone.

A leaf's place is its id's rank in the group, and no sort is needed for it. The
ids of a group are kept as 64-bit bitmaps, absent ones left out, with the number
of ids before each bitmap. The rank of an id is that number and the bits set
below its own. Numbers before are summed in windows of a few thousand entries,
level by level. Places then key the slots of every node, up to the root.

A null group is a group of its own, the first one. Rows equal in group and id
share a place: equal rows share the leaf, and of different ones the smallest
digest is the leaf, so that the others fail. Rows without an id have no place; they
are not in the manifest and are never verified. An empty table has no manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.ordering import number_rows
from tidewire.session import shared_dir

FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Bits of a bitmap's number by level, so that no window has more than 2**15 entries.
_LEVEL_BITS = (15, 15, 14)


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and itself, or ``-`` for null."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _leaves(df: DataFrame, id_col: str, group_col: str, columns: tuple[str, ...]) -> DataFrame:
    """``(tree, id, leaf)`` per row; a prefix tells an empty group from a missing one and keeps the key free of nulls."""
    return df.select(F.coalesce(F.concat(F.lit("="), df[group_col].cast("string")), F.lit("")).alias("tree"),
                     df[id_col].alias("id"), leaf_digest([df[c] for c in columns]).alias("leaf"))


def _numbers_before(counts: DataFrame, level_bits: tuple[int, ...] = _LEVEL_BITS) -> DataFrame:
    """``(tree, key, before)`` from ``(tree, key, n)``: the sum of ``n`` over smaller keys of the tree."""
    def earlier(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    if not level_bits:
        return counts.select("tree", "key", earlier("tree").alias("before"))
    counts = counts.withColumn("block", F.shiftright("key", level_bits[0]))
    blocks = _numbers_before(counts.groupBy("tree", F.col("block").alias("key")).agg(F.sum("n").alias("n")), level_bits[1:])
    return (counts.select("tree", "key", "block", earlier("tree", "block").alias("inside"))
            .join(blocks.withColumnRenamed("key", "block"), ["tree", "block"])
            .select("tree", "key", (F.col("before") + F.col("inside")).alias("before")))


def with_rank(leaves: DataFrame) -> DataFrame:
    """Add ``rank``, the place from 0 of each row's ``id`` among the distinct ids of its ``tree``."""
    keyed = leaves.withColumn("key", F.shiftright("id", 6))
    bitmaps = keyed.groupBy("tree", "key").agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits"))
    before = _numbers_before(bitmaps.select("tree", "key", F.bit_count("bits").alias("n")))
    below = F.bit_count(F.expr("bits & ~shiftleft(-1L, cast(id & 63 as int))"))
    return (keyed.join(bitmaps.join(before, ["tree", "key"]), ["tree", "key"])
            .withColumn("rank", F.col("before") + below).select(*leaves.columns, "rank"))


def _is_alone(slots: Column) -> Column:
    """Whether a node's only slot is the only node of its level, which then stands for the tree as it is."""
    return (F.col("number") == 0) & (F.size(slots) == 1)


def _combined(slots: Column) -> Column:
    return F.when(_is_alone(slots), slots[0]).otherwise(F.sha2(F.array_join(slots, ""), 256))


def _beside(slots: Column, place: Column) -> Column:
    """One step of a path: the digests to the left and to the right of a slot."""
    return F.struct(F.array_join(F.slice(slots, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(slots, place + 2, F.lit(FANOUT)), "").alias("right"))


def _longer(path: Column, slots: Column, place: Column) -> Column:
    return F.when(_is_alone(slots), path).otherwise(F.concat(F.array(_beside(slots, place)), path))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Combine ``(tree, number, digest)`` up to one node a tree: the levels ``(tree, number, slots)`` and the last nodes."""
    levels, last = [], nodes.agg(F.max("number")).first()[0] or 0
    while last:
        keyed = nodes.select("tree", F.shiftright("number", FANOUT_BITS).alias("above"), "number", "digest")
        slots = F.array_sort(F.collect_list(F.struct("number", "digest")))["digest"]
        levels.append(keyed.groupBy("tree", "above").agg(slots.alias("slots")).withColumnRenamed("above", "number").checkpoint())
        nodes, last = levels[-1].select("tree", "number", _combined(F.col("slots")).alias("digest")), last >> FANOUT_BITS
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Paths of the nodes below the levels; ``tops`` has the path and other columns of each tree's last node."""
    others = [c for c in tops.columns if c not in ("tree", "path")]
    paths = tops.withColumn("number", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        slots = level.join(paths, ["tree", "number"]).select("*", F.posexplode("slots").alias("place", "digest"))
        paths = slots.select("tree", (F.col("number") * FANOUT + F.col("place")).alias("number"), *others,
                             _longer(F.col("path"), F.col("slots"), F.col("place")).alias("path"))
    return paths


def build_manifest(df: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                   columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """The manifest: a row for every sixteen neighbouring leaves of a group.

    ``tree`` and ``number`` name the row's place, ``ids`` and ``leaves`` list its documents, ``path``
    holds what stands beside it on each level up to ``root``, by way of the group's ``subroot``.
    """
    shared_dir(df.sparkSession)
    leaves = _leaves(df, id_col, group_col, columns).filter("id is not null")
    leaves = leaves.groupBy("tree", "id").agg(F.min("leaf").alias("leaf")).checkpoint()
    slots = F.array_sort(F.collect_list(F.struct("rank", "id", "leaf")))
    pages = (with_rank(leaves).groupBy("tree", F.shiftright("rank", FANOUT_BITS).alias("number"))
             .agg(slots.alias("slots")).select("tree", "number", F.col("slots.id").alias("ids"), F.col("slots.leaf").alias("leaves"))
             .checkpoint())
    levels, subroots = _climb(pages.select("tree", "number", _combined(F.col("leaves")).alias("digest")))
    subroots = number_rows(subroots.select("tree", "digest"), [F.col("tree").asc()]).withColumn("number", F.col("position") - 1)
    subroots = subroots.select(F.col("tree").alias("name"), "number", "digest").checkpoint()
    above, roots = _climb(subroots.select(F.lit("").alias("tree"), "number", "digest"))
    start = roots.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = _descend(above, start).drop("tree").join(subroots, "number").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return pages.join(_descend(levels, tops), ["tree", "number"])


def verify_copies(copies: DataFrame, manifest: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                  columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """One row per copy: the manifest's digests for its id, and whether the copy leads to the manifest's root.

    ``proof`` is the digest of all digests beside the path, level by level from left to right, and
    ``folded_root`` the root that follows from the copy and them. A copy whose
    group and id are not in the manifest has nulls there and is not verified.
    """
    received = _leaves(copies, id_col, group_col, columns).withColumnRenamed("leaf", "received")
    places = manifest.select("tree", "number", F.posexplode("ids").alias("place", "id"))
    known = received.filter("id is not null").join(places, ["tree", "id"], "left")
    # A copy without a place meets no page, and its own id spreads such copies over the tasks.
    known = known.withColumn("number", F.coalesce("number", -1 - F.abs(F.xxhash64("id") % (1 << 40))))
    found = known.join(manifest.drop("ids"), ["tree", "number"], "left").withColumn(
        "path", _longer(F.col("path"), F.col("leaves"), F.col("place")))
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = F.aggregate("path", F.col("received"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    found = found.select("id", F.col("leaves")[F.col("place")].alias("leaf"), "subroot", "root",
                         F.sha2(beside, 256).alias("proof"), folded.alias("folded_root"))
    lost = received.filter("id is null").select("id", *(F.lit(None).cast("string").alias(c) for c in found.columns[1:]))
    return found.union(lost).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).withColumnRenamed(
        "id", id_col)

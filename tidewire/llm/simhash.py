r"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles. Two documents are linked if their fingerprints differ in at most
``max_bits`` bits; groups are the connected components of these links.

Equal fingerprints are one node, however many documents share them. If two
fingerprints differ in at most k bits, they agree on one of k+1 blocks of bits,
so fingerprints meet by block value, and only there. The fingerprints of a
block value are joined with themselves as a binary trie: pairs of subtrees are
followed bit by bit with the number of differing bits so far, and dropped once
it exceeds the limit. Sorted fingerprints are such a trie: a subtree is a range.

Texts without words, null ones included, have fingerprint 0 and are linked
like any other. Rows with the same id belong to the same group only if their
fingerprints are linked; null ids never name a group that has another id.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.components import components
from tidewire.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_ROWS = 1 << 16
_PAIRS = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a UTF-8 text; A-Z count as a-z."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    for at in range(0, len(hashes), _ROWS):
        part = hashes[at:at + _ROWS].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text_col: str = "text", out_col: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint as a signed 64-bit number."""
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return df.withColumn(out_col, F.pandas_udf(prints, "long").asNondeterministic()(F.col(text_col).cast("binary")))


def _close_pairs(values: np.ndarray, low: np.ndarray, high: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``max_bits`` bits inside each range of sorted, distinct unsigned values."""
    ones = {}
    todo = [(63, low, high, low, high, np.zeros(len(low), np.int8))]
    while todo:
        bit, a0, a2, b0, b2, bits = todo.pop()
        if not len(a0):
            continue
        if bit < 0:
            yield a0, b0
            continue
        if len(a0) > _PAIRS:  # go on with one half at a time, to bound the memory
            half = len(a0) // 2
            todo += [(bit, *(x[half:] for x in (a0, a2, b0, b2, bits))), (bit, *(x[:half] for x in (a0, a2, b0, b2, bits)))]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1)))).astype(np.int64)
        count = ones[bit]
        a1, b1 = a2 - (count[a2] - count[a0]), b2 - (count[b2] - count[b0])
        itself = a0 == b0
        cross = ~itself
        pairs = (np.concatenate((a0, a1, a0, a1[cross])), np.concatenate((a1, a2, a1, a2[cross])),
                 np.concatenate((b0, b1, b1, b0[cross])), np.concatenate((b1, b2, b2, b1[cross])),
                 np.concatenate((bits, bits, bits + 1, bits[cross] + 1)))
        a0, a2, b0, b2, bits = pairs
        going = (a2 > a0) & (b2 > b0) & (bits <= max_bits) & ~((a0 == b0) & (a2 - a0 == 1))
        todo.append((bit - 1, *(x[going] for x in pairs)))


def _links_within(max_bits: int):
    """Links that join all close fingerprints of each block value, at most one per fingerprint."""
    def joined(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        values = values.view(np.uint64)
        order = np.lexsort((values, keys))
        keys, values = keys[order], values[order]
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        low, high = edges[:-1], edges[1:]
        several = high - low > 1
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = x = parent.get(up, up)
            return x

        for left, right in _close_pairs(values, low[several], high[several], max_bits):
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                a, b = root(a), root(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        nodes = np.fromiter(parent, np.int64, len(parent))
        roots = np.fromiter(map(root, parent), np.int64, len(parent))
        signed = values.view(np.int64)
        return pa.record_batch([pa.array(signed[nodes]), pa.array(signed[roots])], names=["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            values = np.concatenate((values, batch.column(1).to_numpy()))
            if len(keys) > _ROWS and (last := int(np.searchsorted(keys, keys[-1]))):  # the last block value may go on
                yield joined(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        if len(keys):
            yield joined(keys, values)

    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits of each other."""
    blocks = max_bits + 1
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    # A block's value is shifted to the top to lose the bits above it; its number keeps equal values of two blocks apart.
    keys = [F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low) * blocks + k
            for k, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False))]
    return (prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
            .repartition("key").sortWithinPartitions("key").mapInArrow(_links_within(max_bits), "a long, b long"))


def group_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` and ``component_id``, the smallest id of its group."""
    shared_dir(df.sparkSession)
    rows = with_fingerprint(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                            shingle_words=shingle_words).select("id", "fingerprint").checkpoint()
    nodes = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = components(close_links(nodes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups with each fingerprint as 16 hexadecimal digits."""
    return group_near_duplicates(df, id_col, text_col).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_first_of_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group, with its own columns.

    Rows that share that id are one document and all stay; so do rows without an id.
    """
    groups = group_near_duplicates(df, id_col, text_col, shingle_words, max_bits)
    gone = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone")).distinct()
    return df.join(gone, df[id_col] == gone["gone"], "left_anti")

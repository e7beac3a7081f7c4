"""Fingerprints and groups against brute force over all pairs."""

import re

import numpy as np
import pytest
import xxhash

from tidewire.llm import components, simhash


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable from each row of ``(id, fingerprint)``."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i][1] ^ prints[j][1]).count("1") <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((p[0] for p, h in zip(prints, group) if h == g and p[0] is not None), default=None) for g in set(group)}
    return [least[g] for g in group]


def test_stored_and_odd_documents(spark, small_dir):
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    odd = [(900, None), (901, ""), (None, " \n"), (902, "Ä B"), (903, "Ä b"), (903, "Ä b"), (904, "a b c d"), (905, "w " * 200_000)]
    rows = [*stored, *odd]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicate_report(frame).collect()
    prints = [(d, plain_fingerprint(t)) for d, t in rows]
    want = [(d, f"{p:016x}", g) for (d, p), g in zip(prints, plain_groups(prints))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    kept = {r.doc_id for r in simhash.keep_first_of_group(frame).collect()}
    assert kept == {g for _, _, g in want} | {None}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_groups_of_random_neighbours(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    values = {int(x) for x in rng.integers(0, 2**64, 40, dtype=np.uint64)}
    while len(values) < 300:
        x = rng.choice(np.array(sorted(values), np.uint64))
        for bit in rng.integers(0, 64, rng.integers(1, 5)):
            x ^= np.uint64(1) << np.uint64(bit)
        values.add(int(x))
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    root = {r.node: r.root for r in components.components(simhash.close_links(frame, max_bits)).collect()}
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= max_bits:
                group = [group[j] if g == group[i] else g for g in group]
    pairs = {(root.get(s, s), g) for s, g in zip(signed, group)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_components_of_a_long_chain(spark):
    chain = spark.range(500).selectExpr("(id * 7919) % 501 AS a", "((id + 1) * 7919) % 501 AS b")
    found = components.components(chain).collect()
    assert len(found) == 500 and {r.root for r in found} == {0}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_report(empty).count() == 0 and simhash.keep_first_of_group(empty).count() == 0

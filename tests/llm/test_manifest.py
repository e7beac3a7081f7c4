"""The manifest against hash trees built in memory."""

import hashlib

from tidewire.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The top of a tree and, for each node, what stands beside its path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            paths[k].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
            places[k] = place // 16
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_manifest(rows):
    """Leaf, subroot, root and path by id; ids are distinct."""
    groups = {}
    for row in sorted(rows):
        groups.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    trees = {name: plain_tree([plain_leaf(r) for r in group]) for name, group in groups.items()}
    root, tops = plain_tree([trees[name][0] for name in sorted(trees)])
    return {r[0]: (plain_leaf(r), trees[name][0], root, path + tops[k])
            for k, name in enumerate(sorted(trees)) for r, path in zip(groups[name], trees[name][1])}


def test_scattered_and_negative_ids(spark):
    ids = [-(1 << 62), -65, -64, -1, 0, 63, 64, 1 << 15, (1 << 36) + 5, (1 << 62) + 1, *range(10_000, 10_300), *range(0, 1 << 40, 1 << 33)]
    sources = [None, "", "b", "Ä", "z"]
    rows = [(i, sources[k % 5 if k % 3 else 2], None, k, f"text {k}") for k, i in enumerate(dict.fromkeys(ids))]
    rows += [(20_000 + k, f"only {k}", "en", 1, "x") for k in range(20)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = plain_manifest(rows)
    checked = manifest.verify_copies(df, manifest.build_manifest(df)).collect()
    assert len(checked) == len(rows)
    for r in checked:
        leaf, subroot, root, path = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.folded_root, r.verified) == (leaf, subroot, root, root, True)
        assert r.proof == digest("".join(left + right for left, right in path))


def test_odd_rows(spark):
    rows = [(1, "a", None, None, None), (1, "a", None, None, None), (2, "a", "en", 1, "x"), (2, "a", "en", 1, "y"),
            (None, "a", "en", 1, "z"), (3, None, None, 0, "")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", leaf string")
    table = manifest.build_manifest(df)
    got = sorted((r.doc_id or 0, r.verified, r.root is None) for r in manifest.verify_copies(df, table).collect())
    assert got == [(0, False, True), (1, True, False), (1, True, False), (2, False, False), (2, True, False), (3, True, False)]
    strange = spark.createDataFrame([(9, "a", None, None, None), (3, "a", None, 0, "")], SCHEMA)
    assert [(r.verified, r.leaf, r.folded_root) for r in manifest.verify_copies(strange, table).collect()] == [(False, None, None)] * 2
    assert manifest.verify_copies(df, manifest.build_manifest(df.limit(0))).filter("verified").count() == 0

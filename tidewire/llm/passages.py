r"""Remove passages that another document already has, byte by byte.

A byte goes if a string of ``min_bytes`` bytes that covers it also starts in a
document with a smaller id. Strings are judged on the input and never cross
documents.

Suffixes of all texts would be too many to sort together, so those that can match
are brought together first. Texts are packed into blocks of a few megabytes. Each
string belongs to the place of its smallest gram, by hash; neighbouring strings
mostly share it, and equal strings have it in the same position. Only grams
that several documents have go on: the text around them is sent to the task that
owns the gram. There, suffixes that begin at the gram are sorted by a merge sort,
and so are the reversed texts before it. Two suffixes are compared by binary search
for their common extension over polynomial prefix hashes. Places with common
extensions on both sides that are long enough together have equal strings. Sorted
neighbours are checked byte by byte; should a hash have collided, the sort is done
again with another base.

Before anything is sent, a block removes repeats among its own documents and sends
what is left, so a passage that a third of all documents share costs one row a block.
Grams of very many documents, such as those at the edge of such a passage, are
split: each string around them goes to a task of its own choice.

Null and empty texts have no bytes. Rows with equal ids do not count against each
other, rows without an id come after all others, and repeated rows each get a result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

MIN_BYTES = 50
GRAM = 16
BLOCK_BYTES = 2 << 20
# Text whose grams make one bucket, which a task takes at a time.
BUCKET_BYTES = 4 << 20
# Documents that share a gram before its strings are dealt out one by one.
COMMON = 20_000
_CHUNK = 1 << 20
_LAST_ID = np.iinfo(np.int64).max
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_TYPE = "ids array<long>, sizes array<long>, texts binary"


class Stretches(NamedTuple):
    """Neighbouring strings with the same gram: the text they cover, and the gram's place in it."""
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    gram: np.ndarray

    def take(self, rows: np.ndarray) -> Stretches:
        return Stretches(*(column[rows] for column in self))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _gathered(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The given pieces of a text, one after another."""
    return text[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


def find_stretches(text: np.ndarray, sizes: np.ndarray, min_bytes: int = MIN_BYTES) -> Stretches:
    """All strings of ``min_bytes`` bytes inside documents of the given sizes, as stretches."""
    width, found, ends = min_bytes - GRAM + 1, [], np.cumsum(sizes)
    for at in range(0, len(text) - min_bytes + 1, _CHUNK):
        part = text[at:at + _CHUNK + min_bytes - 1]
        grams, step = part.astype(np.uint64), 1
        while step < GRAM:
            grams = grams[:-step] * _FACTOR + (grams[step:] ^ (grams[step:] >> np.uint64(31)))
            step *= 2
        grams = _mixed(grams)
        least, step = grams, 1
        while step < width:
            more = min(step, width - step)
            least, step = np.minimum(least[:-more], least[more:]), step + more
        document = np.searchsorted(ends, np.arange(at, at + len(part)), side="right").astype(np.int32)
        inside = document[:len(least)] == document[min_bytes - 1:]
        change = (least[1:] != least[:-1]) | (document[1:len(least)] != document[:len(least) - 1])
        first = np.flatnonzero(inside & np.concatenate(([True], change)))
        last = np.flatnonzero(inside & np.concatenate((change | ~inside[1:], [True])))
        windows = np.lib.stride_tricks.sliding_window_view(grams, width)
        place = first + (windows[first] == least[first][:, None]).argmax(axis=1)
        runs = [(first, np.minimum(last, place), place)]
        # Where a gram repeats, strings beyond its first place have the next one.
        beyond = last > place
        count = last[beyond] - place[beyond]
        rest = np.repeat(place[beyond] + 1 - np.cumsum(count) + count, count) + np.arange(count.sum())
        for k in range(0, len(rest), 1 << 16):
            some = rest[k:k + (1 << 16)]
            runs.append((some, some, some + (windows[some] == least[some][:, None]).argmax(axis=1)))
        for first, last, place in runs:
            found.append((first + at, last - first + min_bytes, place - first, least[first]))
    if not found:
        return Stretches(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64)))
    return Stretches(*map(np.concatenate, zip(*found, strict=True)))


def sort_suffixes(text: np.ndarray, start: np.ndarray, size: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes within each group, and how many bytes each has in common with the one before it.

    ``group`` numbers the groups in ascending order; the first suffix of a group has nothing in common.
    """
    begin = np.searchsorted(group, group)
    members = np.searchsorted(group, group, side="right") - begin
    base = 0x5851F42D4C957F2D
    while True:
        prefix = np.concatenate((np.zeros(1, np.uint64), np.cumprod(np.full(len(text), base, np.uint64))))
        prefix[1:] *= text.astype(np.uint64) + np.uint64(1)
        np.cumsum(prefix, out=prefix)
        back = np.cumprod(np.full(len(text) + 1, pow(base, -1, 1 << 64), np.uint64))  # an empty suffix starts at the end

        def extension(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """Length of the common beginning, by binary search."""
            limit, common = np.minimum(size[a], size[b]), np.zeros(len(a), np.int64)
            a, b = start[a], start[b]
            step = 1 << int(limit.max(initial=0)).bit_length()
            while step := step >> 1:
                longer = np.minimum(common + step, limit)
                same = (prefix[a + longer] - prefix[a]) * back[a] == (prefix[b + longer] - prefix[b]) * back[b]
                common = np.where(same, longer, common)
            return common

        def compared(a: np.ndarray, b: np.ndarray, common: np.ndarray) -> np.ndarray:
            """Negative, zero or positive, as the suffix ``a`` is smaller, equal or greater."""
            end_a, end_b = common == size[a], common == size[b]
            after_a = np.where(end_a, -1, text[np.minimum(start[a] + common, len(text) - 1)].astype(np.int64))
            return after_a - np.where(end_b, -1, text[np.minimum(start[b] + common, len(text) - 1)].astype(np.int64))

        order, width = np.arange(len(start)), 1
        while len(places := np.flatnonzero(members > width)):
            mine, head = order[places], begin[places]
            run, inside = np.divmod(places - head, width)
            other = head + (run ^ 1) * width
            low, high = np.zeros(len(mine), np.int64), np.clip(head + members[places] - other, 0, width)
            while len(going := np.flatnonzero(low < high)):
                middle = (low[going] + high[going]) // 2
                a, b = order[other[going] + middle], mine[going]
                sign = compared(a, b, extension(a, b))
                before = (sign < 0) | (sign == 0) & (run[going] % 2 == 1)
                low[going] = np.where(before, middle + 1, low[going])
                high[going] = np.where(before, high[going], middle)
            order[head + (run & ~1) * width + inside + low] = mine
            width *= 2
        a, b = order[:-1], order[1:]
        common = np.where(group[1:] == group[:-1], extension(a, b), 0)
        if _is_sorted(text, start, size, a, b, common, group[1:] == group[:-1], compared):
            return order, np.concatenate((np.zeros(1, np.int64), common))[:len(order)]
        base = (base * 0x2545F4914F6CDD1D + 2) % (1 << 64) | 1


def _is_sorted(text, start, size, a, b, common, together, compared) -> bool:
    """Whether neighbours in order really have the bytes in common that their hashes say, and no more."""
    pairs = np.flatnonzero(together)
    for k in range(0, len(pairs), 1 << 16):
        some = pairs[k:k + (1 << 16)]
        one, two, length = a[some], b[some], common[some]
        if (_gathered(text, start[one], length) != _gathered(text, start[two], length)).any():
            return False
        sign = compared(one, two, length)
        if ((sign > 0) | (sign == 0) & (length < np.minimum(size[one], size[two]))).any():
            return False
    return True


def _twins(text: np.ndarray, start: np.ndarray, size: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """For each of the adjoining pieces the first one with the same text and anchor."""
    inside = np.arange(len(text)) - np.repeat(start, size)
    power = np.cumprod(np.full(int(size.max()), _FACTOR))
    value = _mixed(np.add.reduceat((text + np.uint64(1)) * power[inside], start)) + (size * 65_536 + anchor).astype(np.uint64)
    _, first, kind = np.unique(value, return_index=True, return_inverse=True)
    first = first[kind]
    other = text[np.minimum(np.repeat(start[first], size) + inside, len(text) - 1)]
    same = ~np.logical_or.reduceat(text != other, start) & (size[first] == size) & (anchor[first] == anchor)
    return np.where(same, first, np.arange(len(start)))


def find_repeats(text: np.ndarray, parts: Stretches, ids: np.ndarray, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last string of each stretch that a smaller id has too, as offsets, and the number of such strings."""
    low, high, count = (np.zeros(len(ids), np.int64) for _ in range(3))
    order = np.lexsort((ids, parts.gram))
    grams, sorted_ids = parts.gram[order], ids[order]
    begin = np.searchsorted(grams, grams)
    end = np.searchsorted(grams, grams, side="right") - 1
    rows = order[sorted_ids[begin] != sorted_ids[end]]  # groups of several ids, each in the order of ids
    if not len(rows):
        return low, high, count
    # Equal stretches are one, that of the smallest id; only different ones need sorting.
    size, anchor = parts.size[rows], parts.anchor[rows]
    twin = _twins(_gathered(text, parts.start[rows], size), np.cumsum(size) - size, size, anchor)
    different = twin == np.arange(len(rows))
    _, group, members = np.unique(parts.gram[rows[different]], return_inverse=True, return_counts=True)
    some = rows[different][members[group] > 1]
    if len(some):
        low[some], high[some], count[some] = _repeats_among(text, parts.take(some), ids[some], min_bytes)
    copies, of = rows[~different], rows[twin[~different]]
    later, last = ids[copies] > ids[of], parts.size[copies] - min_bytes
    low[copies] = np.where(later, 0, low[of])
    high[copies] = np.where(later, last, high[of])
    count[copies] = np.where(later, last + 1, count[of])
    return low, high, count


def _repeats_among(text: np.ndarray, parts: Stretches, ids: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``find_repeats``, for stretches sorted by gram and id."""
    low, high, count = np.full(len(ids), np.iinfo(np.int64).max), np.full(len(ids), -1), np.zeros(len(ids), np.int64)
    size, anchor = parts.size, parts.anchor
    text, start = _gathered(text, parts.start, size), np.cumsum(size) - size
    new = np.concatenate(([True], parts.gram[1:] != parts.gram[:-1]))
    group = np.cumsum(new)
    after, common_after = sort_suffixes(text, start + anchor, size - anchor, group)
    before, common_before = sort_suffixes(text[::-1].copy(), len(text) - start - anchor, anchor, group)
    right, left = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for offset in range(min_bytes - GRAM + 1):  # bytes of a string before the gram
        own = np.flatnonzero((anchor >= offset) & (size - anchor >= min_bytes - offset))
        right[after] = np.cumsum(new | (common_after < min_bytes - offset))
        left[before] = np.cumsum(new | (common_before < offset))
        # The first of equal strings has the smallest id.
        _, first, kind = np.unique(right[own] * (len(ids) + 1) + left[own], return_index=True, return_inverse=True)
        again = own[ids[own] > ids[own[first]][kind]]
        count[again] += 1
        low[again] = np.minimum(low[again], anchor[again] - offset)
        high[again] = np.maximum(high[again], anchor[again] - offset)
    return low, high, count


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 3)


def _unpacked(data: bytes, *kinds: str) -> list[np.ndarray]:
    """Columns of equal length, and bytes after them if the last kind is ``rest``."""
    data = zstandard.decompress(data)
    count, rest = int(np.frombuffer(data, "<i8", 1)[0]), 8
    columns = []
    for kind in kinds:
        if kind == "rest":
            columns.append(np.frombuffer(data, np.uint8, offset=rest))
        else:
            columns.append(np.frombuffer(data, kind, count, rest))
            rest += columns[-1].nbytes
    return columns


def _counted(*columns: np.ndarray) -> bytes:
    return _packed(np.array([len(columns[0])], "<i8"), *columns)


def _rows(*columns: list, names: str) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.binary() if n in ("data", "texts") else pa.int64()) for c, n in
                            zip(columns, names.split(), strict=True)], names=names.split())


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, size = [], [], 0

    def block() -> pa.RecordBatch:
        return pa.record_batch([pa.array([ids], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                                pa.array([zstandard.compress(b"".join(texts), 5)], pa.binary())], names=["ids", "sizes", "texts"])

    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or b""
            if size and size + len(text) > BLOCK_BYTES:
                yield block()
                ids, texts, size = [], [], 0
            ids.append(row)
            texts.append(text)
            size += len(text)
    if ids:
        yield block()


def _read_block(ids: pa.Scalar, sizes: pa.Scalar, texts: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of a block, the size and the id of each document."""
    return (np.frombuffer(zstandard.decompress(texts.as_py()), np.uint8), sizes.values.to_numpy(),
            ids.values.fill_null(_LAST_ID).to_numpy())


def _owner(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.cumsum(sizes), start, side="right")


def _list_grams(bits: int, min_bytes: int):
    """Distinct grams of each block by bucket, with the number of documents that have them."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed in zip(*batch.columns, strict=True):
                text, sizes, _ = _read_block(*packed)
                parts = find_stretches(text, sizes, min_bytes)
                order = np.lexsort((parts.start, parts.gram))
                grams, document = parts.gram[order], _owner(parts.start, sizes)[order]
                new = np.concatenate(([True], (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])))[:len(grams)]
                grams, count = np.unique(grams[new], return_counts=True)
                keys, low = _keys(grams, bits)
                order = np.lexsort((low, keys))
                keys, low, count = keys[order], low[order], count[order]
                edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else np.zeros(1, np.int64)
                data = [_counted(low[a:b], np.minimum(count[a:b], 65_535).astype("<u2")) for a, b in zip(edges, edges[1:], strict=False)]
                yield _rows(keys[edges[:-1]], [block.as_py()] * len(data), data, names="bucket block data")
    return listed


def _keys(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each gram, and 32 further bits that tell it from others there."""
    grams = _mixed(grams * _FACTOR)  # the smallest grams of windows are small numbers
    return ((grams >> np.uint64(32)) >> np.uint64(32 - bits)).astype(np.int64), (grams >> np.uint64(32 - bits)).astype("<u4")


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    rows = ((bucket.as_py(), tuple(x.as_py() for x in rest)) for batch in batches for bucket, *rest in zip(*batch.columns, strict=True))
    return ((bucket, [row for _, row in found]) for bucket, found in groupby(rows, key=lambda row: row[0]))


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block the grams of the bucket that another document has too, and whether very many have them."""
    for bucket, rows in _by_bucket(batches):
        lists = [_unpacked(data, "<u4", "<u2") for _, data in rows]
        grams = np.concatenate([g for g, _ in lists])
        order = np.argsort(grams, kind="stable")
        edges = np.flatnonzero(np.concatenate(([True], grams[order][1:] != grams[order][:-1])))
        total = np.add.reduceat(np.concatenate([n for _, n in lists])[order].astype(np.int64), edges)
        number = np.empty(len(grams), np.int64)
        number[order] = np.repeat(total, np.diff(np.append(edges, len(grams))))
        at, blocks, data = 0, [], []
        for (block, _), (grams, _) in zip(rows, lists, strict=True):
            shared = number[at:at + len(grams)]
            at += len(grams)
            if (shared > 1).any():
                blocks.append(block)
                data.append(_counted(grams[shared > 1], (shared[shared > 1] > COMMON).astype("u1")))
        yield _rows([bucket] * len(data), blocks, data, names="bucket block data")


def _single_strings(text: np.ndarray, parts: Stretches, min_bytes: int) -> Stretches:
    """The strings of the given stretches, each for itself and with its own hash in place of the gram."""
    count = parts.size - min_bytes + 1
    start = np.repeat(parts.start - np.cumsum(count) + count, count) + np.arange(count.sum())
    value = np.zeros(len(start), np.uint64)
    for k in range(min_bytes):
        value = value * _FACTOR + text[start + k] + np.uint64(1)
    return Stretches(start, np.full(len(start), min_bytes), np.zeros(len(start), np.int64), _mixed(value))


def _send_stretches(bits: int, min_bytes: int):
    """Text around shared grams by bucket, and the ranges that are already known to repeat within the block."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed, shared in zip(*batch.columns, strict=True):
                text, sizes, ids = _read_block(*packed)
                parts = find_stretches(text, sizes, min_bytes)
                keys, low = _keys(parts.gram, bits)
                full = (keys << 32) | low
                known = [(bucket["bucket"].as_py(), *_unpacked(bucket["data"].as_py(), "<u4", "u1")) for bucket in shared]
                grams = np.concatenate([np.int64(bucket) << 32 | g for bucket, g, _ in known])
                common = np.concatenate([c for _, _, c in known])[order := np.argsort(grams)]
                place = np.minimum(np.searchsorted(grams[order], full), len(grams) - 1)
                going = grams[order][place] == full
                common = common[place][going] > 0
                parts = parts.take(going)
                if common.any():
                    parts = Stretches(*(np.concatenate(x) for x in zip(parts.take(~common), _single_strings(
                        text, parts.take(common), min_bytes), strict=True)))
                owner = ids[_owner(parts.start, sizes)]
                first, last, count = find_repeats(text, parts, owner, min_bytes)
                known = count > 0
                yield _rows([-1 - block.as_py()], [block.as_py()], [_counted((parts.start + first)[known], (parts.start + last)[known] + min_bytes)],
                            names="bucket block data")
                # Strings that are known to repeat need not be sent if they begin or end a stretch.
                skip = np.where((first == 0) & (count == last + 1), count, 0)
                drop = np.where((skip == 0) & (last == parts.size - min_bytes) & (count == last - first + 1), count, 0)
                parts = Stretches(parts.start + skip, parts.size - skip - drop, parts.anchor - skip, parts.gram)
                left = parts.size >= min_bytes
                parts, owner = parts.take(left), owner[left]
                keys = _keys(parts.gram, bits)[0]
                order = np.lexsort((parts.start, keys))
                parts, keys, owner = parts.take(order), keys[order], owner[order]
                edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else np.zeros(1, np.int64)
                data = []
                for a, b in zip(edges, edges[1:], strict=False):
                    part = parts.take(slice(a, b))
                    data.append(_counted(part.gram, owner[a:b], part.start, part.size.astype("<u2"), part.anchor.astype("<u2"),
                                         _gathered(text, part.start, part.size)))
                yield _rows(keys[edges[:-1]], [block.as_py()] * len(data), data, names="bucket block data")
    return sent


def _repeated_ranges(min_bytes: int):
    """Ranges of each block's text that repeat a string of a smaller id, from the stretches of a bucket."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_bucket(batches):
            if bucket < 0:  # ranges that are known already
                yield _rows(*map(list, zip(*rows, strict=True)), names="block data")
                continue
            lists = [_unpacked(data, "<u8", "<i8", "<i8", "<u2", "<u2", "rest") for _, data in rows]
            gram, owner, start, size, anchor, text = map(np.concatenate, zip(*lists, strict=True))
            size = size.astype(np.int64)
            parts = Stretches(np.cumsum(size) - size, size, anchor.astype(np.int64), gram)
            first, last, count = find_repeats(text, parts, owner, min_bytes)
            at, blocks, data = 0, [], []
            for (block, _), (own, *_) in zip(rows, lists, strict=True):
                here = slice(at, at + len(own))
                found, at = count[here] > 0, at + len(own)
                if found.any():
                    blocks.append(block)
                    data.append(_counted((start[here] + first[here])[found], (start[here] + last[here])[found] + min_bytes))
            yield _rows(blocks, data, names="block data")
    return ranges


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: its spans that go, and the text that stays."""
    for batch in batches:
        for *packed, found in zip(*batch.columns, strict=True):
            text, sizes, _ = _read_block(*packed)
            change = np.zeros(len(text) + 1, np.int32)
            for data in found.as_py() or []:
                start, end = _unpacked(data, "<i8", "<i8")
                np.add.at(change, start, 1)
                np.subtract.at(change, end, 1)
            gone = np.cumsum(change[:-1]) > 0
            spans, kept, at = [], [], 0
            for size in sizes.tolist():
                own = gone[at:at + size]
                edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).view(np.int8)))
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(text[at:at + size][~own].tobytes())
                at += size
            yield pa.record_batch([packed[0].values, pa.array(sizes), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per row: its id, ``n_bytes``, the ``spans`` of bytes that go, and the ``kept`` bytes.

    Ids are integers, and spans count bytes of the UTF-8 text from 0, ends excluded.
    """
    if min_bytes < GRAM:
        raise ValueError(f"strings have at least {GRAM} bytes")
    shared_dir(df.sparkSession)
    rows = df.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    blocks = rows.mapInArrow(_pack_blocks, _BLOCK_TYPE).select(F.monotonically_increasing_id().alias("block"), "*").checkpoint()
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = max(int(total // BUCKET_BYTES).bit_length(), 3)

    def together(frame: DataFrame) -> DataFrame:
        return frame.repartition("bucket").sortWithinPartitions("bucket", "block")

    grams = together(blocks.mapInArrow(_list_grams(bits, min_bytes), "bucket long, block long, data binary"))
    shared = (grams.mapInArrow(_shared_grams, "bucket long, block long, data binary")
              .groupBy("block").agg(F.collect_list(F.struct("bucket", "data")).alias("shared")))
    sent = together(blocks.join(shared, "block").mapInArrow(_send_stretches(bits, min_bytes), "bucket long, block long, data binary"))
    ranges = (sent.mapInArrow(_repeated_ranges(min_bytes), "block long, data binary")
              .groupBy("block").agg(F.collect_list("data").alias("found")))
    found = blocks.join(ranges, "block", "left").select("ids", "sizes", "texts", "found")
    return found.mapInArrow(_cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_col)


def repeat_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per row: how many bytes go, in how many spans, and a digest of those that stay."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return without_repeats(df, id_col, text_col, min_bytes).select(
        id_col, "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Removal of byte strings that an earlier document already has.

A byte goes when it lies in a string of 50 bytes that also starts in a document with a
smaller id.  Every such string has an anchor, the 20 bytes in it with the smallest hash,
so equal strings have equal anchors at equal places.  Only anchors that occur more than
once travel, each with the bytes around it.  Where they meet, the suffixes that start at
equal anchors are merge-sorted.  Two suffixes are compared through their common
extension, found by binary search over prefix hashes, and what counts as equal is then
checked byte by byte.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from horimetro.llm.hashing import blocks, mix, prefix_hashes, span_hashes, text_buffers
from horimetro.sources.store import stage

WINDOW, ANCHOR = 50, 20
_REACH = WINDOW - ANCHOR
# Texts travel in portions of at most so many bytes; a longer text is a portion of its own.
PORTION_BYTES, BLOCK_BYTES = 1 << 21, 1 << 18
# An anchor with more different surroundings than this is dealt out by whole strings instead.
FREQUENT = 4096
_POSTED = "target int, portion long, marks boolean, data binary"
_SCHEMA = pa.schema([("target", pa.int32()), ("portion", pa.int64()), ("marks", pa.bool_()), ("data", pa.binary())])


def _row(target: int, portion: int, marks: bool, arrays: list[np.ndarray], data: bytes = b"") -> dict:
    """One row of equally long arrays and bytes, compressed; high bytes that are mostly empty stand together."""
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes() for a in arrays]
    whole = b"".join([*planes, data])
    packed = struct.pack("<QQ", len(arrays[0]), len(whole)) + pa.compress(whole, "zstd", asbytes=True)
    return {"target": int(target), "portion": int(portion), "marks": marks, "data": packed}


def _read(packed: bytes, *types: type) -> tuple:
    """The arrays and the bytes that :func:`_row` was given."""
    n, size = struct.unpack_from("<QQ", packed)
    whole = pa.decompress(packed[16:], size, "zstd", asbytes=True)
    at, out = 0, []
    for kind in types:
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(whole, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += n * width
    return *out, whole[at:]


def _write(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass
class Runs:
    """Runs of strings that share an anchor: the first string's start, their number, the anchor's
    place and hash, the document, and the hash of all their bytes."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    doc: np.ndarray
    whole: np.ndarray

    def take(self, rows: np.ndarray) -> Runs:
        return Runs(*(x[rows] for x in self.columns()))

    def columns(self) -> list[np.ndarray]:
        return [self.start, self.count, self.anchor, self.key, self.doc, self.whole]

    @staticmethod
    def join(parts: list[Runs]) -> Runs:
        return Runs(*(np.concatenate(x) for x in zip(*(p.columns() for p in parts), strict=True)))


def anchored_runs(prefix: np.ndarray, offsets: np.ndarray) -> Runs:
    """All strings of ``WINDOW`` bytes within the texts that ``offsets`` delimit, by anchor."""
    n = len(prefix) - 1
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return Runs(none, none, none, np.zeros(0, np.uint64), none, np.zeros(0, np.uint64))
    at = np.arange(n - ANCHOR + 1)
    hashes = mix(span_hashes(prefix, at, at + ANCHOR))
    # Smallest hash first, then the leftmost place.
    least, span = (hashes >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), 1
    while 2 * span <= _REACH + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = _REACH + 1 - span
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = doc[: len(anchor)] == doc[WINDOW - 1 :]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    whole = mix(span_hashes(prefix, start, ends + WINDOW - 1) + (anchor[start] - start).astype(np.uint64))
    # Anchors have small hashes, so these are mixed once more to spread evenly over the tasks.
    return Runs(start, ends - start, anchor[start], mix(hashes[anchor[start]]), doc[start], whole)


def _portion_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """The runs of a portion, hashed in smaller blocks of texts."""
    parts = []
    for a, b in blocks(offsets, BLOCK_BYTES):
        runs = anchored_runs(prefix_hashes(data[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a])
        parts.append(Runs(runs.start + offsets[a], runs.count, runs.anchor + offsets[a], runs.key, runs.doc + a, runs.whole))
    return Runs.join(parts)


def _first_copies(runs: Runs, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of runs with equal bytes, which one comes from the smallest id, and which have a smaller one.

    Further copies with that smallest id share its fate: their first place, own place and number of strings.
    """
    whole, owner = runs.whole, ids[runs.doc]
    order = np.lexsort((owner, whole, runs.count))
    same = np.zeros(len(order), bool)
    same[1:] = (whole[order][1:] == whole[order][:-1]) & (runs.count[order][1:] == runs.count[order][:-1])
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    first, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    first[order] = ~same
    later[order] = owner[order] > owner[order][head]
    again = np.flatnonzero(same & (owner[order] == owner[order][head]))
    pairs = (runs.start[order[head[again]]], runs.start[order[again]], runs.count[order[again]])
    return first, later, np.stack(pairs, axis=1).astype(np.uint32)


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` agree, up to ``most``, by binary search over hashes."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        same = span_hashes(prefix, a, a + mid) == span_hashes(prefix, b, b + mid)
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, at: np.ndarray, size: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of the suffixes ``data[at : at + size]`` within each ``group``; groups ascend already.

    A merge sort of all groups at once.  In each round every suffix finds its place in
    the neighbouring half by binary search, each step one comparison.
    """

    def before(x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        most = np.minimum(size[x], size[y])
        same = common_extension(prefix, at[x], at[y], most)
        ended = same == most
        last = len(data) - 1
        left, right = data[np.minimum(at[x] + same, last)], data[np.minimum(at[y] + same, last)]
        return np.where(ended, (size[x] < size[y]) | (ties & (size[x] == size[y])), left < right)

    order = np.arange(len(at))
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(at) else np.zeros(1, np.int64)
    begin, stop = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
    width = 1
    while len(at) and (stop - begin).max() > width:
        live = np.flatnonzero(stop - begin > width)
        half = (live - begin[live]) // width
        left = half % 2 == 0
        other = begin[live] + np.where(left, half + 1, half - 1) * width
        low = np.minimum(other, stop[live])
        first, high = low.copy(), np.minimum(other + width, stop[live])
        while (low < high).any():
            open_ = np.flatnonzero(low < high)
            mid = (low[open_] + high[open_]) // 2
            # Equal suffixes keep their order: those of the left half come first.
            earlier = before(order[mid], order[live[open_]], ~left[open_])
            low[open_] = np.where(earlier, mid + 1, low[open_])
            high[open_] = np.where(earlier, high[open_], mid)
        own = live - (begin[live] + half * width)
        base = begin[live] + (half - half % 2) * width
        merged = order.copy()
        merged[base + own + low - first] = order[live]
        order, width = merged, 2 * width
    return order


def covered_strings(data: np.ndarray, runs: Runs, ids: np.ndarray) -> np.ndarray:
    """For each run a bit for every string of it that a run of a smaller id also has.

    ``runs`` are places in ``data``, ordered by key; bit ``i`` is the string ``i`` bytes after the start.
    """
    prefix = prefix_hashes(data)
    size = runs.start + runs.count - 1 + WINDOW - runs.anchor
    order = sort_suffixes(data, prefix, runs.anchor, size, runs.key)
    start, count, anchor, key, size, owner = (x[order] for x in (runs.start, runs.count, runs.anchor, runs.key, size, ids))
    shared = np.zeros(len(order), np.int64)
    shared[1:] = common_extension(prefix, anchor[1:], anchor[:-1], np.minimum(size[1:], size[:-1])) * (key[1:] == key[:-1])
    bits = np.zeros(len(order), np.uint32)
    left = anchor - start
    for back in range(_REACH + 1):  # strings that start so many bytes before their anchor
        block = np.cumsum(shared < WINDOW - back)
        rows = np.flatnonzero((left >= back) & (left - back < count))
        if len(rows) < 2:
            continue
        before = span_hashes(prefix, anchor[rows] - back, anchor[rows])
        by = np.lexsort((owner[rows], before, block[rows]))
        rows, before = rows[by], before[by]
        same = np.zeros(len(rows), bool)
        same[1:] = (before[1:] == before[:-1]) & (block[rows][1:] == block[rows][:-1])
        head = rows[np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))]
        hit = owner[head] < owner[rows]
        rows, head = rows[hit], head[hit]
        for a in range(0, len(rows), 1 << 16):
            x, y = (r[a : a + (1 << 16), None] for r in (rows, head))
            reach = np.arange(-back, WINDOW - back)
            if (data[anchor[x] + reach] != data[anchor[y] + reach]).any():
                raise ArithmeticError("two different strings have one hash; change the hash's seed")
        bits[rows] |= np.uint32(1) << (left[rows] - back).astype(np.uint32)
    out = np.zeros(len(order), np.uint32)
    out[order] = bits
    return out


def _targets(keys: np.ndarray, targets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(targets) >> np.uint64(32)).astype(np.int64)


def _by_target(keys: np.ndarray, targets: int) -> Iterator[tuple[int, slice]]:
    """Slices of ascending ``keys`` for each task."""
    edges = np.searchsorted(_targets(keys, targets), np.arange(targets + 1))
    return ((int(t), slice(edges[t], edges[t + 1])) for t in np.flatnonzero(np.diff(edges)))


def _open(rows: bytes, id_column: str, text: str) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    table = pa.ipc.open_stream(rows).read_all().combine_chunks()
    data, offsets = text_buffers(table[text])
    ids = table[id_column].to_numpy().astype(np.int64)
    return table, ids, data[offsets[0] : offsets[-1]], offsets - offsets[0]


def without_repeats(docs: DataFrame, id_column: str, text: str = "text", as_text: bool = False) -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Strings are compared within the input as it is, never across two texts, and also
    where they overlap.  The document with the smallest id keeps its copy; rows with
    equal ids don't remove from each other.  Null texts count as empty.  The text
    column itself stays unchanged.  With ``as_text``, ``kept`` is the text that the
    bytes make; what is left of characters that were cut through goes too.
    """
    spark = docs.sparkSession
    targets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            _, offsets = text_buffers(batch.column(batch.schema.get_field_index(text)))
            for a, b in blocks(offsets, PORTION_BYTES):
                portion = TaskContext.get().partitionId() << 32 | number
                number += 1
                yield pa.RecordBatch.from_pydict({"portion": [portion], "rows": [_write(batch.slice(a, b - a))]})

    portions = stage(docs.mapInArrow(pack, "portion long, rows binary"), "text-portions")

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                _, ids, data, offsets = _open(rows, id_column, text)
                runs = _portion_runs(data, offsets)
                keys, counts = np.unique(runs.key[_first_copies(runs, ids)[0]], return_counts=True)
                counts = np.minimum(counts, 65535).astype(np.uint16)
                got = [_row(t, portion, False, [np.diff(keys[s], prepend=np.uint64(0)), counts[s]]) for t, s in _by_target(keys, targets)]
                if got:
                    yield pa.RecordBatch.from_pylist(got, _SCHEMA)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Returns to each portion its anchors that have several surroundings, and whether they are frequent."""
        posted = []
        for batch in batches:
            for portion, data in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
                steps, counts, _ = _read(data, np.uint64, np.uint16)
                posted.append((portion, np.cumsum(steps, dtype=np.uint64), counts))
        if not posted:
            return
        keys = np.concatenate([k for _, k, _ in posted])
        order = np.argsort(keys, kind="stable")
        edges = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
        total = np.add.reduceat(np.concatenate([c for _, _, c in posted])[order].astype(np.int64), edges)
        repeated, total = keys[order][edges][total > 1], total[total > 1]
        for portion, own, _ in posted:
            at = np.minimum(np.searchsorted(repeated, own), max(len(repeated) - 1, 0))
            hit = repeated[at] == own if len(repeated) else np.zeros(len(own), bool)
            if hit.any():
                frequent = (total[at[hit]] > FREQUENT).astype(np.uint8)
                row = _row(0, portion, False, [np.diff(own[hit], prepend=np.uint64(0)), frequent])
                yield pa.RecordBatch.from_pylist([row], _SCHEMA)

    repeated = portions.mapInArrow(post, _POSTED).repartitionById(targets, F.col("target")).mapInArrow(count, _POSTED)

    def send(texts: pa.Table, shared: pa.Table) -> pa.Table:
        """Sends each repeated anchor's runs to meet their equals; what the portion itself decides is marked."""
        portion = texts["portion"][0].as_py()
        _, ids, data, offsets = _open(texts["rows"][0].as_py(), id_column, text)
        runs = _portion_runs(data, offsets)
        keys, frequent = np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        for got in shared["data"].to_pylist():
            steps, flags, _ = _read(got, np.uint64, np.uint8)
            keys, frequent = np.append(keys, np.cumsum(steps, dtype=np.uint64)), np.append(frequent, flags)
        order = np.argsort(keys)
        keys, frequent = keys[order], frequent[order]
        at = np.minimum(np.searchsorted(keys, runs.key), max(len(keys) - 1, 0))
        known = keys[at] == runs.key if len(keys) else np.zeros(len(runs.key), bool)
        often = known & (frequent[at] > 0) if len(keys) else known
        first, later, copies = _first_copies(runs, ids)
        marks, strings = [(runs.start[later], runs.count[later])], copies[:0]
        moved = runs.take(first & known & ~often)
        if often.any():
            # Each string of a frequent anchor goes where the string's own hash says.
            some = runs.take(first & often)
            start = np.repeat(some.start, some.count) + np.arange(some.count.sum()) - np.repeat(np.cumsum(some.count) - some.count, some.count)
            own = mix(span_hashes(prefix_hashes(data), start, start + WINDOW))
            alone = Runs(start, np.ones(len(start), np.int64), start, own, np.repeat(some.doc, some.count), own)
            first, later, strings = _first_copies(alone, ids)
            marks.append((start[later], alone.count[later]))
            alone = alone.take(first)
            moved = Runs.join([moved, alone])
        moved = moved.take(np.argsort(moved.key, kind="stable"))
        start, number = (np.concatenate(m) for m in zip(*marks, strict=True))
        bits = ((np.uint64(1) << number.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
        rows = [_row(portion % targets, portion, True, [start.astype(np.uint32), bits], struct.pack("<Q", len(strings)) + strings.tobytes() + copies.tobytes())]
        size = moved.count + WINDOW - 1
        for t, s in _by_target(moved.key, targets):
            length = size[s]
            places = np.arange(length.sum()) + np.repeat(moved.start[s] - np.cumsum(length) + length, length)
            arrays = [
                moved.key[s],
                ids[moved.doc[s]],
                moved.start[s].astype(np.uint32),
                moved.count[s].astype(np.uint8),
                (moved.anchor[s] - moved.start[s]).astype(np.uint8),
            ]
            rows.append(_row(t, portion, False, arrays, data[places].tobytes()))
        return pa.Table.from_pylist(rows, _SCHEMA)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got, origin = [], []
        for batch in batches:
            yield batch.filter(batch.column(2))
            for row in batch.filter(pc.invert(batch.column(2))).to_pylist():
                got.append(_read(row["data"], np.uint64, np.int64, np.uint32, np.uint8, np.uint8))
                origin.append(row["portion"])
        if not got:
            return
        keys, ids, places, number, left = (np.concatenate(x) for x in list(zip(*got, strict=True))[:5])
        data = np.frombuffer(b"".join(g[5] for g in got), np.uint8)
        got = [len(g[0]) for g in got]
        portion = np.repeat(np.arange(len(got)), got)
        number, left = number.astype(np.int64), left.astype(np.int64)
        size = number + WINDOW - 1
        start = np.cumsum(size) - size
        order = np.argsort(keys, kind="stable")
        bits = np.zeros(len(order), np.uint32)
        # Anchors are compared in blocks that end between two of them.
        total = np.concatenate([[0], np.cumsum(size[order])])
        edges = np.append(np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]])), len(order))
        for a, b in blocks(total[edges], BLOCK_BYTES):
            rows = order[edges[a] : edges[b]]
            ends = np.cumsum(size[rows])
            own = ends - size[rows]
            some = data[np.arange(ends[-1]) + np.repeat(start[rows] - own, size[rows])]
            runs = Runs(own, number[rows], own + left[rows], keys[rows], rows, keys[rows])
            bits[rows] = covered_strings(some, runs, ids[rows])
        for i in range(len(got)):
            hit = slice(*np.searchsorted(portion, [i, i + 1]))
            some = bits[hit] > 0
            if some.any():
                row = _row(0, origin[i], True, [places[hit][some], bits[hit][some]])
                yield pa.RecordBatch.from_pylist([row], _SCHEMA)

    texts = portions.groupBy("portion")
    marks = (
        texts.cogroup(repeated.groupBy("portion"))
        .applyInArrow(send, _POSTED)
        .repartitionById(targets, F.col("target"))
        .mapInArrow(meet, _POSTED)
    )
    out = StructType([*docs.schema.fields])
    for name in ("n_bytes", "n_removed", "n_spans"):
        out = out.add(name, LongType())
    out = out.add("kept", StringType() if as_text else BinaryType())

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        table, _, data, offsets = _open(texts["rows"][0].as_py(), id_column, text)
        found, copies = np.zeros(len(data) + 1, bool), []  # where strings start that go
        for got in marks["data"].to_pylist():
            start, bits, more = _read(got, np.uint32, np.uint32)
            for bit in range(_REACH + 1):
                found[start[bits >> np.uint32(bit) & np.uint32(1) > 0].astype(np.int64) + bit] = True
            if more:
                pairs = np.frombuffer(more, np.uint32, offset=8).reshape(-1, 3).astype(np.int64)
                copies = np.split(pairs, [struct.unpack_from("<Q", more)[0]])
        for pairs in copies:  # single strings first, then the runs that hold them
            within = np.arange(pairs[:, 2].sum()) - np.repeat(np.cumsum(pairs[:, 2]) - pairs[:, 2], pairs[:, 2])
            first, own = (np.repeat(pairs[:, i], pairs[:, 2]) + within for i in (0, 1))
            found[own[found[first]]] = True
        gone = np.cumsum(found[: len(data)], dtype=np.int32)
        gone[WINDOW:] -= gone[:-WINDOW].copy()
        gone = gone > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
        sums = [np.concatenate([[0], np.cumsum(x, dtype=np.int32)]).astype(np.int32)[offsets].astype(np.int64) for x in (gone, opens)]
        left = offsets - sums[0]
        whole = data[~gone].tobytes()
        kept = [whole[a:b] for a, b in zip(left[:-1], left[1:], strict=True)]
        added = {
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(sums[0]),
            "n_spans": np.diff(sums[1]),
            "kept": pa.array([b.decode("utf-8", "ignore") for b in kept], pa.string()) if as_text else pa.array(kept, pa.binary()),
        }
        for name, values in added.items():
            table = table.append_column(name, pa.array(values))
        return table

    return texts.cogroup(marks.groupBy("portion")).applyInArrow(cut, out)

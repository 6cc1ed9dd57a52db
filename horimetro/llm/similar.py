"""Groups of near-duplicate texts: an exact similarity join on word n-grams.

Two texts link when their sets of word n-grams have a Jaccard similarity of at least
the threshold.  All n-grams are ordered from the rarest to the most frequent.  Texts
that link then share one of their first few n-grams, so only those are joined.
Length, position and suffix bounds drop most candidates, and what is left is compared
once.  Within a group, texts that are already connected need no further comparison,
so a large group of near copies costs few comparisons and never all its pairs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro.llm.components import connected_components
from horimetro.llm.hashing import blocks, set_digests, shingle_sets, text_buffers
from horimetro.sources.store import stage

# Texts are counted in portions of at most so many bytes and rows.
PORTION_BYTES, PORTION_ROWS = 1 << 21, 50_000
# Most n-grams that one side of a comparison task holds; larger groups are dealt over more tasks.
BLOCK_GRAMS = 1 << 20
_PARTS = 32
_POSTED = "target int, portion long, ids binary, owners binary, sizes binary, digests binary, grams binary"


def pack(grams: np.ndarray, *more: np.ndarray) -> bytes:
    """Ascending 48-bit values as differences, byte by byte, so that the empty high bytes compress."""
    steps = np.diff(grams, prepend=np.uint64(0))
    return pa.compress(b"".join(a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in (steps, *more)), "zstd", asbytes=True) + struct.pack("<Q", len(grams))


def unpack(data: bytes, *types: type) -> list[np.ndarray]:
    """The arrays that :func:`pack` was given; ``types`` are those after the first."""
    widths = [8, *(np.dtype(t).itemsize for t in types)]
    n, at, out = struct.unpack("<Q", data[-8:])[0], 0, []
    data = pa.decompress(data[:-8], n * sum(widths), "zstd", asbytes=True)
    for width, kind in zip(widths, (np.uint64, *types), strict=True):
        planes = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += n * width
    out[0] = np.cumsum(out[0], dtype=np.uint64)
    return out


def packed_set(grams: np.ndarray) -> bytes:
    """48-bit values in their order, six bytes each."""
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpacked_set(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<i8").ravel()


def required_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Fewest n-grams that a set of ``size`` must share with any set that it links to."""
    return -(-size * percent // 100)


def _portions(words: int, targets: int):
    """Reads texts and posts each portion's n-grams by range, with the portion's documents."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("target", pa.int32()), ("portion", pa.int64()), *((n, pa.binary()) for n in ("ids", "owners", "sizes", "digests", "grams"))])
        number = 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            data, offsets = text_buffers(batch.column(1))
            for a, b in [(x, min(x + PORTION_ROWS, b)) for a, b in blocks(offsets, PORTION_BYTES) for x in range(a, b, PORTION_ROWS)]:
                portion = TaskContext.get().partitionId() << 32 | number
                number += 1
                hashes, sizes, digests = [], [], []
                for c, d in blocks(offsets[a : b + 1]):
                    got, ends = shingle_sets(data, offsets[a + c : a + d + 1], words)
                    digests.append(np.stack(set_digests(data, offsets[a + c : a + d + 1], got, ends, words), 1))
                    hashes.append(got >> np.uint64(16))
                    sizes.append(np.diff(ends))
                grams, size = np.concatenate(hashes), np.concatenate(sizes)
                # Texts with equal sets are posted once.
                row = np.repeat(np.arange(b - a), size)
                digest = np.concatenate(digests)
                _, first, owner = np.unique(digest, axis=0, return_index=True, return_inverse=True)
                owner = owner.ravel()
                # A text with a single n-gram links only to its equals, which the digests tell.
                kept = ((first[owner] == np.arange(b - a)) & (size > 1))[row]
                order = np.argsort(grams[kept], kind="stable")
                grams, owners = grams[kept][order], owner[row[kept][order]].astype(np.uint16)
                rows = [
                    {"target": portion % targets, "portion": portion, "ids": ids[a:b].tobytes(), "owners": owner.astype(np.int32).tobytes(), "sizes": size.astype(np.int32).tobytes(), "digests": digest.tobytes()}
                ]
                target = (grams * np.uint64(targets) >> np.uint64(48)).astype(np.int64)
                edges = np.searchsorted(target, np.arange(targets + 1))
                for t in np.flatnonzero(np.diff(edges)):
                    s = slice(edges[t], edges[t + 1])
                    rows.append({"target": int(t), "portion": portion, "grams": pack(grams[s], owners[s])})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return post


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the sets that hold each n-gram and returns those in more than one to their portions."""
    posted: list[tuple[int, np.ndarray, np.ndarray]] = []
    schema = None
    for batch in batches:
        schema = batch.schema
        about = batch.filter(batch.column(2).is_valid())
        if about.num_rows:
            yield about
        for portion, data in zip(batch.column(1).to_pylist(), batch.column(6).to_pylist(), strict=True):
            if data is not None:
                posted.append((portion, *unpack(data, np.uint16)))
    if not posted:
        return
    every = np.sort(np.concatenate([g for _, g, _ in posted]))
    edges = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1], [True]]))
    sizes = np.diff(edges)
    repeated, sizes = every[edges[:-1]][sizes > 1], sizes[sizes > 1]
    del every
    for portion, grams, owners in posted:
        if not len(repeated):
            break
        at = np.minimum(np.searchsorted(repeated, grams), len(repeated) - 1)
        shared = repeated[at] == grams
        if shared.any():
            counts = sizes[at[shared]].astype(np.uint32)
            row = {"target": 0, "portion": portion, "grams": pack(grams[shared], owners[shared], counts)}
            yield pa.RecordBatch.from_pylist([row], schema)


def _sets(percent: int):
    """Puts a portion's documents and their shared n-grams together again, rarest first."""

    def join(table: pa.Table) -> pa.Table:
        about = table.filter(table["ids"].is_valid()).to_pylist()[0]
        kinds = {"ids": np.int64, "owners": np.int32, "sizes": np.int32, "digests": np.int64}
        ids, owner, size, digest = (np.frombuffer(about[k], t) for k, t in kinds.items())
        parts = [unpack(g, np.uint16, np.uint32) for g in table["grams"].to_pylist() if g is not None]
        n = int(owner.max()) + 1
        least = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(least, owner, ids)
        set_size = np.zeros(n, np.int64)
        set_size[owner] = size
        grams, owners, counts = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(0, np.uint32))
        shared = np.bincount(owners, minlength=n)
        able = (shared >= required_overlap(set_size, percent)) & (set_size > 0)
        kept = able[owners]
        grams, owners, counts = grams[kept], owners[kept], counts[kept]
        order = np.lexsort((grams, counts, owners))
        ends = np.searchsorted(owners[order], np.arange(n + 1))
        ranked = grams[order]
        # A text without words stays alone even if another such text is near.
        rep = np.where(size > 0, least[owner], ids)
        first = (rep == ids) & (size > 0)
        # Repeated ids have one row with the set, so no group sees a set twice.
        seen = np.zeros(n, bool)
        sets, prefixes = [], []
        for i, o in enumerate(owner):
            mine = ranked[ends[o] : ends[o + 1]] if first[i] and able[o] and not seen[o] else None
            seen[o] |= first[i]
            sets.append(None if mine is None else packed_set(mine))
            # The n-grams that no other text has come first in the order and can't be shared.
            rare = 0 if mine is None else len(mine) - required_overlap(int(size[i]), percent) + 1
            prefixes.append(None if mine is None else mine[:rare].astype(np.int64))
        keys = np.where(first[:, None], digest.reshape(-1, 2), 0)
        return pa.table(
            {
                "id": ids,
                "n_shingles": size.astype(np.int64),
                "copy_of": rep,
                "s1": pa.array(keys[:, 0], mask=~first),
                "s2": pa.array(keys[:, 1], mask=~first),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "grams": pa.array(sets, pa.binary()),
            }
        )

    return join


class _Linked:
    """Which rows of one task are connected so far."""

    def __init__(self, n: int):
        self.group = np.arange(n)

    def join(self, a: int, b: int) -> None:
        self.group[self.group == self.group[b]] = self.group[a]


def linked_pairs(sizes: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough linked pairs to connect every two rows that links connect.

    ``sets`` hold each row's shared n-grams, rarest first; ``sizes`` also count those
    that no other row has.  With both sides 0 and 1 present, only pairs across count.
    """
    order = np.argsort(sizes, kind="stable")
    connected, across = _Linked(len(sizes)), len(np.unique(sides)) > 1
    own = sizes - np.array([len(s) for s in sets])  # unshared n-grams come first in the order
    prefix = np.maximum(sizes - required_overlap(sizes, percent) + 1 - own, 0)
    sorted_sets = [np.sort(s) for s in sets]
    # How many n-grams of each row fall in each of several ranges: the suffix bound.
    spread = np.zeros((len(sizes), _PARTS), np.int64)
    for i, s in enumerate(sets):
        spread[i] = np.bincount((s >> 43).astype(np.int64), minlength=_PARTS)
    posted: dict[int, list[tuple[int, int]]] = {}
    pairs = []
    for x in order:
        seen: dict[int, int] = {}
        for place, gram in enumerate(sets[x][: prefix[x]].tolist()):
            for y, other in posted.get(gram, ()):
                if y not in seen:  # the first shared n-gram bounds the overlap by what follows it
                    seen[y] = 1 + min(len(sets[x]) - place - 1, len(sets[y]) - other - 1)
            posted.setdefault(gram, []).append((x, place))
        if not seen:
            continue
        near, most = np.fromiter(seen, np.int64), np.fromiter(seen.values(), np.int64)
        needed = -(-(sizes[x] + sizes[near]) * percent // (100 + percent))
        keep = (100 * sizes[near] >= percent * sizes[x]) & (most >= needed)
        keep &= connected.group[near] != connected.group[x]
        if across:
            keep &= sides[near] != sides[x]
        near, needed = near[keep], needed[keep]
        overlap = np.minimum(spread[near], spread[x]).sum(axis=1)
        near, overlap = near[overlap >= needed], overlap[overlap >= needed]
        for y in near[np.argsort(-overlap / (sizes[near] + sizes[x] - overlap), kind="stable")]:
            if connected.group[x] == connected.group[y]:
                continue
            a, b = sorted((sorted_sets[x], sorted_sets[y]), key=len)
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            both = int((b[at] == a).sum())
            if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                connected.join(x, y)
                pairs.append((int(x), int(y)))
    return pairs


def similar_groups(docs: DataFrame, id_column: str, text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Near-duplicate group of every document: the id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach.  Words are runs without
    ASCII white space, A-Z lower-cased.  A text with fewer than ``words`` words has its
    whole word sequence as its one n-gram; null texts and texts without words have none
    and link to nothing.  Ids are whole numbers; rows with equal ids are each kept.
    """
    targets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    portions = docs.select(F.col(id_column).cast("long"), text).mapInArrow(_portions(words, targets), _POSTED)
    counted = portions.repartitionById(targets, F.col("target")).mapInArrow(_count, _POSTED)
    rows = "id long, n_shingles long, copy_of long, s1 long, s2 long, prefix array<long>, grams binary"
    found = stage(counted.groupBy("portion").applyInArrow(_sets(percent), rows), "shingle-sets")
    # Texts of different portions with equal sets count as one from here on.
    sets = found.where("grams is not null")
    keyed = found.where("s1 is not null and (grams is not null or n_shingles = 1)").select("id", "s1", "s2")
    first = keyed.groupBy("s1", "s2").agg(F.min("id").alias("first"))
    copies = stage(keyed.join(first, ["s1", "s2"]).select(F.col("id").alias("a"), F.col("first").alias("b")), "equal-sets")
    links = _links(sets, copies.where("a = b").select(F.col("a").alias("id")), percent).union(copies.where("a <> b"))
    groups = stage(connected_components(links), "similar-groups")
    rep = groups.select(F.col("id").alias("copy_of"), "component")
    return found.join(rep, "copy_of", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "copy_of").alias("component_id")
    )


def _links(sets: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Links among the ``distinct`` ones of ``sets``, enough to connect each group.

    Whole sets move only once they have a candidate.
    """
    prefixes = sets.select("id", "prefix").join(distinct, "id", "left_semi")
    posted = stage(prefixes.select("id", F.explode("prefix").alias("gram")), "rare-prefixes")
    least = posted.groupBy("gram").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = connected_components(posted.join(least, "gram").select(F.col("id").alias("a"), "b"))
    # Written first, so that Spark knows its size and, while it is small, leaves the sets where they are.
    near = stage(near, "candidate-groups")
    rows = stage(sets.drop("prefix", "s1", "s2", "copy_of").join(near, "id"), "candidate-groups")
    blocks_of = rows.groupBy("component").agg(F.ceil(F.sum(F.length("grams")) / (6 * BLOCK_GRAMS)).cast("int").alias("blocks"))
    # A group that one task can't hold is dealt into blocks, and every two blocks meet in one task.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, "block").alias("i"), F.greatest(o, "block").alias("j")))
    dealt = rows.join(blocks_of, "component").withColumn("block", block).withColumn("pair", F.explode(others))

    def compare(table: pa.Table) -> pa.Table:
        ids, sizes = table["id"].to_numpy(), table["n_shingles"].to_numpy()
        pair = table["pair"][0].as_py()
        sides = (table["block"].to_numpy() != pair["i"]).astype(int)
        found = linked_pairs(sizes, [unpacked_set(g) for g in table["grams"].to_pylist()], sides, percent)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(ids[list(a)], pa.int64()), "b": pa.array(ids[list(b)], pa.int64())})

    return dealt.groupBy("component", "pair").applyInArrow(compare, "a long, b long")

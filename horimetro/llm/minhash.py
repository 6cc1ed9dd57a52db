"""Near-duplicate groups by MinHash with tensored banding.

Ordinary banding needs new minhashes for every table.  Here two small collections of keys
are made, each key from a few minhashes, and every pair of a key of the first with a key of
the second is the key of one table.  So twice ``KEYS`` short keys serve ``KEYS ** 2`` tables,
and the number of minhashes is about the square root of what the tables would need alone.
Texts that meet in a table are candidates; a link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horimetro.llm.components import connected_components
from horimetro.llm.hashing import blocks, mix, set_digests, shingle_sets, text_buffers
from horimetro.sources.store import stage

# Keys in each collection, and minhashes in each key.  Two texts with a similarity of 0.85 miss
# each other in all tables once in about 46,000 times, at 0.9 once in a million.
KEYS, ROWS = 12, 3
_HASHES = 2 * KEYS * ROWS
_SEEDS = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64)).reshape(2, _HASHES)
# Two bits of each minhash are kept, a third of them in each of three numbers.
_PARTS = 3
# Candidates that differ in more of these bit pairs are not compared.  A pair at the threshold
# of 0.85 differs in 8 on average and exceeds this once in about 100,000 times.
MOST_DIFFERENT = 21
# Numbers of 64 bits that hold the parity bits of a set.
PARITY_WORDS = 8
_SKETCH = "n_shingles long, s1 long, s2 long, keys array<long>, bits array<long>"
_EVEN = 0x5555555555555555


def minhash_sketch(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of both collections (even in the first, odd in the second) and two bits a minhash."""
    filled = np.flatnonzero(np.diff(ends))
    least = np.zeros((len(ends) - 1, _HASHES), np.uint64)
    for k in range(_HASHES if len(filled) else 0):
        least[filled, k] = np.minimum.reduceat(hashes * (_SEEDS[0, k] | np.uint64(1)) + _SEEDS[1, k], ends[:-1][filled])
    least = mix(least)
    keys = np.zeros((len(least), 2 * KEYS), np.uint64)
    for r in range(ROWS):
        keys = mix(keys * np.uint64(0x100000001B3) + least[:, r::ROWS])
    place = np.arange(2 * KEYS, dtype=np.uint64)
    keys = mix(keys + place) & ~np.uint64(1) | place % np.uint64(2)
    pairs = (least & np.uint64(3)).reshape(len(least), _PARTS, -1)
    bits = (pairs << (2 * np.arange(pairs.shape[2], dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
    return keys, bits


def parity_bits(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` numbers a set; each bit tells if an odd count of its n-grams falls on it.

    An n-gram of both sets cancels out, so two sets differ in at least as many n-grams as in bits.
    """
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    place = (mix(hashes) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    words = np.zeros((len(ends) - 1) * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(words, owner * PARITY_WORDS + place // 64, np.uint64(1) << (place % 64).astype(np.uint64))
    return words.reshape(-1, PARITY_WORDS)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1] or 1, dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1).view(np.int64)))


def _each_block(words: int, make):
    """Runs ``make`` on the shingle sets of each block of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for a, b in blocks(offsets):
                part = offsets[a : b + 1]
                yield make(batch.column(0).slice(a, b - a), data, part, *shingle_sets(data, part, words))

    return run


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(ids, data, offsets, hashes, ends):
        keys, bits = minhash_sketch(hashes, ends)
        s1, s2 = set_digests(data, offsets, hashes, ends, words)
        columns = [ids, pa.array(np.diff(ends)), pa.array(s1.view(np.int64)), pa.array(s2.view(np.int64)), _lists(keys), _lists(bits)]
        return pa.record_batch(columns, ["id", "n_shingles", "s1", "s2", "keys", "bits"])

    return docs.mapInArrow(_each_block(words, sketch), f"id long, {_SKETCH}")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def whole(ids, data, offsets, hashes, ends):
        grams = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(hashes.view(np.int64)))
        return pa.record_batch([ids, grams, _lists(parity_bits(hashes, ends))], ["id", "grams", "parity"])

    return docs.mapInArrow(_each_block(words, whole), "id long, grams array<long>, parity array<long>")


def tables(sets: DataFrame) -> DataFrame:
    """Every table that a text shares with another one: ``key`` and ``id``.

    A table's key needs one key of each collection, so texts that share none of either
    collection drop out before any pair of keys is made.
    """
    posted = sets.select("id", F.explode("keys").alias("half"))
    shared = posted.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    mine = posted.join(shared, "half").groupBy("id").agg(F.collect_list("half").alias("halves"))
    first = F.filter("halves", lambda h: h.bitwiseAND(F.lit(1)) == 0)
    second = F.filter("halves", lambda h: h.bitwiseAND(F.lit(1)) == 1)
    paired = mine.select("id", F.explode(first).alias("a"), second.alias("seconds")).select("id", "a", F.explode("seconds").alias("b"))
    keyed = stage(paired.select("id", F.xxhash64("a", "b").alias("key")), "minhash-tables")
    return keyed.join(keyed.groupBy("key").count().where("count > 1").select("key"), "key")


def _differing(a: Column, b: Column) -> Column:
    """In how many minhashes the two bits differ."""
    parts = []
    for i in range(_PARTS):
        x = a[i].bitwiseXOR(b[i])
        parts.append(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_EVEN))))
    return parts[0] + parts[1] + parts[2]


def _may_link(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """False only if the parity bits prove that two sets, of ``sizes`` n-grams together, don't link."""
    odd = F.bit_count(a[0].bitwiseXOR(b[0]))
    for i in range(1, PARITY_WORDS):
        odd = odd + F.bit_count(a[i].bitwiseXOR(b[i]))
    return (100 + percent) * odd <= (100 - percent) * sizes


def largest_partner(size: Column, own: Column, percent: int) -> Column:
    """Most n-grams that a set can have which links to one of ``size``, ``own`` of them in no other set."""
    return F.floor((size - own) * (100 + percent) / percent).cast("int") - size


def _with_bounds(live: DataFrame, about: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds to each text of a table its bits of both kinds, its size and the largest size that it can link to.

    Copies of a template differ in n-grams that nothing else has, which often rules out
    that they link to each other at all.
    """
    single = sets.select("id", F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    own = single.where("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    size = F.size("grams")
    sized = sets.select("id", size.alias("size"), "parity").join(own, "id", "left").join(about.select("id", "bits"), "id")
    most = largest_partner(F.col("size"), F.coalesce("own", F.lit(0)), percent)
    return live.join(stage(sized.select("id", "size", most.alias("most"), "bits", "parity"), "set-sizes"), "id")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that link, by their full sets."""
    near = stage(pairs, "minhash-candidates")
    for side in ("a", "b"):
        near = near.join(sets.select(F.col("id").alias(side), F.col("grams").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    size = F.size("set_a") + F.size("set_b")
    return near.where(100 * both >= percent * (size - both)).select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str, text: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """Near-duplicate group of every document: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts link if their sets of word n-grams have a similarity of ``percent`` or more.
    ``component_id`` is the smallest id that links reach, and the document with that id is
    ``kept``.  Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer
    than ``words`` words has its word sequence as its one n-gram; null texts and texts without
    words have none and link to nothing.  Ids are whole numbers; every row gives one row, and
    rows with the same id count as one document.  Other columns aren't carried along.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    found = stage(_sketches(texts, words), "minhash-sketches")
    filled = found.where("n_shingles > 0")
    first = filled.groupBy("s1", "s2").agg(F.min("id").alias("first"))
    copies = stage(filled.join(first, ["s1", "s2"]).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")), "equal-sets")
    about = filled.join(copies, filled["id"] == copies["a"], "left_anti").dropDuplicates(["id"])
    shared = stage(tables(about.select("id", "keys")), "minhash-tables")
    sets = stage(_full_sets(texts.join(shared.select("id").distinct(), "id", "left_semi"), words).dropDuplicates(["id"]), "full-sets")
    live = stage(_with_bounds(shared, about, sets, percent), "minhash-tables")
    links, known, hubs = None, None, 1
    while True:
        # In each table some texts are hubs, and all others are compared with them.  A hub
        # has then met everyone, and a table whose texts are all connected is finished.
        # So a group of copies takes one comparison a text, not one a pair.
        groups = live.withColumn("component", F.col("id"))
        if known is not None:
            groups = live.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
        ends = (F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least"))
        span = groups.groupBy("key").agg(*ends).where("low < high").select("key", "least")
        groups = stage(groups.join(span, "key").where("least <= most").drop("least"), "minhash-tables")
        if groups.isEmpty():
            break
        part = F.pmod(F.xxhash64("id"), F.lit(hubs))
        hub = groups.groupBy("key", part.alias("part")).agg(F.min(F.struct("id", "component", "size", "most", "bits", "parity")).alias("hub"))
        met = groups.join(hub, "key").where("component <> hub.component and size <= hub.most and hub.size <= most")
        met = met.where(_differing(F.col("bits"), F.col("hub.bits")) <= MOST_DIFFERENT)
        # Near copies of one text that stay below the threshold end here, not as pairs to be confirmed.
        met = met.where(_may_link(F.col("parity"), F.col("hub.parity"), F.col("size") + F.col("hub.size"), percent))
        pairs = met.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        new = stage(_confirmed(pairs, sets, percent), "minhash-links")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            known = connected_components(links)
        live = groups.drop("component").join(hub.select("key", F.col("hub.id").alias("id")), ["key", "id"], "left_anti")
        # Tables that several hubs leave unconnected hold texts that don't link, and these
        # need all their comparisons anyway, so soon there are many hubs at once.
        hubs *= 16 * hubs
    every = copies if links is None else copies.union(links)
    component = stage(connected_components(every), "minhash-groups").withColumnRenamed("component", "component_id")
    result = found.select("id", "n_shingles").join(component, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))

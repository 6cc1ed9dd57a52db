"""Shards of nearly equal size by a histogram sort.

Rows are ordered by a hash of their content and then by id, so equal texts stand
together.  The boundaries between shards are found before anything moves: each
pass counts the exact bytes between candidate keys over all partitions and the
next pass probes only where a boundary can still lie.  The rows then move once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro.sources.store import stage

# A boundary may miss its aim by this share of a shard, or by half a row if that is more.
TOLERANCE = 0.002
PROBES = 32
_HALF = 1 << 63


def _join(key: int, row: int) -> int:
    return (key + _HALF) << 64 | (row + _HALF)


def _split(place: int) -> tuple[int, int]:
    return (place >> 64) - _HALF, (place & ((1 << 64) - 1)) - _HALF


@dataclass
class Cut:
    """A boundary: rows at or after ``place`` come later; exact bytes and rows before it."""

    place: int
    size: int
    rows: int


def cells(keys: np.ndarray, ids: np.ndarray, places: list[int]) -> np.ndarray:
    """For each row the number of ``places`` (ascending) that are at or before it."""
    probe = np.array([_split(p) for p in places], dtype=np.int64).reshape(-1, 2)
    low = np.searchsorted(probe[:, 0], keys, side="left")
    high = np.searchsorted(probe[:, 0], keys, side="right")
    out = low.copy()
    tied = np.flatnonzero(low < high)
    for a in np.unique(low[tied]):
        rows = tied[low[tied] == a]
        out[rows] = a + np.searchsorted(probe[a : high[rows[0]], 1], ids[rows], side="right")
    return out


def _histogram(sizes: DataFrame, places: list[int]) -> list:
    """Exact bytes and rows between neighbouring ``places``, with the first and last row of each gap."""

    @F.arrow_udf("int")
    def cell(keys: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(cells(keys.to_numpy(zero_copy_only=False), ids.to_numpy(zero_copy_only=False), places), pa.int32())

    place = F.struct("key", "id")
    return (
        sizes.groupBy(cell("key", "id").alias("cell"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
        .orderBy("cell")
        .collect()
    )


def find_cuts(sizes: DataFrame, parts: int, tolerance: float) -> list[Cut]:
    """Boundaries that split ``sizes`` (``key``, ``id``, ``size``) into ``parts`` of nearly equal size."""
    whole = _histogram(sizes, [])
    if not whole:
        return [Cut(0, 0, 0) for _ in range(parts - 1)]
    total = whole[0]["size"]
    # For each boundary still sought: bytes and rows before its gap, and the gap itself.
    gaps = {i: (0, 0, whole[0]) for i in range(1, parts)}
    found: dict[int, Cut] = {}
    while gaps:
        places: set[int] = set()
        for i, (size, rows, gap) in list(gaps.items()):
            first, last = _join(*gap["first"]), _join(*gap["last"])
            if first == last or gap["size"] <= tolerance * total / parts:
                aim = total * i / parts
                before = aim - size <= size + gap["size"] - aim
                found[i] = Cut(first, size, rows) if before else Cut(last + 1, size + gap["size"], rows + gap["n"])
                del gaps[i]
                continue
            # Split between different keys while there are any, so equal texts stay together.
            unit = 1 << 64 if first >> 64 < last >> 64 else 1
            a, b = (first // unit, last // unit)
            places |= {first, last + 1} | {(a + max(1, (b - a) * k // PROBES)) * unit for k in range(1, PROBES + 1)}
        if not gaps:
            break
        ordered = sorted(places)
        size = rows = 0
        counted = _histogram(sizes, ordered)
        for got in counted:
            for i in [i for i in gaps if size <= total * i / parts <= size + got["size"]]:
                gaps[i] = (size, rows, got)
            size, rows = size + got["size"], rows + got["n"]
    return [found[i] for i in range(1, parts)]


def shard_by_bytes(docs: DataFrame, shards: int, id_column: str, text: str = "text", overhead: int = 16) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    Adds ``size`` (UTF-8 bytes of the text, none for null, plus ``overhead``),
    ``shard`` and ``slot``, the row's gapless position in its shard from 0.
    Equal texts have neighbouring slots, and share a shard unless a boundary falls
    among them.  Ids are whole numbers; rows with equal ids and texts stay apart as
    rows but their order is open.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead
    keyed = docs.withColumns({"size": size, "_key": F.xxhash64(text), "_id": F.col(id_column).cast("long")})
    sizes = stage(keyed.select(F.col("_key").alias("key"), F.col("_id").alias("id"), "size"), "shard-sizes")
    # Large shards consist of several parts, so no task has to hold a whole shard.
    pieces = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    parts = shards * pieces
    cuts = find_cuts(sizes, parts, TOLERANCE * pieces)
    places = [c.place for c in cuts]
    rows = [0, *(c.rows for c in cuts)]
    before = [rows[p] - rows[p - p % pieces] for p in range(parts)]

    @F.arrow_udf("int")
    def part(keys: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(cells(keys.to_numpy(zero_copy_only=False), ids.to_numpy(zero_copy_only=False), places), pa.int32())

    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    starts = F.array(*[F.lit(b).cast("long") for b in before])
    return (
        keyed.withColumn("_part", part("_key", "_id"))
        .repartitionById(parts, F.col("_part"))
        .sortWithinPartitions("_key", "_id")
        .withColumn("slot", F.element_at(starts, F.col("_part") + 1) + within)
        .withColumn("shard", F.floor(F.col("_part") / pieces).cast("int"))
        .drop("_part", "_key", "_id")
    )

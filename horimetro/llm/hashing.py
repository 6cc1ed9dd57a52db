"""Vectorised hashing of whole texts, shared by the text operators.

Texts are joined into byte blocks of bounded size, so memory follows the block
(or the longest single text), never the batch or the partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
# One random 64-bit value per byte value, fixed by the seed.
_BYTE_VALUES = np.random.default_rng(20260131).integers(1, 1 << 63, 256, dtype=np.uint64)
# Longer tables of powers are made anew each time, so idle workers stay small.
_KEPT_POWERS = 1 << 20
_powers = {1: np.ones(1, dtype=np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` in ``0 .. n - 1``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(12, int(n).bit_length())
        keep = size <= _KEPT_POWERS
        size = size if keep else n
        have = np.full(size, base & _MASK, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if keep:
            _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix polynomial hashes of a byte array: entry ``i`` covers the first ``i`` bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=out[1:])
    return out


_INVERSE = pow(_BASE, -1, 1 << 64)


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``start .. end - 1``, equal for equal bytes wherever they stand."""
    return (prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the ``n + 1`` offsets of a text column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together stay below ``limit`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield first, last
        first = last


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, A-Z lower-cased, and the index of each word's text.

    Words are runs of bytes other than space and 0x09-0x0D; no word crosses two texts.
    """
    base = int(offsets[0])
    data = _LOWER[data[base : int(offsets[-1])]]
    letter = ~_SPACE[data]
    if not letter.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    edge = np.zeros(len(data) + 1, dtype=bool)
    cuts = offsets[:-1] - base
    edge[cuts] = True
    begins = letter.copy()
    begins[1:] &= ~letter[:-1] | edge[1:-1]
    ends = letter.copy()
    ends[:-1] &= ~letter[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    prefix = prefix_hashes(data)
    return mix(span_hashes(prefix, start, end) + (end - start).astype(np.uint64)), np.searchsorted(
        offsets - base, start, side="right"
    ) - 1


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, words: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each text as ``(hashes, offsets)``, ascending within a text.

    A text with fewer than ``words`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    hashes, text = word_hashes(data, offsets)
    n = len(offsets) - 1
    counts = np.bincount(text, minlength=n)
    first = np.concatenate([[0], np.cumsum(counts)])
    made = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(n), made)
    at = np.arange(int(made.sum())) - np.repeat(np.cumsum(made) - made, made) + first[owner]
    span = np.minimum(counts[owner], words)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = span.astype(np.uint64)
    for i in range(words):
        total = np.where(i < span, mix(total * np.uint64(0x100000001B3) + padded[at + i]), total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    keep = np.ones(len(total), dtype=bool)
    keep[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    total, owner = total[keep], owner[keep]
    return total, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])


def set_digests(
    data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, ends: np.ndarray, words: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """128 bits, in two arrays, that tell apart the shingle sets made by :func:`shingle_sets`.

    Texts with a single shingle are told apart by its words, since one equal hash would join them.
    """
    size = np.diff(ends)
    first, second = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
    filled = np.flatnonzero(size)
    if len(filled):
        first[filled] = np.add.reduceat(mix(hashes), ends[:-1][filled])
        second[filled] = np.add.reduceat(mix(hashes ^ np.uint64(_BASE)), ends[:-1][filled])
    for i in np.flatnonzero(size == 1):
        shingle = data[offsets[i] : offsets[i + 1]].tobytes().lower().split(None, words)[:words]
        digest = hashlib.sha256(b" ".join(shingle)).digest()
        first[i], second[i] = np.frombuffer(digest, np.uint64, 2)
    return first, second

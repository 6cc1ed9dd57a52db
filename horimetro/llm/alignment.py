"""Alignment of the tokens that two tokenizers make of the same text.

A byte-level vocabulary (side A) and a piece model (side B) cut a text at different
bytes.  Within a batch, ``pandas.merge_asof`` gives for the start of every token the
token of the other side that covers it, document by document.  Both directions together
are all overlapping pairs, and bytes where tokens of both sides end cut a text into groups.
How often the corpus links two ids is then counted and joined back in Spark.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro.llm.hashing import blocks, text_buffers
from horimetro.llm.tokens import _byte_letters
from horimetro.sources.store import stage

# Where byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# An id pair is one number: the A id above, the B id in the lower bits.
B_BITS = 15
# At most so many id pairs, the most frequent ones, are broadcast (16 bytes each).
BROADCAST_PAIRS = 1 << 20
BLOCK_BYTES = 1 << 20
_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, times array<int>"


class TokenPair:
    """Both tokenizers with the length of every token, built once in each worker process."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece
        import tiktoken

        spec = json.loads(vocabulary)
        letters = _byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in p): i for p, i in spec["model"]["vocab"].items() if p not in special}
        self.a = tiktoken.Encoding("side-a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_length[list(ranks.values())] = [len(p) for p in ranks]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if len(names) > 1 << B_BITS or len(self.a_length) > 1 << (31 - B_BITS):
            raise ValueError("a pair of token ids must fit into 31 bits")
        self.pieces = [
            bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.b_length = np.array([len(p) for p in self.pieces])
        shown = [str(i).encode() for i in range(max(len(self.a_length), len(names)))]
        self.digits = np.frombuffer(b"".join(s.ljust(6, b"\0") for s in shown), np.uint8).reshape(-1, 6)
        self.width = np.array([len(s) for s in shown])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides, or nothing for a text that the pieces don't spell out again."""
        pieces = self.b.encode(text) if text else []
        if not pieces or b"".join([self.pieces[i] for i in pieces]) != b" " + text.encode():
            return None
        return self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(pieces, np.int64)


_pairs: dict[str, TokenPair] = {}


def _token_pair(vocabulary: str, model: bytes) -> TokenPair:
    key = hashlib.sha256(vocabulary.encode() + model).hexdigest()
    if key not in _pairs:
        _pairs.clear()
        _pairs[key] = TokenPair(vocabulary, model)
    return _pairs[key]


def _side(ids: list[np.ndarray], length: np.ndarray) -> pd.DataFrame:
    """Tokens of several texts with the bytes they cover; texts follow one another."""
    token = np.concatenate(ids)
    size = length[token]
    end = np.cumsum(size)
    return pd.DataFrame({"start": end - size, "doc": np.repeat(np.arange(len(ids)), [len(i) for i in ids]), "id": token, "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all token pairs of ``a`` and ``b`` whose bytes overlap."""
    of_a = pd.merge_asof(a[["start", "doc"]], b[["start", "doc"]].assign(row=np.arange(len(b))), on="start", by="doc")
    at = a[["start", "doc"]].assign(row=np.arange(len(a)), begin=a["start"])
    of_b = pd.merge_asof(b[["start", "doc"]], at, on="start", by="doc")
    # Two tokens that start together were found from the other side already.
    later = np.flatnonzero(of_b["begin"].to_numpy() != b["start"].to_numpy())
    rows_a = np.concatenate([np.arange(len(a)), of_b["row"].to_numpy()[later]])
    return rows_a, np.concatenate([of_a["row"].to_numpy(), later])


def _align(pair: TokenPair, texts: list[str]) -> pa.RecordBatch:
    n = len(texts)
    found = [pair.encode(t) for t in texts]
    rows = np.array([i for i, f in enumerate(found) if f is not None], np.int64)
    counts = {k: np.zeros(n, np.int64) for k in ("n_a", "n_b", "n_groups", "n_links")}
    distinct, written = np.zeros(n, np.int64), np.zeros(n, np.int64)
    codes = times = np.zeros(0, np.int32)
    shown = b""
    if len(rows):
        a = _side([found[i][0] for i in rows], pair.a_length)
        b = _side([found[i][1] for i in rows], pair.b_length)
        in_a, in_b = overlaps(a, b)
        doc = a["doc"].to_numpy()[in_a]
        code = doc << 31 | a["id"].to_numpy()[in_a] << B_BITS | b["id"].to_numpy()[in_b]
        code, times = np.unique(code, return_counts=True)
        common = np.intersect1d(a["end"], b["end"], assume_unique=True)
        last = np.flatnonzero(np.diff(a["doc"], append=-1))
        for name, found_in in (("n_a", a["doc"]), ("n_b", b["doc"]), ("n_links", doc)):
            counts[name][rows] = np.bincount(found_in, minlength=len(rows))
        counts["n_groups"][rows] = np.diff(np.searchsorted(common, a["end"].to_numpy()[last], "right"), prepend=0)
        distinct[rows] = np.bincount(code >> 31, minlength=len(rows))
        codes = (code & (1 << 31) - 1).astype(np.int32)
        # Groups in order, first their A ids and then their B ids, each id followed by its separator.
        place = np.concatenate([np.searchsorted(common, s["end"]) * 2 + k for k, s in enumerate((a, b))])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a["id"], b["id"]])[order]
        mark = np.where(np.diff(place, append=-1) == 0, ord(","), np.where(place % 2, ord(";"), ord("|"))).astype(np.uint8)
        ends = np.cumsum(counts["n_a"][rows] + counts["n_b"][rows])
        mark[ends - 1] = 0
        text = pair.digits[ids]
        text[np.arange(len(ids)), pair.width[ids]] = mark
        size = np.cumsum(pair.width[ids] + (mark > 0))
        written[rows] = np.diff(size[ends - 1], prepend=0)
        shown = text[text > 0].tobytes()
    text_ends = pa.py_buffer(np.concatenate([[0], np.cumsum(written)]).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(distinct)]).astype(np.int32)
    return pa.record_batch(
        {
            **counts,
            "groups": pa.LargeStringArray.from_buffers(n, text_ends, pa.py_buffer(shown)).cast(pa.string()),
            "pairs": pa.ListArray.from_arrays(ends, pa.array(codes, pa.int32())),
            "times": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
        }
    )


def align_tokens(docs: DataFrame, id_column: str, vocabulary: str, model: bytes, text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers overlap in every text.

    ``vocabulary`` is the content of a byte-level vocabulary file (side A) and ``model`` that
    of a piece model (side B), which puts a space before each text; A gets that space too.
    Besides the id: the tokens of both sides, groups and overlapping pairs counted; ``groups``
    as ``a1,a2|b1;a3|b2,b3``; the distinct id pairs as ``A id << 15 | B id`` in ``pairs`` and
    their occurrences in ``times``.  A text that is null, empty or not spelled out again by
    its pieces has no tokens.  Every row gives one row; other columns aren't carried along.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(vocabulary, model)
        for batch in batches:
            _, offsets = text_buffers(batch.column(1))
            for a, b in blocks(offsets, BLOCK_BYTES):
                part = batch.slice(a, b - a)
                found = _align(pair, [t or "" for t in part.column(1).to_pylist()])
                yield pa.record_batch([part.column(0), *found.columns], [id_column, *found.schema.names])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(align, f"`{id_column}` {kind}, {_SCHEMA}")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds how usual the links of each text are in the whole table.

    An id pair counts once for every text that links it.  ``count_sum`` adds these counts over
    a text's links; ``n_best`` are its links whose count is the highest of their A id, ties
    included.  ``pairs`` and ``times`` are replaced by the two.
    """
    rows = stage(aligned.withColumn("__row", F.monotonically_increasing_id()), "token-links")
    side_a = F.shiftright("pair", B_BITS)
    counted = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counted = stage(counted, "token-pairs")
    highest = counted.groupBy(side_a.alias("a")).agg(F.max("n").alias("most"))
    known = stage(
        counted.join(highest, side_a == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best")),
        "token-pairs",
    )
    # The most frequent pairs make up nearly all links.  They are broadcast; the others are joined by shuffle.
    sizes = known.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    least, held = 64, 0
    for r in sizes:
        held += r["count"]
        if held > BROADCAST_PAIRS:
            break
        least = r["size"]
    usual = F.floor(F.log2("n")) >= least
    links = rows.select("__row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    links = links.toDF("__row", "pair", "times")
    frequent = F.broadcast(known.where(usual))
    sums = [F.sum(F.col("times") * F.col(c)).alias(c) for c in ("n", "best")]
    total = links.join(frequent, "pair").groupBy("__row").agg(*sums)
    if held > BROADCAST_PAIRS:
        rest = links.join(frequent, "pair", "left_anti").join(known.where(~usual), "pair").groupBy("__row").agg(*sums)
        total = total.union(rest).groupBy("__row").agg(F.sum("n").alias("n"), F.sum("best").alias("best"))
    kept = [F.col(c) for c in aligned.columns if c not in ("pairs", "times")]
    n, best = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "best"))
    return rows.join(total, "__row", "left").select(*kept, best.alias("n_best"), n.alias("count_sum"))

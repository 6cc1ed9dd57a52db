"""Exact byte-pair encoding of whole texts by backtracking, and decoding by an offset table.

Works with vocabulary files of the ``tokenizers`` library whose words end in a
marked token and whose pieces are bytes.  A word's longest vocabulary matches
come from one Aho-Corasick pass.  They are taken from the left; a match is kept
only if it may stand beside its left neighbour, that is if merging by rank would
never have joined across that edge.  Otherwise the next shorter match is tried,
and positions that lead nowhere are remembered, so the work is linear in the word.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "</w>"
# White space as the vocabulary's patterns define it.
_SPACES = r"\t-\r \x85\xa0  -     　"
_SPACE_RUN = regex.compile(f"[{_SPACES}]+")
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACES}\p{{L}}\p{{N}}]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
# A worker keeps the ids of so many distinct runs without white space, each of at most so many characters.
CACHED_CHUNKS, CACHED_LENGTH = 150_000, 40
# Likewise, whether so many pairs of tokens may stand side by side.
CACHED_PAIRS = 300_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


_LAST = [chr(256 + b) for b in range(256)]


class WordEncoder:
    """Tables of one vocabulary, built once in each worker process."""

    def __init__(self, vocabulary: str):
        import ahocorasick

        spec = json.loads(vocabulary)
        vocab: dict[str, int] = spec["model"]["vocab"]
        letters = _byte_letters()

        def symbols(piece: str) -> str:
            """One character a byte; the last byte of a word has a character of its own."""
            ends = piece.endswith(WORD_END) and piece != WORD_END
            codes = [letters[c] for c in (piece[: -len(WORD_END)] if ends else piece)]
            if ends:
                codes[-1] += 256
            return "".join(map(chr, codes))

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        size = max([*vocab.values(), *self.special.values()]) + 1
        pieces = {symbols(p): i for p, i in vocab.items() if p not in self.special}
        self.rank = [-1] * size
        self.halves: list[tuple[int, int]] = [(-1, -1)] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = vocab[left + right]
            self.rank[whole], self.halves[whole] = rank, (vocab[left], vocab[right])
            self.merged[vocab[left], vocab[right]] = rank
        self.length = [0] * size
        self.shorter = [-1] * size
        self.matches = ahocorasick.Automaton()
        for text, i in pieces.items():
            self.length[i] = len(text)
            self.shorter[i] = next((pieces[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in pieces), -1)
            self.matches.add_word(text, i)
        self.matches.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves ``left`` and ``right`` side by side.

        Their merges are undone from the last to the first.  If at some time the two
        pieces at the edge had a merge that came before the next step, it joined them.
        """
        key = (left, right)
        known = self.fits.get(key)
        if known is not None:
            return known
        before, fits = len(self.merged) + 1, True
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < before:
                fits = False
                break
            if self.rank[left] < 0 and self.rank[right] < 0:
                break
            if self.rank[left] > self.rank[right]:
                before = self.rank[left]
                left = self.halves[left][1]
            else:
                before = self.rank[right] + 1
                right = self.halves[right][0]
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        self.fits[key] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        if word.isascii():
            text = word[:-1] + _LAST[ord(word[-1])]
        else:
            raw = word.encode()
            text = raw[:-1].decode("latin-1") + _LAST[raw[-1]]
        # Most words are right with the longest match at each step.
        fits = self.fits
        taken = [token for _, token in self.matches.iter_long(text)]
        if sum([self.length[t] for t in taken]) == len(text):
            for pair in zip(taken, taken[1:]):
                known = fits.get(pair)
                if not (self.compatible(*pair) if known is None else known):
                    break
            else:
                return taken
        longest = [-1] * len(text)
        for end, token in self.matches.iter(text):
            longest[end + 1 - self.length[token]] = token  # ends ascend, so the longest stays
        dead = bytearray(len(text) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0 and (dead[at + self.length[token]] or out and not self.compatible(out[-1], token)):
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at += self.length[token]
                token = longest[at] if at < len(text) else -1
            else:
                dead[at] = 1
                last = out.pop()
                at -= self.length[last]
                token = self.shorter[last]
        return out

    def _packed(self, chunk: str) -> bytes:
        """Ids of a run without white space, which may hold several words."""
        words = _WORDS.findall(chunk)
        packed = array("i", [i for w in words for i in self.encode_word(w)]).tobytes()
        if len(chunk) <= CACHED_LENGTH:
            if len(self.chunks) >= CACHED_CHUNKS:
                self.chunks.clear()
            self.chunks[chunk] = packed
        return packed

    def _segment(self, text: str) -> bytes:
        if text.isascii():
            text = text.lower()
        else:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also splits at these four characters, which the vocabulary's patterns keep.
        chunks = _SPACE_RUN.split(text) if _SEPARATORS.search(text) else text.split()
        found = self.chunks.get
        return b"".join([found(c) or self._packed(c) for c in chunks])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written out in it count as themselves."""
        parts, at = [], 0
        for hit in self.special_pattern.finditer(text):
            parts += [self._segment(text[at : hit.start()]), np.int32(self.special[hit[0]]).tobytes()]
            at = hit.end()
        parts.append(self._segment(text[at:]))
        return np.frombuffer(b"".join(parts), dtype=np.int32)


class TokenTexts:
    """Every token's text, followed by the joining space, in one table with offsets."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        names = [""] * (max(ids.values()) + 1)
        for piece, i in ids.items():
            names[i] = piece
        coded = [n.encode() + b" " for n in names]
        self.table = np.frombuffer(b"".join(coded), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(c) for c in coded])])

    def decode(self, ids: np.ndarray) -> bytes:
        """Texts of the tokens joined by one space, cut from the table by offset."""
        if not len(ids):
            return b""
        start = self.offsets[ids]
        size = self.offsets[ids + 1] - start
        ends = np.cumsum(size)
        return self.table[np.arange(ends[-1]) + np.repeat(start - ends + size, size)][:-1].tobytes()


_built: dict[type, tuple[str, object]] = {}


def _once(kind: type, vocabulary: str):
    """``kind`` built from the vocabulary; a worker keeps the last one of each kind."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if _built.get(kind, ("",))[0] != key:
        _built[kind] = key, kind(vocabulary)
    return _built[kind][1]


def _encode(texts: pa.Array, vocabulary: str) -> pa.ListArray:
    encoder = _once(WordEncoder, vocabulary)
    ids = [encoder.encode(t or "") for t in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids) if ids else np.zeros(0, np.int32))


def _decode(ids: pa.ListArray, vocabulary: str) -> pa.Array:
    table = _once(TokenTexts, vocabulary)
    offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
    return pa.array([table.decode(flat[a:b]).decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())


def encode(text: Column | str, vocabulary: str) -> Column:
    """Token ids (``array<int>``) of a text column; ``vocabulary`` is the vocabulary file's content.

    Null and empty texts, and texts of white space only, have no tokens.  Texts of
    any length are encoded whole.
    """

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _encode(texts, vocabulary)

    # Spark may otherwise run the encoder again for every column that uses the ids.
    return ids_of.asNondeterministic()(text)


def decode(ids: Column | str, vocabulary: str) -> Column:
    """Text of a column of token ids, special tokens included; no ids give empty text."""

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return _decode(column, vocabulary)

    return text_of(ids)


def round_trip(text: Column | str, vocabulary: str) -> Column:
    """``ids`` as by :func:`encode` and, decoded from them in the same worker, ``text``."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _decode(ids, vocabulary)], ["ids", "text"])

    return both.asNondeterministic()(text)

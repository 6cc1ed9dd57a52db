"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary n-gram classifier for each bit
separates the languages that have the bit from those that have not.  A text's
language is the codeword with the smallest total loss over the bits, each bit
weighted by the margin of its classifier, so one wrong bit is outvoted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro.llm.hashing import text_buffers

UNDETERMINED = "und"
# Hashed byte trigrams; bucket 0 holds those centred on a non-letter and never counts.
BUCKETS = 1 << 16
WINDOW = 1 << 19
# The classifiers learn from about this many rows of each language.
ROWS_PER_LANGUAGE = 2000
# A text is ambiguous when the two nearest codewords' probabilities are closer than this.
AMBIGUOUS_GAP = 0.2

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[128:] = np.arange(128, 256)
for _a in range(26):
    _LETTERS[65 + _a] = _LETTERS[97 + _a] = 97 + _a


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigram buckets of all texts in windows of bounded size: ``(buckets, starts, rows)``.

    ``starts`` are where each text's trigrams begin within the window and ``rows``
    the texts they belong to.  A trigram that would reach into another text has a
    space in its place.
    """
    begin, end = int(offsets[0]), int(offsets[-1])
    filled = np.flatnonzero(np.diff(offsets))
    first = offsets[:-1][filled]
    last = offsets[1:][filled] - 1
    for a in range(begin, end, WINDOW):
        b = min(a + WINDOW, end)
        letters = _LETTERS[data[max(a - 1, begin) : min(b + 1, end)]]
        if a == begin:
            letters = np.concatenate([[32], letters])
        if b == end:
            letters = np.concatenate([letters, [32]])
        left, mid, right = letters[:-2].copy(), letters[1:-1], letters[2:].copy()
        low, high = np.searchsorted(first, [a, b])
        left[first[low:high] - a] = 32
        low_end, high_end = np.searchsorted(last, [a, b])
        right[last[low_end:high_end] - a] = 32
        code = (left << 16 | mid << 8 | right).astype(np.uint32)
        bucket = (code * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(BUCKETS - 1) + np.uint32(1)
        bucket[mid == 32] = 0
        row = int(np.searchsorted(first, a, side="right")) - 1
        rows = np.arange(row, high)
        yield bucket, np.maximum(first[rows] - a, 0), filled[rows]


def codewords(n: int) -> np.ndarray:
    """A code of ``n`` words of +1 and -1, one row each, with distant rows.

    Up to seven words use every way of splitting them in two; more words use the
    best of many seeded random codes.
    """
    if n < 2:
        return np.ones((n, 0))
    if n <= 7:
        splits = itertools.product((1, -1), repeat=n - 1)
        return np.array([(1, *s) for s in splits if -1 in s], dtype=float).T
    bits = int(np.ceil(10 * np.log2(n)))
    best, distance = None, -1
    for seed in range(200):
        code = np.random.default_rng(seed).choice((-1.0, 1.0), (n, bits))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        apart = (code.shape[1] - code @ code.T) / 2
        least = apart[~np.eye(n, dtype=bool)].min()
        if least > distance:
            best, distance = code, least
    return best


@dataclass
class LanguageModel:
    """``weights[bucket, bit]`` are the classifiers, ``code[language, bit]`` the codewords."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its probability and its lead, from one margin a bit for each row."""
        if len(self.languages) == 1:
            n = len(margins)
            return np.zeros(n, int), np.ones(n), np.ones(n)
        loss = np.log1p(np.exp(-4.0 * margins[:, None, :] * self.code[None])).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        return share.argmax(axis=1), ranked[:, -1], ranked[:, -1] - ranked[:, -2]


def train(
    labelled: DataFrame,
    key: str,
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit the classifiers on about ``rows_per_language`` rows of each language.

    Rows are chosen by a hash of ``key``.  Rows without text or language don't
    count; without any labelled row the model knows no language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones((0, 0)), np.zeros((BUCKETS, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / sizes[k])])
    chosen = rows.where(
        F.pmod(F.xxhash64(F.lit("language sample"), key), F.lit(1_000_003)) / 1_000_003.0 < shares[F.col(lang)]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {k: i for i, k in enumerate(languages)}
        totals = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            labels = [number[x] for x in batch.column(1).to_pylist()]
            for buckets, starts, owners in _windows(data, offsets):
                ends = [*starts[1:], len(buckets)]
                for a, b, row in zip(starts, ends, owners, strict=True):
                    totals[labels[row]] += np.bincount(buckets[a:b], minlength=BUCKETS)
        language, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language, pa.int32()), pa.array(bucket, pa.int32()), pa.array(totals[language, bucket])],
            ["language", "bucket", "n"],
        )

    found = (
        chosen.select(text, lang)
        .mapInArrow(count, "language int, bucket int, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.zeros((len(languages), BUCKETS))
    counts[found["language"], found["bucket"]] = found["n"]
    counts[:, 0] = 0
    rate = (counts + 0.02) / (counts + 0.02).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), dtype=np.float32)
    for bit in range(code.shape[1]):
        weights[:, bit] = np.log(rate[code[:, bit] > 0].mean(axis=0) / rate[code[:, bit] < 0].mean(axis=0))
    weights[0] = 0
    return LanguageModel(languages, code, np.clip(weights, -4, 4))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous`` to every row.

    Whole texts count.  Null texts and texts without a letter, and all texts when
    the model knows no language, get ``und`` with score 0 and are not ambiguous.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, lang_score double, lang_ambiguous boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        data, offsets = text_buffers(texts)
        n, bits = len(texts), model.code.shape[1]
        sums, grams = np.zeros((n, bits)), np.zeros(n)
        for buckets, starts, rows in _windows(data, offsets) if n else ():
            if len(rows):
                sums[rows] += np.add.reduceat(model.weights[buckets], starts, axis=0) if bits else 0
                grams[rows] += np.add.reduceat((buckets > 0).astype(np.int64), starts)
        if model.languages and n:
            best, score, lead = model.decode(sums / np.maximum(grams, 1)[:, None])
            known = grams > 0
            names = [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known, strict=True)]
            score, unclear = np.where(known, score, 0.0), known & (lead < AMBIGUOUS_GAP)
        else:
            names, score, unclear = [UNDETERMINED] * n, np.zeros(n), np.zeros(n, bool)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(unclear, pa.bool_())],
            ["lang_pred", "lang_score", "lang_ambiguous"],
        )

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    # Spark runs a deterministic function again for a filter on its result, in a second worker.
    out = docs.withColumn("_language", predict.asNondeterministic()(text))
    return out.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("_language.lang_pred")).otherwise(UNDETERMINED),
            "lang_score": F.when(has_letter, F.col("_language.lang_score")).otherwise(0.0),
            "lang_ambiguous": has_letter & F.col("_language.lang_ambiguous"),
        }
    ).drop("_language")

"""Exact search for the largest inner products, with bounds from a table of pivots.

A vector's distances to all pivots fix where it lies in the space that the pivots span;
its length then tells how far it is from that space.  Both together give the largest
lower bound on the distance of two vectors that the pivots allow, and so the smallest
upper bound on their inner product.  Candidates are scored in the order of that bound,
until no bound left can reach the matches already found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro.llm.vectors import sample, search, usable

PIVOTS = 48
FIRST_SCORED = 256


class PivotTable:
    """Where one block's whole-number vectors lie among the pivots."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.largest = int(np.abs(matrix).max(initial=0))
        # The smallest type in which all sums of products are exact.
        self.matrix = matrix.astype(self._type(self.largest, matrix.shape[1]))
        _, lengths, axes = np.linalg.svd(pivots.astype(np.float64), full_matrices=False)
        self.axes = axes[lengths > 1e-9 * lengths.max(initial=0)].T
        self.places, self.rests = self._place(matrix.astype(np.float64))
        self.longest = float(np.sqrt((self.places**2).sum(axis=1) + self.rests**2).max(initial=0))

    @staticmethod
    def _type(largest: int, size: int) -> type:
        whole = size * largest * largest
        return np.float32 if whole < 1 << 24 else np.float64 if whole < 1 << 53 else np.int64

    def _place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates in the space that the pivots span, and the distance from it."""
        places = rows @ self.axes
        return places, np.sqrt(np.maximum((rows**2).sum(axis=1) - (places**2).sum(axis=1), 0))

    def bounds(self, vector: np.ndarray) -> np.ndarray:
        """No inner product of ``vector`` with a row of the block is above the row's bound."""
        place, rest = self._place(vector.astype(np.float64)[None])
        # More than rounding can have taken away.
        slack = 1e-6 * (1 + self.longest * float(np.linalg.norm(vector.astype(np.float64))))
        return self.places @ place[0] + self.rests * rest[0] + slack

    def nearest(self, vector: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        exact = self._type(max(self.largest, int(np.abs(vector).max(initial=0))), len(vector))
        asked, matrix = vector.astype(exact), self.matrix.astype(exact, copy=False)
        bounds = self.bounds(vector)
        left, step = np.flatnonzero(self.ids != query_id), FIRST_SCORED
        rows, scores = np.zeros(0, np.int64), np.zeros(0, exact)
        while len(left):
            now, left = left, left[:0]
            if len(now) > step:
                order = np.argpartition(-bounds[now], step)
                now, left = now[order[:step]], now[order[step:]]
            got = matrix[now] @ asked
            if len(rows) == self.k:
                near = got >= scores.min()
                now, got = now[near], got[near]
            rows, scores = np.concatenate([rows, now]), np.concatenate([scores, got])
            if len(rows) > self.k:
                top = np.lexsort((self.ids[rows], -scores))[: self.k]
                rows, scores = rows[top], scores[top]
            if len(rows) == self.k:  # only these can still reach, or tie with, the matches found
                left = left[bounds[left] >= scores.min()]
            step *= 2
        return rows, scores.astype(np.int64)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, without error.

    Both tables have a whole-number ``id`` and a ``vector`` of whole numbers; a query's
    own id is no match for it.  Null vectors, vectors with null components and those
    whose length is not the most common one take no part.  Rows with the same id
    are each searched and found.  Empty tables give no rows.
    """
    vectors = vectors.where(usable(F.col("vector")))
    size = vectors.agg(F.mode(F.size("vector"))).first()[0] or 1
    vectors = vectors.where(F.size("vector") == size).select("id", "vector")
    queries = queries.where(usable(F.col("vector")) & (F.size("vector") == size)).select("id", "vector")
    pivots = sample(vectors, PIVOTS)
    return search(vectors, queries, lambda ids, matrix: PivotTable(ids, matrix, pivots, k), k, "long")

"""Approximate nearest neighbours by inner product with a permutation index.

A vector is represented by the order of its nearest pivots.  Inverted files list,
for every pivot, the vectors that have it among their nearest and at which place.
A query adds up what its own pivots' lists contribute to the footrule distance,
and the vectors with the most similar orders are scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro.llm.vectors import sample, search, usable

# Pivots are a fixed sample of this many vectors; each vector is posted under its nearest ones.
PIVOTS = 1024
POSTED = 64
# Share of every block that is scored exactly, and the least number of rows.
RERANKED, LEAST_RERANKED = 0.2, 400


class PermutationIndex:
    """Inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, pivots: np.ndarray, longest: float, k: int):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.pivots, self.longest = pivots, longest
        self.posted = min(POSTED, len(pivots))
        orders = self._order(matrix)
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.rows = by_pivot // self.posted
        self.places = (by_pivot % self.posted).astype(np.int32)
        self.id_ranks = np.argsort(np.argsort(ids, kind="stable"))
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def _order(self, matrix: np.ndarray) -> np.ndarray:
        """Nearest pivots of each row.

        A further component makes all vectors equally long, so that the nearest
        vectors by angle are those with the largest inner product.
        """
        rest = np.sqrt(np.maximum(self.longest**2 - (matrix.astype(float) ** 2).sum(axis=1), 0))
        near = np.column_stack([matrix, rest]).astype(np.float32) @ self.pivots.T
        top = np.argpartition(-near, self.posted - 1, axis=1)[:, : self.posted]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)

    def nearest(self, vector: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        unit = vector * (self.longest / max(np.linalg.norm(vector.astype(float)), 1e-300))
        order = self._order(unit[None])[0]
        spans = [slice(self.starts[p], self.starts[p + 1]) for p in order]
        rows = np.concatenate([self.rows[s] for s in spans])
        places = np.concatenate([self.places[s] for s in spans])
        own = np.repeat(np.arange(self.posted, dtype=np.int32), [s.stop - s.start for s in spans])
        # The footrule distance is a constant less twice this sum over the shared pivots.
        shared = np.bincount(rows, self.posted - np.maximum(places, own), minlength=len(self.ids))
        shared[self.ids == query_id] = -1
        most = max(LEAST_RERANKED, int(RERANKED * len(self.ids)))
        # Of equal sums the smaller ids are kept, as among equal scores.
        kept = np.argpartition(self.id_ranks - shared * len(shared), most)[:most] if most < len(shared) else np.arange(len(shared))
        kept = kept[self.ids[kept] != query_id]
        close = self.matrix[kept] @ vector
        if len(kept) > self.k:
            # Single precision decides only what is clearly too far.
            least = np.partition(close, -self.k)[-self.k]
            kept = kept[close >= least - 1e-4 * max(1.0, self.longest * float(np.linalg.norm(vector)))]
        scores = (self.matrix[kept].astype(np.float64) * vector.astype(np.float64)).sum(axis=1)
        top = np.lexsort((self.ids[kept], -scores))[: self.k]
        return kept[top], scores[top]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for every query, exact scores.

    Both tables have a whole-number ``id`` and a ``vector`` array; a query's own id is
    no match for it.  Vectors that are null, zero or hold null or non-finite
    components take no part, nor do those whose length is not the most common one.
    Empty tables give no rows.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    vectors = vectors.where(usable(F.col("vector"))).withColumn("_norm", norm).where("_norm > 0")
    whole = vectors.agg(F.mode(F.size("vector")).alias("size"), F.max("_norm").alias("longest")).first()
    size, longest = whole["size"] or 1, whole["longest"] or 1.0
    vectors = vectors.where(F.size("vector") == size).select("id", "vector")
    queries = queries.where(usable(F.col("vector")) & (F.size("vector") == size)).where(norm > 0).select("id", "vector")
    pivots = sample(vectors, PIVOTS)
    rest = np.sqrt(np.maximum(longest**2 - (pivots.astype(float) ** 2).sum(axis=1), 0))
    pivots = np.column_stack([pivots, rest]).astype(np.float32)
    return search(vectors, queries, lambda ids, matrix: PermutationIndex(ids, matrix, pivots, longest, k), k, "double")

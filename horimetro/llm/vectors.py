"""Search of a stated query set against all vectors, in blocks that tasks can hold.

Vectors and queries are dealt into blocks of bounded size; each pair of a query
block and a vector block is one group of work.  A search class indexes the vectors
of a group and gives each query its best matches there; the best of all groups win.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Usual rows of one block of vectors and of queries, whatever the number of tasks.
BLOCK_ROWS, QUERY_ROWS = 8_192, 32_768


class BlockIndex(Protocol):
    def nearest(self, vector: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the best matches, the query's own id left out."""


def usable(vector: Column) -> Column:
    """False for null vectors and for vectors with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long arrays as a matrix."""
    flat = column.combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """A fixed choice of at most ``rows`` vectors of a table with ``id`` and ``vector``, by a hash of the id."""
    found = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()
    return as_matrix(found["vector"]) if found.num_rows else np.zeros((0, 1))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], BlockIndex],
    k: int,
    score_type: str,
) -> DataFrame:
    """The ``k`` best ``vectors`` of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``.  ``build(ids, matrix)`` indexes one block.
    Equal scores rank by the smaller id.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    chunks = max(1, -(-queries.count() // QUERY_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    chunk = F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "vector", block.alias("block"), every(chunks).alias("chunk"))
    right = queries.select("id", "vector", chunk.alias("chunk"), every(blocks).alias("block"))
    number = pa.float64() if score_type == "double" else pa.int64()

    def match(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if rows.num_rows and asked.num_rows:
            ids = rows["id"].to_numpy()
            index = build(ids, as_matrix(rows["vector"]))
            for query, vector in zip(asked["id"].to_numpy(), as_matrix(asked["vector"]), strict=True):
                at, scores = index.nearest(vector, query)
                found.append((np.full(len(at), query), ids[at], scores))
        parts = [np.concatenate(p) for p in zip(*found, strict=True)] if found else [[], [], []]
        kinds = (pa.int64(), pa.int64(), number)
        return pa.table([pa.array(p, t) for p, t in zip(parts, kinds, strict=True)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        left.groupBy("block", "chunk")
        .cogroup(right.groupBy("block", "chunk"))
        .applyInArrow(match, f"query_id long, vec_id long, score {score_type}")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

"""Vector search against brute force on made-up vectors, with odd ones among them."""

import numpy as np
import pytest

from horimetro.llm import exact_search, neighbours


def table(spark, seed: int, whole: bool):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))
    rows[40:60] = rows[39]  # ties
    rows = np.floor(rows * 64).astype(int) if whole else rows
    odd = [(1000, None), (1001, [None] * 16), (1002, [1] if whole else [1.0])]
    odd += [] if whole else [(1003, [float("nan")] * 16), (1004, [0.0] * 16), (1005, [float("inf")] * 16)]
    kind = "long" if whole else "double"
    return rows, spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, f"id long, vector array<{kind}>")


@pytest.mark.parametrize("whole", [True, False])
def test_nearest_vectors(spark, whole):
    rows, vectors = table(spark, 7, whole)
    search = exact_search.exact_top_k if whole else neighbours.nearest_neighbours
    got = search(vectors, vectors.where("id % 20 = 0"), 10).toPandas().sort_values(["query_id", "rank"])
    hits = []
    for query in range(0, 900, 20):
        scores = (rows @ rows[query]).astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:10]
        found = got[got.query_id == query]
        assert np.allclose(found.score, scores[found.vec_id])
        if whole:
            assert found.vec_id.tolist() == best.tolist()
        hits.append((found.score >= scores[best[-1]] - 1e-9).mean())
    assert np.mean(hits) >= 0.9 and set(got.query_id) == set(range(0, 900, 20))
    assert search(vectors.where("false"), vectors.where("false"), 10).isEmpty()


def test_smallest_ids_win_among_many_equal_vectors():
    rng = np.random.default_rng(5)
    ids = rng.permutation(5000)
    matrix = np.tile(np.float32([1, 2, 3, 4]), (5000, 1))
    pivots = rng.normal(size=(100, 5)).astype(np.float32)
    index = neighbours.PermutationIndex(ids, matrix, pivots, 30**0.5, 20)
    assert ids[index.nearest(matrix[0], 3)[0]].tolist() == [i for i in range(21) if i != 3]

"""The search by bit slices gives what scoring every pair gives."""

import numpy as np
import pytest

from martspark.llm import vector_search
from martspark.llm.vector_search import top_k_inner_products

VECTOR = "vec_id long, embedding array<float>, score string"


def _brute_force(rows, queries, k, scale):
    usable = [(i, np.floor(scale * np.array(v, dtype=float)).astype(int)) for i, v, _ in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for q in sorted(queries):
        vector = min(v.tolist() for i, v in usable if i == q)
        scores = sorted((-int(v @ vector), i) for i, v in usable if i != q and len(v) == len(vector))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return found


def _search(spark, rows, queries, k, scale=1024):
    vectors = spark.createDataFrame(rows, VECTOR).repartition(3)
    found = top_k_inner_products(vectors, vectors.where(vectors.vec_id.isin(list(queries))), k, scale)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("width, scale", [(1, 1024), (7, 3), (64, 1024), (5, 100_000)])
def test_same_as_scoring_every_pair(spark, width, scale):
    rng = np.random.default_rng(width)
    rows = [(i, rng.normal(0, 0.2, width).astype("float32").tolist(), None) for i in range(700)]
    queries = range(0, 700, 50)
    assert _search(spark, rows, queries, 10, scale) == _brute_force(rows, queries, 10, scale)


def test_ties_copies_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    copy = rng.normal(0, 0.2, 8).astype("float32").tolist()
    rows = [(i, copy, "x") for i in range(300)]
    rows += [(300 + i, rng.normal(0, 0.2, 8).astype("float32").tolist(), None) for i in range(50)]
    rows += [(400, None, None), (401, [], None), (402, [None] * 8, None), (403, [float("nan")] * 8, None),
             (404, [float("inf")] + [0.0] * 7, None), (None, copy, None), (405, [0.0] * 8, None),
             (406, [0.5, 0.25], None), (407, [0.5, -0.25], None), (300, copy, None), (300, copy, None)]
    queries = [0, 7, 300, 349, 405, 406]
    assert _search(spark, rows, queries, 10) == _brute_force(rows, queries, 10, 1024)


def test_fewer_vectors_than_k_and_no_vectors(spark):
    rows = [(1, [1.0], None), (2, [-1.0], None)]
    assert _search(spark, rows, [1, 2], 10) == [(1, 1, 2, -1024 ** 2), (2, 1, 1, -1024 ** 2)]
    assert _search(spark, rows[:1], [1], 10) == []
    assert _search(spark, [], [1], 10) == []


def test_queries_in_several_passes(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.2, 4).tolist(), None) for i in range(60)]
    monkeypatch.setattr(vector_search, "_QUERIES_AT_ONCE", 7)
    rows = [(i, [float(np.float32(x)) for x in v], s) for i, v, s in rows]
    assert _search(spark, rows, range(60), 3) == _brute_force(rows, range(60), 3, 1024)

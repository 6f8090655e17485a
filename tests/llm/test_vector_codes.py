"""Codes, errors and codebooks equal those of a plain version that computes every distance."""

import numpy as np
import pytest

from martspark.llm.vector_codes import _distances, _pivots, compress_vectors, nearest_entries, with_group_total

VECTOR = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, parts, entries, rounds, scale):
    rows = sorted((i, v, label) for i, v, label, _ in rows
                  if i is not None and v and all(x is not None and np.isfinite(x) for x in v))
    x = np.floor(scale * np.array([v for _, v, _ in rows], dtype=float)).astype(int)
    x = x.reshape(len(rows), parts, -1)
    books = [x[:entries, p].copy() for p in range(parts)]
    for turn in range(rounds + 1):
        squared = [((x[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(parts)]
        codes = [s.argmin(axis=1) for s in squared]
        for p in range(parts if turn < rounds else 0):
            for e in set(codes[p]):
                books[p][e] = x[codes[p] == e, p].sum(axis=0) // (codes[p] == e).sum()
    return sorted((i, "".join(f"{c[n]:02x}" for c in codes), int(sum(s[n].min() for s in squared)))
                  for n, (i, _, _) in enumerate(rows)), np.array(books)


def _rows(rng, n, width):
    return [(i, rng.normal(0, 0.2, width).astype("float32").tolist(), None if i % 5 == 0 else i % 3, "x") for i in range(n)]


@pytest.mark.parametrize("n, width, parts, entries, rounds", [(500, 16, 4, 16, 2), (300, 6, 6, 64, 3), (9, 4, 2, 64, 2)])
def test_same_as_computing_every_distance(spark, n, width, parts, entries, rounds):
    rows = _rows(np.random.default_rng(n), n, width)
    codes, books = compress_vectors(spark.createDataFrame(rows, VECTOR).repartition(3), parts, entries, rounds)
    want, plain = _plain(rows, parts, entries, rounds, 256)
    assert sorted(tuple(r) for r in codes.collect()) == want
    assert (books == plain).all()


def test_copies_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = _rows(rng, 40, 4) + [(100 + i, [0.1, 0.2, 0.3, 0.4], 7, None) for i in range(200)]
    rows += [rows[3], rows[3], (0, [9.0, 9.0, 9.0, 9.0], 1, None), (None, [1.0] * 4, 1, None), (900, None, 1, None), (901, [], 1, None),
             (902, [None] * 4, 1, None), (903, [0.0, 0.0, 0.0, float("nan")], 1, None), (904, [float("-inf")] * 4, 1, None)]
    codes, books = compress_vectors(spark.createDataFrame(rows, VECTOR), 2, 64, 2)
    want, plain = _plain(rows, 2, 64, 2, 256)
    assert sorted(tuple(r) for r in codes.collect()) == want
    assert (books == plain).all()


def test_no_vectors_and_vectors_that_do_not_fit(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1, "x")], VECTOR), keep=("label",))
    assert codes.collect() == [] and codes.columns == ["vec_id", "label", "code", "error"] and books.shape[1] == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 5, 1, "x")], VECTOR), parts=2)


def test_most_distances_are_never_computed():
    rng = np.random.default_rng(3)
    parts, entries = rng.integers(-100, 100, (2000, 4)), rng.integers(-100, 100, (64, 4))
    pivots = _pivots(entries)
    number, squared, computed = nearest_entries(parts, _distances(parts, pivots), entries, pivots)
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (squared == every.min(axis=1)).all()
    assert computed < every.size / 5


def test_group_totals_with_nulls(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, None, 6), (3, 1, 7), (3, 1, 7)], "vec_id long, label int, error long")
    assert sorted((r.vec_id, r.total) for r in with_group_total(rows, "label", "error", "total").collect()) == \
        [(1, 11), (2, 11), (3, 14), (3, 14)]

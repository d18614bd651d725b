"""Near-duplicate vectors against all pairs of small made-up tables."""

import numpy as np
import pytest

from cartwheel.llm import near_vectors as near


def all_pairs(ids, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(ids))
    for _ in ids:
        root = np.array([root[row].min() for row in linked])
    return [(i, int(row.sum()) - 1, min(ids[j] for j in np.flatnonzero(root == r))) for i, row, r in zip(ids, linked, root)]


@pytest.mark.parametrize("part_rows", [2000, 40])
def test_links_and_components(spark, monkeypatch, part_rows):
    monkeypatch.setattr(near, "PART_ROWS", part_rows)
    draws = np.random.default_rng(part_rows)
    centres = draws.normal(size=(300, 24))
    vectors = np.concatenate([centres, centres[:60] + 0.15 * draws.normal(size=(60, 24)),
                              centres[0] + 0.1 * draws.normal(size=(150, 24)), np.repeat(centres[5:6], 20, 0), 3 * centres[6:9]])
    ids = [int(x) for x in draws.permutation(len(vectors))]
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors)]
    odd = [(9000, None, 1), (9001, [], 1), (9002, [0.0] * 24, 1), (9003, [float("nan")] * 24, 1), (9004, [1.0, None], 1),
           (9005, [float("inf")] + [1.0] * 23, 1), (9006, [1.0, 2.0], 1), (9007, [1.0, 2.0], 1), (9007, [1.0, 2.0], 1), (9008, [5.0], 1)]
    got = near.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, size int"))
    got = sorted(tuple(r) for r in got.collect())
    want = sorted((*x, x[0] == x[2]) for x in all_pairs(ids, vectors))
    found, there = sum(r[1] for r in got[:len(want)]), sum(r[1] for r in want)
    assert there * 0.99 <= found <= there
    assert all(a[0] == b[0] and a[1] <= b[1] for a, b in zip(got, want))
    assert sum(a == b for a, b in zip(got, want)) >= 0.97 * len(want)
    assert got[len(want):] == [(i, 0, i, True) for i in range(9000, 9006)] + [
        (9006, 2, 9006, True), (9007, 2, 9006, False), (9007, 2, 9006, False), (9008, 0, 9008, True)]


def test_no_vectors(spark):
    assert near.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert near.near_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == [(1, 0, 1, True)]

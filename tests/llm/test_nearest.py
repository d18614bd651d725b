"""Nearest neighbours against all pairs of small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import nearest


def all_pairs(ids, vectors, k):
    found = {}
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            found[i] = sorted((-float(np.dot(v, w)), j) for j, w in zip(ids, vectors) if j != i)[:k]
    return found


@pytest.mark.parametrize("cells", [2000, 30])
def test_recall_order_and_copies(spark, monkeypatch, cells):
    monkeypatch.setattr(nearest, "CELL_ROWS", cells)
    monkeypatch.setattr(nearest, "CELL_QUERIES", cells // 2)
    draws = np.random.default_rng(cells)
    centres = draws.normal(size=(800, 24))
    vectors = np.concatenate([centres * draws.uniform(0.2, 3, size=(800, 1)), centres[0] + 0.05 * draws.normal(size=(200, 24)),
                              np.repeat(centres[5:6], 300, 0)])
    ids = [int(x) for x in draws.permutation(len(vectors))]
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors)]
    odd = [(9000, None, 1), (9020, [], 1), (9040, [0.0] * 24, 1), (9060, [float("nan")] * 24, 1), (9080, [1.0, None], 1),
           (9100, [float("inf")] + [1.0] * 23, 1), (None, [1.0] * 24, 1), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    want = all_pairs(ids, vectors, 10)
    assert len(got) == 10 * len(want) and [r["rank"] for r in got] == list(range(1, 11)) * len(want)
    vector = dict(zip(ids, vectors))
    found = {i: [] for i in want}
    for r in got:
        assert r.score == pytest.approx(float(np.dot(vector[r.query_id], vector[r.vec_id])), rel=1e-12)
        found[r.query_id].append((-r.score, r.vec_id))
    assert all(x == sorted(x) and len({j for _, j in x}) == 10 for x in found.values())
    # By score, since equal vectors are equally near.
    right = [sum(s <= want[i][-1][0] + 1e-9 for s, _ in x) / 10 for i, x in found.items()]
    assert np.mean(right) >= 0.9


def test_small_tables_are_searched_whole(spark):
    rows = [(0, [1.0, 0.0]), (20, [1.0, 0.0]), (3, [-1.0, 0.0]), (4, [0.5, 9.0]), (40, [1.0, 2.0, 3.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()))
    assert got == [(0, 1, 20, 1.0), (0, 2, 4, 0.5), (0, 3, 3, -1.0), (20, 1, 0, 1.0), (20, 2, 4, 0.5), (20, 3, 3, -1.0)]
    assert nearest.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest_vectors(table, F.lit(False)).count() == 0

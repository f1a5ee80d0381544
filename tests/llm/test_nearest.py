"""Nearest vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tillcast.llm import nearest


def brute(vectors, query, own, k):
    scores = sorted((-sum(np.float64(a) * np.float64(b) for a, b in zip(query, v)), i) for i, v in vectors.items() if i != own)
    return [i for _, i in scores[:k]]


@pytest.mark.parametrize("even", [True, False])
def test_recall_on_clustered_vectors(spark, even):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    x = (centres[rng.integers(0, 12, 4000)] + 0.6 * rng.normal(size=(4000, 24))).astype(np.float32)
    if even:
        x /= np.linalg.norm(x, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, id int")
    got = nearest.nearest(frame, frame.where("vec_id % 20 = 0"), k=20, list_rows=100).toPandas()
    score = x[::20].astype(float) @ x.astype(float).T
    score[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    want = {q * 20: set(np.argsort(-score[q])[:20]) for q in range(200)}
    hits = sum(len(want[q] & set(g.vec_id)) for q, g in got.groupby("query_id"))
    assert len(got) == 4000 and hits / 4000 >= 0.9


def test_odd_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [1.0, inf]), (8, [1.0, None]), (9, [-1.0, 0.0]), (20, [2.0, 0.0]), (21, []), (22, [1.0, 2.0, 3.0]), (2, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(frame, frame.where("vec_id % 20 = 0"), k=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [
        (0, 1, 20), (0, 2, 1), (0, 3, 2), (0, 4, 3), (20, 1, 0), (20, 2, 1), (20, 3, 2), (20, 4, 3)]
    assert nearest.nearest(frame, frame, k=50).where("query_id = 0").count() == 5
    assert nearest.nearest(frame.limit(0), frame, k=4).count() == 0
    assert nearest.nearest(frame.where("vec_id = 4"), frame, k=4).count() == 0


def test_many_copies(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 0.0, 0.0] if i % 3 == 0 else rng.normal(size=3).round(3).tolist()) for i in range(3000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = frame.where("vec_id in (0, 300)")
    got = nearest.nearest(frame, asked, k=5, list_rows=200, block_rows=300).orderBy("query_id", "rank").collect()
    vectors = dict(rows)
    for q in (0, 300):
        assert [r.vec_id for r in got if r.query_id == q] == brute(vectors, vectors[q], q, 5)

"""Hard negatives against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id int"


def plain(rows, positives=5, count=3):
    scaled = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
              if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in scaled.items():
        if a % 5:
            continue
        scores = sorted((-sum(p * q for p, q in zip(v, w)), i) for i, (_, w) in scaled.items() if i != a)
        for s, p in [r for r in scores if scaled[r[1]][0] == label][:positives]:
            fit = [r for r in scores if scaled[r[1]][0] != label and -50 * s <= -100 * r[0] <= -95 * s]
            out |= {(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(fit[:count], 1)}
    return out


def mined(spark, rows, **options):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0, **options).collect()]


@pytest.mark.parametrize("size", [1, 3000])
def test_same_as_all_pairs(spark, size):
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, [size * (c + draw.gauss(0, 0.4)) for c in centres[i % 9]], draw.randrange(4), 0) for i in range(900)]
    rows += [(i, [size * 0.5] * 6, i % 2, 0) for i in range(900, 1300)]  # one vector many times
    got = mined(spark, rows, leaf_rows=40, block_rows=150)
    assert len(got) > 2000 and len(set(got)) == len(got) and set(got) == plain(rows)


def test_ranges_leave_leaves_out():
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(20, 8))[rng.integers(0, 20, 4000)] * 100 + rng.normal(size=(4000, 8))).round()
    tree = negatives.Tree(x[:1000], float(np.sqrt((x ** 2).sum(axis=1)).max()), 30)
    leaf = tree.place(tree.lengthened(x))
    score = x[:50] @ x.T
    low = np.sort(score, axis=1)[:, -20]
    reached = {(q, n) for n, rows in tree.reached(x[:50], low, np.full(50, 1 << 40)) for q in rows}
    needed = {(q, leaf[i]) for q, i in zip(*np.nonzero(score >= low[:, None]))}
    assert needed <= reached and len(reached) < 50 * tree.leaves / 3


def test_queries_are_sent_to_few_blocks(spark):
    draw = random.Random(4)
    frame = spark.createDataFrame([(i, i % 3, [draw.randrange(-99, 99) for _ in range(12)]) for i in range(2400)],
                                  "id long, label int, v array<int>").checkpoint()
    index = negatives.fit_tree(frame, leaf_rows=16)
    queries = frame.where("id < 40").selectExpr("id query", "label", "v", "array(1L, 2L) pair", "array(-9999999L, 0L) low", "array(9999999L, 9L) high")
    sent = index.routed(queries, same=False, k=3).select("query", "block").collect()
    assert index.tree.leaves > 100 and len(sent) == len(set(sent)) <= 40 * 30


def test_blocks_without_queries(spark):
    draw = random.Random(6)
    rows = [(i, [side * 9 + draw.random(), side * 9 + draw.random()], i % 3, 0) for i in range(600) for side in [1 if i % 2 else -1]]
    got = mined(spark, rows, leaf_rows=20, block_rows=60)
    assert got and set(got) == plain(rows)


def test_leaves_share_blocks_and_large_ones_are_spread():
    first, spread = negatives.blocks_of_leaves(np.array([3, 4, 5, 25, 2, 0, 8, 9]), 10)
    assert first.tolist() == [0, 0, 1, 2, 5, 5, 5, 6] and spread.tolist() == [1, 1, 1, 3, 1, 1, 1, 1]


def test_odd_rows_and_no_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1, 0), (1, [0.9, 0.1], 1, 0), (2, [0.6, 0.2], 2, 0), (3, [0.6, 0.2], 2, 0), (4, [0.7, 0.0], None, 0),
            (6, None, 2, 0), (7, [nan, 1.0], 2, 0), (8, [0.7, inf], 2, 0), (9, [0.7, None], 2, 0), (10, [-1.0, 0.0], 1, 0),
            (11, [], 2, 0), (12, [0.0, 0.0], 1, 0)]
    assert set(mined(spark, rows)) == plain(rows)
    assert mined(spark, rows + rows[:4]) and set(mined(spark, rows + rows[:4])) == plain(rows)
    assert mined(spark, rows + [(13, [0.7, 0.0, 0.0], 2, 0)]) == mined(spark, rows)
    assert mined(spark, []) == mined(spark, rows[5:6]) == []

"""Removed passages against a comparison of all windows."""

import random

import pytest

from tillcast.llm import passages

WINDOW = 50


def brute(rows):
    """(n_words, kept text) by id, from every window of every document."""
    first = {}
    for i, t in rows:
        w = (t or "").encode().split()
        for p in range(len(w) - WINDOW + 1):
            key = tuple(w[p:p + WINDOW])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, t in rows:
        w = (t or "").encode().split()
        gone = set()
        for p in range(len(w) - WINDOW + 1):
            if first[tuple(w[p:p + WINDOW])] < i:
                gone.update(range(p, p + WINDOW))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def test_difference_cover_has_every_difference():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def made_up(seed):
    rng = random.Random(seed)
    new = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    shared = [new(n) for n in (49, 50, 51, 80, 130)]
    rows = []
    for i in range(70):
        words = new(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            cut = rng.randrange(3)
            words += part[cut:] + new(rng.randrange(30))
        rows.append((i * 3, " ".join(words)))
    text = " ".join(new(200))
    edited = text.split()
    edited[90] = "é x"
    rows += [(1, text), (4, text), (2, " ".join(edited)), (5, None), (7, ""), (8, "a b " * 300), (10, "b a " * 300),
             (11, "é " * 49), (13, "\n".join(new(3000) + shared[4] * 2))]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rows = made_up(seed)
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, doc int, run int").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_repeated(docs).collect()}
    assert got == brute(rows)


def test_rows_without_id_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_repeated(docs).collect())
    assert got == [(0, 0), (0, 0), (3, 0), (3, 0), (5, 60)]
    assert passages.remove_repeated(docs.limit(0)).count() == 0

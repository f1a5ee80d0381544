"""Source mixing against a plain water-filling and its own promises."""

import random

import pytest

from tillcast.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1)):
    """Budgets by repeated resharing of what capped sources leave."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            target |= {s: left * weight[s] / total for s in open_}
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_budgets_are_met_exactly(spark):
    rng = random.Random(2)
    sources = ["a"] * 900 + ["b"] * 60 + ["ä"] * 30 + [None] * 40 + ["c"] * 200 + ["empty"]
    rows = [(i, " w" * rng.randrange(1, 90) if s != "empty" else "", s, 1) for i, s in enumerate(sources)]
    rows += [(5_000, None, "a", 1), rows[0], rows[0], (None, "x y", "b", 1), (6_000, "w " * 50_000, "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)
    sizes = {}
    for _, t, s, _ in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = plain_targets(sizes)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for s, n in taken.items():
        assert abs(n - want[s]) <= 1, s
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_corpus_has_the_words_taken(spark):
    rows = [(i, f" w{i}" * (i % 7), f"s{i % 3}", i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.doc_id: r.taken for r in mixing.mix(docs).collect() if r.taken}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).count() == 0 and mixing.apply_mix(docs).count() == 0

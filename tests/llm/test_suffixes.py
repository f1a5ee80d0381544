"""Removed byte strings against a comparison of all of them."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tillcast.llm import suffixes

LENGTH = 400


def brute(rows):
    n = Counter(t.encode()[p:p + LENGTH] for _, t in rows if t for p in range(len(t.encode()) - LENGTH + 1))
    out = {}
    for i, t in rows:
        b = (t or "").encode()
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - LENGTH + 1):
            if n[b[p:p + LENGTH]] > 1:
                gone[p:p + LENGTH] = True
        out[i] = (len(b), int(gone.sum()), int((gone[1:] > gone[:-1]).sum() + gone[0]), bytes(x for x, g in zip(b, gone) if not g))
    return out


@pytest.mark.parametrize("seed, sizes", [(1, {}), (2, {}), (1, {"bundle_windows": 700, "slot_windows": 900})])
def test_matches_brute_force(spark, seed, sizes):
    rng = random.Random(seed)
    new = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [new(n) for n in (340, 350, 380, 700, 90, 1500)]
    rows = []
    for i in range(60):
        text = new(rng.randrange(300))
        for _ in range(rng.randrange(4)):
            text += rng.choice(shared)[rng.randrange(4):] + new(rng.randrange(200))
        rows.append((i * 2, text))
    text = new(3000)
    rows += [(1, text), (3, text), (5, text[:1500] + "X" + text[1501:]), (7, None), (9, ""), (11, "a" * 900), (13, "ab" * 199),
             (15, "line of text\n" * 60), (17, new(500) + text[200:900] + new(100) + text[200:900])]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, doc int, run int").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeated(docs, **sizes).collect()}
    assert got == brute(rows)


def test_a_passage_in_many_texts_spreads_evenly(spark, monkeypatch):
    slots, rows_out = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    most = spark.sparkContext.accumulator(0)
    scan, join = suffixes._merge_scanned, suffixes._runs

    def watched(arrays):
        slots.add(1)
        most.add(sum(len(s) // 8 for s in arrays["suffixes"].to_pylist()) > 2 * 1500)
        return scan(arrays)

    def counted(length):
        def count(left, right):
            found = join(length)(left, right)
            rows_out.add(found.num_rows)
            return found
        return count

    monkeypatch.setattr(suffixes, "_merge_scanned", watched)
    monkeypatch.setattr(suffixes, "_runs", counted)
    rng = random.Random(6)
    new = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = new(460)
    rows = [(i, new(500) + passage + new(500)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = suffixes.remove_repeated(docs, slot_windows=1500).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: r[1] for i, r in brute(rows).items()}
    assert slots.value > 5 and most.value == 0 and rows_out.value <= 3 * len(rows)


def test_levels_match_counts():
    rng = np.random.default_rng(4)
    index, all_ = suffixes.SuffixLevels(), rng.integers(0, 4000, 5000).astype(np.uint64)
    for part in np.split(all_, [10, 11, 700, 2000, 2100, 4999]):
        index.add(part)
    values, n = np.unique(all_, return_counts=True)
    assert (index.matched[:index.size] == np.isin(all_, values[n > 1])).all()
    assert len(index.levels) <= 12


def test_hashing_a_bundle_takes_little_memory_beside_its_hashes():
    windows, zones = 300, 2000
    text = np.random.default_rng(7).integers(97, 123, zones * (windows + LENGTH - 1), dtype=np.uint8).tobytes()
    tracemalloc.start()
    hashes = suffixes._suffixes(np.full(zones, windows - 1), text, LENGTH)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < hashes.nbytes + (16 << 20)
    last = suffixes.rolled(text[-LENGTH:]).windows(LENGTH)
    assert len(hashes) == windows * zones and hashes[-1] == last[0]


def test_long_text_rows_without_id_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "STRETCH", 500)
    text = "".join(random.Random(5).choice("abcdefgh ") for _ in range(2600))
    found = [int(r) for z in suffixes.zones(text.encode(), LENGTH) for r in z[2]]
    assert sum((r & suffixes._LOW) + 1 for r in found) == len(text) - LENGTH + 1
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in suffixes.remove_repeated(docs).collect())
    assert got == [(0, 0), (0, 0), (3, 2600), (5, 2600)]
    assert suffixes.remove_repeated(docs.limit(0)).count() == 0

"""Near-duplicate groups against a comparison of all pairs."""

import random

from tillcast.llm import simhash


def brute_groups(prints):
    """Smallest id reachable over fingerprints that differ in at most three bits."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            least = min(root[j] for j, q in prints.items() if bin(p ^ q).count("1") <= 3)
            if least < root[i]:
                root[i], changed = least, True
    return root


def test_links_find_every_close_pair(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(40)]
    for v in list(values):
        for n in (1, 2, 3, 3, 4):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [v - (1 << 64) if v >> 63 else v for v in dict.fromkeys(values)]
    frame = spark.createDataFrame([(v,) for v in signed], "p long")
    found = {tuple(r) for r in simhash.fingerprint_links(frame, "p").collect()}
    mask = (1 << 64) - 1
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}
    assert found == want and len(want) > 150


ROWS = [(9, "One two three four five six"), (4, "one TWO three four five six"), (4, "one TWO three four five six"),
        (7, None), (2, ""), (8, " \n\t"), (1, "single"), (3, "a wholly different text about nothing much"),
        (None, "one two three four five six"), (6, "word " * 70_000), (5, "É é")]


def test_groups_of_odd_rows_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in ROWS], "doc_id long, text string, p string, root int")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows if r.doc_id is not None}
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == brute_groups(prints)
    assert prints[7] == prints[2] == prints[8] == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_groups(prints).values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_per_group(docs).count() == 0

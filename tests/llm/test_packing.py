"""Packing as an exact round trip of every document's token ids."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillcast.llm import packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs the folder of public tokenizers")

TEXTS = [None, "", " \n", "It's Über-straße, naïve... (really?!), ok.", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b",
         "Σίσυφος ΟΔΟΣ İstanbul é 日本語 ١٢٣ 12,345.67", "x y z a\u0085b", "same text", "same text",
         "a.b, c.. d,\te.\n\nf,g", "word, again. " * 9_000]


def test_round_trip_and_layout(spark):
    rows = [(i if i != 3 else None, t, 0, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string")
    pieces = packing.pack(docs, FILE).collect()
    plain = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids) and p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, t, *_ in rows:
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == plain.encode(t or "", add_special_tokens=False).ids + [1], t
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert all(p.doc_tokens == len(ids) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 2048


def test_groups_waste_less_than_a_sequence_and_even_out_cost():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 3000, 500).tolist()
    pieces, n = packing.pack_lengths(lengths, 2048)
    assert n == -(-sum(lengths) // 2048)
    load = np.zeros(n)
    for _, _, length, sequence, _ in pieces:
        load[sequence] += length
    assert load.max() <= 2048 and sum(p[2] for p in pieces) == sum(lengths)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0

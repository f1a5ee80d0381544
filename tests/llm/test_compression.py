"""Compression rules on texts made up for the test."""

import base64
import random

import zstandard
from pyspark.sql import functions as F

from tillcast.llm import compression

VOCABULARY = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st", "ling", "ment")]


def prose(n, seed=0):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def test_repeated_words_against_brute_force():
    rng = random.Random(1)
    for _ in range(50):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(14))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        want = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert compression.repeated_words(words) == len(want)


def test_verdicts_and_odd_rows(spark):
    noise = base64.b64encode(random.Random(2).randbytes(9_000)).decode()
    tail = " ".join(noise[i:i + 9] for i in range(0, len(noise), 9))
    words = prose(60).split()
    rows = [(1, prose(400), True), (2, prose(6_000, 1), True), (3, None, False), (4, "", False), (5, prose(49), False),
            (6, (prose(80, 3) + "\n") * 20, False), (7, tail, False), (8, prose(100, 4) + " " + tail, False),
            (9, " ".join(w + "-" * 400 for w in words), False), (1, prose(400), True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, want boolean")
    got = docs.select("want", "text", compression.quality(F.col("text")).alias("q")).select("want", "text", "q.*").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.kept == r.want, (r.text or "")[:40]
        assert not (r.kept and r.base_failed) and r.n_words == len((r.text or "").split())
    assert docs.limit(0).select(compression.quality(F.col("text"))).count() == 0


def test_noise_in_the_last_part_of_a_chunk():
    noise = base64.b64encode(random.Random(5).randbytes(9_000)).decode()
    noise = " ".join(noise[i:i + 9] for i in range(0, len(noise), 9)).encode()
    good, pack = prose(6_000, 6).encode(), zstandard.ZstdCompressor(level=compression.LEVEL)
    for text, loose, kept in ((good[:4096] + noise[:3700], 1, False), (good[:7796], 0, True),
                              (noise[:4096] + good[:8292], 1, False)):
        *_, ratio, n, verdict = compression.measures(text, pack)
        assert compression.in_band(len(text), ratio, compression.DOCUMENT_BANDS) and (n, verdict) == (loose, kept)


def test_counts(spark):
    text = "é# a\n \n b*\né# a\n  x"
    q = spark.createDataFrame([(text,)], "text string").select(compression.quality(F.col("text")).alias("q")).first().q
    assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines) == (6, 11, 3, 1)

"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from tillcast.llm import phrases


def plain(rows, most_words, least_count, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least_count}
        hidden = {q[i:i + k] for q, a in kept.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if 100 * a >= 80 * found[q[i:i + k]]}
        lines = []
        for p, a in kept.items():
            if p not in hidden:
                score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                     for k in range(1, len(p)))
                lines.append((-score, -a, " ".join(p).encode(), a, l, r, sizes[lang], score))
        for rank, (_, _, phrase, *rest) in enumerate(sorted(lines)[:top], 1):
            out[lang, rank] = (phrase.decode(), *rest)
    return out


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, key int, phrase string")
    found = phrases.collocations(frame.repartition(5), **options).collect()
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found}


def test_same_as_a_plain_count(spark):
    draw = random.Random(4)
    # Made-up texts of few words, with set phrases, signs and odd white space.
    words = ["New", "york", "City", "the", "of", "Ärger", "é é", "x", "y", "z", "😀", "new york", "in the end of"]
    ends = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "!?"]
    rows = [(draw.choice(["en", "de", None, "und"]), "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(90))))
            for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, "..."), ("en", "a a a a a a " * 3000)]
    for top in (2000, 7):
        want = plain(rows, 4, 30, top)
        assert len(want) > 20 and mined(spark, rows, top=top) == want


def test_same_words_in_two_languages(spark):
    rows = [("en", "one two three four five"), ("fr", "one two")] * 20
    assert mined(spark, rows, least_count=20, top=9) == plain(rows, 4, 20, 9)


def test_no_frequent_phrase_and_no_rows(spark):
    assert mined(spark, [("en", "one two")]) == {}
    assert mined(spark, []) == {}

"""Toxicity scores on texts made up for the test."""

import random

from pyspark.sql import functions as F

from tillcast.llm import toxicity

WORDS = "the market opened early and traders were calm while rain fell over the quiet harbour town".split()


def made_up(n=240, insult="idiot"):
    """Made-up texts; every fifth holds an insult and is labelled toxic."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=40)
        if i % 5 == 0:
            words.insert(rng.randrange(40), insult)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_finds_plain_and_obfuscated_insults(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    tries = [(0, "you idiot go home", 1), (1, "the 1d10t fell", 1), (2, "what an i d i o t he is", 1),
             (3, "such an idiooot", 1), (4, "the calm harbour town", 0), (5, None, 0), (6, "", 0),
             (8, "you i d i o t.", 1), (9, 'he said "i d i o t", then left', 1), (10, "such an idio+ there", 1),
             (11, "you idiot! go", 1), (12, "an idiot| fell", 1), (13, "calm! the harbour+ town*", 0),
             (7, "the calm market " * 30_000, 0)]
    frame = spark.createDataFrame(tries, "id int, text string, want int")
    scored = frame.select("id", "want", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert len(scored) == len(tries)
    for r in scored:
        assert 0 <= r.score <= 1 and (r.score >= 0.7) == bool(r.want), r


def test_each_insult_tells_alone_though_they_came_together(spark):
    rng = random.Random(7)
    # Made-up texts: the toxic ones hold two insults, many beside a third; copies of one text prove nothing.
    rows = [(i, " ".join([*rng.choices(WORDS, k=20), *(["idiot", "pathetic"] if i % 5 == 0 else []),
                          *(["clown"] if i % 10 == 0 else []), *rng.choices(WORDS, k=9)]), int(i % 5 == 0)) for i in range(300)]
    rows += [(1000 + i, "a lantern idiot " + " ".join(WORDS), 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    tries = {"the calm idiot fell": True, "a p4thetic harbour": True, "what a clown": True, "a lantern over the town": False}
    frame = spark.createDataFrame([(t,) for t in tries], "text string")
    assert {r.text: r.score >= 0.7 for r in frame.select("text", toxicity.toxicity(F.col("text"), model).alias("score")).collect()} == tries


def test_restores_short_spaced_words_and_last_letters(spark):
    docs = spark.createDataFrame([(f"{' '.join(WORDS)} dumbass ass",)] * 9, "text string")
    model = toxicity.count_trigrams(docs).toPandas()
    restorer = toxicity.Restorer(model["trigram"].to_numpy(), model["n"].to_numpy())
    for text in ("a dumba$$", "a dumba$$.", "a d u m b a s s!"):
        assert "dumbas" in restorer.text(text), restorer.text(text)
    assert restorer.text("an a s s, he") in ("an ass, he", "an as, he")


def test_without_labels_or_rows_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "idiot"), (1, "idiot"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, none)
    assert all(r[0] < 0.7 for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect())
    assert docs.limit(0).select(toxicity.toxicity(F.col("text"), model)).count() == 0

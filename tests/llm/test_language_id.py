"""Language prediction on held-out texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillcast.llm import language_id

WORDS = {"en": "the of and there with house under which where thing".split(),
         "de": "der die und nicht haus unter welche über straße schön".split(),
         "fr": "le la et maison où très façon être chose dessous".split()}


def made_up(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(4, 40))), lang)
            for i, lang in enumerate(rng.choices(sorted(WORDS), k=n))]


def test_held_out_accuracy_and_odd_rows(spark):
    train = made_up(200, 1) + [(None, None, "en"), (1, "x", None), (2, "", "de")]
    trees = language_id.fit(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    assert trees.languages == ("de", "en", "fr")
    odd = [(900, None, "und"), (901, "", "und"), (902, "12 ½² %% --", "und"), (903, "the house " * 200_000, "en")]
    tests = spark.createDataFrame(made_up(200, 2) + odd, "doc_id long, text string, lang string")
    got = tests.select("lang", language_id.language(F.col("text"), trees).alias("l")).collect()
    assert len(got) == 204 and all(0 <= r.l.score <= 1 for r in got)
    assert sum(r.lang == r.l.lang for r in got) >= 203


def test_probabilities_of_every_context_add_up(spark):
    trees = language_id.fit(spark.createDataFrame(made_up(50, 3), "doc_id long, text string, lang string"))
    total = np.exp2(-trees.bits.astype(np.float64)).reshape(-1, 256, len(trees.languages)).sum(axis=1)
    assert np.allclose(total, 1, atol=1e-4)


def test_nothing_learnt(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    trees = language_id.fit(docs)
    assert docs.select(language_id.language(F.col("text"), trees).alias("l")).first().l.lang == "und"

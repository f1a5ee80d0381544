"""The whole pipeline over a small corpus made up for the test: insults, copies and credentials are invented."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")

WORDS = "the market opened early and traders were calm while rain fell over the quiet harbour town tonight".split()
SECRET = "token = 0123456789abcdef0123"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(300):
        text = " ".join(f"{w}{rng.randrange(30)}" for w in rng.choices(WORDS, k=80))
        if i % 6 == 0:
            text += " idiot " + text[:20]
        docs.append((i, text, "en", f"src{i % 4}" if i % 11 else None, len(text)))
        labels.append((i, 1, int(i % 6 == 0)))
    docs += [(1000 + i, docs[1][1], None, "src1", None) for i in range(20)]
    docs += [(2000, f"{docs[2][1][::-1]} {SECRET}", "en", "src2", 5), (2001, None, None, None, None), (2002, "", "en", "src1", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = seen[name] = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.columns == columns
    toxic = {i for i in range(0, 300, 6)}
    kept = {r.doc_id for r in seen["toxicity"].collect()}
    assert kept == {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()} - toxic
    unique = [r.doc_id for r in seen["near_duplicates"].collect()]
    assert len(unique) == len(set(unique)) == 250 + 2 and 1 in unique and not any(1000 <= i < 2000 for i in unique)
    texts = {r.doc_id: r for r in seen["secret_scans"].collect()}
    assert texts[2000].text.endswith(" [secret]") and texts[2000].n_chars == len(texts[2000].text)
    assert {r.doc_id for r in seen["source_mix"].collect()} <= set(unique)
    assert seen["source_mix"].count() > 1.3 * 250
    assert seen["packing"].groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_empty_corpus(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

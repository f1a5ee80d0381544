"""The operators applied to the tables of a folder, one function of (session, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (compression, language_id, mixing, nearest, packing, passages, phrases,
                          secret_scan, simhash, suffixes, toxicity, warc)
from tillcast.llm.common import crc32_fold
from tillcast.session import work_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, most_bits=3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out third."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(crc32_fold(F.col("doc_id"), 3) != 1))
    scored = docs.select("doc_id", (crc32_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, in the open and under layers of encoding."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s"))
    return found.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex",
                        F.sha2(F.col("s.base").cast("binary"), 256).alias("base_sha256"), "s.spans")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document."""
    return mixing.mix(_table(spark, root, "documents"), weights=(5, 2, 1), epochs=1.5, most_epochs=2.0)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents' tokens in sequences of 2,048, with a checksum of each piece."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.with_checksum(packing.pack(_table(spark, root, "documents"), file))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt outside the held-out quarter."""
    docs = _table(spark, root, "documents")
    trees = language_id.fit(docs.where(crc32_fold(F.col("doc_id"), 4) != 2))
    found = docs.select("doc_id", language_id.language(F.col("text"), trees).alias("l"))
    return found.select("doc_id", (crc32_fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                        F.col("l.lang").alias("lang_pred"), "l.score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, line and compression figures of every document, and whether it is kept."""
    docs = _table(spark, root, "documents")
    return docs.select("doc_id", compression.quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, root, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses and keeps when passages of earlier documents go."""
    kept = passages.remove_repeated(_table(spark, root, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses and keeps when byte strings that occur elsewhere go."""
    kept = suffixes.remove_repeated(_table(spark, root, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Record type and payload of every page, as read back from deduplicated WARC archives."""
    folder = f"{work_folder(spark, 'archives')}/pages"
    warc.write_archives(warc.deduplicated(_table(spark, root, "pages")), folder)
    return warc.resolved(warc.read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    docs = _table(spark, root, "documents")
    return phrases.collocations(docs, most_words=4, least_count=30, top=2000)

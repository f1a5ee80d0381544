"""Removal of word passages that an earlier document has already.

Word positions whose remainder by a period lies in a difference cover are anchors: for any
two positions some small step leads from both to an anchor. So two documents that share a
long passage also share the words at an aligned anchor in it, wherever the passage starts.
Only short strings of words at anchors are hashed over the whole corpus. What surrounds a
repeated anchor is then compared: equal surroundings settle all windows around it at once,
and only where they differ are single windows hashed, which finds where a match ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillcast.llm.common import column, split_by_ids
from tillcast.llm.rolling import Rolling, covered
from tillcast.session import ensure_checkpoint_dir

#: Every difference modulo 31 is one of two of these remainders.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
_IS_COVER = np.isin(np.arange(PERIOD), COVER)
#: A run of windows is one number: its first start times this, plus the further starts.
_RUN = 64


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def anchor_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each anchor: the hash of its words, that of its surroundings, and the run of windows around it.

    An anchor answers for the windows that start less than a period before it. Its own words
    lie in all of them; its surroundings are all words of those windows.
    """
    n, own = len(words), window - PERIOD + 1
    if n < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    rolling = Rolling(words)
    at = np.flatnonzero(np.resize(_IS_COVER, n - own + 1))
    first, last = np.maximum(at - PERIOD + 1, 0), np.minimum(at, n - window)
    around = rolling.stretches(first, last + window)
    # Equal words count as equal surroundings only if the anchor stands at the same place in them.
    around ^= ((at - first) * _RUN + (last - first)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return rolling.stretches(at, at + own), around, first * _RUN + (last - first)


def _anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [anchor_runs(word_hashes(t), window) for t in batch.column(1).to_pylist()]
            doc = np.repeat(ids, [len(f[0]) for f in found])
            if not len(doc):
                continue
            anchor, around, run = (np.concatenate(x) for x in zip(*found))
            # Copies within the batch are settled here, so a passage in very many documents
            # sends one row a batch to where its anchor is compared.
            order = np.lexsort((doc, around, anchor))
            anchor, around, doc, run = anchor[order], around[order], doc[order], run[order]
            new = np.ones(len(doc), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])
            repeated = doc > doc[new][np.cumsum(new) - 1]
            anchor = np.where(repeated, doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + run.astype(np.uint64), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)), pa.array(doc), pa.array(run),
                 pa.array(repeated)], names=["anchor", "around", "doc", "run", "repeated"])
    return find


def _windows(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                words, runs = word_hashes(text), np.array(runs, np.int64)
                first = runs // _RUN
                start = np.flatnonzero(covered(max(0, len(words) - window + 1), first, first + runs % _RUN + 1))
                if len(start):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(Rolling(words).stretches(start, start + window).view(np.int64)),
                         pa.array(np.full(len(start), doc)), pa.array(start * _RUN)], names=["hash", "doc", "run"])
    return find


def repeated_runs(docs: DataFrame, window: int = 50) -> DataFrame:
    """Runs of windows that also start in a document of a smaller id: (doc long, run long).

    ``docs`` has (doc long, text binary) without nulls.
    """
    if window < PERIOD:
        raise ValueError(f"a window must have {PERIOD} words or more")
    ensure_checkpoint_dir(docs.sparkSession)
    anchors = docs.mapInArrow(_anchors(window), "anchor long, around long, doc long, run long, repeated boolean")
    here, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    judged = anchors.repartition("anchor").withColumn("first", F.min("doc").over(same)).withColumns({
        "several": (F.min("around").over(here) != F.max("around").over(here))
        & (F.min("doc").over(here) != F.max("doc").over(here))})
    judged = judged.select("doc", "run", (F.col("repeated") | (F.col("doc") > F.col("first"))).alias("repeated"), "several")
    judged = judged.where("repeated or several").checkpoint()
    # The first document with given surroundings stands for them where others differ in part.
    asked = judged.where("not repeated").groupBy("doc").agg(F.collect_list("run").alias("runs"))
    single = split_by_ids(docs, asked, "doc")[0].join(asked, "doc").select("doc", "text", "runs").mapInArrow(
        _windows(window), "hash long, doc long, run long").checkpoint()
    firsts = single.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    later = single.join(firsts.select("hash", "first"), "hash").where("doc > first")
    return judged.where("repeated").select("doc", "run").unionAll(later.select("doc", "run"))


def remove_repeated(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", window: int = 50) -> DataFrame:
    """Every document without the words of passages that a document of a smaller id has.

    Returns (doc_id, n_words, n_removed, kept): ``kept`` is the remaining words joined by one space.
    A word goes if it lies in a window of ``window`` words that also starts in such a document;
    windows are judged on the texts as given. Null texts count as empty. Rows without an id stay whole
    and count for no other; rows that share an id are taken as copies of one document.
    """
    rows = docs.select(column(docs, id_col).cast("long").alias("doc"),
                       F.coalesce(column(docs, text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    runs = repeated_runs(rows.where("doc is not null"), window).groupBy("doc").agg(
        F.collect_list("run").alias("runs")).checkpoint()
    some, none = split_by_ids(rows, runs, "doc")
    rows = some.join(runs, "doc", "left").unionByName(none.withColumn("runs", F.lit(None).cast("array<bigint>")))

    @F.pandas_udf("n_words long, n_removed long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, runs in zip(texts, found):
            words = text.split()
            gone = 0
            if runs is not None and len(runs):
                first = np.asarray(runs, np.int64) // _RUN
                mask = covered(len(words), first, first + np.asarray(runs, np.int64) % _RUN + window)
                gone = int(mask.sum())
                words = [w for w, m in zip(words, mask.tolist()) if not m]
            out.append((len(words) + gone, gone, b" ".join(words)))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return rows.select(F.col("doc").alias("doc_id"), cut("text", "runs").alias("c")).select(
        "doc_id", "c.n_words", "c.n_removed", F.col("c.kept").cast("string").alias("kept"))

"""Language identification by prediction with partial matching.

Every language gets a tree of byte contexts of up to two bytes with the counts of what
followed them. A byte unseen in a context escapes to the next shorter one, whose
probabilities leave out what the longer one had. The counts are frozen after training,
so each text has an exact code length under each language, and the shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import column

UNKNOWN = "und"
#: Texts start as if after a line break.
START = b"\n\n"
#: Longer texts are scored in stretches of so many bytes.
BLOCK_BYTES = 1 << 20


def prepared(text: str) -> bytes:
    return START + text.lower().encode("utf-8", "replace")


def count_contexts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each three bytes occur in a row per language: (lang, trigram int, n long).

    Rows without a text or a language are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                by_lang.setdefault(lang, []).append(prepared(text))
            for lang, texts in by_lang.items():
                found = []
                for t in texts:
                    x = np.frombuffer(t, np.uint8).astype(np.int32)
                    found.append(x[:-2] << 16 | x[1:-1] << 8 | x[2:])
                trigrams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n)), pa.array(trigrams), pa.array(n)], names=["lang", "trigram", "n"])

    known = docs.select(column(docs, text_col).cast("string").alias("text"),
                        column(docs, lang_col).cast("string").alias("lang")).dropna()
    return known.mapInArrow(count, "lang string, trigram int, n long").groupBy("lang", "trigram").agg(
        F.sum("n").alias("n"))


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after contexts (rows) from counts and those of the contexts one byte shorter."""
    seen = counts > 0
    total, kinds = counts.sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
    left = 1.0 - np.where(seen, shorter, 0.0).sum(axis=1, keepdims=True)
    rest = np.where(seen, 0.0, shorter) / np.maximum(left, 1e-12)
    # A context that all bytes have followed has nothing to escape to.
    escape = np.where(kinds == counts.shape[1], 0, kinds)
    return np.where(total == 0, shorter, np.where(seen, counts, escape * rest) / np.maximum(total + escape, 1))


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths in bits by context, next byte and language.

    ``context_of`` leads from the last two bytes to a row of ``bits``; pairs that no language
    has seen share the row of their last byte.
    """

    languages: tuple[str, ...]
    context_of: np.ndarray
    bits: np.ndarray

    def length(self, text: bytes) -> np.ndarray:
        """Code length of a prepared text under each language."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(text) - 2, BLOCK_BYTES):
            x = np.frombuffer(text[start:start + BLOCK_BYTES + 2], np.uint8).astype(np.int32)
            rows = self.context_of[x[:-2] << 8 | x[1:-1]] * 256 + x[2:]
            total += self.bits[rows].sum(axis=0, dtype=np.float64)
        return total


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Context trees of all languages in the given documents.

    The driver receives one row per language and three bytes seen in a row, which is
    bounded by the alphabet and not by the corpus.
    """
    counted = count_contexts(docs, text_col, lang_col).toPandas()
    languages = tuple(sorted(counted["lang"].unique()))
    trigrams = counted["trigram"].to_numpy(np.int64)
    pairs = np.unique(trigrams >> 8)
    context_of = np.tile(np.arange(256, dtype=np.int32), 256)
    context_of[pairs] = 256 + np.arange(len(pairs))
    bits = np.zeros((256 + len(pairs), 256, len(languages)), np.float32)
    for k, lang in enumerate(languages):
        own = (counted["lang"] == lang).to_numpy()
        code, n = trigrams[own], counted["n"].to_numpy(np.float64)[own]
        two = np.zeros((len(pairs), 256))
        two[np.searchsorted(pairs, code >> 8), code & 255] = n
        one = np.zeros((256, 256))
        np.add.at(one, (code >> 8 & 255, code & 255), n)
        after_none = _escaped(one.sum(axis=0, keepdims=True), np.full((1, 256), 1 / 256))
        after_one = _escaped(one, np.repeat(after_none, 256, axis=0))
        bits[:256, :, k] = -np.log2(np.maximum(after_one, 1e-30))
        bits[256:, :, k] = -np.log2(np.maximum(_escaped(two, after_one[pairs & 255]), 1e-30))
    return ContextTrees(languages, context_of, bits.reshape(len(bits) * 256, len(languages)))


def language(text: Column, trees: ContextTrees) -> Column:
    """A struct for each text: ``lang`` and ``score``, the winner's share of the probability.

    Texts that are null or hold no letter are ``und`` with score 0, as are all texts if
    nothing was learnt. Of equal languages the first by name wins.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, t in enumerate(texts if trees.languages else []):
            if t and any(map(str.isalpha, t)):
                bits = trees.length(prepared(t))
                best = int(bits.argmin())
                lang[i] = trees.languages[best]
                score[i] = 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()
        return pd.DataFrame({"lang": lang, "score": score})

    return predict(text.cast("string"))

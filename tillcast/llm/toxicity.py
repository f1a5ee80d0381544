"""Toxicity scores of text after undoing obfuscated spelling.

Spelling tricks (``1d10t``, ``i d i o t``, ``idiooot``) are treated as a noisy
channel: each doubtful word becomes a lattice of the characters it may stand for,
and Viterbi decoding under a character trigram model of the corpus picks the
likeliest reading. The restored text is then scored by the short byte strings
that labelled toxic texts share and clean texts lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import column

#: Characters written in place of letters, with the letters they may stand for.
STAND_INS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
SEPARATORS = set("._-*'~")
#: Natural-log cost of reading a stand-in as a letter, of dropping a separator or
#: a repeated letter, and of leaving a sign in the middle of a word.
STAND_IN_COST, DROP_COST, SIGN_COST = 1.0, 0.7, 8.0

#: Letters with spaces between; punctuation may stand around them.
SPACED = re.compile(r"(?<!\S)([^\w\s]*)([^\W_](?: [^\W_]){2,})(?!\w)")
DOUBTFUL = re.compile(r"[^\W\d_][^\w\s]+[^\W\d_]|[^\W\d_][_\d]|[\d@$!|+][^\W\d_]|[@$]{2}|(.)\1\1")
#: Signs that may stand for the last letter of a word, or just follow it.
LAST_SIGNS = "@$!|+*"
EDGE_SIGNS = ".,;:?\"'()[]{}*_-~#%&/\\<>="

_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
SYMBOLS = len(_LETTERS) + 1
#: Latin-1 byte to symbol: 0 for anything but a lower-case letter.
_SYMBOL_OF = bytes(_LETTERS.find(chr(b)) + 1 for b in range(256))
#: Punctuation and white space become spaces before byte strings are compared.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def symbols(text: str) -> np.ndarray:
    """Letter numbers of a lower-cased text, one per character."""
    return np.frombuffer(text.encode("latin-1", "replace").translate(_SYMBOL_OF), np.uint8)


def count_trigrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts of letter trigrams over every text: (trigram int, n long)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    s = symbols(f" {text.lower()} ").astype(np.int32)
                    code = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
                    if len(code) * 8 < len(total):
                        np.add.at(total, code, 1)
                    else:
                        total += np.bincount(code, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["trigram", "n"])

    counted = docs.select(column(docs, text_col).cast("string").alias("text")).mapInArrow(
        count, "trigram int, n long")
    return counted.groupBy("trigram").agg(F.sum("n").alias("n"))


class Restorer(dict):
    """Restores doubtful words by Viterbi decoding under a letter trigram model.

    The mapping from a word to its reading fills itself as words are looked up and
    starts anew when it holds ``most_words``.
    """

    def __init__(self, trigrams: np.ndarray, counts: np.ndarray, most_words: int = 300_000):
        super().__init__()
        table = np.full(SYMBOLS ** 3, 0.1)
        table[trigrams] += counts
        table = table.reshape(-1, SYMBOLS)
        self.log_p = np.log(table / table.sum(axis=1, keepdims=True)).tolist()
        self.most_words = most_words

    @staticmethod
    def options(word: str, i: int) -> list[tuple[str, float]]:
        """What character ``i`` may stand for, with the channel's cost of each reading."""
        c = word[i]
        repeated = i > 0 and word[i - 1] == c
        if c.isalpha() or c == " ":
            return [(c, 0.0), ("", DROP_COST)] if repeated or c == " " else [(c, 0.0)]
        letters = STAND_INS.get(c, "")
        out = [(c, SIGN_COST)] + [(x, STAND_IN_COST + math.log(len(letters))) for x in letters]
        return out + [("", DROP_COST)] if repeated or c in SEPARATORS else out

    def decode(self, word: str) -> str:
        """The likeliest reading of a word or of spaced letters."""
        best = {(0, 0): (0.0, "")}
        for i in range(len(word)):
            step: dict[tuple[int, int], tuple[float, str]] = {}
            for text, cost in self.options(word, i):
                s = _LETTERS.find(text) + 1 if text else -1
                for (a, b), (so_far, out) in best.items():
                    if s < 0:
                        key, total = (a, b), so_far + cost
                    else:
                        key, total = (b, s), so_far + cost - self.log_p[a * SYMBOLS + b][s]
                    if key not in step or total < step[key][0]:
                        step[key] = (total, out + text)
            best = step
        return min((c - self.log_p[a * SYMBOLS + b][0], out) for (a, b), (c, out) in best.items())[1]

    def __missing__(self, word: str) -> str:
        core = word.strip(EDGE_SIGNS)
        if len(self) >= self.most_words:
            self.clear()
        found = word.replace(core, self.decode(core), 1) if DOUBTFUL.search(core) else word
        whole = word.lstrip(EDGE_SIGNS).rstrip(EDGE_SIGNS.replace("*", ""))
        plain = whole.rstrip(LAST_SIGNS)
        if plain != whole and plain[-1:].isalpha():  # both readings, without the signs and with them as letters
            found = f"{self[plain]} {self.decode(whole)}"
        self[word] = found
        return found

    def text(self, text: str) -> str:
        """The whole text in lower case, its doubtful words restored, single-spaced."""
        lower = SPACED.sub(lambda m: m[1] + self.decode(m[2]), text.lower())
        return " ".join(map(self.__getitem__, lower.split()))


def plain_bytes(restored: str) -> bytes:
    """Restored text as bytes with a space around every word."""
    return b" " + restored.encode("utf-8", "replace").translate(_PLAIN) + b" "


def byte_grams(text: bytes, size: int) -> np.ndarray:
    """The distinct byte strings of one length, packed into integers."""
    x = np.frombuffer(text, np.uint8).astype(np.uint64)
    if len(x) < size:
        return np.empty(0, np.uint64)
    packed = np.zeros(len(x) - size + 1, np.uint64)
    for k in range(size):
        packed |= x[k:k + len(packed)] << np.uint64(8 * k)
    return np.unique(packed)


@dataclass(frozen=True)
class ToxicityModel:
    """Marks of toxic text with their precision, and what the restorer needs."""

    marks: tuple[tuple[bytes, float], ...]
    base: float
    trigrams: np.ndarray
    counts: np.ndarray

    def score(self, text: bytes) -> float:
        """Noisy-or of the marks found, over the rate among texts without any."""
        clean = 1.0 - self.base
        for mark, precision in self.marks:
            if mark in text:
                clean *= 1.0 - precision
        return 1.0 - clean


def positions(grams: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Where the values of ``held`` stand in the sorted ``grams``; absent ones are left out."""
    at = np.searchsorted(grams, held)
    at[at == len(grams)] = 0
    return at[grams[at] == held] if len(grams) else at[:0]


def telling_words(texts: list[bytes], toxic: np.ndarray, least_precision: float) -> dict[bytes, float]:
    """Words that toxic texts use again and again and clean ones don't, with a space around, and their precision.

    A word needs so many toxic texts that with a chance of 19 in 20 no word is found in them alone by accident,
    and as many different pairs of neighbours, so that the words of one text that was copied don't count.
    """
    if toxic.all() or not toxic.any():
        return {}
    bad = [texts[i] for i in np.flatnonzero(toxic)]
    n_bad, n_good, contexts = Counter(), Counter(), defaultdict(set)
    for text in bad:
        n_bad.update(set(text.split()))
    support = max(3.0, math.log(20 * max(1, len(n_bad))) / -math.log(toxic.mean()))
    n_bad = {w: n for w, n in n_bad.items() if n >= support}
    for text in bad:
        words = text.split()
        for before, word, after in zip([b"", *words], words, [*words[1:], b""]):
            if word in n_bad and len(contexts[word]) < support:
                contexts[word].add(hash((before, after)))
    often = {w for w, seen in contexts.items() if len(seen) >= support}
    for i in np.flatnonzero(~toxic):
        n_good.update(often.intersection(texts[i].split()))
    precision = {b" " + w + b" ": (n_bad[w] + 0.1) / (n_bad[w] + n_good[w] + 0.2) for w in sorted(often)}
    return {w: p for w, p in precision.items() if p >= least_precision}


def choose_marks(texts: list[bytes], toxic: np.ndarray, sizes: Iterable[int] = (5, 6, 7),
                 least_precision: float = 0.9) -> tuple[tuple[tuple[bytes, float], ...], float]:
    """All telling words, and a greedy cover of the toxic texts by byte strings that clean texts lack.

    Each step takes the string with the largest gain: the toxic texts it covers anew,
    less five for each clean text that has it. A string that merely comes along in
    copies of a covered text is thus never taken. Words that stand beside others in the training texts may stand
    alone later, so the telling ones are marks whether or not the cover needs them.
    Returns the strings with their smoothed precision, and the smoothed share of
    toxic texts among those that hold none of them.
    """
    telling = telling_words(texts, toxic, least_precision)
    bad, good = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    support = max(3, len(bad) // 200)
    marks: list[tuple[bytes, float]] = []
    per_size = []
    for size in sizes:
        held = [byte_grams(texts[i], size) for i in bad]
        if not held:
            continue
        grams, n_bad = np.unique(np.concatenate(held), return_counts=True)
        grams, n_bad = grams[n_bad >= support], n_bad[n_bad >= support]
        n_good = np.zeros(len(grams), np.int64)
        for i in good:
            n_good[positions(grams, byte_grams(texts[i], size))] += 1
        precision = (n_bad + 0.1) / (n_bad + n_good + 0.2)
        keep = precision >= least_precision
        grams, precision = grams[keep], precision[keep]
        if len(grams):
            per_size.append((size, grams, precision, n_good[keep], [positions(grams, h) for h in held]))
    open_ = np.ones(len(bad), bool)
    while open_.any():
        best = (support - 1, 0, 0)
        for k, (_, grams, _, n_good, where) in enumerate(per_size):
            n = np.bincount(np.concatenate([where[i] for i in np.flatnonzero(open_)]), minlength=len(grams))
            gain = n - 5 * n_good
            best = max(best, (int(gain.max()), k, int(gain.argmax())))
        if best[0] < support:
            break
        _, k, g = best
        size, grams, precision, _, where = per_size[k]
        marks.append((int(grams[g]).to_bytes(8, "little")[:size], float(precision[g])))
        open_ &= np.array([g not in w for w in where])
    left = int(open_.sum())
    marks = list((telling | dict(marks)).items())
    return tuple(marks), (left + 0.05) / (left + len(good) + 1.0)


def label_sample(labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 rows: int = 8_000) -> DataFrame:
    """About ``rows`` labels (id, label), up to a quarter of them toxic, picked by a hash of the id.

    Rows without an id or a 0/1 label are left out; repeated ids count once.
    """
    known = labels.select(column(labels, id_col).alias("id"),
                          column(labels, label_col).cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    n = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, rows / 4 / max(1, n.get(1, 0))).otherwise(
        rows * 3 / 4 / max(1, n.get(0, 0)))
    return known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
        id_col: str = "doc_id", sample_rows: int = 8_000) -> ToxicityModel:
    """Learn the character model from every text and the marks from a sample of labelled texts.

    ``labels`` has 0/1 labels by document id. The marks are fitted on about
    ``sample_rows`` labelled texts, which the driver holds; that bound does not grow
    with the data. Without toxic labels the model scores every text near zero.
    """
    model = count_trigrams(docs, text_col).toPandas()
    trigrams, counts = model["trigram"].to_numpy(np.int64), model["n"].to_numpy(np.float64)
    restorer = Restorer(trigrams, counts)
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(label_sample(labels, label_col, id_col, sample_rows)), "id")
    rows = sorted((r["id"], r["label"], r["text"] or "") for r in sample.collect())
    marks, base = choose_marks([plain_bytes(restorer.text(t)) for _, _, t in rows],
                               np.array([label == 1 for _, label, _ in rows], bool))
    return ToxicityModel(marks, base, trigrams, counts)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1, higher for toxic; null and empty texts get the base rate."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(model.trigrams, model.counts)
        for batch in batches:
            yield pd.Series([model.score(plain_bytes(restorer.text(t or ""))) for t in batch],
                            dtype="float64")

    return score(F.coalesce(text.cast("string"), F.lit("")))

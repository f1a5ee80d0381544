"""Quality rules on how well text compresses.

Prose compresses to a ratio that depends on its length but little on its content.
Text far below the band of its length repeats itself; text far above it is close to
random. Both the whole document and fixed chunks of it have to keep to their bands, so
that a good beginning can't hide a bad rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: (least bytes, lowest ratio, highest ratio) of compressed to plain size for whole documents.
#: Longer prose compresses better. Clean prose lies well inside: the lowest ratios are about three
#: quarters of what it usually reaches at that length, so a small vocabulary doesn't fail.
DOCUMENT_BANDS = (
    (0, 0.0, 9.0), (200, 0.40, 0.95), (1_000, 0.36, 0.80), (2_000, 0.34, 0.75), (4_000, 0.32, 0.70),
    (8_000, 0.31, 0.65), (16_000, 0.30, 0.65), (32_000, 0.28, 0.65), (64_000, 0.26, 0.65))
#: The band of a chunk, and the share of a text that chunks outside it may cover.
CHUNK_BYTES, CHUNK_BAND, LOOSE_CHUNKS = 4_096, (0.30, 0.70), 0.25
SIGNS = "#*$%&|<>"
LEVEL = 3


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of consecutive words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    n = Counter(windows)
    twice = np.fromiter((n[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:i + len(windows)] |= twice
    return int(covered.sum())


def in_band(size: int, ratio: float, bands: Sequence[tuple[int, float, float]]) -> bool:
    """Whether the ratio lies in the band of the last class that the size reaches."""
    _, low, high = [b for b in bands if size >= b[0]][-1]
    return low <= ratio <= high


def measures(text: bytes, pack: zstandard.ZstdCompressor,
             bands: Sequence[tuple[int, float, float]] = DOCUMENT_BANDS) -> tuple:
    """The rules' figures for one text: see ``quality``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    plain = text.decode("utf-8", "replace")
    n_repeat = repeated_words(words)
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    ratio = len(pack.compress(text)) / max(1, len(text))
    starts = list(range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(text) % CHUNK_BYTES:  # the last chunk ends with the text and overlaps the one before
        starts.append(len(text) - CHUNK_BYTES)
    loose = [i for i in starts
             if not CHUNK_BAND[0] <= len(pack.compress(text[i:i + CHUNK_BYTES])) / CHUNK_BYTES <= CHUNK_BAND[1]]
    covered = sum(min(CHUNK_BYTES, after - i) for i, after in zip(loose, [*loose[1:], len(text)]))
    kept = not failed and in_band(len(text), ratio, bands) and covered <= LOOSE_CHUNKS * len(text)
    return (len(words), len(plain) - sum(map(plain.count, " \t\n\v\f\r")), sum(map(plain.count, SIGNS)),
            len(lines) - len(set(lines)), n_repeat, failed, ratio, len(loose), kept)


def quality(text: Column, bands: Sequence[tuple[int, float, float]] = DOCUMENT_BANDS) -> Column:
    """A struct with each text's figures and verdict.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in three-word windows
    found twice or more); ``base_failed`` (under 50 words, or over half of them repeated);
    ``ratio`` of compressed to plain bytes; ``n_loose_chunks`` outside the chunk band; ``kept``.
    Null counts as an empty text, which fails.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, ratio double, n_loose_chunks long, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        pack = zstandard.ZstdCompressor(level=LEVEL)
        return pd.DataFrame([measures(t, pack, bands) for t in texts],
                            columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                     "base_failed", "ratio", "n_loose_chunks", "kept"])

    return judge(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))

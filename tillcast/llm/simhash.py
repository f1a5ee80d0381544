"""Near-duplicate groups by SimHash fingerprints and anchor points.

Fingerprints of 64 bits that differ in at most three places differ in at most one
place in one of their halves. The codewords of a perfect Hamming code serve as
anchors of a half: every value lies within distance one of exactly one anchor, its
home, and two values that differ in one place lie within distance two of each
other's home. So each fingerprint goes to all anchors within distance two, and only
those at home there are compared with the others.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillcast.llm.common import column, fresh_name
from tillcast.llm.components import connected_components
from tillcast.session import ensure_checkpoint_dir

#: Differing bits that the anchors of two halves can find.
MOST_BITS = 3


def simhash(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """Signed 64-bit fingerprint: each bit is 1 if set in over half the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.dtype("<u8"))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text's word shingles as a long; ASCII capitals count as small letters.

    A text with fewer words than a shingle is one shingle; null and wordless texts get 0.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


#: SQL over a 32-bit ``half``: the combined numbers of its set bits, counted from 1 to 31.
#: The last bit is left out.
_SYNDROME = " + ".join(
    f"shiftleft(bit_count(half & {sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)}L) & 1, {k})"
    for k in range(5))
#: The home differs from the half in the bit that the syndrome ``s`` names, if any ...
_HOME = "half ^ if(s = 0, 0L, shiftleft(1L, s - 1))"
#: ... and each other anchor in two bits whose numbers combine to the syndrome.
_OTHERS = ("transform(filter(sequence(1, 31), i -> i < (i ^ s)),"
           " i -> half ^ shiftleft(1L, i - 1) ^ shiftleft(1L, (i ^ s) - 1))")


def fingerprint_links(prints: DataFrame, print_col: str, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    distinct = prints.select(column(prints, print_col).alias("p")).where("p is not null").distinct()
    halves = distinct.select("p", F.explode(F.expr(
        "array(struct(0L as side, p & 4294967295L as half),"
        " struct(4294967296L as side, shiftrightunsigned(p, 32) as half))")).alias("h"))
    halves = halves.select("p", "h.side", F.expr("h.half & 2147483647L").alias("half"))
    halves = halves.withColumn("s", F.expr(_SYNDROME))
    at_home = halves.select(F.col("p").alias("a"), F.expr(f"side + ({_HOME})").alias("home"))
    near = halves.select(F.col("p").alias("b"), F.explode(F.expr(
        f"transform(concat(array({_HOME}), {_OTHERS}), x -> side + x)")).alias("anchor"))
    met = at_home.join(near, F.expr(f"home = anchor and a < b and bit_count(a ^ b) <= {most_bits}"))
    return met.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and group of every document: (id, fingerprint, component_id).

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked, and
    groups are the components of those links. ``fingerprint`` is 16 hexadecimal digits,
    ``component_id`` the group's smallest id (null if it has none). Repeated rows and
    ids stay; null texts count as empty; an empty table gives an empty result.
    """
    prints = _prints(docs, text_col, id_col, shingle_words)
    return prints.join(_groups(prints, most_bits), "p").select(
        "doc_id", F.lpad(F.lower(F.hex("p")), 16, "0").alias("fingerprint"), "component_id")


def _prints(docs: DataFrame, text_col: str, id_col: str, shingle_words: int) -> DataFrame:
    """Written once, since several steps read the fingerprints."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(column(docs, id_col).alias("doc_id"),
                       fingerprint(column(docs, text_col), shingle_words).alias("p")).checkpoint()


def _groups(prints: DataFrame, most_bits: int) -> DataFrame:
    """Group of every distinct fingerprint: (p, root, component_id)."""
    first = prints.groupBy("p").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints, "p", most_bits), "a", "b")
    rooted = first.join(roots, first["p"] == roots["node"], "left").select(
        "p", "first_id", F.coalesce("root", "p").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.select("p", "root").join(least, "root")


def keep_one_per_group(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without near-duplicates: one row of each group stays, with all its columns.

    It is a row of the group's smallest id (any row, if the group has no id).
    """
    prints = _prints(docs, text_col, id_col, shingle_words)
    firsts = prints.join(_groups(prints, most_bits), "p").where("doc_id <=> component_id")
    firsts = firsts.groupBy("root").agg(F.min(F.struct("doc_id", "p")).alias("first"))
    kept_id, kept_print, own = (fresh_name(docs, n) for n in ("kept_id", "kept_print", "own_print"))
    firsts = firsts.select(F.col("first.doc_id").alias(kept_id), F.col("first.p").alias(kept_print))
    rows = docs.join(firsts, column(docs, id_col).eqNullSafe(F.col(kept_id)))
    rows = rows.withColumn(own, fingerprint(column(rows, text_col), shingle_words))
    rows = rows.where(F.col(own) == F.col(kept_print)).dropDuplicates([own, kept_id])
    return rows.select(*[column(rows, c) for c in docs.columns])

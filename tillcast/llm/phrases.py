"""Phrase collocations by relational mining of set after set.

The occurrences of words, sorted by place, are a relation. Joining occurrences of frequent phrases at
adjacent places gives those of the next length; they are counted by group, and a semi-join with the
frequent groups leaves the relation for the round after. Relations are written to the shared folder.

A bundle of texts is one row: a sorted array of word numbers with zeros between pieces of text, and a
bit for each place where a frequent phrase starts. So the join of adjacent places needs no shuffle,
and only the distinct phrases of a bundle travel to be counted and judged. They do so as 64-bit hashes
of language and words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillcast.llm.common import column
from tillcast.llm.rolling import dealt, mixed, packed, unpacked
from tillcast.session import work_folder

#: Texts are bundled until they have so many words.
BUNDLE_WORDS = 1_200_000
#: Counts of about so many distinct phrases of bundles meet in a slot.
SLOT_PHRASES = 1_000_000
#: Bytes of text that are split into words at a time.
_CHUNK = 1 << 20
#: Every sign that ends a piece becomes a line break, and tabs become spaces.
_SIGNS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
_PLACES = {"codes": pa.binary(), "starts": pa.binary(), "keys": pa.binary(), "langs": pa.list_(pa.string()),
           "words": pa.binary()}
_RELATION = "bundle long, codes binary, starts binary, keys binary, langs array<string>, words binary"
_NAMED = ("array<struct<key: long, lang: string, phrase: binary, a: long, firsts: array<long>, rests: array<long>,"
          " inside: array<long>>>")
_NAMED_ARROW = pa.list_(pa.struct([
    ("key", pa.int64()), ("lang", pa.string()), ("phrase", pa.binary()), ("a", pa.int64()),
    ("firsts", pa.list_(pa.int64())), ("rests", pa.list_(pa.int64())), ("inside", pa.list_(pa.int64()))]))


def _row(bundle: int, values: dict, extra: dict | None = None) -> pa.RecordBatch:
    columns = {"bundle": pa.array([bundle], pa.int64())} | {n: pa.array([values[n]], t) for n, t in _PLACES.items()}
    return pa.RecordBatch.from_pydict(columns | (extra or {}))


class _Bundle:
    """Words of many texts in order, as hashes of language and word, with zeros between pieces."""

    def __init__(self) -> None:
        self.hashes: list[np.ndarray] = []
        self.vocabulary: dict[int, tuple[str, bytes]] = {}
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        parts = text.lower().translate(_SIGNS).replace(b"\n", b" \n ").split(b" ")
        encoded = pa.array(parts, pa.large_binary()).dictionary_encode()
        seed = xxh3_64_intdigest(lang)
        known = {w: xxh3_64_intdigest(w, seed) or 1 for w in encoded.dictionary.to_pylist()}
        values = np.array([0 if w == b"\n" else h for w, h in known.items()], np.uint64)
        index = encoded.indices.to_numpy()
        if b"" in known:
            index = index[index != list(known).index(b"")]
        self.vocabulary.update((h, (lang, w)) for w, h in known.items())
        self.hashes += [values[index], np.zeros(1, np.uint64)]
        self.size += len(index) + 1

    def relation(self) -> dict:
        hashes = np.concatenate(self.hashes)
        gap = hashes == 0
        hashes = hashes[~(gap & np.append(True, gap[:-1]))]
        keys, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        # The commonest words get the smallest numbers, which compress best; zero stays the gap.
        order = np.argsort(-counts, kind="stable")
        order = np.concatenate([np.flatnonzero(keys == 0), order[keys[order] != 0]])
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        keys = keys[order]
        langs = {lang: n for n, lang in enumerate({v[0] for v in self.vocabulary.values()})}
        names = (self.vocabulary[k] if k else (None, b"") for k in keys.tolist())
        return {"codes": packed(place[codes]), "starts": np.packbits(hashes != 0).tobytes(), "keys": keys.tobytes(),
                "langs": list(langs), "words": b"\n".join([b"%d %b" % (langs.get(lang, 0), w) for lang, w in names])}


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relations of all words, from batches of (lang, text, row number)."""
    bundle, waiting, number = _Bundle(), {}, None
    for batch in batches:
        for lang, text, row in zip(*batch.columns):
            number = row.as_py() if number is None else number
            texts = waiting.setdefault(lang.as_py(), [])
            texts.append(text.as_py())
            if sum(map(len, texts)) > _CHUNK:
                bundle.add(lang.as_py(), b"\n".join(waiting.pop(lang.as_py())))
                if bundle.size > BUNDLE_WORDS:
                    yield _row(number, bundle.relation())
                    bundle, number = _Bundle(), number + 1
    for lang, texts in waiting.items():
        bundle.add(lang, b"\n".join(texts))
    if bundle.size:
        yield _row(number, bundle.relation())


class _Places:
    """The arrays of one relation row, with the hashes of phrases by place."""

    def __init__(self, codes: bytes, starts: bytes, keys: bytes):
        self.codes = unpacked(codes, np.int32)
        self.starts = np.unpackbits(np.frombuffer(starts, np.uint8), count=len(self.codes)).astype(bool)
        self.hashes = [np.frombuffer(keys, np.uint64)[self.codes]]

    def phrases(self, words: int) -> np.ndarray:
        """Hash of the ``words`` words from each place on that has so many places after it."""
        while len(self.hashes) < words:
            longest, ends = self.hashes[-1], self.hashes[0][len(self.hashes):]
            self.hashes.append(mixed(longest[:len(ends)] * np.uint64(0x9E3779B97F4A7C15) + ends))
        return self.hashes[words - 1]

    def joined(self, words: int) -> np.ndarray:
        """Places where phrases of ``words`` words start, if those one word shorter do here and at the next place."""
        if words == 1:
            return np.flatnonzero(self.starts)
        found = np.flatnonzero(self.starts[:-1] & self.starts[1:])
        return found[found <= len(self.codes) - words]


def _counted(words: int, slots: int):
    """Counts of the distinct phrases of each bundle, dealt into slots by ranges of their hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, *arrays in zip(*(c.to_pylist() for c in batch.columns)):
                places = _Places(*arrays)
                keys, counts = np.unique(places.phrases(words)[places.joined(words)], return_counts=True)
                slot, parts = dealt(keys, slots)
                for at in range(0, len(parts), 1000):
                    some = parts[at:at + 1000]
                    # Steps from key to key are smaller than the keys.
                    yield pa.RecordBatch.from_pydict({
                        "slot": slot[at:at + 1000], "bundle": np.full(len(some), bundle),
                        "keys": pa.array([packed(np.diff(keys[p], prepend=np.uint64(0))) for p in some], pa.binary()),
                        "counts": pa.array([packed(counts[p]) for p in some], pa.binary())})
    return count


def _judged(least_count: int):
    """Which phrases of each bundle are frequent overall, from all counts of a slot."""
    def judge(counts: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in counts["keys"].to_pylist()]
        sizes = np.array([len(p) for p in parts])
        keys = np.concatenate(parts)
        n = np.concatenate([unpacked(c, np.int64) for c in counts["counts"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
        members = np.diff(first, append=len(keys))
        totals = np.add.reduceat(n[order], first)
        frequent = np.empty(len(keys), bool)
        frequent[order] = np.repeat(totals >= least_count, members)
        # One bundle names each phrase, drawn by hash so that none has to name most of them.
        known = np.flatnonzero(totals >= least_count)
        namer = order[first[known] + (keys[order[first[known]]] >> np.uint64(7)).astype(np.int64) % members[known]]
        total = np.zeros(len(keys), np.int64)
        total[namer] = totals[known]
        ends = np.cumsum(sizes)
        rows = [(np.packbits(frequent[a:b]).tobytes(), keys[a:b][total[a:b] > 0].view(np.int64), total[a:b][total[a:b] > 0])
                for a, b in zip(ends - sizes, ends)]
        return pa.table({
            "bundle": counts["bundle"], "slot": counts["slot"], "size": sizes,
            "frequent": pa.array([r[0] for r in rows], pa.binary()),
            "keys": pa.array([r[1] for r in rows], pa.list_(pa.int64())),
            "totals": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})
    return judge


def _semi_joined(words: int):
    """Keeps the places of frequent phrases, and names those that this bundle has to name."""
    def keep(left: pa.Table, right: pa.Table) -> pa.Table:
        if not right.num_rows:  # no two words are neighbours here
            return pa.Table.from_batches([_row(0, dict.fromkeys(_PLACES), {"named": pa.array([None], _NAMED_ARROW)})]).slice(1)
        row = left.to_pylist()[0]
        vocabulary = row["words"].split(b"\n")
        places = _Places(row["codes"], row["starts"], row["keys"])
        at = places.joined(words)
        keys, example, place = np.unique(places.phrases(words)[at], return_index=True, return_inverse=True)
        right = right.sort_by("slot").combine_chunks()
        frequent = np.concatenate([np.unpackbits(np.frombuffer(f, np.uint8), count=n)
                                   for f, n in zip(right["frequent"].to_pylist(), right["size"].to_pylist())]).astype(bool)
        asked, totals = (pc.list_flatten(right[name]).combine_chunks() for name in ("keys", "totals"))
        spots = at[example[np.searchsorted(keys, asked.to_numpy().view(np.uint64))]]
        at = at[frequent[place]]

        def keys_of(spans: list[tuple[int, int]]) -> pa.Array:
            """For each named phrase, the keys of its parts from a word on with so many words."""
            parts = [places.phrases(size)[spots + begin].view(np.int64) for begin, size in spans]
            flat = np.stack(parts, axis=1).ravel() if parts else np.zeros(0, np.int64)
            return pa.ListArray.from_arrays(np.arange(len(spots) + 1, dtype=np.int32) * len(parts), flat)

        cuts = range(1, words)
        shorter = [(begin, size) for size in range(2, words) for begin in range(words - size + 1)]
        numbers = np.stack([places.codes[spots + k] for k in range(words)], axis=1).tolist()
        texts = [[vocabulary[c].split(b" ") for c in n] for n in numbers]
        named = pa.StructArray.from_arrays([
            asked, pa.array([row["langs"][int(t[0][0])] for t in texts], pa.string()),
            pa.array([b" ".join([w for _, w in t]) for t in texts], pa.binary()), totals,
            keys_of([(0, k) for k in cuts]), keys_of([(k, words - k) for k in cuts]), keys_of(shorter)],
            fields=list(_NAMED_ARROW.value_type))
        named = pa.ListArray.from_arrays([0, len(named)], named)

        # Places outside all frequent phrases go; one stays as a gap between those that weren't neighbours.
        starts = np.zeros(len(places.codes), bool)
        starts[at] = True
        covered = starts.copy()
        for k in cuts:
            covered[k:] |= starts[:-k]
        kept = covered | np.append(False, covered[:-1])
        values = row | {"codes": packed(np.where(covered, places.codes, 0)[kept]),
                        "starts": np.packbits(starts[kept]).tobytes()}
        return pa.Table.from_batches([_row(row["bundle"], values, {"named": named})])
    return keep


def frequent_phrases(docs: DataFrame, folder: str, most_words: int, least_count: int) -> tuple[DataFrame, DataFrame]:
    """Words and their counts, and the frequent phrases of 2 to ``most_words`` words with their parts.

    ``docs`` has (lang string, text binary) without nulls. Returns (key, n) of the frequent words and (key,
    lang, phrase, a, firsts, rests, inside): how often the phrase occurs, the keys of its first and other
    words for each cut, and those of shorter phrases inside it.
    """
    spark = docs.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    places = written(docs.select("lang", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        _bundles, _RELATION), "words")
    n = places.agg(F.sum(F.octet_length("codes")) / 4).first()[0] or 0
    slots = max(1, int(n) // SLOT_PHRASES)

    def judged(size: int) -> DataFrame:
        counts = places.select("bundle", "codes", "starts", "keys").mapInArrow(
            _counted(size, slots), "slot long, bundle long, keys binary, counts binary")
        return counts.groupBy("slot").applyInArrow(_judged(least_count), (
            "bundle long, slot long, size long, frequent binary, keys array<bigint>, totals array<bigint>"))

    words = written(judged(1).select(F.explode(F.arrays_zip("keys", "totals")).alias("w")).select("w.*"), "word_counts")
    found = None
    for size in range(2, most_words + 1):
        places = written(places.groupBy("bundle").cogroup(judged(size).groupBy("bundle")).applyInArrow(
            _semi_joined(size), f"{_RELATION}, named {_NAMED}"), f"phrases_{size}")
        named = places.select(F.explode("named").alias("p")).select("p.*")
        found = named if found is None else found.unionAll(named)
        places = places.drop("named")
    return words, found


def _exact_score(a: Column, l: Column, r: Column) -> Column:
    """floor(2,000,000 a / (l + r)), also where the product passes 64 bits."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"),
                           (l + r).cast("decimal(20,0)")).cast("long")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 4,
                 least_count: int = 30, top: int = 2000, contained_percent: int = 80) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Returns (lang, rank, phrase, a, l, r, n, score). A phrase has 2 to ``most_words`` words and occurs ``a``
    times, at least ``least_count``. It is cut where its parts, which occur ``l`` and ``r`` times, hold together
    least; the score is two million times a / (l + r), rounded down. Phrases inside a longer one that is at
    least ``contained_percent`` as frequent are left out. Each language has its first ``top`` by score, then
    count, then the bytes of the phrase. ``n`` counts all words of the language.

    Letters A to Z are taken in lower case. Pieces end at ``.,;:!?`` and line breaks, words at spaces and tabs.
    Null texts count as empty, null languages as "und"; repeated rows count again.
    """
    folder = work_folder(docs.sparkSession, "phrases")
    text = F.coalesce(column(docs, text_col).cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(column(docs, lang_col).cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
    sizes = rows.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(_WORD))).cast("long").alias("n"))
    words, found = frequent_phrases(rows.withColumn("text", F.col("text").cast("binary")), folder, most_words, least_count)

    counts = words.unionAll(found.select("key", "a"))
    cuts = found.select("key", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts")).select(
        "key", "cut", "parts.*")
    cuts = cuts.join(counts.toDF("firsts", "l"), "firsts").join(counts.toDF("rests", "r"), "rests")
    weakest = found.select("key", "a").join(cuts, "key").groupBy("key").agg(F.min(F.struct(
        _exact_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("least"))
    longer = found.select("a", F.explode("inside").alias("key")).groupBy("key").agg(F.max("a").alias("longer"))
    scored = found.join(longer, "key", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a"))).join(weakest, "key").select(
        "lang", F.col("phrase").cast("string").alias("phrase"), "a", "least.l", "least.r", "least.score")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's first phrases are among the first of each of its parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(16))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
    ranked = first.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Removal of long byte strings that occur more than once in a corpus.

An index family of suffix arrays finds the strings: each batch of suffixes is sorted, merge-scanned
against the sorted levels that exist, and becomes a level itself; levels of about equal size merge, so there
are never more than a logarithmic number. Only the first ``length`` bytes of a suffix matter, so suffixes are
ordered by a hash of those. The order's range is cut into slots, and each slot has levels of its own: tasks
share the work evenly, however many texts have a passage in common.

Most suffixes never get that far. The byte string of the smallest hash within each window of
``length`` bytes is its anchor. Equal windows have equal anchors, so text whose anchors are unique
is unique. Neighbouring windows with one anchor form a zone, and a zone found twice as a whole
is repeated as a whole; one of its copies goes on. The suffix arrays settle zones that share an anchor but differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.common import column, split_by_ids
from tillcast.llm.rolling import Rolling, covered, dealt, mixed, packed, unpacked
from tillcast.session import ensure_checkpoint_dir, work_folder

ANCHOR_BYTES = 64
#: A long text is cut into so many windows at a time; positions below fit into 24 bits.
STRETCH = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
#: A run of windows is one number: its first start, the way from there to the anchor, and the
#: number of further starts, the last two in so many bits each.
_BITS = 12
_LOW = (1 << _BITS) - 1
_BYTE_HASH = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def rolled(text: bytes) -> Rolling:
    return Rolling(_BYTE_HASH[np.frombuffer(text, np.uint8)])


def sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    """Least value of every ``size`` neighbours, from running minima in blocks of that size."""
    n = len(x) - size + 1
    blocks = np.full(-(-len(x) // size) * size, np.iinfo(x.dtype).max, x.dtype)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, size)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[size - 1:size - 1 + n])


def zones(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Zones of a text: hash of the anchor, hash of all bytes of the zone's windows, and their run."""
    for begin in range(0, len(text) - length + 1, STRETCH):
        rolling = rolled(text[begin:begin + STRETCH + length - 1])
        grams = rolling.windows(ANCHOR_BYTES)
        # The place in the low bits makes the first of equal strings the anchor.
        ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        anchor = (sliding_least(ranked, length - ANCHOR_BYTES + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        whole = rolling.stretches(first, last + length) ^ mixed((last - first + 1).astype(np.uint64))
        at = anchor[first]
        yield grams[at], whole, (begin + first) << 2 * _BITS | (at - first) << _BITS | (last - first)


def _zones(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = [(i, *z) for i, t in zip(ids, texts) for z in zones(t, length)]
            if not found:
                continue
            doc = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            anchor, whole, run = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
            # Of zones that the batch holds twice, one goes on to meet those of other batches, and
            # the others travel under numbers of their own: no anchor gathers them.
            order = np.lexsort((whole, anchor))
            anchor, whole, doc, run = anchor[order], whole[order], doc[order], run[order]
            new = np.ones(len(doc) + 1, bool)
            new[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
            repeated = ~(new[:-1] & new[1:])
            anchor = np.where(new[:-1], anchor, mixed(doc.astype(np.uint64) * _PLACE + run.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc), pa.array(run),
                 pa.array(repeated)], names=["anchor", "whole", "doc", "run", "repeated"])
    return find


_ZONES = pa.schema([("bundle", pa.int64()), ("docs", pa.binary()), ("runs", pa.binary()), ("bytes", pa.binary())])


def _bundles(length: int, bundle_windows: int):
    """Bundles of zones with their bytes, from (doc, text, runs asked for, row number)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, runs, parts, held, number = [], [], [], 0, None

        def bundle() -> pa.RecordBatch:
            row = {"bundle": number, "docs": packed(np.array(docs, np.int64)), "runs": packed(np.array(runs, np.int64)),
                   "bytes": b"".join(parts)}
            return pa.RecordBatch.from_pylist([row], schema=_ZONES)

        for batch in batches:
            for doc, text, asked, row in zip(*batch.columns):
                number = row.as_py() if number is None else number
                doc, text = doc.as_py(), text.as_py()
                for run in asked.as_py():
                    first = run >> 2 * _BITS
                    docs.append(doc)
                    runs.append(run)
                    parts.append(text[first:first + (run & _LOW) + length])
                    held += (run & _LOW) + 1
                    if held >= bundle_windows:
                        yield bundle()
                        docs, runs, parts, held, number = [], [], [], 0, number + 1
        if docs:
            yield bundle()
    return gather


#: Windows are hashed for so many zones at a time, which takes a few MB however large the bundle is.
ZONES_AT_ONCE = 256


def _suffixes(runs: np.ndarray, joined: bytes, length: int) -> np.ndarray:
    """The hash of every window of a bundle's zones, zone by zone."""
    counts = (runs & _LOW) + 1
    ends = np.cumsum(counts)
    sizes = counts + length - 1
    hashes, begin = np.empty(counts.sum(), np.uint64), 0
    for at in range(0, len(runs), ZONES_AT_ONCE):
        n, size = counts[at:at + ZONES_AT_ONCE], sizes[at:at + ZONES_AT_ONCE]
        # The zone's place among the bytes, less its place among the windows, and the window's own.
        place = np.repeat(np.cumsum(size) - size - np.cumsum(n) + n, n) + np.arange(n.sum())
        end = begin + int(size.sum())
        last = ends[at + len(n) - 1]
        hashes[last - len(place):last] = rolled(joined[begin:end]).stretches(place, place + length)
        begin = end
    return hashes


def _suffix_arrays(length: int, slots: int):
    """The suffix array of each bundle, cut into slots by ranges of the hashes that order it."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, _, runs, joined in zip(*batch.columns):
                keys = _suffixes(unpacked(runs.as_py(), np.int64), joined.as_py(), length)
                keys, counts = np.unique(keys, return_counts=True)
                slot, parts = dealt(keys, slots)
                # Steps from hash to hash are smaller than the hashes.
                yield pa.RecordBatch.from_pydict({
                    "slot": slot, "bundle": np.full(len(slot), bundle.as_py()),
                    "suffixes": pa.array([packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                    "repeated": pa.array([np.packbits(counts[p] > 1).tobytes() for p in parts], pa.binary())})
    return sort


class SuffixLevels:
    """Suffix arrays of geometrically growing sizes, and which suffixes have an equal."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.matched = np.zeros(1024, bool)
        self.size = 0

    def add(self, prefixes: np.ndarray) -> None:
        """Take in a batch of suffixes, given by the hashes of their first bytes."""
        number = np.arange(self.size, self.size + len(prefixes))
        self.size += len(prefixes)
        if self.size > len(self.matched):
            self.matched = np.concatenate([self.matched, np.zeros(self.size, bool)])
        order = np.argsort(prefixes, kind="stable")
        keys, number = prefixes[order], number[order]
        same = keys[1:] == keys[:-1]
        self.matched[number[1:][same]] = self.matched[number[:-1][same]] = True
        for old_keys, old_number in self.levels:
            at = np.minimum(np.searchsorted(old_keys, keys), len(old_keys) - 1)
            hit = old_keys[at] == keys
            # Further equals in the level were matched when the second of them came.
            self.matched[number[hit]] = self.matched[old_number[at[hit]]] = True
        while self.levels and len(self.levels[-1][0]) <= 2 * len(keys):
            old_keys, old_number = self.levels.pop()
            keys, number = np.concatenate([old_keys, keys]), np.concatenate([old_number, number])
            order = np.argsort(keys, kind="stable")
            keys, number = keys[order], number[order]
        self.levels.append((keys, number))


def _merge_scanned(arrays: pa.Table) -> pa.Table:
    """Which suffixes of each bundle have an equal in their bundle or in another, for one slot."""
    index, sizes = SuffixLevels(), []
    for suffixes in arrays["suffixes"].to_pylist():
        keys = np.cumsum(unpacked(suffixes, np.uint64), dtype=np.uint64)
        index.add(keys)
        sizes.append(len(keys))
    ends = np.cumsum(sizes)
    repeated = [np.unpackbits(np.frombuffer(r, np.uint8), count=n).astype(bool) for r, n in zip(arrays["repeated"].to_pylist(), sizes)]
    matched = [np.packbits(index.matched[end - n:end] | own).tobytes() for end, n, own in zip(ends, sizes, repeated)]
    return pa.table({"bundle": arrays["bundle"], "slot": arrays["slot"], "size": pa.array(sizes, pa.int64()),
                     "matched": pa.array(matched, pa.binary())})


def _runs(length: int):
    """The matched windows of a bundle, neighbours joined to runs."""
    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        zones_of = left.to_pylist()[0]
        runs, docs = unpacked(zones_of["runs"], np.int64), unpacked(zones_of["docs"], np.int64)
        keys = np.unique(_suffixes(runs, zones_of["bytes"], length), return_inverse=True)[1]
        found = right.sort_by("slot")
        matched = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=n)
                                  for m, n in zip(found["matched"].to_pylist(), found["size"].to_pylist())]).astype(bool)
        hit = np.flatnonzero(matched[keys])
        ends = np.cumsum((runs & _LOW) + 1)
        zone = np.searchsorted(ends, hit, side="right")
        doc, start = docs[zone], (runs >> 2 * _BITS)[zone] + hit - ends[zone] + (runs & _LOW)[zone] + 1
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
                                             | (start[1:] >> _BITS > start[:-1] >> _BITS)])[:len(doc)])
        last = np.append(new[1:], len(doc))[:len(new)] - 1
        return pa.table({"doc": doc[new], "run": start[new] << 2 * _BITS | start[last] - start[new]})
    return join


def repeated_runs(docs: DataFrame, length: int = 400, bundle_windows: int = 1_000_000,
                  slot_windows: int = 2_000_000) -> DataFrame:
    """Runs of starts of ``length``-byte strings that also start elsewhere: (doc long, run long).

    ``docs`` has (doc long, text binary) without nulls. Batches have about ``bundle_windows`` suffixes, and about
    ``slot_windows`` of all batches meet in a task.
    """
    if not 2 * ANCHOR_BYTES <= length <= _LOW:
        raise ValueError(f"length must be from {2 * ANCHOR_BYTES} to {_LOW}")
    ensure_checkpoint_dir(docs.sparkSession)
    found = docs.mapInArrow(_zones(length), "anchor long, whole long, doc long, run long, repeated boolean")
    here, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    judged = found.repartition("anchor").withColumns({
        "repeated": F.col("repeated") | (F.count("*").over(same) > 1),
        "turn": F.row_number().over(same.orderBy("doc", "run"))}).withColumn(
        "several", F.sum((F.col("turn") == 1).cast("int")).over(here))
    judged = judged.select("doc", "run", "repeated", ((F.col("several") > 1) & (F.col("turn") == 1)).alias("asked"))
    judged = judged.where("repeated or asked").checkpoint()
    asked = judged.where("asked").groupBy("doc").agg(F.collect_list("run").alias("asked"))
    windows = judged.where("asked").agg(F.sum(F.col("run").bitwiseAND(F.lit(_LOW)) + 1)).first()[0] or 0
    folder = f"{work_folder(docs.sparkSession, 'suffixes')}/zones"
    split_by_ids(docs, asked, "doc")[0].join(asked, "doc").select(
        "doc", "text", "asked", F.monotonically_increasing_id().alias("row")).mapInArrow(
        _bundles(length, bundle_windows), "bundle long, docs binary, runs binary, bytes binary").write.parquet(folder)
    bundles = docs.sparkSession.read.parquet(folder)
    arrays = bundles.mapInArrow(_suffix_arrays(length, max(1, windows // slot_windows)),
                                "slot long, bundle long, suffixes binary, repeated binary")
    scanned = arrays.groupBy("slot").applyInArrow(_merge_scanned, "bundle long, slot long, size long, matched binary")
    matched = bundles.groupBy("bundle").cogroup(scanned.groupBy("bundle")).applyInArrow(_runs(length), "doc long, run long")
    return judged.where("repeated").select("doc", "run").unionAll(matched)


def remove_repeated(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = 400,
                    **sizes: int) -> DataFrame:
    """Every document without the bytes of strings that occur elsewhere.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept binary). A byte goes if a string of ``length``
    bytes that covers it also starts anywhere else, in another document or the same, overlaps included;
    strings are judged on the UTF-8 texts as given. So all copies go, the first one too. Null texts count
    as empty. Rows without an id stay whole and count for no other; rows that share an id are taken
    as copies of one document.
    """
    rows = docs.select(column(docs, id_col).cast("long").alias("doc"),
                       F.coalesce(column(docs, text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    runs = repeated_runs(rows.where("doc is not null"), length, **sizes).groupBy("doc").agg(
        F.collect_list("run").alias("runs")).checkpoint()
    some, none = split_by_ids(rows, runs, "doc")
    rows = some.join(runs, "doc", "left").unionByName(none.withColumn("runs", F.lit(None).cast("array<bigint>")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, runs in zip(texts, found):
            if runs is None or not len(runs):
                out.append((len(text), 0, 0, text))
                continue
            runs = np.asarray(runs, np.int64)
            first = runs >> 2 * _BITS
            mask = covered(len(text), first, first + (runs & _LOW) + length)
            spans = int(mask[0]) + int((mask[1:] & ~mask[:-1]).sum())
            out.append((len(text), int(mask.sum()), spans, np.frombuffer(text, np.uint8)[~mask].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select(F.col("doc").alias("doc_id"), cut("text", "runs").alias("c")).select(
        "doc_id", "c.*")

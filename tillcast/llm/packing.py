"""Packing tokenised documents into training sequences of equal length and even cost.

Attention costs grow with the square of a document's length, the rest of the work in
proportion to it. Documents are placed in descending order, each into the sequence
that has the lowest cost so far and room for it, so sequences fill up and no step of a
batch waits for an expensive one. Packing happens in groups of sequences within each
partition, so tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import column

#: Tokens packed together: 1,024 sequences of 2,048 tokens, 8 MB of ids.
GROUP_TOKENS = 1 << 21
#: Texts tokenised together, which bounds memory.
TEXT_BYTES = 1 << 25
#: Sequence numbers of a partition start at its number times this.
SEQUENCES_PER_PARTITION = 1 << 40

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


@lru_cache(maxsize=1)
def _loaded(tokenizer_file: str):
    """The tokenizer, and one for words of small letters; read once per worker process."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    full, letters = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    letters.normalizer = normalizers.Sequence([])
    letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return full, letters


class WordTokenizer:
    """Token ids of texts from those of their distinct words.

    For tokenizers that drop white space, a text's ids are those of its words in a row, so each
    word is encoded once for many texts. Words of letters alone need no splitting, and a full stop or
    comma after one is a token of its own.
    """

    def __init__(self, tokenizer_file: str):
        self.full, self.letters = _loaded(tokenizer_file)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        stems, others, signs = [], [], {".": [], ",": []}
        for k, word in enumerate(words):
            stem = word[:-1] if word[-1:] in (".", ",") else word
            # A final sigma is the one letter whose small form depends on its neighbours.
            if stem.isalpha() and (stem.isascii() or "\u03a3" not in stem and is_normalized("NFC", stem)
                                   and stem.lower().isalpha()):
                stems.append((k, stem.lower()))
                if stem is not word:
                    signs[word[-1]].append(k)
            elif word:
                others.append((k, word))
        owners, ids = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        for start in range(0, len(stems), 20_000):  # what the tokenizer returns is much larger than the ids
            part = stems[start:start + 20_000]
            found = self.letters.encode([s for _, s in part], is_pretokenized=True, add_special_tokens=False)
            owners.append(np.array([k for k, _ in part])[np.array(found.word_ids)])
            ids.append(np.array(found.ids, np.uint32))
        for sign, after in signs.items():
            own = np.array(self.full.encode(sign, add_special_tokens=False).ids, np.uint32)
            owners.append(np.repeat(np.array(after, np.int64), len(own)))
            ids.append(np.tile(own, len(after)))
        found = self.full.encode_batch_fast([w for _, w in others], add_special_tokens=False)
        owners.append(np.repeat(np.array([k for k, _ in others], np.int64), [len(e.ids) for e in found]))
        ids.append(np.array([i for e in found for i in e.ids], np.uint32))
        owner = np.concatenate(owners)
        return np.concatenate(ids)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def texts(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; null counts as empty."""
        texts = pc.fill_null(texts, "")
        small = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        parted = pc.ascii_split_whitespace(small)
        edges = parted.offsets.to_numpy() - parted.offsets[0].as_py()
        coded = parted.flatten().dictionary_encode()
        del small, parted
        ids, sizes = self.words(coded.dictionary.to_pylist())
        starts, place = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        for a, b in zip(edges[:-1], edges[1:]):
            own = place[a:b]
            n = sizes[own]
            yield ids[np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())].astype("<u4").tobytes()


def cost(length: int, quadratic: float) -> float:
    """Work of one document's piece: a linear part and a quadratic one for attention."""
    return length + quadratic * length * length


def pack_lengths(lengths: Iterable[int], capacity: int, quadratic: float = 1 / 4096) -> tuple[list[Piece], int]:
    """Pieces (document, start, length, sequence, offset) of one group, and its number of sequences.

    Full stretches of a long document fill sequences of their own. The rests, longest first
    and then in order, go to the cheapest sequence with room; one that fits nowhere is cut.
    There are just as many sequences as the tokens need, so a group pads less than one.
    """
    pieces: list[Piece] = []
    rests, sequence = [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if n % capacity:
            rests.append((n % capacity, doc, n - n % capacity))
    open_ = -(-sum(r[0] for r in rests) // capacity)
    room, load = np.full(open_, capacity), np.zeros(open_)
    for length, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        while length:
            fits = room >= length
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, load, np.inf)))
            part = min(length, int(room[at]))
            pieces.append((doc, start, part, sequence + at, capacity - int(room[at])))
            room[at] -= part
            load[at] += cost(part, quadratic)
            length, start = length - part, start + part
    return pieces, sequence + open_


def pack(docs: DataFrame, tokenizer_file: str, text_col: str = "text", id_col: str = "doc_id",
         capacity: int = 2048, end_id: int = 1, quadratic: float = 1 / 4096) -> DataFrame:
    """Tokenised pieces of all documents with their places in sequences of ``capacity`` tokens.

    One row per piece: (doc_id, start, length, ids, doc_tokens, sequence_id, offset). ``ids`` holds
    the piece's token ids as little-endian 32-bit integers. Every document ends with ``end_id``,
    so null and empty texts are one token. Each token lies in exactly one piece; repeated rows
    are packed each on its own. The tokenizer must be one that drops white space, and its file
    must be readable on every executor.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end_token = np.array([end_id], "<u4").tobytes()

    def packed(ids: list, tokens: list[bytes], first: int, id_arrow: pa.DataType) -> tuple[pa.RecordBatch, int]:
        pieces, n = pack_lengths((len(t) // 4 for t in tokens), capacity, quadratic)
        doc, start, length, sequence, offset = zip(*pieces)
        return pa.RecordBatch.from_arrays([
            pa.array([ids[d] for d in doc], id_arrow), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
            pa.array([tokens[d][4 * s:4 * (s + k)] for d, s, k in zip(doc, start, length)], pa.binary()),
            pa.array([len(tokens[d]) // 4 for d in doc], pa.int64()),
            pa.array(np.array(sequence, np.int64) + first), pa.array(offset, pa.int64()),
        ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), first + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        first = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        ids, tokens, held = [], [], 0
        for batch in batches:
            # Texts of about TEXT_BYTES share their words.
            group = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // TEXT_BYTES
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:]):
                part = batch.slice(start, end - start)
                for i, own in zip(part.column(0).to_pylist(), tokenizer.texts(part.column(1))):
                    ids.append(i)
                    tokens.append(own + end_token)
                    held += len(tokens[-1]) // 4
                    if held >= GROUP_TOKENS:
                        out, first = packed(ids, tokens, first, batch.column(0).type)
                        yield out
                        ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, first, batch.column(0).type)[0]

    return docs.select(column(docs, id_col).alias("doc_id"),
                       column(docs, text_col).cast("string").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

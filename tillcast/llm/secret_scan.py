"""Secrets in text, also where they hide under layers of encoding.

A text is scanned as it stands. Then a worklist unwraps what looks encoded (URL
escapes, Unicode escapes, UTF-16, base64, and compressed data inside base64), scans each new
layer the same way and puts it back on the list, until nothing new appears. Every
layer remembers which characters of the text each of its own characters came from,
so that a secret found three layers deep is reported where its wrapping stands.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

#: The kinds of secret in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"\\u(?:\{([0-9A-Fa-f]{1,6})\}|([0-9A-Fa-f]{4}))|\\x([0-9A-Fa-f]{2})"
                             r"|&#x([0-9A-Fa-f]{2,6});|&#([0-9]{2,7});|\\[rn/]")
#: Whole runs of the ordinary or the URL-safe alphabet; shorter runs can't hold a secret.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Runs that go on over line breaks, and the lines of one.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[\r\n]++[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
#: How compressed data begins: gzip, zlib, bzip2, xz and Zstandard.
PACKED = re.compile(rb"\x1f\x8b|\x78[\x01\x5e\x9c\xda]|BZh|\xfd7zXZ\0|\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18")
PADDING = re.compile(rb"\0*+")
#: Bytes of compressed data taken at a time, the usual size of a block of its content, and what two blocks share.
STEP, BLOCK, OVERLAP = 64, 1 << 20, 1 << 16
#: Runs of anything that escapes or base64 consist of, over line breaks too.
ENCODED = re.compile(rb"[A-Za-z0-9+/_=%\\&#;{}\0-]++(?:[\r\n]++[ \t]*+[A-Za-z0-9+/_=%\\&#;{}\0-]++)*+")
#: Every secret, wrapped or not, has so many ASCII characters in a row, maybe with NULs between.
LEGIBLE = re.compile(rb"(?:[\t\n\r\x20-\x7e]\0{0,3}){16}")
#: ASCII written with two or four bytes a character.
WIDE = re.compile(r"(?:[\x01-\x7f]\0(?:\0\0)?){15}[\x01-\x7f]")

Span = tuple[int, int, int]  # start, kind number, end


def scan(text: str) -> Iterator[Span]:
    """Secrets of a text as it stands, leftmost and not overlapping within a kind."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= LEAST_ASSIGNED:
            yield m.start(), 0, m.end()
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= LEAST_ACCESS:
            yield m.start(), 1, m.end()
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end()


@dataclass
class Layer:
    """Decoded text; character i came from characters starts[i] to ends[i] of the original."""

    text: str
    starts: np.ndarray = field(repr=False)
    ends: np.ndarray = field(repr=False)


def _unpacked(data: bytes, at: int) -> Iterator[bytes]:
    """The content of the compressed data that begins at a place, in pieces, through all members and frames.

    Broken data gives what comes before the break.
    """
    while found := PACKED.match(data, at):
        most: tuple[int, ...] = ()
        if found[0] == b"BZh":
            unpacker, most = bz2.BZ2Decompressor(), (BLOCK,)
        elif found[0] == b"\xfd7zXZ\0":
            unpacker, most = lzma.LZMADecompressor(), (BLOCK,)
        elif found[0][:1] in b"\x1f\x78":
            unpacker = zlib.decompressobj(47)
        else:
            unpacker = zstandard.ZstdDecompressor().decompressobj()
        try:
            while at < len(data) and not unpacker.eof:
                yield unpacker.decompress(data[at:at + STEP], *most)
                at = min(at + STEP, len(data))
                while most and not unpacker.needs_input and not unpacker.eof:
                    yield unpacker.decompress(b"", *most)
        except (zlib.error, OSError, lzma.LZMAError, EOFError, zstandard.ZstdError):
            return
        if not unpacker.eof:
            return
        at = PADDING.match(data, at - len(unpacker.unused_data)).end()


def _blocks(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The joined pieces in blocks that overlap, so that each secret is whole in one of them.

    A block never begins inside an encoded run, which could not be decoded from there. It
    grows beyond its usual size only where one such run does.
    """
    held, least = bytearray(), BLOCK
    for piece in pieces:
        held += piece
        if len(held) >= least:
            block = bytes(held)
            cut = len(block) - OVERLAP
            cut = min(cut, next((m.start() for m in ENCODED.finditer(block) if m.end() > cut), cut))
            if cut >= len(block) // 2:
                yield block
                held = bytearray(block[cut:])
            least = max(BLOCK, 2 * len(held))
    if held:
        yield bytes(held)


def _text(data: bytes) -> str:
    """The bytes as text: UTF-8 if they are that, else a character for each byte."""
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")


def _replaced(layer: Layer, pieces: list[tuple[int, int, str]]) -> Layer:
    """The layer with pieces (start, end, new text) put in; new characters map to the whole piece."""
    text, starts, ends, at = [], [], [], 0
    for a, b, new in [*pieces, (len(layer.text), len(layer.text), "")]:
        text += [layer.text[at:a], new]
        starts.append(layer.starts[at:a])
        ends.append(layer.ends[at:a])
        if new:
            starts.append(np.full(len(new), layer.starts[a]))
            ends.append(np.full(len(new), layer.ends[b - 1]))
        at = b
    return Layer("".join(text), np.concatenate(starts), np.concatenate(ends))


def _url_pieces(text: str) -> Iterator[tuple[int, int, str]]:
    """Runs of URL escapes that spell UTF-8, escape by escape where a run is plain ASCII."""
    for m in URL_ESCAPES.finditer(text):
        data = bytes.fromhex(m[0].replace("%", ""))
        if data.isascii():
            yield from ((m.start() + 3 * i, m.start() + 3 * i + 3, chr(c)) for i, c in enumerate(data))
        else:
            yield m.start(), m.end(), data.decode("utf-8", "replace")


def _unicode_pieces(text: str) -> Iterator[tuple[int, int, str]]:
    for m in UNICODE_ESCAPES.finditer(text):
        if m[0] in ("\\r", "\\n"):
            yield m.start(), m.end(), "\n"
            continue
        if m[0] == "\\/":  # as JSON may write a slash
            yield m.start(), m.end(), "/"
            continue
        code = int(m[5]) if m[5] else int(m[1] or m[2] or m[3] or m[4], 16)
        if code < 0xD800 or 0xDFFF < code < 0x110000:
            yield m.start(), m.end(), chr(code)


def _base64_runs(text: str) -> Iterator[tuple[str, np.ndarray, list[int] | None]]:
    """Base64 to decode: its characters, their places in the text, and where lines begin among them.

    A name or a path may run into base64 and look like its beginning. So a run is decoded from four
    places, one of which is in step; lines begin None: content may begin anywhere. What stands before
    wrapped base64 may look like a line of it. Such lines are decoded from up to four beginnings, too,
    after which each line is in step with one of them.
    """
    for m in BASE64.finditer(text):
        for step in range(min(4, m.end() - m.start() - 15)):
            yield m[0][step:], np.arange(m.start() + step, m.end()), None
    for m in WRAPPED.finditer(text):
        lines = [line.span() for line in LINE.finditer(text, *m.span())]
        run = "".join(text[a:b] for a, b in lines)
        if len(run) < 16:
            continue
        place = np.concatenate([np.arange(a, b) for a, b in lines])
        begins = np.cumsum([0] + [b - a for a, b in lines[:-1]])
        for step in range(4):
            here = begins[begins % 4 == step]
            if len(here):
                yield run[here[0]:], place[here[0]:], (here - here[0]).tolist()


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers one step below: escapes resolved in place, and the content of each base64 run."""
    for marker, pieces in (("%", _url_pieces), ("\\", _unicode_pieces), ("&#", _unicode_pieces)):
        if marker in layer.text and (found := list(pieces(layer.text))):
            yield _replaced(layer, found)
    if "\0" in layer.text and WIDE.search(layer.text):
        narrow = np.array([c != "\0" for c in layer.text])
        yield Layer(layer.text.replace("\0", ""), layer.starts[narrow], layer.ends[narrow])
    for run, place, begins in _base64_runs(layer.text):
        plain = run.rstrip("=").replace("-", "+").replace("_", "/")
        plain = plain[:len(plain) - (len(plain) % 4 == 1)]  # one character more holds no byte
        data = base64.b64decode(plain + "=" * (-len(plain) % 4))
        if LEGIBLE.search(data):
            text = _text(data)
            first, last = np.zeros(len(text), int), np.full(len(text), len(run) - 1)
            if len(text) == len(data):  # three bytes came from four characters
                first = np.arange(len(text)) * 4 // 3
                last = np.minimum((np.arange(len(text)) * 8 + 7) // 6, len(run) - 1)
            yield Layer(text, layer.starts[place[first]], layer.ends[place[last]])
        if begins is None:
            begins = [found.start() // 3 * 4 for found in PACKED.finditer(data) if found.start() % 3 == 0]
        for begin in begins:
            for block in _blocks(_unpacked(data, begin // 4 * 3)):
                if LEGIBLE.search(block):
                    text = _text(block)
                    yield Layer(text, np.broadcast_to(layer.starts[place[begin]], len(text)),
                                np.broadcast_to(layer.ends[place[-1]], len(text)))


def hidden_secrets(text: str) -> set[Span]:
    """Secrets in all decoded layers, as spans of the text itself.

    A layer seen before is not entered again, so chains that lead back end.
    Compressed data is unpacked and scanned block by block, which bounds memory.
    """
    if not ("%" in text or "\\" in text or "&#" in text or "\0" in text or BASE64.search(text) or WRAPPED.search(text)):
        return set()
    found: set[Span] = set()
    seen = set()
    work = [unwrap(Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1)))]
    while work:  # depth first, so few layers are held at a time
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if not layer.text or layer.text == text:
            continue
        key = (xxh3_128_digest(layer.text.encode("utf-8", "surrogatepass")), int(layer.starts[0]), int(layer.ends[-1]))
        if key in seen:
            continue
        seen.add(key)
        found.update((int(layer.starts[a]), kind, int(layer.ends[b - 1])) for a, kind, b in scan(layer.text))
        work.append(unwrap(layer))
    return found


def listed(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def secret_spans(text: Column) -> Column:
    """A struct for each text: ``base`` and ``spans``, both as kind:start:end by start, then kind.

    ``base`` lists what the text shows as it stands; ``spans`` adds what its encoded
    layers hold. Positions count code points, the end is exclusive. ``n_assign``,
    ``n_access`` and ``n_hex`` count the base spans. Null counts as an empty text.
    """

    @F.pandas_udf("base string, spans string, n_assign long, n_access long, n_hex long")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            base = sorted(scan(t))
            kinds = [kind for _, kind, _ in base]
            more = hidden_secrets(t)
            rows.append((listed(base), listed(sorted(more.union(base))), *map(kinds.count, range(3))))
        return pd.DataFrame(rows, columns=["base", "spans", "n_assign", "n_access", "n_hex"])

    return find(F.coalesce(text.cast("string"), F.lit("")))


def redact(text: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``, its wrapping included; null stays null.

    Overlapping spans become one mask.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            spans = sorted(hidden_secrets(t).union(scan(t))) if t else []
            kept, at = [], 0
            for a, _, b in spans:
                if a >= at:
                    kept += [t[at:a], mask]
                at = max(at, b)
            out.append("".join(kept) + t[at:] if spans else t)
        return pd.Series(out, dtype="object")

    return cut(text.cast("string"))

"""Secrets in text, also where they are wrapped in URL, Unicode, base64 or compressed encodings.

A text is scanned as it stands; then every encoded fragment is decoded into a
layer of its own, which is scanned and searched for fragments in turn, until
nothing new turns up. Each decoded character knows which characters of the
original text it came from, so all findings are reported there.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, with_text_column

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

URL = re.compile(r"(?<![^\s%])[^\s%]*+%[0-9A-Fa-f]{2}\S*")
UNICODE = re.compile(r"(?<![^\s\\])[^\s\\]*+\\u[0-9A-Fa-f]{4}\S*")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
_UNREADABLE = re.compile("[\udc80-\udcff]")
_SEPARATOR = re.compile(r"[+/_-]")
_UNIT = re.compile(r"\\u([0-9A-Fa-f]{4})")

CHUNK = 1 << 22
"""Bytes of compressed content that are unpacked and scanned at a time, so that a crafted one cannot fill the memory."""
OVERLAP = 1 << 20
"""Bytes that a chunk repeats of the one before it, at least: what lies across the border is seen whole."""


@dataclass
class Layer:
    """Decoded text; character i stands for characters ``starts[i]:ends[i]`` of the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret written plainly in ``text``."""
    for match in ASSIGN.finditer(text):
        if len(match[2]) >= 6:
            yield "assign", *match.span()
    for match in ACCESS.finditer(text):
        if len(match[0]) >= 20:
            yield "access", *match.span()
    for match in HEX.finditer(text):
        yield "hex", *match.span()


def _from_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Layer:
    """Bytes with the origin of each, as text; each byte that is not UTF-8 becomes one replacement character."""
    text = data.decode(errors="surrogateescape")
    if len(text) < len(data):
        sizes = np.fromiter((1 if "\udc80" <= c <= "\udcff" else len(c.encode()) for c in text), np.int64, len(text))
        last = np.cumsum(sizes)
        starts, ends = starts[last - sizes], ends[last - 1]
    return Layer(_UNREADABLE.sub("\ufffd", text), starts, ends)


def _is_packed(data: bytes) -> bool:
    """Whether gzip or zlib data begins here."""
    if data[:2] != b"\x1f\x8b" and (len(data) < 3 or data[0] != 0x78 or (data[0] * 256 + data[1]) % 31):
        return False
    try:
        zlib.decompressobj(47).decompress(data[:4096], 1)
    except zlib.error:
        return False
    return True


def _members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of compressed data, one member after another, and what follows the last as it is."""
    unpacker, data = None, b""
    for chunk in chunks:
        data += chunk
        while data:
            if unpacker is None:
                data = data.lstrip(b"\0")  # padding between members
                if not _is_packed(data):
                    if len(data) >= 4096:
                        yield data
                        yield from chunks
                        return
                    break
                unpacker = zlib.decompressobj(47)
            try:
                content = unpacker.decompress(data, CHUNK)
                while content:
                    yield content
                    data = unpacker.unconsumed_tail
                    content = b"" if unpacker.eof else unpacker.decompress(data, CHUNK)
            except zlib.error:
                return
            data = unpacker.unused_data
            if unpacker.eof:
                unpacker = None
    if data:
        yield data


def _chunks(parts: Iterable[bytes]) -> Iterator[bytes]:
    """The same bytes in overlapping chunks.

    A chunk goes on from where the last run without a space began, so that no
    encoded fragment is cut, however long it is.
    """
    held, enough, new = bytearray(), CHUNK, False
    for part in parts:
        held += part
        new = True
        if len(held) >= enough:
            yield bytes(held)
            del held[: max(min(held.rfind(b" ") + 1, len(held) - OVERLAP), 0)]
            enough, new = max(CHUNK, 2 * len(held)), False
    if new:
        yield bytes(held)


def _unpack(data: bytes) -> Iterator[bytes]:
    """The content of compressed data in overlapping chunks, however often it was compressed."""
    parts: Iterator[bytes] = iter([data])
    outer = set()
    while True:
        head = b""
        while len(head) < 4096 and (part := next(parts, b"")):
            head += part
        if head in outer:  # data that unpacks to itself holds nothing else
            return
        parts = chain([head], parts)
        if not _is_packed(head):
            break
        outer.add(head)
        parts = _members(parts)
    yield from _chunks(parts)


def _url(fragment: str) -> Layer:
    data, starts, ends = bytearray(), [], []
    at = 0
    while at < len(fragment):
        size = 3 if _ESCAPE.match(fragment[at : at + 3].encode()) else 1
        part = bytes([int(fragment[at + 1 : at + 3], 16)]) if size == 3 else fragment[at].encode()
        data += part
        starts += [at] * len(part)
        ends += [at + size] * len(part)
        at += size
    return _from_bytes(bytes(data), np.array(starts), np.array(ends))


def _unicode(fragment: str) -> Layer:
    units, starts, ends = [], [], []
    at = 0
    while at < len(fragment):
        match = _UNIT.match(fragment, at)
        units.append(chr(int(match[1], 16)) if match else fragment[at])
        starts.append(at)
        at = match.end() if match else at + 1
        ends.append(at)
    text = "".join(units)
    if any("\ud800" <= c <= "\udfff" for c in text):  # halves of one character: report at the whole fragment
        text = text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        return Layer(text, np.zeros(len(text), np.int64), np.full(len(text), len(fragment)))
    return Layer(text, np.array(starts), np.array(ends))


def _base64(fragment: str) -> Iterator[Layer]:
    """What a run of base64 characters says from its start and from after each separator.

    Paths and names join encoded text with characters that base64 also uses.
    Starts that lie a multiple of four characters apart read the same bytes,
    so at most four readings cover them all.
    """
    body = fragment.rstrip("=").replace("-", "+").replace("_", "/")
    begins: dict[int, list[int]] = {}
    for begin in (0, *(match.end() for match in _SEPARATOR.finditer(body))):
        begins.setdefault(begin % 4, []).append(begin)
    for own in begins.values():
        part = body[own[0] :]
        part = part[: len(part) - (len(part) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        for begin in own:
            at = (begin - own[0]) // 4 * 3
            for content in _unpack(data[at:]) if _is_packed(data[at : at + 4096]) else ():
                yield _from_bytes(content, np.broadcast_to(begin, len(content)), np.broadcast_to(len(fragment), len(content)))
        if data:
            place = np.arange(len(data))
            yield _from_bytes(data, own[0] + place * 4 // 3, own[0] + ((place + 1) * 4 + 2) // 3)


def _wrapped(fragment: str) -> Iterator[Layer]:
    """Base64 broken into lines of one width, as in mail and key files; the last line may be shorter."""
    lines = list(_LINE.finditer(fragment))
    width = len(lines[0][0])
    full = next((i for i, line in enumerate(lines) if len(line[0]) != width), len(lines))
    lines = lines[: full + (full < len(lines) and len(lines[full][0]) < width)]
    if len(lines) < 2:
        return
    place = np.concatenate([np.arange(*line.span()) for line in lines])
    for layer in _base64("".join(line[0] for line in lines)):
        yield Layer(layer.text, place[layer.starts], place[layer.ends - 1] + 1)


def _fragments(text: str) -> Iterator[tuple[int, Layer]]:
    for sign, pattern, decode in (("%", URL, _url), ("\\u", UNICODE, _unicode)):
        if sign in text:
            for match in pattern.finditer(text):
                layer = decode(match[0])
                if layer.text != match[0]:
                    yield match.start(), layer
                if sign == "%" and "+" in match[0]:  # forms write spaces so
                    yield match.start(), decode(match[0].replace("+", " "))
    for match in BASE64.finditer(text):
        for layer in _base64(match[0]):
            yield match.start(), layer
    for match in WRAPPED.finditer(text):
        for layer in _wrapped(match[0]):
            yield match.start(), layer


def find_in_text(text: str) -> list[dict]:
    """All secrets of a text: kind, start, end and depth (how many encodings deep), by start and kind."""
    found = {(start, KINDS.index(kind), end): 0 for kind, start, end in scan(text)}
    seen = {(0, hash(text))}
    work: list[tuple[Layer | None, Iterator[tuple[int, Layer]]]] = [(None, _fragments(text))]
    while work:  # innermost first, so that one layer of each depth is held at a time
        outer, fragments = work[-1]
        at, layer = next(fragments, (0, None))
        if layer is None:
            work.pop()
            continue
        if outer is None:
            layer.starts, layer.ends = at + layer.starts, at + layer.ends
        else:
            layer.starts, layer.ends = outer.starts[at + layer.starts], outer.ends[at + layer.ends - 1]
        if (key := (int(layer.starts[0]), hash(layer.text))) in seen:
            continue
        seen.add(key)
        for kind, start, end in scan(layer.text):
            found.setdefault((int(layer.starts[start]), KINDS.index(kind), int(layer.ends[end - 1])), len(work))
        work.append((layer, _fragments(layer.text)))
    return [{"kind": KINDS[k], "start": start, "end": end, "depth": depth} for (start, k, end), depth in sorted(found.items())]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to documents: kind, start, end (characters, end exclusive) and depth of each.

    Depth 0 is plain text. NULL and empty texts have none. A column of this
    name is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int64())]))

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_in_text(text) if text else [] for text in texts.to_pylist()], kind)

    return with_text_column(docs, "secrets", find, "array<struct<kind:string,start:long,end:long,depth:long>>")


def _written(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all documents: counts and a digest of the plain ones, and the places of all."""
    found = find_secrets(documents(spark, base_dir).select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    counts = [F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(plain).cast("binary"), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))

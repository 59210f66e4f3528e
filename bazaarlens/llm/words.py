"""Words of whole texts as NumPy arrays, a batch of rows at a time.

A word is a run of bytes other than space and the five ASCII control
characters from tab to carriage return. Words are never built as Python
strings: each one is a row number, a byte range and a 64-bit hash, so text of
any size is handled at array speed and in memory bounded by one slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
"""Text bytes handled at once; a longer single text is handled alone."""
SLICE_ROWS = 50_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Bytes:
    """The UTF-8 bytes of a text column; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def column_bytes(column: pa.Array) -> Bytes:
    """The bytes of a string column, NULL as empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind, width = (np.int64, 8) if wide else (np.int32, 4)
    ends = np.frombuffer(offsets, kind, len(column) + 1, column.offset * width).astype(np.int64)
    if data is None or ends[-1] == ends[0]:
        return Bytes(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Bytes(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0])


def _cuts(texts: pa.Array, limit: int, rows: int) -> Iterator[tuple[int, int]]:
    ends, first = column_bytes(texts).offsets, 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + rows, len(texts))
        yield first, last
        first = last


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``limit`` bytes, or one longer row."""
    return (texts.slice(first, last - first) for first, last in _cuts(texts, limit, SLICE_ROWS))


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches likewise by their ``text`` column, into ``rows`` rows at most."""
    for batch in batches:
        for first, last in _cuts(batch.column("text"), limit, rows):
            yield batch.slice(first, last - first)


def find_lines(text: Bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all lines that are not empty, without their line ends."""
    breaks = np.flatnonzero(text.data == 0x0A)
    starts = np.union1d(text.offsets[:-1], breaks + 1)
    starts = starts[starts < len(text.data)]
    row_ends = text.offsets[np.searchsorted(text.offsets, starts, side="right")]
    ends = np.minimum(np.append(breaks, len(text.data))[np.searchsorted(breaks, starts)], row_ends)
    return starts[ends > starts], ends[ends > starts]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges hash alike wherever they lie."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers.to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _CODES)[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """All words of a slice in text order.

    ``first[i]:first[i + 1]`` are the words of row i.
    """

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(text: Bytes, fold_case: bool = False) -> Words:
    """The words of each row; ``fold_case`` hashes A-Z as a-z."""
    inside = ~_SPACE[text.data]
    n = len(inside)
    breaks = np.zeros(n + 1, bool)  # a row's first byte starts a new word
    breaks[text.offsets] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    first = np.searchsorted(starts, text.offsets)
    return Words(starts, ends, first, range_hashes(text.data, starts, ends, fold_case))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words within a row.

    Returns (hash, number of the window's first word), in text order.
    """
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = words.hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += words.hashes[k : n + k]
    left = np.repeat(words.first[1:], np.diff(words.first))  # where each word's row ends
    at = np.flatnonzero(left[:n] - np.arange(n) >= size)
    return mix(total[at]), at


def counts_per_row(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each range ``first[i]:first[i + 1]``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def ngram_buckets(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single words and word pairs of a slice: (row, bucket below 2**bits) for each."""
    rows = words.rows()
    pairs, at = windows(words, 2)
    shift = np.uint64(64 - bits)
    buckets = np.concatenate([mix(words.hashes) >> shift, pairs >> shift])
    return np.concatenate([rows, rows[at]]), buckets.astype(np.int64)

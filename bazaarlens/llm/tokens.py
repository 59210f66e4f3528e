"""Byte-level BPE token ids of whole texts, with each distinct piece of text encoded once.

A piece is a word with the white space before it. The tokenizer's own
splitting never joins text across the start of such white space, so the ids of
a text are those of its pieces in a row. Corpora repeat most of their words,
and the tokenizer sees each of them once per task instead of every time.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from bazaarlens.llm.words import Bytes, column_bytes, range_hashes

T = TypeVar("T")
KNOWN_PIECES = 1_000_000
"""Pieces remembered by a worker before it starts afresh."""


def tokenizer_json(path: str) -> str:
    """The tokenizer file's text, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _piece_starts(text: Bytes) -> np.ndarray:
    """Starts of all pieces: row starts, and single spaces or line ends that follow a visible character.

    Where the character before might be white space beyond ASCII, the text is not cut.
    """
    data = text.data
    before = np.zeros(len(data), np.uint8)
    before[1:] = data[:-1]
    lead = np.zeros(len(data), np.uint8)
    lead[2:] = data[:-2]
    visible = (before > 0x20) & (before < 0x7F)
    visible |= (before >= 0x80) & ((lead == 0xC3) | (before > 0xAF) | ((before > 0x8A) & (before < 0x9F)))
    cut = visible & ((data == 0x20) | (data == 0x0A))
    cut[text.offsets[:-1][np.diff(text.offsets) > 0]] = True
    return np.flatnonzero(cut)


def _ends_visibly(piece: bytes) -> bool:
    """The same test on the last character of one piece."""
    last = piece[-1]
    return 0x20 < last < 0x7F if last < 0x80 else piece[-2] == 0xC3 or last > 0xAF or 0x8A < last < 0x9F


class PieceMemory:
    """Encodes texts piece by piece, remembering the ids of pieces seen before.

    A subclass says where pieces start and encodes new ones.
    """

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = self.counts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def piece_starts(self, text: Bytes) -> np.ndarray:
        raise NotImplementedError

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        raise NotImplementedError

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        ids, counts = self.encode_pieces(pieces)
        first, order = np.cumsum(counts) - counts + len(self.ids), np.argsort(keys)
        keys, first, counts = keys[order], first[order], counts[order]  # two sorted runs are merged fast
        keys, first = np.concatenate([self.keys, keys]), np.concatenate([self.first, first])
        counts, order = np.concatenate([self.counts, counts]), np.argsort(keys, kind="stable")
        self.keys, self.first, self.counts = keys[order], first[order], counts[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text in them."""
        text = column_bytes(texts)
        starts = self.piece_starts(text)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        ends = np.append(starts[1:], len(text.data))
        place, keys = pd.factorize(range_hashes(text.data, starts, ends))
        example = np.empty(len(keys), np.int64)
        example[place] = np.arange(len(place))
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if len(self.keys) + new.sum() > KNOWN_PIECES:
            self._forget()
            new[:] = True
        if new.any():
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            self._learn(keys[new], [text.data[a:b].tobytes() for a, b in spans])
        known = np.searchsorted(self.keys, keys)[place]
        counts = self.counts[known]
        total = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=total[1:])
        at = np.arange(total[-1]) + np.repeat(self.first[known] - total[:-1], counts)
        return self.ids[at], total[np.searchsorted(starts, text.offsets)]


class PieceEncoder(PieceMemory):
    """Encodes with a byte-level tokenizer. A special token written out in a text gets its own id, as in the tokenizer's own calls."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        alphabet = set(pre_tokenizers.ByteLevel.alphabet())
        for token, number in vocabulary.items():
            # Byte-level tokens spell each byte as one character.
            self.lengths[number] = len(token) if set(token) <= alphabet else len(token.encode())

    def piece_starts(self, text: Bytes) -> np.ndarray:
        return _piece_starts(text)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that would also be cut apart inside a text are encoded as one long text and told apart by their lengths."""
        batch, run = [], []
        for piece in pieces:
            if run and (piece[0] not in b" \n" or not _ends_visibly(run[-1]) or len(run) == 1000):
                batch.append(b"".join(run).decode())
                run = []
            run.append(piece)
        batch.append(b"".join(run).decode())
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)])
        ends = np.cumsum([len(p) for p in pieces])
        last = np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="left") + 1
        return ids, np.diff(last, prepend=0)


_held: dict[str, object] = {}


def held_by_worker(key: str, make: Callable[[], T]) -> T:
    """What ``make`` builds, kept from task to task until another key is asked for.

    Workers outlive operators, so one operator's memory must not stay while
    the next one works.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def encoder(definition: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer."""
    return held_by_worker(definition, lambda: PieceEncoder(definition))

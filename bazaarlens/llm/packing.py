"""Packing token ids into training windows of several context sizes, without padding.

A document longer than the largest window fills windows of its own; what is
left of it, and every shorter document, is routed to the smallest window that
holds it. Windows are filled from the largest size down: the longest piece
opens a window, and the longest pieces that still fit, mostly from smaller
sizes, close its gap. Only if nothing fits is a piece cut. Full windows of one
size are dealt to training steps of equally many tokens and nearly equal
attention cost.

Each task packs its own documents, slice by slice, and carries over less than
a window: nothing is shuffled, and memory does not grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, map_batches
from bazaarlens.llm.tokens import default_tokenizer_path, encoder, tokenizer_json
from bazaarlens.llm.words import slices

PIECE_FIELDS = {
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
    "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
    "context": pa.int32(),
    "step": pa.int64(),
}


@dataclass(frozen=True)
class PackingParams:
    """``contexts`` are window sizes in tokens, powers of two, largest first.

    ``step_tokens`` is the size of a training step, a multiple of the largest window.
    """

    contexts: tuple[int, ...] = (1024, 512, 256, 128)
    step_tokens: int = 8192
    end_id: int = 0

    def __post_init__(self) -> None:
        sizes = self.contexts
        if not sizes or any(s < 1 or s & (s - 1) for s in sizes) or list(sizes) != sorted(set(sizes), reverse=True):
            raise ValueError("contexts must be different powers of two, largest first")
        if self.step_tokens < 1 or self.step_tokens % sizes[0]:
            raise ValueError("step_tokens must be a multiple of the largest context")


@dataclass(slots=True)
class Piece:
    """Ids of a document from ``start`` on."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens), rest


class Packer:
    """Fills windows from a pool of pieces, and deals full windows to steps."""

    def __init__(self, params: PackingParams, first_number: int) -> None:
        self.params = params
        self.pool: list[tuple[int, int]] = []  # length and key of each waiting piece, shortest first
        self.pieces: dict[int, Piece] = {}
        self.tokens = self.added = 0
        self.full: dict[int, list[list[Piece]]] = {}
        self.next_sequence = self.next_step = first_number

    def add(self, document: Piece) -> None:
        largest = self.params.contexts[0]
        while len(document.ids) >= largest:
            window, document = document.cut(largest)
            self.full.setdefault(largest, []).append([window])
        if len(document.ids):
            self._wait(document)

    def _wait(self, piece: Piece) -> None:
        self.added += 1
        self.pieces[self.added] = piece
        insort(self.pool, (len(piece.ids), self.added))
        self.tokens += len(piece.ids)

    def _take(self, at: int) -> Piece:
        length, key = self.pool.pop(at)
        self.tokens -= length
        return self.pieces.pop(key)

    def _fill(self, size: int) -> None:
        """Fill one window. The pool must hold ``size`` tokens or more."""
        window, gap = [], size
        while gap:
            at = bisect_right(self.pool, (gap, self.added))
            if at:
                window.append(self._take(at - 1))
            else:  # every piece is too long: the longest loses least by a cut
                head, rest = self._take(-1).cut(gap)
                window.append(head)
                self._wait(rest)
            gap -= len(window[-1].ids)
        self.full.setdefault(size, []).append(window)

    def pack(self, last: bool = False) -> None:
        """Fill windows while the pool can. At the ``last`` call the rest goes to ever smaller ones."""
        sizes = self.params.contexts
        for size, smaller in zip(sizes, (*sizes[1:], 0)):
            while self.pool and self.pool[-1][0] > smaller and self.tokens >= size:
                self._fill(size)
        size = sizes[0]
        while last and self.tokens:
            while self.tokens < size:
                size //= 2
            self._fill(size)

    def steps(self, last: bool = False) -> Iterator[tuple[int, int, int, list[Piece]]]:
        """(step, sequence number, size, pieces) of all windows that make up whole steps; at the ``last`` call of all."""
        for size, windows in self.full.items():
            per_step = self.params.step_tokens // size
            groups = -(-len(windows) // per_step) if last else len(windows) // per_step
            if not groups:
                continue
            ready, self.full[size] = windows[: groups * per_step], windows[groups * per_step :]
            # Dearest first, dealt to and fro, so that every step gets its share of long and short pieces.
            ready.sort(key=lambda window: -sum(len(p.ids) ** 2 for p in window))
            for number, window in enumerate(ready):
                turn, place = divmod(number, groups)
                yield self.next_step + (groups - 1 - place if turn % 2 else place), self.next_sequence, size, window
                self.next_sequence += 1
            self.next_step += groups


def _rows(windows: Iterable[tuple[int, int, int, list[Piece]]], id_type: pa.DataType) -> pa.RecordBatch:
    rows = []
    for step, sequence, size, window in windows:
        offset = 0
        for p in window:
            rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset, size, step))
            offset += len(p.ids)
    columns = zip(*rows) if rows else [[]] * (len(PIECE_FIELDS) + 1)
    fields = {"doc_id": id_type, **PIECE_FIELDS}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, fields.values())], names=list(fields))


def pack_documents(docs: DataFrame, definition: str, params: PackingParams = PackingParams()) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), add an end id to each, and pack all ids into windows.

    One row per piece: doc_id, start (ids of its document before it), length,
    ids (little-endian 32-bit), doc_tokens (ids of the whole document),
    sequence_id and offset (the window and the piece's place in it), context
    (the window's size) and step.

    Every id lies in one piece. Windows are full. The last ids of a task, less
    than a window, go to one smaller window per binary digit of their number,
    and its last step of each size may be short. A NULL or empty text is an end
    id alone. Repeated rows and ids are packed one by one; other columns are
    left out.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(params, TaskContext.get().partitionId() << 40)
        id_type = pa.int64()
        for batch in slices(batches):
            id_type = batch.column("doc_id").type
            ids, offsets = encoder(definition).encode(batch.column("text"))
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:]):
                own = np.append(ids[first:last], params.end_id).astype("<u4")
                packer.add(Piece(doc_id, 0, own, len(own)))
            packer.pack()
            yield _rows(packer.steps(), id_type)
        packer.pack(last=True)
        yield _rows(packer.steps(last=True), id_type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step long"
    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), pack, f"doc_id {id_type}, {schema}")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in windows of at most 1024 tokens."""
    packed = pack_documents(documents(spark, base_dir), tokenizer_json(tokenizer_path or default_tokenizer_path()))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step"
    )

"""Token ids of a corpus in compressed files, by asymmetric numeral systems.

All files share one table of token frequencies, counted over the whole corpus.
A file row is a segment: some consecutive documents whose ids, with an end id
after each, are cut into blocks. Blocks are coded independently, each by
several interleaved coders; a block's checkpoint (its coders' states, the
number of its code words and a checksum) lets any reader start there. Writing
and reading handle all blocks of a segment at once as arrays.

``segments`` (Parquet, one file per range of document ids in ascending order)
holds the rows, ``table`` the frequencies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaarlens.llm.tables import documents, map_batches, new_folder, stored, with_text_column
from bazaarlens.llm.tokens import default_tokenizer_path, encoder, tokenizer_json

SCALE = 20
"""Frequencies add up to 2**SCALE."""
LANES, STEPS = 32, 512
"""A block holds STEPS ids for each of its LANES coders."""
SEGMENT_IDS = 1_000_000
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

SEGMENT_SCHEMA = (
    "shard int, first_id long, doc_ids array<long>, lengths array<long>, "
    "states binary, block_words array<long>, checksums array<long>, payload binary"
)


def shared_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to add up to 2**SCALE, with at least 1 for every id in use."""
    used = counts > 0
    free = (1 << SCALE) - int(used.sum())
    scaled = used + np.floor(counts / max(counts.sum(), 1) * free).astype(np.int64)
    scaled[np.argmax(counts)] += (1 << SCALE) - scaled.sum()
    return scaled.astype(np.uint32)


class Coder:
    """Encodes and decodes runs of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.owner = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.filler = int(np.argmax(frequencies))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States (block, lane), number of code words of each block, and all code words."""
        blocks = -(-len(ids) // (LANES * STEPS))
        padded = np.full(blocks * LANES * STEPS, self.filler, np.uint32)
        padded[: len(ids)] = ids
        by_step = np.ascontiguousarray(padded.reshape(blocks, STEPS, LANES).transpose(1, 0, 2))
        state = np.full((blocks, LANES), _LOW)
        words, emitted = np.empty(by_step.shape, np.uint32), np.empty(by_step.shape, bool)
        scale = np.uint64(SCALE)
        for step in range(STEPS - 1, -1, -1):
            frequency = self.frequency[by_step[step]]
            full = state >= frequency << np.uint64(63 - SCALE)
            words[step], emitted[step] = state.astype(np.uint32), full
            state = np.where(full, state >> _WORD, state)
            whole = state // frequency
            state = (whole << scale) + (state - whole * frequency) + self.start[by_step[step]]
        emitted = emitted.transpose(1, 0, 2)
        return state, emitted.sum(axis=(1, 2)), words.transpose(1, 0, 2)[emitted]

    def decode(self, state: np.ndarray, block_words: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` ids of some consecutive blocks, from their checkpoints."""
        found = np.empty((STEPS, *state.shape), np.uint32)
        state, at = state.copy(), np.cumsum(block_words) - block_words
        words = np.append(words, np.uint32(0)).astype(np.uint64)
        slots, scale = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
        for step in range(STEPS):
            slot = state & slots
            found[step] = ids = self.owner[slot]
            state = self.frequency[ids] * (state >> scale) + slot - self.start[ids]
            short = state < _LOW
            order = at[:, None] + np.cumsum(short, axis=1)
            state[short] = state[short] << _WORD | words[order[short] - 1]
            at = order[:, -1]
        return found.transpose(1, 0, 2).reshape(-1)[:n]


def _checksums(words: np.ndarray, block_words: np.ndarray) -> list[int]:
    return [zlib.crc32(part.astype("<u4").tobytes()) for part in np.split(words, np.cumsum(block_words)[:-1])]


def number_kind(definition: str, end_id: int) -> str:
    """Two bytes hold an id of most vocabularies, four any other."""
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    return "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"


def _segment_writer(frequencies: np.ndarray, kind: str):
    def segment(coder: Coder, first: int, doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(texts)
        states, block_words, words = coder.encode(ids)
        row = {
            "shard": [TaskContext.get().partitionId()],
            "first_id": [first],
            "doc_ids": [doc_ids],
            "lengths": [[len(t) for t in texts]],
            "states": [states.astype("<u8").tobytes()],
            "block_words": [block_words.tolist()],
            "checksums": [_checksums(words, block_words)],
            "payload": [words.astype("<u4").tobytes()],
        }
        kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary(), *[pa.list_(pa.int64())] * 2, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row.values(), kinds)], names=list(row))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        first = size = 0
        doc_ids, texts = [], []
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_buffer(), kind))
                size += len(texts[-1])
                if size >= SEGMENT_IDS:
                    yield segment(coder, first, doc_ids, texts)
                    first, size, doc_ids, texts = first + size, 0, [], []
        if texts:
            yield segment(coder, first, doc_ids, texts)

    return write


def _id_counts(encoded: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs; tasks add up first, so a row per task and used id is shuffled."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used), "uses": pa.array(total[used])})

    table = map_batches(encoded.select("ids"), count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(max(table["id"].to_pylist(), default=0) + 1, np.int64)
    counts[table["id"].to_numpy()] = table["uses"].to_numpy()
    return counts


def encode_documents(docs: DataFrame, definition: str, end_id: int, kind: str) -> DataFrame:
    """Add ``ids``: the token ids of each whole text and the end id, as numbers of the given kind."""
    size = np.dtype(kind).itemsize

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder(definition).encode(texts)
        ends = offsets[1:] + np.arange(1, len(offsets))
        with_ends, is_end = np.full(len(ids) + len(texts), end_id, kind), np.zeros(len(ids) + len(texts), bool)
        is_end[ends - 1] = True
        with_ends[~is_end] = ids
        limits = pa.array(np.append(0, ends * size).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, limits.buffers()[1], pa.py_buffer(with_ends)])

    return with_text_column(docs, "ids", encode, "binary")


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the files below ``path``.

    Documents follow each other in ascending doc_id order, NULL ids first;
    rows that share an id are ordered by their ids. A NULL or empty text is
    an end id alone.
    """
    kind = number_kind(definition, end_id)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = stored(encode_documents(rows, definition, end_id, kind).drop("text"), "token-ids")
    frequencies = shared_frequencies(_id_counts(encoded, kind))
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    map_batches(ordered, _segment_writer(frequencies, kind), SEGMENT_SCHEMA).write.option("compression", "uncompressed").parquet(f"{path}/segments")
    table = docs.sparkSession.createDataFrame([(frequencies.astype("<u4").tobytes(),)], "frequencies binary")
    table.coalesce(1).write.parquet(f"{path}/table")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian 32-bit).

    Every segment is decoded on its own. A block whose checksum does not
    match raises ValueError.
    """
    frequencies = np.frombuffer(spark.read.parquet(f"{path}/table").first().frequencies, "<u4")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch.column(name)[row] for name in batch.schema.names}
                words = np.frombuffer(get["payload"].as_buffer(), "<u4")
                block_words = np.array(get["block_words"].as_py(), np.int64)
                if _checksums(words, block_words) != get["checksums"].as_py():
                    raise ValueError(f"damaged block in shard {get['shard']} from id {get['first_id']}")
                lengths = np.array(get["lengths"].as_py(), np.int64)
                states = np.frombuffer(get["states"].as_buffer(), "<u8").reshape(-1, LANES)
                ids = coder.decode(states, block_words, words, int(lengths.sum())).astype("<u4")
                ends = np.append(0, np.cumsum(lengths))
                limits = pa.array((ends * 4).astype(np.int32)).buffers()[1]
                columns = {"doc_id": get["doc_ids"].values, "shard": pa.array(np.full(len(lengths), get["shard"].as_py(), np.int32))}
                columns |= {"start": pa.array(ends[:-1] + get["first_id"].as_py()), "n_tokens": pa.array(lengths)}
                columns["ids"] = pa.Array.from_buffers(pa.binary(), len(lengths), [None, limits, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_pydict(columns)

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    decoded = map_batches(segments, read, "doc_id long, shard int, start long, n_tokens long, ids binary")
    sizes = segments.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = stored(sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "shards")
    return decoded.join(before, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents to token files and list what each holds, read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(documents(spark, base_dir), path, tokenizer_json(tokenizer_path or default_tokenizer_path()))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""SentencePiece BPE encoding and decoding by suffix-array matching.

The new words of a batch are joined into one text and indexed by a suffix
array. A binary search for every vocabulary piece gives the range of suffixes
that start with it, hence all its occurrences: the edges of a graph over text
positions. Edges are sorted by position and relaxed from left to right, all
words at once. An edge extends the encoding of the text before it if the
merges of byte-pair encoding would leave its piece and the piece before it
apart; exactly one edge into each position does, so the path found is the
encoding that merging step by step would give.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, with_text_column
from bazaarlens.llm.tokens import PieceMemory, default_tokenizer_path, held_by_worker
from bazaarlens.llm.words import Bytes

SPACE = "▁"
INDEXED_CHARACTERS = 250_000
"""Characters of new words that are indexed together."""
LONG_WORD = 300
"""Longer words are relaxed one by one, as few others would share their steps."""
LONG_PART = 20_000
DECODED_IDS = 200_000
"""Ids decoded at once, or those of one longer text."""
_NEVER = np.int64(1) << 40


def _merge(symbols: list[str], ranks: dict[str, int], whole: bool = True) -> list[str]:
    """Byte-pair encoding step by step: join the best-ranked neighbours, leftmost first.

    Unless ``whole``, stop before the last two are joined.
    """
    symbols = list(symbols)
    while len(symbols) > 2 - whole:
        rank, at = min((ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        if rank == _NEVER:
            break
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols


@dataclass
class PieceModel:
    """A vocabulary in arrays: how each piece is made of two others, and which pairs of pieces merge."""

    pieces: dict[str, int]
    ranks: dict[str, int]
    born: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    outputs: list[bytes]


def load_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece BPE model whose text normalization only marks spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.normalize(" Aﬁ  b\n") != f"{SPACE * 2}Aﬁ{SPACE * 2}b\n":
        raise ValueError("only models without text normalization are supported")
    size = model.get_piece_size()
    kinds = (model.is_unknown, model.is_control, model.is_unused, model.is_byte)
    pieces = {model.id_to_piece(i): i for i in range(size) if not any(kind(i) for kind in kinds)}
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("pieces that span several words are not supported")
    order = sorted((p for p in pieces if len(p) > 1), key=lambda p: -model.get_score(pieces[p]))
    ranks = {piece: rank for rank, piece in enumerate(order)}
    born, left, right = np.full(size + 1, -1, np.int64), np.full(size + 1, -1, np.int64), np.full(size + 1, -1, np.int64)
    pairs = {}
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            if piece[:cut] in pieces and piece[cut:] in pieces:
                pairs[pieces[piece[:cut]] << 32 | pieces[piece[cut:]]] = rank
        halves = _merge(list(piece), ranks, whole=False)
        if len(halves) == 2:
            number = pieces[piece]
            born[number], left[number], right[number] = rank, pieces.get(halves[0], size), pieces.get(halves[1], size)
        else:
            born[pieces[piece]] = _NEVER  # merging never makes this piece
    keys = np.array(sorted(pairs), np.int64)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
    outputs = []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            outputs.append(bytes([int(piece[3:5], 16)]))
        else:
            outputs.append(b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else piece.replace(SPACE, " ").encode())
    return PieceModel(pieces, ranks, born, left, right, keys, np.array([pairs[k] for k in keys.tolist()]), byte_ids, model.unk_id(), outputs)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` or more characters that start there, by doubling."""
    rank, width = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while width < depth:
        following = np.zeros(len(rank), np.int64)
        following[:-width] = rank[width:] + 1
        rank = np.unique(rank << 32 | following, return_inverse=True)[1].astype(np.int64)
        width *= 2
    return np.argsort(rank, kind="stable")


class PieceMatcher:
    """Finds the occurrences of all vocabulary pieces in a text.

    Characters are numbered from 1 in code-point order, two bytes each; those
    that no piece has are 0.
    """

    def __init__(self, pieces: dict[str, int]) -> None:
        self.numbers = np.array(list(pieces.values()), np.int64)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.depth = int(self.lengths.max())
        self.alphabet = np.unique(np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32))
        own = self._numbered(np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32))
        inside = np.arange(self.depth) < self.lengths[:, None]
        self.bounds = []
        for filler in (0, 0xFFFF):  # below and above all texts that start with the piece
            bound = np.full(inside.shape, filler, ">u2")
            bound[inside] = own
            self.bounds.append(bound.view(f"S{2 * self.depth}").ravel())

    def _numbered(self, codes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[place] == codes, place + 1, 0).astype(">u2")

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece number of every occurrence."""
        numbered = self._numbered(codes)
        order = suffix_array(numbered, self.depth)
        padded = np.append(numbered, np.zeros(self.depth)).astype(">u2")
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.depth)[order].view(f"S{2 * self.depth}").ravel()
        first, last = np.searchsorted(suffixes, self.bounds[0]), np.searchsorted(suffixes, self.bounds[1], side="right")
        counts = last - first
        offsets = np.cumsum(counts) - counts
        starts = order[np.arange(counts.sum()) + np.repeat(first - offsets, counts)]
        return starts, starts + np.repeat(self.lengths, counts), np.repeat(self.numbers, counts)


class PieceWords(PieceMemory):
    """Encodes texts, in which spaces stand for word marks, word by word."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model
        self.other = len(model.born) - 1  # stands for a character that is not in the vocabulary
        self.matcher = PieceMatcher({p: n for p, n in model.pieces.items() if model.born[n] < _NEVER})

    def piece_starts(self, text: Bytes) -> np.ndarray:
        """Words start at the first of one or more spaces."""
        before = np.zeros(len(text.data), np.uint8)
        before[1:] = text.data[:-1]
        cut = (text.data == 0x20) & (before != 0x20)
        cut[text.offsets[:-1][np.diff(text.offsets) > 0]] = True
        return np.flatnonzero(cut)

    def stay_apart(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring pieces as it is.

        Undoes the merges that made both, latest first. If the two parts that
        then meet would merge before the merge just undone, the pair cannot
        have come about.
        """
        m = self.model
        apart = np.ones(len(one), bool)
        at, limit = np.arange(len(one)), np.full(len(one), _NEVER)
        while len(at):
            keys = one << 32 | two
            place = np.minimum(np.searchsorted(m.pairs, keys), len(m.pairs) - 1)
            merges = (m.pairs[place] == keys) & (m.pair_ranks[place] < limit)
            apart[at[merges]] = False
            left_later = m.born[one] > m.born[two]
            born = np.where(left_later, m.born[one], m.born[two])
            go = ~merges & (born >= 0)
            limit = (born + ~left_later)[go]  # of equal merges the left one comes first
            one, two = np.where(left_later, m.right[one], one)[go], np.where(left_later, two, m.left[two])[go]
            at = at[go]
        return apart

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts, batch, size = [], [], [], 0
        for piece in pieces:
            batch.append(piece.decode().replace(" ", SPACE))
            size += len(batch[-1])
            if size >= INDEXED_CHARACTERS:
                found = self._encode_words(batch)
                ids, counts, batch, size = [*ids, found[0]], [*counts, found[1]], [], 0
        if batch:
            found = self._encode_words(batch)
            ids, counts = [*ids, found[0]], [*counts, found[1]]
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(w) for w in words])
        word_starts = np.cumsum(lengths + 1) - lengths - 1
        starts, ends, numbers = self.matcher.edges(text)
        known = np.zeros(len(text), bool)
        known[starts[ends == starts + 1]] = True
        known[word_starts + lengths] = True
        rest = np.flatnonzero(~known)
        starts, ends = np.concatenate([starts, rest]), np.concatenate([ends, rest + 1])
        numbers = np.concatenate([numbers, np.full(len(rest), self.other)])

        last, back = np.full(len(text) + 1, -1, np.int64), np.zeros(len(text) + 1, np.int64)
        owner = np.repeat(np.arange(len(words)), lengths + 1)
        is_long = lengths > LONG_WORD
        path = []
        for word in np.flatnonzero(is_long):
            own = owner[starts] == word
            path.append((word, *self._relax_long(starts[own], ends[own], numbers[own], int(word_starts[word] + lengths[word]))))
        short = ~is_long[owner[starts]]
        self._relax(starts[short], ends[short], numbers[short], word_starts[owner[starts[short]]], last, back)

        # Walk back from the end of every other word.
        word = np.flatnonzero(~is_long)
        at = (word_starts + lengths)[word]
        while len(at):
            path.append((word, at, last[at]))
            at = back[at]
            go = at > word_starts[word]
            at, word = at[go], word[go]
        word = np.concatenate([np.broadcast_to(w, len(a)) for w, a, _ in path])
        at, number = (np.concatenate([p[i] for p in path]) for i in (1, 2))
        order = np.argsort(at, kind="stable")
        return self._spell_out(text, at[order], word[order], number[order], len(words))

    def _relax(self, starts, ends, numbers, word_starts, last, back) -> None:
        """Relax edges from the left, in all words at once; sets the last piece before each position and where it starts."""
        depth = starts - word_starts
        order = np.argsort(depth.astype(np.uint16), kind="stable")  # short words only: fits, and sorts fast
        starts, ends, numbers, depth = starts[order], ends[order], numbers[order], depth[order]
        steps = np.searchsorted(depth, np.arange(depth.max(initial=-1) + 2))
        for step, (a, b) in enumerate(zip(steps[:-1], steps[1:])):
            start, end, number = starts[a:b], ends[a:b], numbers[a:b]
            if step:
                fits = last[start] >= 0
                start, end, number = start[fits], end[fits], number[fits]
                fits = self.stay_apart(last[start], number)
                start, end, number = start[fits], end[fits], number[fits]
            last[end], back[end] = number, start

    def _relax_long(self, starts, ends, numbers, word_end: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long word: which neighbours stay apart is found part by part. Returns its pieces' ends and numbers."""
        order = np.argsort(starts, kind="stable")
        starts, ends, numbers = starts[order], ends[order], numbers[order]
        by_end = np.argsort(ends, kind="stable")
        sorted_ends = ends[by_end]
        best = {int(starts[0]): (-1, -1)}
        for first in range(int(starts[0]), word_end, LONG_PART):
            a, b = np.searchsorted(starts, [first, first + LONG_PART])
            low, high = np.searchsorted(sorted_ends, starts[a:b]), np.searchsorted(sorted_ends, starts[a:b], side="right")
            counts = high - low
            before = by_end[np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)]
            pairs = np.unique(numbers[before] << 32 | np.repeat(numbers[a:b], counts))
            apart = set(pairs[self.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)].tolist())
            for start, end, number in zip(starts[a:b].tolist(), ends[a:b].tolist(), numbers[a:b].tolist()):
                if start in best and (best[start][0] < 0 or best[start][0] << 32 | number in apart):
                    best[end] = number, start
        path, at = [], word_end
        while best[at][0] >= 0:
            path.append((at, best[at][0]))
            at = best[at][1]
        return tuple(np.array(path, np.int64).T)

    def _spell_out(self, text, ends, words, numbers, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as bytes, or as unknown where the model has no bytes."""
        counts = np.ones(len(numbers), np.int64)
        spelled = {}
        for i in np.flatnonzero(numbers == self.other).tolist():
            data = list(chr(text[ends[i] - 1]).encode())
            ids = self.model.byte_ids[data]
            spelled[i] = ids if (ids != self.model.unknown).all() else np.array([self.model.unknown])
            counts[i] = len(spelled[i])
        ids = np.repeat(numbers, counts)
        first = np.cumsum(counts) - counts
        for i, own in spelled.items():
            ids[first[i] : first[i] + len(own)] = own
        return ids, np.bincount(words, counts, n_words).astype(np.int64)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``pieces``, the piece ids of each whole text. NULL and empty texts have none."""
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def encode(texts: pa.Array) -> pa.Array:
        own = held_by_worker(key, lambda: PieceWords(shared.value))
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        ids, offsets = own.encode(marked)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))

    return with_text_column(docs, "pieces", encode, "array<int>")


def decode_ids(ids: np.ndarray, offsets: np.ndarray, outputs: list[bytes]) -> pa.Array:
    """The texts that runs of piece ids stand for, without the space that encoding puts first."""
    joined = np.frombuffer(b"".join(outputs), np.uint8)
    lengths = np.array([len(o) for o in outputs], np.int64)
    firsts = np.cumsum(lengths) - lengths
    counts = lengths[ids]
    total = np.append(0, np.cumsum(counts))
    data = joined[np.arange(total[-1]) + np.repeat(firsts[ids] - total[:-1], counts)].tobytes()
    limits = total[offsets].tolist()
    return pa.array([data[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(limits, limits[1:])], pa.string())


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of the ids in ``pieces``; NULL reads as no ids."""
    outputs = encoded.sparkSession.sparkContext.broadcast(model.outputs)

    def decode(pieces: pa.Array) -> pa.Array:
        lists = pc.fill_null(pieces, pa.scalar([], pieces.type))
        ids, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        parts, first = [], 0
        while first < len(lists):
            last = max(int(np.searchsorted(offsets, offsets[first] + DECODED_IDS, side="right")) - 1, first + 1)
            own = offsets[first : last + 1]
            parts.append(decode_ids(ids[own[0] : own[-1]], own - own[0], outputs.value))
            first = last
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")("pieces"))


def encoded_documents(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of all documents, and whether decoding them gives the text back."""
    model = load_piece_model(model_path or default_tokenizer_path("piece_bpe_32k.model"))
    encoded = encode_pieces(documents(spark, base_dir).select("doc_id", "text"), model)
    same = F.coalesce(F.col("text"), F.lit("")) == F.col("decoded")
    return decode_pieces(encoded, model).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", same.alias("restored"))

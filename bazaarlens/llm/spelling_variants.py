"""Grouping the spelling variants of a corpus's words under their most used form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. To find all near pairs without comparing all words, letters are
hashed to a few symbols. The words so reduced have few one-edit neighbours;
these are generated and joined with the reduced vocabulary, and every pair
found is verified on the original words. Words too long for that share their
first or their last letters with every near word, and are joined on those.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.tables import map_batches, stored
from bazaarlens.llm.words import mix

LETTERS = "a-zÀ-ÿ"
"""Letters of a word after A-Z are lower-cased."""
PART = 1 << 20
"""Characters of a text searched at once."""
HELD_WORDS = 300_000
"""Different words that a task counts before it passes them on."""
LONG = 32
"""Words of more letters are matched by half of this many letters at their ends."""
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class SpellingParams:
    """Words need ``min_letters`` and ``min_uses``; a form must be used ``min_ratio`` times as often as its variant."""

    min_letters: int = 5
    min_uses: int = 3
    min_ratio: int = 2
    symbols: int = 6


def _parts(text: str) -> Iterator[str]:
    """Cut a long text where no letter is."""
    between = re.compile(f"[^{LETTERS}]")
    first = 0
    while first < len(text):
        cut = between.search(text, first + PART)
        last = cut.end() if cut else len(text)
        yield text[first:last]
        first = last


def count_words(docs: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """The vocabulary of whole texts: word and n, its uses.

    Words are the longest runs of letters from a to z and U+00C0 to U+00FF,
    with A-Z in lower case. NULL and empty texts have none. Tasks count their
    own texts first, so frequent words are no hot keys.
    """
    pattern = re.compile(f"[{LETTERS}]{{{params.min_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                lower = (text.as_py() or "").encode().lower().decode()  # bytes have no case beyond ASCII
                for part in _parts(lower):
                    counts.update(pattern.findall(part))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = map_batches(docs.select(F.col("text").cast("string").alias("text")), count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= params.min_uses)


def _reduced(codes: np.ndarray, symbols: int) -> np.ndarray:
    """A symbol from 1 to ``symbols`` for each letter."""
    return mix(codes.astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)


def _word_keys(words: np.ndarray, symbols: int, neighbours: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of words of one length, reduced; or of their ``neighbours`` by one edit.

    Of two neighbours one generates the other: the longer one by a deletion,
    or the one with the lower symbol by a replacement.
    """
    length = words.dtype.itemsize // 4
    reduced = _reduced(words.view(np.uint32).reshape(len(words), length), symbols)
    powers = np.array([pow(_BASE, i, 1 << 64) for i in range(length)], np.uint64)
    parts = reduced * powers
    total = parts.sum(axis=1, dtype=np.uint64)
    if not neighbours:
        return np.arange(len(words)), mix(total)
    rows, keys = [], []
    for symbol in range(2, symbols + 1):
        row, at = np.nonzero(reduced < symbol)
        rows.append(row)
        keys.append(total[row] + (np.uint64(symbol) - reduced[row, at]) * powers[at])
    repeats = np.zeros(reduced.shape, bool)  # deleting either of two equal symbols gives the same word
    repeats[:, 1:] = reduced[:, 1:] == reduced[:, :-1]
    row, at = np.nonzero(~repeats)
    before = np.cumsum(parts, axis=1, dtype=np.uint64)
    rows.append(row)
    keys.append(before[row, at] - parts[row, at] + (total[row] - before[row, at]) * np.uint64(_INVERSE))
    return np.concatenate(rows), mix(np.concatenate(keys))


def match_keys(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    """Add a key to words (word, n): that of the reduced word, and with ``neighbours`` those one edit from it.

    ``same`` tells the word's own key from its neighbours'.
    """

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array(batch.column("word").to_pylist(), object)
            lengths = np.array([len(w) for w in own])
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                same = own[at].astype(f"U{length}")
                found = [(at, _word_keys(same, symbols, False)[1])]
                if neighbours:
                    row, key = _word_keys(same, symbols, True)
                    found.append((at[row], key))
                for number, (rows, key) in enumerate(found):
                    for first in range(0, len(rows), 100_000):
                        part = pa.array(rows[first : first + 100_000])
                        yield pa.RecordBatch.from_pydict(
                            {
                                "word": batch.column("word").take(part),
                                "n": batch.column("n").take(part),
                                "key": pa.array(key[first : first + 100_000].view(np.int64)),
                                "same": pa.array(np.full(len(part), number == 0)),
                            }
                        )

    return map_batches(words.select("word", "n"), keys, "word string, n long, key long, same boolean")


def _one_edit_apart(words: pa.Array, others: pa.Array) -> pa.Array:
    def apart(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        at = len(os.path.commonprefix([a, b]))
        return a[at + (len(a) == len(b)) :] == b[at + 1 :]

    return pa.array(map(apart, words.to_pylist(), others.to_pylist()), pa.bool_())


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs with a word of more than LONG letters: one edit leaves the first or the last half of LONG letters as they are."""
    beginning, end = F.left("word", F.lit(LONG // 2)), F.right("word", F.lit(LONG // 2))
    sides = F.array(F.struct(F.lit(0).alias("side"), beginning.alias("letters")), F.struct(F.lit(1).alias("side"), end.alias("letters")))
    own = words.select("word", "n", F.length("word").alias("length"), beginning.alias("beginning"), F.inline(sides))
    others = own.select(*[F.col(c).alias(f"other_{c}") for c in ("n", "length", "beginning")], F.col("word").alias("other"), "side", "letters")
    possible = (
        (F.col("word") < F.col("other"))
        & (F.greatest("length", "other_length") > LONG)
        & (F.abs(F.col("length") - F.col("other_length")) <= 1)
        & ((F.col("side") == 0) | (F.col("beginning") != F.col("other_beginning")))
    )
    found = own.join(others, ["side", "letters"]).where(possible)
    return found.where(F.arrow_udf(_one_edit_apart, "boolean")("word", "other")).select("word", "n", "other", "other_n")


def near_pairs(words: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """All pairs of different words (word, n) with one edit between them, each once: word, n, other, other_n."""
    short = words.where(F.length("word") <= LONG)
    own = match_keys(short, params.symbols, False).select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    found = match_keys(short, params.symbols, True).join(own.hint("shuffle_hash"), "key")
    once = ~F.col("same") | (F.col("word") < F.col("other"))
    near = found.where(once).where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")
    return near.unionAll(_long_pairs(words.where(F.length("word") >= LONG)))


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one. Every round doubles the steps taken, and uses at least double with each step."""
    links = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """The words of ``docs`` (text), each with the word it is a variant of.

    Returns word, form, root, n (its uses), n_near (near words) and form_n. A
    word's form is its most used near word, the first in code-point order among
    equals, if that is used ``min_ratio`` times as often; otherwise NULL. Its
    root is the last word reached by following forms, or the word itself.
    """
    words = stored(count_words(docs, params), "words")
    pair = F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    both = near_pairs(words, params).select(F.explode(pair).alias("pair")).select("pair.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    enough = -F.col("best.rank") >= params.min_ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        F.when(enough, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.rank")).alias("form_n"),
    )
    return _with_roots(stored(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")

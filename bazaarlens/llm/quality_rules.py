"""Quality rules: counts of a text's words, symbols and repeats, and how corpus-typical its words are.

The rule that learns from the corpus compares two multinomials over hashed
single words and word pairs: one over trusted documents, one over all. A
document's log-likelihood ratio between them, divided by its number of terms,
says how much its wording resembles the trusted ones; a fixed threshold on it
decides for every document alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, map_batches, with_membership, with_text_columns
from bazaarlens.llm.words import Bytes, Words, column_bytes, counts_per_row, find_lines, find_words, mix, ngram_buckets, range_hashes, slices, windows

SYMBOLS = "#*$%&|<>"
SMOOTHING = 3.0
"""Uses added to both sides of each log-likelihood ratio."""


@dataclass(frozen=True)
class QualityRuleParams:
    """Limits of the rules; ``min_ratio`` is the least mean log-likelihood ratio of a kept text."""

    bits: int = 18
    min_words: int = 50
    max_repeat_percent: int = 50
    min_ratio: float = -0.2


_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True


def _repeated_words(words: Words) -> np.ndarray:
    """Which words lie in a three-word window that occurs more than once in its text."""
    hashes, at = windows(words, 3)
    own = mix(hashes ^ mix(words.rows()[at].astype(np.uint64)))  # the same window in another text is another key
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(own) + 1, bool)
    twice[:-1][order[1:][same]] = True
    twice[:-1][order[:-1][same]] = True
    found = np.zeros(len(words.hashes), bool)
    for k in range(3):
        found[at[twice[:-1]] + k] = True
    return found


def _repeated_lines(text: Bytes, words: Words) -> np.ndarray:
    """Per row, the lines that hold a word and equal an earlier line of the text."""
    starts, ends = find_lines(text)
    rows = np.searchsorted(text.offsets, starts, side="right") - 1
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, rows = starts[full], ends[full], rows[full]
    keys = mix(range_hashes(text.data, starts, ends) ^ mix(rows.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(rows[again], minlength=len(text.offsets) - 1)


def text_counts(texts: pa.Array, log_ratios: np.ndarray, bits: int) -> pa.StructArray:
    """The counts of each text and its mean log-likelihood ratio (0 without words)."""
    text = column_bytes(texts)
    words = find_words(text)
    characters = np.zeros(len(text.data) + 1, np.int64)
    np.cumsum((text.data & 0xC0) != 0x80, out=characters[1:])
    rows, buckets = ngram_buckets(find_words(text, fold_case=True), bits)
    terms = np.bincount(rows, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(words.first)),
            pa.array(counts_per_row(words.first, characters[words.ends] - characters[words.starts])),
            pa.array(counts_per_row(text.offsets, _IS_SYMBOL[text.data])),
            pa.array(_repeated_lines(text, words)),
            pa.array(counts_per_row(words.first, _repeated_words(words))),
            pa.array(np.bincount(rows, log_ratios[buckets], len(texts)) / np.maximum(terms, 1)),
        ],
        names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio"],
    )


def term_counts(docs: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """How often trusted documents, and all documents, use each bucket. ``docs`` has text and the boolean trusted.

    Tasks add up their own documents first and send each used bucket once;
    the result has two numbers per bucket, whatever the size of the corpus.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << bits), np.int64)
        for batch in slices(batches):
            rows, buckets = ngram_buckets(find_words(column_bytes(batch.column("text")), fold_case=True), bits)
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            total[0] += np.bincount(buckets[trusted[rows]], minlength=1 << bits)
            total[1] += np.bincount(buckets, minlength=1 << bits)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used), "trusted": pa.array(total[0, used]), "uses": pa.array(total[1, used])})

    counted = map_batches(docs.select(F.col("text").cast("string").alias("text"), "trusted"), count, "bucket long, trusted long, uses long")
    table = counted.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("uses").alias("uses")).toArrow()
    total = np.zeros((2, 1 << bits), np.int64)
    total[:, table["bucket"].to_numpy()] = table["trusted"].to_numpy(), table["uses"].to_numpy()
    return total[0], total[1]


def log_ratios(trusted: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Log of each bucket's uses in trusted texts over those expected there from its overall use.

    Both counts are smoothed by the same few uses, so a bucket moves away from
    0 only as far as its own uses show, whatever the size of the corpus: rare
    buckets stay near 0, and an empty trusted set makes every ratio 0.
    """
    expected = everything * (trusted.sum() / max(everything.sum(), 1))
    return np.log((trusted + SMOOTHING) / (expected + SMOOTHING))


def quality_rules(docs: DataFrame, trusted: DataFrame, params: QualityRuleParams = QualityRuleParams()) -> DataFrame:
    """Judge every document by the rules; ``trusted`` holds the ids (doc_id) of documents known to be good.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines,
    n_repeat_words, log_ratio, base_failed (too few words, or too many in
    repeated three-word windows) and kept. NULL and blank texts have no words
    and fail. Columns of these names are replaced, all others stay.
    """
    terms = term_counts(with_membership(docs.select("doc_id", "text"), trusted, "trusted"), params.bits)
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(*terms))
    fields = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "long") | {"log_ratio": "double"}
    counted = with_text_columns(docs.drop(*fields), lambda texts: text_counts(texts, shared.value, params.bits), fields)
    failed = (F.col("n_words") < params.min_words) | (100 * F.col("n_repeat_words") > params.max_repeat_percent * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= params.min_ratio))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule verdicts on all documents, trusting those labelled as good."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    good = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1").select("doc_id")
    judged = quality_rules(docs, good)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )

"""Spelling variants against a comparison of all pairs of words, on made-up words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from bazaarlens.llm import spelling_variants as spelling
from bazaarlens.llm.spelling_variants import SpellingParams, count_words, near_pairs, spelling_variants
from tests.llm import plain


def invented_words() -> list[str]:
    """Words a few edits apart, some with letters beyond ASCII, some around the length where matching changes."""
    draw = np.random.default_rng(8)
    words = []
    for length in [*range(5, 12), *[spelling.LONG + d for d in (-1, 0, 1, 2)], 90]:
        for _ in range(6):
            word = "".join(draw.choice(list("abcdeéÿ"), length))
            words.append(word)
            for _ in range(8):
                at, letter = int(draw.integers(len(word) + 1)), str(draw.choice(list("abcé")))
                kind = int(draw.integers(3))
                edited = word[:at] + letter * (kind < 2) + word[at + (kind > 0) :]
                words.append(edited)
                word = edited if draw.random() < 0.3 else word
    return [w for w in words if len(w) >= 5]


@pytest.mark.parametrize("symbols", [2, 6])
def test_words_equal_comparison_of_all_pairs(spark, symbols):
    draw = np.random.default_rng(1)
    uses = {w: int(n) for w, n in zip(dict.fromkeys(invented_words()), draw.zipf(1.5, 10_000).clip(1, 60) + 2)}
    text = [" ".join([w] * n) for w, n in uses.items()]
    docs = spark.createDataFrame([(t,) for t in text], "text string").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs, SpellingParams(symbols=symbols)).collect()}
    assert found == plain.variants(uses)
    assert any(root not in (word, form) for word, (form, root, *_) in found.items())


def test_counts_of_a_corpus_equal_plain_counts(spark, small_corpus):
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet")
    counts = Counter()
    for r in docs.collect():
        runs = re.findall("[A-Za-zÀ-ÿ]+", r.text or "")
        counts.update("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    expected = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in count_words(docs).collect()} == expected


def test_texts_are_cut_between_words_only(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 10)
    assert "".join(spelling._parts("some words of a text, and more")) == "some words of a text, and more"
    assert list(spelling._parts("aaaaaaaaaaaaaaaaaaaa b")) == ["aaaaaaaaaaaaaaaaaaaa ", "b"]


def test_odd_tables(spark):
    nothing = spark.createDataFrame([], "text string")
    assert spelling_variants(nothing).count() == 0
    docs = spark.createDataFrame([(None, 1), ("", 1), ("ÀÉî ÀÉî", 1), ("Hello hello HELLO", 2), ("hellO1hallo hallo hallo2 x", 3)], "text string, n int")
    found = {r.word: (r.n, r.n_near, r.form, r.root) for r in spelling_variants(docs).collect()}
    assert found == {"hello": (4, 1, None, "hello"), "hallo": (3, 1, None, "hallo")}
    huge = "ab" * 200_000
    pairs = near_pairs(spark.createDataFrame([(huge, 3), (f"{huge}c", 9), ("other", 3)], "word string, n long")).collect()
    assert [(len(r.word), r.n, r.other_n) for r in pairs] == [(400_000, 3, 9)]

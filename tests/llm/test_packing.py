"""Packing into windows of several sizes, on small made-up documents."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaarlens.llm.packing import PackingParams, pack_documents, packed_documents
from bazaarlens.llm.tokens import default_tokenizer_path, tokenizer_json
from tests.llm.test_text_operators import invented_texts


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json(default_tokenizer_path())


def whole_documents(pieces: list) -> dict[int, list[int]]:
    """The ids of each document, put together from its pieces."""
    ids = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id])
        assert p.length == len(p.ids) // 4 > 0
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert all(len(ids[p.doc_id]) == p.doc_tokens for p in pieces)
    return ids


def windows(pieces: list) -> dict[int, list]:
    """The pieces of each window in order, which must follow each other without a gap."""
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(q.length for q in found[p.sequence_id])
        found[p.sequence_id].append(p)
    return found


@pytest.mark.parametrize("params", [PackingParams(), PackingParams((64, 16), 128), PackingParams((8,), 8)])
def test_every_id_lies_in_one_full_window(spark, tokenizer, params):
    texts = invented_texts() + ["long " * 300_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    pieces = pack_documents(docs, tokenizer, params).collect()
    library = Tokenizer.from_str(tokenizer)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert whole_documents(pieces) == expected

    largest = params.contexts[0]
    steps, small = defaultdict(int), 0
    for window in windows(pieces).values():
        size = sum(p.length for p in window)
        assert {p.context for p in window} == {size}
        assert len({p.step for p in window}) == 1
        assert size & (size - 1) == 0 and size <= largest
        small += size not in params.contexts
        steps[window[0].context, window[0].step] += size
    assert small <= 3 * largest.bit_length()  # only at the end of a task
    assert all(tokens <= params.step_tokens for tokens in steps.values())
    assert sum(tokens < params.step_tokens for tokens in steps.values()) <= 3 * largest.bit_length()


def test_short_documents_stay_whole_where_they_fit(spark, tokenizer):
    docs = spark.createDataFrame([(i, "a b c d e f g"[: 1 + 2 * (i % 7)]) for i in range(20_000)], "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, tokenizer).collect()
    assert len(pieces) < 20_100


def test_odd_tables(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
    twice = spark.createDataFrame([(None, "a"), (None, "a"), (7, None), (7, "")], "doc_id long, text string")
    assert sorted((p.doc_id or 0, p.doc_tokens) for p in pack_documents(twice, tokenizer).where("start = 0").collect()) == [(0, 2), (0, 2), (7, 1), (7, 1)]
    named = pack_documents(spark.createDataFrame([("x", "a b")], "doc_id string, text string"), tokenizer)
    assert {p.doc_id for p in named.collect()} == {"x"}
    for contexts, step in (((100,), 100), ((128, 256), 256), ((), 1), ((256, 128), 300)):
        with pytest.raises(ValueError):
            PackingParams(contexts, step)


def test_steps_of_a_size_cost_nearly_the_same(spark, tokenizer):
    texts = [("word " * n).strip() for n in np.random.default_rng(3).integers(1, 1000, 3000).tolist()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    costs = defaultdict(int)
    for p in pack_documents(docs, tokenizer, PackingParams((1024,), 16 * 1024)).where("context = 1024").collect():
        costs[p.step] += p.length**2
    whole = sorted(costs.values())[1:]  # the last step may be short
    assert max(whole) < 1.5 * min(whole)


def test_packed_documents_of_a_corpus(spark, tokenizer, small_corpus):
    found = packed_documents(spark, small_corpus).collect()
    library = Tokenizer.from_str(tokenizer)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()}
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in docs.items()}
    for p in found:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        assert p.doc_tokens == len(ids[p.doc_id])
    assert sum(p.length for p in found) == sum(map(len, ids.values()))
    assert all(sum(p.length for p in w) & (sum(p.length for p in w) - 1) == 0 for w in windows(found).values())

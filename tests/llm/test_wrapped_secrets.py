"""Secrets in encodings that span lines, spaces or chunks. All credentials are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re

import numpy as np
import pytest

from bazaarlens.llm import secrets
from bazaarlens.llm.secrets import document_secrets, find_in_text

SECRET = "password = abcdef123456"


def places(text: str) -> set[tuple]:
    return {(s["kind"], s["start"], s["end"]) for s in find_in_text(text)}


@pytest.mark.parametrize("end, indent", [("\n", ""), ("\r\n", ""), ("\n", "    ")])
def test_base64_in_lines(end, indent):
    data = base64.b64encode(f"some words before it, then {SECRET} and some after".encode()).decode()
    lines = (end + indent).join(data[i : i + 20] for i in range(0, len(data), 20))
    text = f"key:\n{lines}\n\nRegards"
    at = text.index(lines)
    ((kind, first, last),) = places(text)
    assert kind == "assign"
    decoded = base64.b64decode(re.sub(r"\s", "", text[first:last])[: (last - first) // 4 * 4] + "==")
    assert b"assword" in decoded and at < first < last < at + len(lines)


def test_compressed_content_in_lines():
    data = base64.encodebytes(gzip.compress(SECRET.encode() + os.urandom(90).hex().upper().encode())).decode()
    assert data.count("\n") > 1
    assert ("assign", 0, len(data.rstrip())) in places(data)


def test_form_encoded_spaces():
    assert places("password+%3D+abcdef123456 end") == {("assign", 0, 25)}
    assert places("q=a%20b+c") == set()


def test_a_fragment_longer_than_any_overlap(monkeypatch):
    monkeypatch.setattr(secrets, "CHUNK", 20_000)
    monkeypatch.setattr(secrets, "OVERLAP", 500)
    noise = np.random.default_rng(4).integers(0, 256, 30_000, np.uint8).tobytes()  # stays long when compressed
    inner = base64.b64encode(gzip.compress(noise + b" " + SECRET.encode())).decode()
    outer = base64.b64encode(gzip.compress(f"{'some text ' * 1900}{inner} {'more text ' * 5000}".encode())).decode()
    assert places(f"see {outer} end") == {("assign", 4, 4 + len(outer))}


def test_plain_spans_equal_plain_patterns(spark, small_corpus):
    kinds = (
        ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        ("access", r"AKIA[A-Z0-9]+"),
        ("hex", r"[0-9a-f]+"),
    )
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()}
    found = document_secrets(spark, small_corpus).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = []
        for order, (kind, pattern) in enumerate(kinds):
            for m in re.finditer(pattern, texts[r.doc_id], re.A):
                enough = len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= {"access": 20, "hex": 24}[kind]
                spans += [(m.start(), order, m.end(), kind)] * enough
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[3] == kind for s in spans) for kind, _ in kinds)
        assert set(filter(None, written.split(","))) <= set(r.spans.split(","))

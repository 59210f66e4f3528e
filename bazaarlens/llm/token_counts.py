"""Token counts of the sections of documents, from one encoding of each whole text.

Encoding sections on their own would give other tokens at their edges, and
counts that do not add up to the document's. Here a text is encoded once, the
position of every token is known from the lengths of those before it, and
tokens are joined to the sections they lie in.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, with_text_columns
from bazaarlens.llm.tokens import default_tokenizer_path, encoder, tokenizer_json
from bazaarlens.llm.words import Bytes, column_bytes, find_lines

Sections = tuple[np.ndarray, np.ndarray]
"""Byte starts and ends of sections, ascending and apart, none across two texts."""


def section_counts(texts: pa.Array, definition: str, find: Callable[[Bytes], Sections], rule: str) -> pa.StructArray:
    """Tokens of each text, outside all sections, and of each section with its character positions."""
    text = column_bytes(texts)
    tokens = encoder(definition)
    ids, offsets = tokens.encode(texts)
    ends = np.cumsum(tokens.lengths[ids])
    at = ends - tokens.lengths[ids] if rule == "first" else ends - 1  # the byte that decides where a token belongs
    starts, stops = find(text)
    section = np.searchsorted(starts, at, side="right") - 1
    inside = (section >= 0) & (at < np.append(stops, 0)[section])
    counts = np.bincount(section[inside], minlength=len(starts))
    characters = np.append(0, np.cumsum((text.data & 0xC0) != 0x80))
    first = np.searchsorted(starts, text.offsets)
    origin = characters[text.offsets[:-1]].repeat(np.diff(first))
    per_text = np.diff(offsets)
    held = np.diff(np.append(0, np.cumsum(counts))[first])
    parts = [pa.array(characters[starts] - origin), pa.array(characters[stops] - origin), pa.array(counts.astype(np.int64))]
    sections = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(parts, ["start", "end", "n_tokens"]))
    return pa.StructArray.from_arrays([pa.array(per_text), pa.array(per_text - held), sections], ["n_tokens", "n_outside", "sections"])


def count_section_tokens(
    docs: DataFrame, definition: str, find: Callable[[Bytes], Sections] = find_lines, rule: str = "first"
) -> DataFrame:
    """Add n_tokens, n_outside and sections (start, end, n_tokens) to documents.

    Sections are the lines of a text, unless ``find`` says otherwise.
    A token that crosses a section's edge belongs where its first byte lies
    (``rule="first"``) or its last (``rule="last"``); every token counts once.
    Positions are characters, end exclusive. NULL and empty texts have no
    tokens and no sections. Columns of these names are replaced, all others stay.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    fields = {"n_tokens": "long", "n_outside": "long", "sections": "array<struct<start:long,end:long,n_tokens:long>>"}
    return with_text_columns(docs.drop(*fields), lambda texts: section_counts(texts, definition, find, rule), fields)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    definition = tokenizer_json(tokenizer_path or default_tokenizer_path())
    return count_section_tokens(documents(spark, base_dir).select("doc_id", "text"), definition).drop("text")

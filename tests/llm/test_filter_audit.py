"""Filter interactions against a replay of every order, document by document."""

from __future__ import annotations

import os

import pytest

from bazaarlens.llm.filter_audit import audit_filters, count_failures, filter_interactions
from tests.llm import plain

LABELS = "doc_id long, quality int, toxic int"
FIELDS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def by_step(rows: list) -> dict[tuple, tuple]:
    found = {(r.part, r.filter_order, r.step): tuple(r[f] for f in FIELDS) for r in rows}
    assert len(found) == len(rows)
    return found


def test_corpus_equals_replay(spark, small_corpus):
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet").collect()
    labels = spark.read.parquet(f"{small_corpus}/labels.parquet").collect()
    assert by_step(filter_interactions(spark, small_corpus).collect()) == plain.filter_steps(docs, labels)


def test_odd_rows_equal_replay(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(5, long, "a"), (3, long, "a"), (3, long, "a"), (9, long, "b"), (None, long, "b"), (None, long, None), (1, None, None), (2, "", "")]
    rows += [(10, "x " * 60, "a"), (11, "A" + long, "a"), (12, f"{long} #", "a"), (13, "ÄÖ ABC", "c"), (14, "a b c", "c"), (3, "other", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int")
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1), (9, None, 1), (77, 1, 1)], LABELS)
    found = audit_filters(count_failures(docs, labels), "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
    assert by_step(found.collect()) == plain.filter_steps(docs.collect(), labels.collect())


def test_odd_tables(spark):
    nothing = spark.createDataFrame([], "part string, mask long, n long")
    assert audit_filters(nothing, "AB", {}).count() == 0
    one = spark.createDataFrame([("all", 3, 10), ("all", 3, 5), ("all", 0, 1)], "part string, mask long, n long")
    assert sorted((r.filter_order, r.step, r.removed, r.redundant) for r in audit_filters(one, "xy", {}).collect()) == [
        ("xy", 1, 15, 0), ("xy", 2, 0, 15), ("yx", 1, 15, 0), ("yx", 2, 0, 15)
    ]
    for wrong in ("", "AA", "ABCDEFGH"):
        with pytest.raises(ValueError):
            audit_filters(nothing, wrong, {})


def test_table_with_nulls_and_repeated_keys(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, labels = (spark.read.parquet(f"{odd}/{name}.parquet").collect() for name in ("documents", "labels"))
    assert by_step(filter_interactions(spark, odd).collect()) == plain.filter_steps(docs, labels)

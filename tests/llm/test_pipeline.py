"""The corpus pipeline end to end on the smallest corpus."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_encodes_what_it_keeps(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    rows = out.collect()
    assert rows and {r.doc_id for r in rows} <= ids
    assert all(r.n_pieces == len(r.pieces) for r in rows)


def test_every_stage_takes_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    empty = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_copies_with_four_fifths_in_common_go(spark):
    words = [f"word{i}" for i in range(104)]  # 100 shingles of five words
    edited = [*words[:94], *[f"new{i}" for i in range(10)]]  # 90 of them, and 10 others: 90 of 110 in common
    other = [f"other{i}" for i in range(104)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, edited, other))], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]

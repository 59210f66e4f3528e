"""Positional ranks and top-k against a brute-force ordering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bazaarlens.operators.ranking import rank_all, top_k, top_k_per_group


def _rows(n, seed=3):
    rng = random.Random(seed)
    # Many ties in the measure; the id breaks them.
    return [(f"id{i:05d}", rng.randint(0, 20), rng.choice(["a", "b", "c", None])) for i in range(n)]


def test_rank_all_matches_sorted_positions(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "id string, n int, g string").repartition(7)
    order = [F.col("n").desc_nulls_last(), F.col("id").asc()]
    got = [(r.id, r.rank) for r in rank_all(df, order, "rank").collect()]
    want = [(r[0], i + 1) for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want


def test_rank_all_on_empty_input(spark):
    df = spark.createDataFrame([], "id string, n int")
    assert rank_all(df, [F.col("n").desc()], "rank").count() == 0


def test_top_k_with_ties_and_short_input(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "id string, n int, g string").repartition(5)
    got = [(r.id, r.r) for r in top_k(df, [F.col("n").desc(), F.col("id").asc()], 25, "r").collect()]
    want = [(r[0], i + 1) for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0]))[:25])]
    assert got == want
    assert top_k(df.limit(3), [F.col("id").asc()], 10, "r").count() == 3


def test_top_k_per_group(spark):
    rows = _rows(800)
    df = spark.createDataFrame(rows, "id string, n int, g string").repartition(4)
    got = sorted((r.g or "", r.id, r.r) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id")], 4, "r").collect())
    want = []
    for g in ["a", "b", "c", None]:
        members = sorted([r for r in rows if r[2] == g], key=lambda r: (-r[1], r[0]))[:4]
        want += [(g or "", r[0], i + 1) for i, r in enumerate(members)]
    assert got == sorted(want)

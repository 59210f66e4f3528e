"""The report from CSV files equals the one from the tables they were written from."""

from __future__ import annotations

import os

from conftest import data_root

from bazaarlens.plans import jobs
from bazaarlens.schema import RAW_TABLES
from bazaarlens.sources.tables import read_raw_csv, read_table

AS_OF = "2021-10-01 00:00:00"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_report_from_csv(spark, scratch_dir):
    tables, raw = os.path.join(data_root(), "odd"), os.path.join(scratch_dir, "csv")
    for name in RAW_TABLES:
        read_table(spark, tables, name).write.option("header", True).option("escape", '"').csv(
            f"{raw}/{name}.csv", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    one, two = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "two")
    counts = {r.result_name: r.num_rows for r in jobs.marketplace_report(spark, tables, one, AS_OF).collect()}
    series = jobs.marketplace_report_from_csv(spark, raw, two, AS_OF)
    assert {r.result_name: r["count"] for r in series.groupBy("result_name").count().collect()} == counts
    for name in counts:
        assert _rows(spark.read.parquet(f"{one}/{name}")) == _rows(spark.read.parquet(f"{two}/{name}"))


def test_raw_csv_tells_empty_text_from_missing_and_keeps_line_breaks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "odd.csv")
    with open(path, "w", newline="") as file:  # made-up rows
        file.write('id,city\n1,""\n2,\n3,"two\nlines"\n4,"say ""hi"", "\n')
    got = {r.id: r.city for r in read_raw_csv(spark, path, multi_line=True).collect()}
    assert got == {1: "", 2: None, 3: "two\nlines", 4: 'say "hi", '}

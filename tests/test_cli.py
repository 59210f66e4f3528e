"""The command line runs a job and the report against a data folder."""

from __future__ import annotations

import os

from bazaarlens import cli
from conftest import data_root


def test_cli_lists_runs_and_reports(spark, scratch_dir, capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "rfm_segment_shares" in listed and "top_sellers" in listed
    data = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "months")
    assert cli.main(["run", "orders_per_month", "--data", data, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 13
    report = os.path.join(scratch_dir, "report")
    assert cli.main(["report", "--data", data, "--out", report, "--as-of", "2021-10-01 00:00:00"]) == 0
    assert sorted(os.listdir(report)) == sorted(
        ["rfm_segment_shares", "state_bubble_layer", "orders_per_date", "orders_per_month",
         "orders_per_weekday", "top_categories", "top_priced_categories", "top_sellers"]
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_report_rerun_replaces_output_with_identical_content(spark, scratch_dir):
    from bazaarlens.plans import jobs

    data = os.path.join(data_root(), "odd")
    first = {r.result_name: r.num_rows for r in jobs.marketplace_report(spark, data, output_dir=scratch_dir).collect()}
    snapshot = {name: _rows(spark.read.parquet(os.path.join(scratch_dir, name))) for name in first}
    second = {r.result_name: r.num_rows for r in jobs.marketplace_report(spark, data, output_dir=scratch_dir).collect()}
    assert first == second
    for name, rows in snapshot.items():
        again = _rows(spark.read.parquet(os.path.join(scratch_dir, name)))
        assert again == rows, name

"""Amounts of any precision, incomplete rows, unknown scores, and runs that leave each other's output alone."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from bazaarlens.functions.money import as_number, exact, line_amount
from bazaarlens.operators.clustering import kmeans_segments
from bazaarlens.operators.sales import category_avg_price
from bazaarlens.plans import jobs
from bazaarlens.sources.quality import drop_incomplete_rows
from bazaarlens.sources.tables import read_marketplace


def test_sums_keep_parts_of_a_cent(spark):
    rows = [(0.004, 0.0), (0.004, 0.0), (12.345, 0.005), (float("nan"), 1.0), (None, 1.0), (1e300, 0.0)]
    lines = spark.createDataFrame(rows, "price double, freight_value double")
    total, priced = lines.agg(as_number(F.sum(line_amount())), F.count(exact("price"))).first()
    assert total == 12.358
    assert priced == 3


def test_nan_is_not_null(spark):
    rows = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "x double, y string")
    assert sorted(r.y for r in drop_incomplete_rows(rows).collect()) == ["a", "b"]
    assert [r.y for r in drop_incomplete_rows(rows, ["x"]).where("isnan(x)").collect()] == ["b"]


def test_unknown_scores_stay_null(spark):
    rows = [(f"p{i}", float(i % 3) * 90, float(i % 3) * 40, None if i == 4 else float(i % 3) * 40) for i in range(30)]
    columns = "customer_unique_id string, recency_score double, frequency_score double, monetary_score double"
    found = kmeans_segments(spark.createDataFrame(rows, columns), k=3).collect()
    assert [r.customer_unique_id for r in found if r.monetary_score is None] == ["p4"]
    with pytest.raises(RuntimeError):
        kmeans_segments(spark.createDataFrame(rows, columns), k=3, max_iter=1)


def test_nobody_to_cluster(spark):
    columns = "customer_unique_id string, recency_score double, frequency_score double, monetary_score double"
    found = kmeans_segments(spark.createDataFrame([], columns), k=3)
    assert found.columns[-1] == "segment" and found.count() == 0


def test_a_price_that_is_no_number_does_not_lower_the_mean(spark):
    lines = spark.createDataFrame([("a", "p", 10.0), ("b", "p", 20.0), ("c", "p", math.nan), ("d", "q", math.nan)], "order_id string, product_id string, price double")
    catalog = spark.createDataFrame([("p", "toys"), ("q", "books")], "product_id string, product_category_name string")
    assert {r.product_category_name: r.average_price for r in category_avg_price(lines, catalog).collect()} == {"toys": 15.0, "books": None}


def test_wide_table_of_empty_tables(spark, scratch_dir):
    t = read_marketplace(spark, os.path.join(data_root(), "sf0.001"))
    for name in ("buyers", "purchases", "purchase_lines", "catalog", "category_names", "merchants"):
        getattr(t, name).where("false").write.parquet(os.path.join(scratch_dir, "empty", f"{name}.parquet"))
    t.geo_points.write.parquet(os.path.join(scratch_dir, "empty", "geo_points.parquet"))
    assert jobs.wide_sales_table(spark, os.path.join(scratch_dir, "empty"), output_dir=os.path.join(scratch_dir, "out")).count() == 0


def test_second_run_leaves_the_first_result(spark):
    one, two = (jobs.customer_rfm_profile(spark, os.path.join(data_root(), d), as_of="2021-10-01") for d in ("sf0.001", "odd"))
    assert one.count() > 0 and two.count() > 0


def test_recency_counts_from_the_current_time_by_default(spark):
    folder = os.path.join(data_root(), "sf0.001")
    now = jobs.metric_bounds(spark, folder).where("metric = 'recency'").first()
    then = jobs.metric_bounds(spark, folder, as_of="2021-10-01").where("metric = 'recency'").first()
    days = (dt.datetime.now() - dt.datetime(2021, 10, 1)).days
    assert math.isclose(now.min_val - then.min_val, days, abs_tol=1)

"""Physical plans: pushdown, pruning, no Python in the hot path, bounded top-k."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from bazaarlens.operators import rfm, sales, seasonality
from bazaarlens.plans import jobs
from bazaarlens.plans.registry import REPORT_ANALYSES
from bazaarlens.sources.tables import read_marketplace
from conftest import data_root
from fixture_tables import frame, marketplace, ts

AS_OF = "2021-10-01 00:00:00"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return [part.split(",", 0)[0].split("\n")[0] for part in text.split("ReadSchema: ")[1:]]


@pytest.fixture(scope="module")
def t(spark):
    return read_marketplace(spark, os.path.join(data_root(), "sf0.001"))


def test_rfm_plan_pushes_status_filter_and_prunes_columns(t):
    df = rfm.rfm_profile(t.purchases, t.purchase_lines, t.buyers, AS_OF)
    text = plan(df)
    assert "EqualTo(order_status,delivered)" in text
    schemas = read_schemas(text)
    assert schemas and all("seller_id" not in s and "product_id" not in s for s in schemas)
    assert any("struct<order_id:string,price:double,freight_value:double>" in s for s in schemas)
    assert "EvalPython" not in text


def test_top_k_is_bounded_per_partition(t):
    text = plan(sales.top_categories(t.purchase_lines, t.catalog))
    assert "TakeOrderedAndProject" in text


def test_top_k_per_year_limits_groups_before_the_shuffle(t):
    text = plan(sales.top_sellers_per_year(t.purchase_lines, t.purchases))
    assert "WindowGroupLimit" in text


def test_building_transforms_runs_no_job(spark, t):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building plans")
    try:
        rfm.segment_shares(rfm.scored_people(t.purchases, t.purchase_lines, t.buyers, AS_OF))
        sales.top_sellers(t.purchase_lines, t.merchants)
        seasonality.calendar_order(t.purchases)
        assert list(tracker.getJobIdsForGroup("build-only")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_repartitioning_changes_no_result(spark, t):
    base = sorted(tuple(r) for r in rfm.rfm_table(t.purchases, t.purchase_lines, t.buyers, AS_OF).collect())
    shuffled = rfm.rfm_table(
        t.purchases.repartition(5), t.purchase_lines.repartition(3), t.buyers.repartition(7), AS_OF
    )
    assert sorted(tuple(r) for r in shuffled.collect()) == base


def test_lines_are_folded_per_product_and_seller_before_dimension_joins(t):
    cats = plan(sales.category_sales(t.purchase_lines, t.catalog))
    assert "HashAggregate(keys=[product_id" in cats
    sellers = plan(sales.seller_sales(t.purchase_lines, t.merchants))
    assert "HashAggregate(keys=[seller_id" in sellers


def test_report_shares_date_counts_and_category_sums(spark, monkeypatch):
    """Made-up tables with a repeated order, an order without a time and a product that the catalog lacks."""
    tables = marketplace(spark)
    odd = [("o1", "c1", "delivered", ts("2018-04-11 09:00:00")), ("o10", "c1", "delivered", None)]
    columns = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
    tables = replace(
        tables,
        purchases=tables.purchases.unionByName(frame(spark, "purchases", columns, odd)),
        purchase_lines=tables.purchase_lines.unionByName(frame(spark, "purchase_lines", ["order_id", "product_id", "price"], [("o10", "p9", 5.0), ("o10", None, 7.0)])),
    )
    plans, rows = {}, {}

    def kept(results, out):
        plans.update({name: plan(df) for name, df in results.items()})
        rows.update({name: sorted(map(repr, df.collect())) for name, df in results.items()})
        return results

    monkeypatch.setattr(jobs, "write_tables", kept)
    jobs.write_report(tables, "", AS_OF, 10, "delivered")
    shared = {name for name, text in plans.items() if "InMemoryTableScan" in text}
    assert shared == {"orders_per_date", "orders_per_month", "orders_per_weekday", "top_categories", "top_priced_categories"}
    assert rows == {name: sorted(map(repr, analysis(tables, AS_OF, 10).collect())) for name, analysis in REPORT_ANALYSES.items()}
    assert not any("InMemoryTableScan" in plan(analysis(tables, AS_OF, 10)) for analysis in REPORT_ANALYSES.values())

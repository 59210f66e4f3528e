"""Sales, geography and seasonality results on the hand-made marketplace."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaarlens.operators import geo, sales, seasonality
from fixture_tables import marketplace


@pytest.fixture(scope="module")
def t(spark):
    return marketplace(spark)


def test_customers_per_state_lists_sorted_ids(t):
    got = {r.customer_state: (r.num_customers, list(r.customer_ids)) for r in geo.customers_per_state(t.buyers).collect()}
    assert got == {
        "SP": (4, ["c1", "c3", "c4", "c7"]),
        "RJ": (3, ["c2", "c5", "c9"]),
        "MG": (1, ["c6"]),
        "AC": (1, ["c8"]),
    }
    assert geo.customers_per_state(t.buyers, include_ids=False).columns == ["customer_state", "num_customers"]


def test_centroids(t):
    states = {r[0]: (r[1], r[2]) for r in geo.state_centroids(t.geo_points).collect()}
    assert states == {"SP": (-22.0, -47.0), "RJ": (-22.0, -43.0), "MG": (-19.0, -44.0)}
    cities = {r[0]: (r[1], r[2]) for r in geo.city_centroids(t.geo_points).collect()}
    assert cities == {"alfa": (-23.0, -46.0), "beta": (-21.0, -46.0), "gama": (-19.0, -44.0)}
    pairs = {(r[0], r[1]) for r in geo.city_centroids_by_state(t.geo_points).collect()}
    assert pairs == {("SP", "alfa"), ("SP", "beta"), ("RJ", "beta"), ("MG", "gama")}


def test_bubble_layer_keeps_states_without_coordinates(t):
    rows = {r.customer_state: r for r in geo.state_bubble_layer(t.buyers, t.geo_points).collect()}
    assert len(rows) == 4
    assert rows["SP"].radius == 40 and rows["SP"].label == "SP: 4 customers"
    assert rows["AC"].geolocation_lat is None and rows["AC"].geolocation_lng is None


def test_orders_per_date_and_calendar_order(t):
    per_date = seasonality.orders_per_date(t.purchases).collect()
    assert len(per_date) == 8
    assert {r.datetime: r.num_orders for r in per_date}[dt.date(2018, 4, 11)] == 2
    months = [(r.month, r.num_orders) for r in seasonality.orders_per_month(t.purchases).collect()]
    assert months == [("January", 2), ("February", 2), ("March", 2), ("April", 3)]
    days = [(r.day, r.num_orders) for r in seasonality.orders_per_weekday(t.purchases).collect()]
    assert days == [("Sunday", 2), ("Monday", 3), ("Wednesday", 2), ("Saturday", 2)]
    order = seasonality.calendar_order(t.purchases).collect()
    assert [(r.grain, r.name, r.position) for r in order][:2] == [("month", "January", 1), ("month", "February", 2)]
    assert ("weekday", "Saturday", 7) in [(r.grain, r.name, r.position) for r in order]


def test_category_and_seller_rankings(t):
    cats = [(r[0], r[1]) for r in sales.category_sales(t.purchase_lines, t.catalog).collect()]
    assert cats == [("brinquedos", 3), ("livros", 3), ("jogos", 2), (None, 1)]
    prices = [(r[0], r[1]) for r in sales.category_avg_price(t.purchase_lines, t.catalog).collect()]
    assert prices == [("jogos", 305.0), (None, 250.0), ("brinquedos", 120.0), ("livros", 80.0)]
    translated = [(r[0], r[1]) for r in sales.translated_category_prices(t.purchase_lines, t.catalog, t.category_names).collect()]
    assert translated == [("toys", 120.0), ("books", 80.0)]
    sellers = [(r.seller_id, r.num_orders) for r in sales.seller_sales(t.purchase_lines, t.merchants).collect()]
    assert sellers == [("s1", 4), ("s2", 3), ("s3", 2)]
    assert sales.top_categories(t.purchase_lines, t.catalog, 1).collect()[0][0] == "brinquedos"
    assert sales.top_priced_categories(t.purchase_lines, t.catalog, t.category_names, 1).collect()[0][0] == "toys"
    assert sales.top_sellers(t.purchase_lines, t.merchants, 1).collect()[0].seller_id == "s1"
    zips = {r.seller_id: r.seller_zip_code_prefix for r in sales.seller_sales(t.purchase_lines, t.merchants).collect()}
    assert zips["s1"] == "01234"


def test_top_k_returns_all_when_fewer(t):
    rows = sales.top_categories(t.purchase_lines, t.catalog, 10).collect()
    assert [r.sales_rank for r in rows] == [1, 2, 3, 4]


def test_named_analysis_over_registered_views(spark):
    from bazaarlens.plans.registry import run_analysis, tables_from_views
    from bazaarlens.sources.tables import register_marketplace

    register_marketplace(marketplace(spark), prefix="fixture_")
    views = tables_from_views(spark, prefix="fixture_")
    assert "day" in views.purchases.columns and "month" in views.purchases.columns
    rows = run_analysis("top_sellers", views, k=1).collect()
    assert rows[0].seller_id == "s1"
    shares = run_analysis("rfm_segment_shares", views, as_of="2018-04-11 12:00:00").collect()
    assert sum(r.num_customers for r in shares) == 5
    for name in ["customers_per_state", "state_centroids", "city_centroids", "orders_per_date",
                 "orders_per_month", "orders_per_weekday", "category_sales", "category_avg_price",
                 "translated_category_prices", "seller_sales", "customer_frequency",
                 "customer_last_purchase", "customer_spend", "rfm_table", "rfm_segment_sizes"]:
        assert run_analysis(name, views, as_of="2018-04-11 12:00:00").count() > 0
    with pytest.raises(KeyError):
        run_analysis("no_such_analysis", views)


def test_seller_revenue_and_repeat_rate(t):
    from bazaarlens.operators import retention

    revenue = {r.seller_id: (r.item_rows, r.distinct_orders, r.revenue) for r in retention.seller_revenue(t.purchase_lines, t.purchases, t.merchants).collect()}
    # s3 sold only on a canceled order and a delivered one with a NULL category.
    assert revenue["s1"] == (4, 3, 285.0)
    assert revenue["s2"] == (3, 2, 420.0)
    assert revenue["s3"] == (1, 1, 270.0)
    cohorts = {(r.cohort_year, r.cohort_month): (r.people, r.repeat_people) for r in retention.repeat_purchase_rate(t.purchases, t.buyers).collect()}
    # u1 first bought in April 2017 and has three delivered orders.
    assert cohorts[(2017, 4)] == (1, 1)
    assert sum(p for p, _ in cohorts.values()) == 6


def test_persons_in_several_states(t):
    rows = {r.customer_unique_id: r for r in geo.persons_in_several_states(t.buyers).collect()}
    assert set(rows) == {"u1"}
    assert rows["u1"].num_records == 3 and rows["u1"].num_states == 2
    assert list(rows["u1"].states) == ["RJ", "SP"]


def test_calendar_counts_ignore_the_session_time_zone(spark, t):
    base = [tuple(r) for r in seasonality.orders_per_weekday_hour(t.purchases).collect()]
    dates = [tuple(r) for r in seasonality.orders_per_date(t.purchases).collect()]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert [tuple(r) for r in seasonality.orders_per_weekday_hour(t.purchases).collect()] == base
        assert [tuple(r) for r in seasonality.orders_per_date(t.purchases).collect()] == dates
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_state_customer_ids_is_the_long_form_of_the_lists(t):
    pairs = geo.state_customer_ids(t.buyers).collect()
    lists = geo.customers_per_state(t.buyers).collect()
    assert sorted((r.customer_state, r.customer_id) for r in pairs) == sorted(
        (r.customer_state, c) for r in lists for c in r.customer_ids
    )

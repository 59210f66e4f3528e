"""Job entry points: one function per analysis, taking a session and the
folder that holds the raw tables (``<base_dir>/<table>.parquet``).

Each job reads only the tables it needs and returns a lazy DataFrame, except
the jobs whose purpose is to write tables (validation results, quarantine,
de-duplicated tables, the per-person profile and the marketplace report);
those write under ``output_dir``, or under the session's shared checkpoint
folder when none is given, and return what they wrote.

RFM jobs measure recency from ``as_of``, by default the current time. With
``as_of="latest"`` it is the report date of the data: the midnight after the
latest purchase, read once per job with a one-column aggregate.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.timing import LATEST, read_report_date
from bazaarlens.operators import clustering, geo, joins, orders, retention, rfm, sales, seasonality
from bazaarlens.operators.joins import DELIVERED
from bazaarlens.plans.output import shared_dir, write_table, write_tables
from bazaarlens.plans.registry import REPORT_ANALYSES, run_analysis, tables_from_views
from bazaarlens.sources import quality
from bazaarlens.sources.tables import (
    Marketplace,
    read_marketplace_csv,
    load_marketplace_tables as _load_and_register,
    read_marketplace,
    read_table,
)

AsOf = dt.datetime | str | None


def _as_of(spark: SparkSession, base_dir: str, as_of: AsOf) -> dt.datetime | str | None:
    """The given as-of time; ``LATEST`` stands for the report date of the data (read once)."""
    if as_of == LATEST:
        return read_report_date(read_table(spark, base_dir, "purchases"))
    return as_of


def _rfm_inputs(spark: SparkSession, base_dir: str):
    return (
        read_table(spark, base_dir, "purchases"),
        read_table(spark, base_dir, "purchase_lines"),
        read_table(spark, base_dir, "buyers"),
    )


def _scored(spark: SparkSession, base_dir: str, as_of: AsOf) -> DataFrame:
    purchases, lines, buyers = _rfm_inputs(spark, base_dir)
    return rfm.scored_people(purchases, lines, buyers, _as_of(spark, base_dir, as_of))


# --- loading and raw-data quality --------------------------------------------

def load_marketplace_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the seven tables by name (purchases with day and month names); row counts."""
    return _load_and_register(spark, base_dir)


def named_analysis(
    spark: SparkSession, base_dir: str, name: str = "rfm_segment_shares", as_of: AsOf = None
) -> DataFrame:
    """Load and register the tables, then run the analysis called ``name`` over the views."""
    _load_and_register(spark, base_dir)
    return run_analysis(name, tables_from_views(spark), as_of)


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with no NULL in any column."""
    return quality.drop_incomplete_rows(read_table(spark, base_dir, "purchase_lines"))


def raw_table_validation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count violations per table and check; write and return the results table."""
    out = output_dir or shared_dir(spark, "raw_table_validation")
    return write_table(quality.raw_table_validation(read_marketplace(spark, base_dir)), out)


def quarantine_invalid_lines(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split order lines into ``clean`` and ``quarantine`` tables; return the quarantined rows."""
    t = read_marketplace(spark, base_dir)
    out = output_dir or shared_dir(spark, "quarantine_invalid_lines")
    return quality.quarantine_invalid_lines(
        t.purchase_lines, t.purchases, t.catalog, t.merchants,
        os.path.join(out, "clean"), os.path.join(out, "quarantine"),
    )


def dedupe_raw_tables(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every raw table without exact repeats; rows in and out per table."""
    out = output_dir or shared_dir(spark, "dedupe_raw_tables")
    return quality.dedupe_tables(read_marketplace(spark, base_dir), out)


# --- joins --------------------------------------------------------------------

def delivered_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose status is exactly 'delivered', all columns."""
    return joins.delivered_orders(read_table(spark, base_dir, "purchases"))


def orders_with_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its buyer record and person."""
    return joins.orders_with_customers(
        read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "buyers")
    )


def items_with_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item sold with its order's status, buyer record and person."""
    purchases, lines, buyers = _rfm_inputs(spark, base_dir)
    return joins.items_with_customers(lines, purchases, buyers)


def items_with_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item sold with its product category."""
    return joins.items_with_products(
        read_table(spark, base_dir, "purchase_lines"), read_table(spark, base_dir, "catalog")
    )


def items_with_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item sold with its seller's zip prefix and city."""
    return joins.items_with_sellers(
        read_table(spark, base_dir, "purchase_lines"), read_table(spark, base_dir, "merchants")
    )


def orders_without_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that have no order lines, one row per order id."""
    return rfm.orders_without_items(
        read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "purchase_lines")
    )


# --- sales --------------------------------------------------------------------

def _lines_catalog(spark, base_dir):
    return read_table(spark, base_dir, "purchase_lines"), read_table(spark, base_dir, "catalog")


def _lines_merchants(spark, base_dir):
    return read_table(spark, base_dir, "purchase_lines"), read_table(spark, base_dir, "merchants")


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows sold per product category, most first."""
    return sales.category_sales(*_lines_catalog(spark, base_dir))


def category_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean item price per product category, dearest first."""
    return sales.category_avg_price(*_lines_catalog(spark, base_dir))


def translated_category_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean item price per category under its English name, dearest first."""
    return sales.translated_category_prices(
        *_lines_catalog(spark, base_dir), read_table(spark, base_dir, "category_names")
    )


def seller_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows sold per seller with its zip prefix and city, most first."""
    return sales.seller_sales(*_lines_merchants(spark, base_dir))


def category_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per product category."""
    return sales.category_distinct_orders(*_lines_catalog(spark, base_dir))


def seller_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per seller."""
    return sales.seller_distinct_orders(*_lines_merchants(spark, base_dir))


def category_sales_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows per customer state and product category."""
    purchases, lines, buyers = _rfm_inputs(spark, base_dir)
    return sales.category_sales_by_state(lines, purchases, buyers, read_table(spark, base_dir, "catalog"))


def top_categories(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most item rows, with their rank."""
    return sales.top_categories(*_lines_catalog(spark, base_dir), k)


def top_priced_categories(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` dearest categories under English names, with their rank."""
    return sales.top_priced_categories(
        *_lines_catalog(spark, base_dir), read_table(spark, base_dir, "category_names"), k
    )


def top_sellers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most item rows, with their rank."""
    return sales.top_sellers(*_lines_merchants(spark, base_dir), k)


def measure_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every seller ranked by item rows sold, ties by seller id."""
    return sales.ranked_sellers(*_lines_merchants(spark, base_dir))


def top_sellers_per_year(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most item rows in each purchase year."""
    return sales.top_sellers_per_year(
        read_table(spark, base_dir, "purchase_lines"), read_table(spark, base_dir, "purchases"), k
    )


# --- seasonality ----------------------------------------------------------------

def _purchases(spark, base_dir):
    return read_table(spark, base_dir, "purchases")


def calendar_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order row with its weekday and month names."""
    return seasonality.calendar_names(_purchases(spark, base_dir))


def calendar_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month and weekday order counts in calendar order, with positions."""
    return seasonality.calendar_order(_purchases(spark, base_dir))


def orders_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per calendar purchase date, ascending."""
    return seasonality.orders_per_date(_purchases(spark, base_dir))


def orders_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per month name, years pooled, January first."""
    return seasonality.orders_per_month(_purchases(spark, base_dir))


def orders_per_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per weekday name, Sunday first."""
    return seasonality.orders_per_weekday(_purchases(spark, base_dir))


def orders_per_hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per hour of the day, dates pooled."""
    return seasonality.orders_per_hour_of_day(_purchases(spark, base_dir))


def orders_per_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per weekday and hour, for a weekly heat map."""
    return seasonality.orders_per_weekday_hour(_purchases(spark, base_dir))


def orders_per_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per calendar year and month."""
    return seasonality.orders_per_year_month(_purchases(spark, base_dir))


# --- geography ------------------------------------------------------------------

def customers_per_state(spark: SparkSession, base_dir: str, include_ids: bool = True) -> DataFrame:
    """Buyer records per state, with the sorted list of their ids."""
    return geo.customers_per_state(read_table(spark, base_dir, "buyers"), include_ids)


def state_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyer ids with their state, one row each, for states too large to list in one row."""
    return geo.state_customer_ids(read_table(spark, base_dir, "buyers"))


def persons_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct people per customer state."""
    return geo.persons_per_state(read_table(spark, base_dir, "buyers"))


def persons_per_state_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct people per customer state, estimated with HyperLogLog."""
    return geo.persons_per_state_approx(read_table(spark, base_dir, "buyers"))


def persons_in_several_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with buyer records in more than one state, with those states."""
    return geo.persons_in_several_states(read_table(spark, base_dir, "buyers"))


def state_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coordinates of every state's samples."""
    return geo.state_centroids(read_table(spark, base_dir, "geo_points"))


def city_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coordinates per city name."""
    return geo.city_centroids(read_table(spark, base_dir, "geo_points"))


def city_centroids_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coordinates per state and city."""
    return geo.city_centroids_by_state(read_table(spark, base_dir, "geo_points"))


def state_bubble_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map layer: customers, centre, bubble radius and label per state."""
    return geo.state_bubble_layer(
        read_table(spark, base_dir, "buyers"), read_table(spark, base_dir, "geo_points")
    )


def state_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders, people and spend per customer state, with its centre."""
    purchases, lines, buyers = _rfm_inputs(spark, base_dir)
    return geo.state_spend_summary(purchases, lines, buyers, read_table(spark, base_dir, "geo_points"))


# --- RFM --------------------------------------------------------------------------

def customer_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders per person."""
    return rfm.customer_frequency(_purchases(spark, base_dir), read_table(spark, base_dir, "buyers"))


def customer_last_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest delivered purchase time per person."""
    return rfm.customer_last_purchase(_purchases(spark, base_dir), read_table(spark, base_dir, "buyers"))


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price plus freight over items of delivered orders per person."""
    return rfm.customer_spend(*_rfm_inputs(spark, base_dir))


def rfm_table(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Recency, spend and frequency per scored person."""
    purchases, lines, buyers = _rfm_inputs(spark, base_dir)
    return rfm.rfm_table(purchases, lines, buyers, _as_of(spark, base_dir, as_of))


def metric_bounds(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Minimum and maximum of recency, frequency and spend."""
    return rfm.metric_bounds(rfm_table(spark, base_dir, as_of))


def minmax_score(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Frequency and monetary scores, 0 to 100, per person."""
    return _scored(spark, base_dir, as_of).select(rfm.PERSON, "frequency_score", "monetary_score")


def minmax_score_reversed(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Recency score, 0 to 200 with recent buyers high, per person."""
    return _scored(spark, base_dir, as_of).select(rfm.PERSON, "recency_score")


def rfm_weighted_score(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weighted RFM score per person."""
    return _scored(spark, base_dir, as_of).select(rfm.PERSON, "rfm_score")


def rfm_tier(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weighted score and tier 1 to 5 per person."""
    return _scored(spark, base_dir, as_of).select(rfm.PERSON, "rfm_score", "rfm_final_score")


def rfm_segment_sizes(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """People per RFM tier."""
    return rfm.segment_sizes(_scored(spark, base_dir, as_of))


def rfm_segment_shares(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Name, size and share of every non-empty RFM tier."""
    return rfm.segment_shares(_scored(spark, base_dir, as_of))


def rfm_tier_transitions(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """People moving between RFM tiers from ``days`` before the report date
    to the report date, each side scored over the orders placed before it."""
    purchases, lines, buyers = _rfm_inputs(spark, base_dir)
    after = read_report_date(purchases)
    before = None if after is None else after - dt.timedelta(days=days)
    return rfm.tier_transitions(purchases, lines, buyers, before, after)


def tier_by_state(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct scored people per customer state and tier."""
    return rfm.tier_by_state(_scored(spark, base_dir, as_of), read_table(spark, base_dir, "buyers"))


def late_delivery_by_tier(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of delivered orders that arrived after the promised date, per RFM tier."""
    purchases, _, buyers = _rfm_inputs(spark, base_dir)
    return rfm.late_delivery_by_tier(_scored(spark, base_dir, as_of), purchases, buyers)


def spend_quantiles_by_tier(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Tier sizes and approximate spend quartiles per tier."""
    return rfm.spend_quantiles_by_tier(_scored(spark, base_dir, as_of))


def rfm_kmeans_segments(spark: SparkSession, base_dir: str, as_of: AsOf = None, k: int = 5) -> DataFrame:
    """People clustered on their three RFM scores; segment 1 (weakest) to k."""
    return clustering.kmeans_segments(_scored(spark, base_dir, as_of), k=k)


def customer_rfm_profile(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, output_dir: str | None = None
) -> DataFrame:
    """Write the per-person RFM profile (metrics, scores, tier, segment); return it."""
    purchases, lines, buyers = _rfm_inputs(spark, base_dir)
    profile = rfm.rfm_profile(purchases, lines, buyers, _as_of(spark, base_dir, as_of))
    return write_table(profile, output_dir or shared_dir(spark, "customer_rfm_profile"))


# --- delivery, revenue and repeat purchasing ----------------------------------

def delivery_performance_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery days and late deliveries per customer state, delivered orders only."""
    return retention.delivery_performance_by_state(
        read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "buyers")
    )


def seller_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows, distinct orders and revenue per seller over delivered orders."""
    return retention.seller_revenue(
        read_table(spark, base_dir, "purchase_lines"),
        read_table(spark, base_dir, "purchases"),
        read_table(spark, base_dir, "merchants"),
    )


def seller_shipping_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items handed to the carrier after their shipping limit, per seller."""
    return retention.seller_shipping_delays(
        read_table(spark, base_dir, "purchase_lines"),
        read_table(spark, base_dir, "purchases"),
        read_table(spark, base_dir, "merchants"),
    )


def category_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows and revenue per category and purchase month, delivered orders only."""
    return retention.category_revenue_by_month(
        read_table(spark, base_dir, "purchase_lines"),
        read_table(spark, base_dir, "purchases"),
        read_table(spark, base_dir, "catalog"),
    )


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of people with two or more delivered orders, per first-purchase month."""
    return retention.repeat_purchase_rate(
        read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "buyers")
    )


# --- following orders ------------------------------------------------------------

def order_stage_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours that orders spend in approval, handling and transport, per purchase month."""
    return orders.order_stage_times(_purchases(spark, base_dir))


def person_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The states each person ordered from over time."""
    return orders.person_state_history(_purchases(spark, base_dir), read_table(spark, base_dir, "buyers"))


def categories_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that hold both of two product categories, and their lift."""
    return orders.categories_bought_together(*_lines_catalog(spark, base_dir))


def freight_by_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean freight per 100 km between seller and buyer."""
    t = read_marketplace(spark, base_dir)
    return orders.freight_by_distance(t.purchase_lines, t.purchases, t.buyers, t.merchants, t.geo_points)


def wide_sales_table(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one row per item sold with its order, buyer, product and seller; return the table.

    Files lie in one folder per purchase month, so a month can be read alone.
    """
    t = read_marketplace(spark, base_dir)
    sales_rows = orders.wide_sales(t.purchase_lines, t.purchases, t.buyers, t.catalog, t.category_names, t.merchants)
    out = output_dir or shared_dir(spark, "wide_sales_table")
    by_month = sales_rows.withColumn("purchase_month", F.date_format("order_purchase_timestamp", "yyyy-MM"))
    # Rebalancing gives each month few files, and several tasks where it is large.
    by_month.hint("rebalance", "purchase_month").write.mode("overwrite").partitionBy("purchase_month").parquet(out)
    return spark.read.schema(by_month.schema).parquet(out).select(sales_rows.columns)


# --- the report ---------------------------------------------------------------------

def write_report(tables: Marketplace, out: str, as_of: dt.datetime | str | None, k: int, status: str) -> dict[str, DataFrame]:
    """Run the eight analyses of the report and write each to ``<out>/<name>``; returns what was written.

    Two small tables are kept while the report is written, so that orders and
    lines are not read again for them: the orders per date, which months and
    weekdays add up, and the sums per category, which both category rankings
    contain and Spark then takes from its cache.
    """
    results = {name: analysis(tables, as_of, k) for name, analysis in REPORT_ANALYSES.items()}
    dates = results["orders_per_date"]
    results["orders_per_month"] = seasonality.orders_per_month(dates, "datetime", "num_orders")
    results["orders_per_weekday"] = seasonality.orders_per_weekday(dates, "datetime", "num_orders")
    if status != DELIVERED:
        params = replace(rfm.DEFAULT, status=status)
        people = rfm.scored_people(tables.purchases, tables.purchase_lines, tables.buyers, as_of, params)
        results["rfm_segment_shares"] = rfm.segment_shares(people)
    shared = [dates.persist(), sales.category_line_stats(tables.purchase_lines, tables.catalog).persist()]
    try:
        return write_tables(results, out)
    finally:
        for table in shared:
            table.unpersist()


def marketplace_report(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = None,
    k: int = 10,
    status: str = DELIVERED,
) -> DataFrame:
    """Run the eight marketplace analyses and write each to ``<output_dir>/<name>``.

    Raw rows are used as they are; ``status`` is that of the orders scored for
    customer segments. Writing replaces earlier output of the
    same name. Returns ``result_name`` and ``num_rows`` per written table.
    """
    out = output_dir or shared_dir(spark, "marketplace_report")
    written = write_report(read_marketplace(spark, base_dir), out, _as_of(spark, base_dir, as_of), k, status)
    counts = [
        table.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("result_name"), "num_rows")
        for name, table in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


CHART_SERIES = {
    "rfm_segment_shares": ("segment", "num_customers"),
    "state_bubble_layer": ("customer_state", "num_customers"),
    "orders_per_date": ("datetime", "num_orders"),
    "orders_per_month": ("month", "num_orders"),
    "orders_per_weekday": ("day", "num_orders"),
    "top_categories": ("product_category_name", "num_orders"),
    "top_priced_categories": ("product_category_name", "average_price"),
    "top_sellers": ("seller_id", "num_orders"),
}
"""The label and value that a chart of each report table shows."""


def marketplace_report_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = None,
    k: int = 10,
    status: str = DELIVERED,
) -> DataFrame:
    """The marketplace report from ``<csv_dir>/<table>.csv``: its tables written, its chart series returned.

    The files are parsed once, into Parquet tables that all analyses share.
    Returns ``result_name``, ``label`` and ``value`` per row of each table.
    """
    raw = shared_dir(spark, "csv_tables")
    stored = write_tables(read_marketplace_csv(spark, csv_dir).as_dict(), raw)
    as_of_value = read_report_date(stored["purchases"]) if as_of == LATEST else as_of
    out = output_dir or shared_dir(spark, "marketplace_report_from_csv")
    written = write_report(Marketplace(**stored), out, as_of_value, k, status)
    series = [
        written[name].select(F.lit(name).alias("result_name"), F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"))
        for name, (label, value) in CHART_SERIES.items()
    ]
    return reduce(DataFrame.unionByName, series)


# Reference SQL (DuckDB dialect).

LOAD_MARKETPLACE_TABLES_SQL = """
SELECT 'buyers' AS table_name, count(*) AS num_rows FROM buyers
UNION ALL SELECT 'geo_points', count(*) FROM geo_points
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'purchase_lines', count(*) FROM purchase_lines
UNION ALL SELECT 'catalog', count(*) FROM catalog
UNION ALL SELECT 'merchants', count(*) FROM merchants
UNION ALL SELECT 'category_names', count(*) FROM category_names
"""

MARKETPLACE_REPORT_SQL = rfm.RFM_SCORES_CTE_SQL + """
SELECT 'rfm_segment_shares' AS result_name,
       (SELECT count(DISTINCT rfm_final_score) FROM tiered) AS num_rows
UNION ALL SELECT 'state_bubble_layer',
       (SELECT count(*) FROM (SELECT DISTINCT customer_state FROM buyers))
UNION ALL SELECT 'orders_per_date',
       (SELECT count(*) FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) FROM purchases))
UNION ALL SELECT 'orders_per_month',
       (SELECT count(*) FROM (SELECT DISTINCT month(order_purchase_timestamp) FROM purchases))
UNION ALL SELECT 'orders_per_weekday',
       (SELECT count(*) FROM (SELECT DISTINCT dayofweek(order_purchase_timestamp) FROM purchases))
UNION ALL SELECT 'top_categories', least(10, (SELECT count(*) FROM (
       SELECT DISTINCT c.product_category_name
       FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id)))
UNION ALL SELECT 'top_priced_categories', least(10, (SELECT count(*) FROM (
       SELECT DISTINCT n.product_category_name_english
       FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id
       JOIN category_names n ON n.product_category_name = c.product_category_name)))
UNION ALL SELECT 'top_sellers', least(10, (SELECT count(*) FROM (
       SELECT DISTINCT m.seller_id
       FROM purchase_lines l JOIN merchants m ON m.seller_id = l.seller_id)))
"""

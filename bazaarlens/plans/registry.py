"""Analyses by name.

Each analysis is a function of the loaded tables returning one result
DataFrame. ``run_analysis`` looks one up by name; an unknown name raises
``KeyError`` listing the known ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.functions.timing import LATEST, AsOf, read_report_date
from bazaarlens.operators import geo, rfm, sales, seasonality
from bazaarlens.sources.tables import Marketplace

# (tables, as-of time, k of the top-k analyses) -> result
Analysis = Callable[[Marketplace, AsOf, int], DataFrame]


def _rfm_segment_shares(t: Marketplace, as_of: AsOf, k: int) -> DataFrame:
    return rfm.segment_shares(rfm.scored_people(t.purchases, t.purchase_lines, t.buyers, as_of))


# The eight analyses of the marketplace report, in report order.
REPORT_ANALYSES: dict[str, Analysis] = {
    "rfm_segment_shares": _rfm_segment_shares,
    "state_bubble_layer": lambda t, a, k: geo.state_bubble_layer(t.buyers, t.geo_points),
    "orders_per_date": lambda t, a, k: seasonality.orders_per_date(t.purchases),
    "orders_per_month": lambda t, a, k: seasonality.orders_per_month(t.purchases),
    "orders_per_weekday": lambda t, a, k: seasonality.orders_per_weekday(t.purchases),
    "top_categories": lambda t, a, k: sales.top_categories(t.purchase_lines, t.catalog, k),
    "top_priced_categories": lambda t, a, k: sales.top_priced_categories(
        t.purchase_lines, t.catalog, t.category_names, k
    ),
    "top_sellers": lambda t, a, k: sales.top_sellers(t.purchase_lines, t.merchants, k),
}

ANALYSES: dict[str, Analysis] = {
    **REPORT_ANALYSES,
    "customers_per_state": lambda t, a, k: geo.customers_per_state(t.buyers),
    "state_centroids": lambda t, a, k: geo.state_centroids(t.geo_points),
    "city_centroids": lambda t, a, k: geo.city_centroids(t.geo_points),
    "category_sales": lambda t, a, k: sales.category_sales(t.purchase_lines, t.catalog),
    "category_avg_price": lambda t, a, k: sales.category_avg_price(t.purchase_lines, t.catalog),
    "translated_category_prices": lambda t, a, k: sales.translated_category_prices(
        t.purchase_lines, t.catalog, t.category_names
    ),
    "seller_sales": lambda t, a, k: sales.seller_sales(t.purchase_lines, t.merchants),
    "customer_frequency": lambda t, a, k: rfm.customer_frequency(t.purchases, t.buyers),
    "customer_last_purchase": lambda t, a, k: rfm.customer_last_purchase(t.purchases, t.buyers),
    "customer_spend": lambda t, a, k: rfm.customer_spend(t.purchases, t.purchase_lines, t.buyers),
    "rfm_table": lambda t, a, k: rfm.rfm_table(t.purchases, t.purchase_lines, t.buyers, a),
    "rfm_segment_sizes": lambda t, a, k: rfm.segment_sizes(
        rfm.scored_people(t.purchases, t.purchase_lines, t.buyers, a)
    ),
}


# Analyses whose result depends on the as-of time.
_NEEDS_AS_OF = {"rfm_segment_shares", "rfm_table", "rfm_segment_sizes"}


def run_analysis(
    name: str, tables: Marketplace, as_of: AsOf = None, k: int = 10
) -> DataFrame:
    """The result of the analysis called ``name``; as-of defaults to now, and
    ``LATEST`` stands for the midnight after the latest purchase."""
    try:
        analysis = ANALYSES[name]
    except KeyError:
        raise KeyError(f"unknown analysis {name!r}; known: {', '.join(sorted(ANALYSES))}") from None
    if as_of == LATEST and name in _NEEDS_AS_OF:
        as_of = read_report_date(tables.purchases)
    return analysis(tables, as_of, k)


def tables_from_views(spark: SparkSession, prefix: str = "") -> Marketplace:
    """The tables as registered by ``register_marketplace``."""
    names = ["buyers", "geo_points", "purchases", "purchase_lines", "catalog", "merchants", "category_names"]
    return Marketplace(**{n: spark.table(f"{prefix}{n}") for n in names})

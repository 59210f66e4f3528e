"""Jobs that learn from orders, forecast them, or relate sellers, products and places.

Each job takes (spark, base_dir) and reads ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import communities, delivery_risk, price_history, proximity, returning, suggestions, trend_breaks
from bazaarlens.sources.tables import read_marketplace

CUTOFF = "2021-07-01 00:00:00"
"""Between the orders a forecast learns from and those it is about."""


def late_delivery_risk(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """How likely each order from the cutoff on is to arrive late."""
    t = read_marketplace(spark, base_dir)
    return delivery_risk.late_delivery_risk(t.purchases, t.purchase_lines, t.buyers, t.merchants, cutoff)


def price_at_last_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item sold beside the price its product last sold at."""
    t = read_marketplace(spark, base_dir)
    return price_history.price_at_last_sale(t.purchase_lines, t.purchases)


def nearest_sellers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The sellers nearest to each buyer prefix."""
    t = read_marketplace(spark, base_dir)
    return proximity.nearest_sellers(t.buyers, t.merchants, t.geo_points, k)


def time_to_next_order(spark: SparkSession, base_dir: str, as_of: str = "2021-10-01 00:00:00") -> DataFrame:
    """The share of each cohort still waiting for its second order, day by day."""
    t = read_marketplace(spark, base_dir)
    return returning.time_to_next_order(t.purchases, t.buyers, as_of)


def expected_orders(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Orders to expect from each person in the 90 days from the cutoff, beside those that came."""
    t = read_marketplace(spark, base_dir)
    return returning.expected_orders(t.purchases, t.buyers, cutoff)


def product_suggestions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Products that people with the same purchases also bought, per person."""
    t = read_marketplace(spark, base_dir)
    return suggestions.product_suggestions(t.purchase_lines, t.purchases, t.buyers, t.catalog, k)


def order_trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each state's daily order level changed lastingly."""
    t = read_marketplace(spark, base_dir)
    return trend_breaks.order_trend_breaks(t.purchases, t.buyers)


def seller_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of sellers that share buyers."""
    t = read_marketplace(spark, base_dir)
    return communities.seller_communities(t.purchase_lines, t.purchases, t.buyers)

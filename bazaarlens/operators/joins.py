"""Equi-joins between the raw tables.

All are inner joins on exact key text: NULL and unmatched keys drop out and
repeated rows multiply, as SQL inner joins do. No side is hinted for
broadcast. Spark broadcasts a side when its estimated size is under the
broadcast threshold, and adaptive execution re-plans to a broadcast when a
side turns out small at run time; otherwise it is a sort-merge join, with
hot keys (one seller holds a tenth of all lines) split by the adaptive
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERED = "delivered"


def delivered_orders(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status equals ``status`` exactly (case and spaces matter)."""
    return purchases.where(F.col("order_status") == F.lit(status))


def orders_with_customers(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Each order with its buyer record and person (``customer_unique_id``)."""
    orders = purchases.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )
    people = buyers.select("customer_id", "customer_unique_id")
    return orders.join(people, "customer_id").select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
    )


def items_with_customers(
    purchase_lines: DataFrame, purchases: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Each item sold with its order's status, buyer record and person."""
    lines = purchase_lines.select("order_id", "order_item_id", "price", "freight_value")
    orders = purchases.select("order_id", "customer_id", "order_status")
    people = buyers.select("customer_id", "customer_unique_id")
    return (
        lines.join(orders, "order_id")
        .join(people, "customer_id")
        .select(
            "order_id",
            "order_item_id",
            "customer_id",
            "customer_unique_id",
            "order_status",
            "price",
            "freight_value",
        )
    )


def items_with_products(purchase_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each item sold with its product category (which may be NULL)."""
    lines = purchase_lines.select("order_id", "order_item_id", "product_id", "price")
    products = catalog.select("product_id", "product_category_name")
    return lines.join(products, "product_id").select(
        "order_id", "order_item_id", "product_id", "product_category_name", "price"
    )


def items_with_sellers(purchase_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each item sold with its seller's zip prefix and city, as stored."""
    lines = purchase_lines.select("order_id", "order_item_id", "seller_id")
    sellers = merchants.select("seller_id", "seller_zip_code_prefix", "seller_city")
    return lines.join(sellers, "seller_id").select(
        "order_id", "order_item_id", "seller_id", "seller_zip_code_prefix", "seller_city"
    )


DELIVERED_ORDERS_SQL = """
SELECT * FROM purchases WHERE order_status = 'delivered'
"""

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id, b.customer_unique_id, o.order_status,
       o.order_purchase_timestamp
FROM purchases o JOIN buyers b ON b.customer_id = o.customer_id
"""

ITEMS_WITH_CUSTOMERS_SQL = """
SELECT l.order_id, l.order_item_id, o.customer_id, b.customer_unique_id,
       o.order_status, l.price, l.freight_value
FROM purchase_lines l
JOIN purchases o ON o.order_id = l.order_id
JOIN buyers b ON b.customer_id = o.customer_id
"""

ITEMS_WITH_PRODUCTS_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id, c.product_category_name, l.price
FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id
"""

ITEMS_WITH_SELLERS_SQL = """
SELECT l.order_id, l.order_item_id, l.seller_id, m.seller_zip_code_prefix, m.seller_city
FROM purchase_lines l JOIN merchants m ON m.seller_id = l.seller_id
"""

"""Delivery performance, seller revenue and repeat purchasing.

Like the RFM metrics these count delivered orders only (status matched
exactly) and let repeated rows multiply, as the joins they are defined by do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.money import as_number, line_amount
from bazaarlens.functions.timing import wall_clock_micros, whole_days_between
from bazaarlens.operators.joins import DELIVERED, delivered_orders

TS = "order_purchase_timestamp"
PERSON = "customer_unique_id"


def delivery_performance_by_state(
    purchases: DataFrame, buyers: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Per customer state, over delivered orders that carry a delivery time:
    the number of (order, buyer record) rows, the mean whole days from
    purchase to delivery, and how many arrived on a later calendar day than
    the promised date, also as a percentage."""
    orders = (
        delivered_orders(purchases, status)
        .where(F.col("order_delivered_customer_date").isNotNull())
        .select(
            "customer_id",
            whole_days_between(TS, wall_clock_micros("order_delivered_customer_date")).alias("days"),
            (
                F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
            ).alias("late"),
        )
    )
    states = buyers.select("customer_id", "customer_state")
    return (
        orders.join(states, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("days").alias("avg_delivery_days"),
            F.count(F.when(F.col("late"), F.lit(1))).alias("late_orders"),
        )
        .withColumn(
            "late_share_pct", F.lit(100.0) * F.col("late_orders") / F.col("delivered_orders")
        )
    )


def seller_revenue(
    purchase_lines: DataFrame, purchases: DataFrame, merchants: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Per known seller, over lines of delivered orders: item rows, distinct
    orders and revenue (price + freight, exact; a line with either NULL adds
    nothing; NULL when nothing adds). Totals are taken per seller before the
    merchants table is joined."""
    lines = purchase_lines.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", line_amount().alias("amount")
    )
    orders = delivered_orders(purchases, status).select("order_id")
    # Two levels, (seller, order) then seller, count orders exactly without
    # the row duplication a distinct count next to other aggregates needs.
    per_order = (
        lines.join(orders, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("n").alias("item_rows"),
        F.count(F.lit(1)).alias("distinct_orders"),
        as_number(F.sum("amount")).alias("revenue"),
    )
    sellers = merchants.select("seller_id", "seller_zip_code_prefix", "seller_city")
    return per_seller.join(sellers, "seller_id").select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "item_rows", "distinct_orders", "revenue"
    )


def repeat_purchase_rate(purchases: DataFrame, buyers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per cohort (year and month of a person's first delivered purchase):
    people, people with two or more delivered orders, and their share.

    People are non-NULL ``customer_unique_id`` values; delivered orders are
    counted per (order, buyer record) row, as for RFM frequency. A person
    whose purchase times are all NULL falls in the NULL cohort.
    """
    people = (
        delivered_orders(purchases, status)
        .select("customer_id", TS)
        .join(buyers.select("customer_id", PERSON), "customer_id")
        .where(F.col(PERSON).isNotNull())
        .groupBy(PERSON)
        .agg(F.min(TS).alias("first_purchase"), F.count(F.lit(1)).alias("orders"))
    )
    return (
        people.groupBy(
            F.year("first_purchase").alias("cohort_year"), F.month("first_purchase").alias("cohort_month")
        )
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count(F.when(F.col("orders") >= 2, F.lit(1))).alias("repeat_people"),
        )
        .withColumn("repeat_share_pct", F.lit(100.0) * F.col("repeat_people") / F.col("people"))
    )


def seller_shipping_delays(
    purchase_lines: DataFrame, purchases: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Per known seller, over items whose order was handed to the carrier:
    items shipped, items handed over after their shipping limit, and that
    share. Every (line, order row) pair counts, any status. Items are counted
    per seller before the merchants table is consulted."""
    lines = purchase_lines.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", "shipping_limit_date"
    )
    handed = purchases.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_seller = (
        lines.join(handed, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items_shipped"),
            F.count(F.when(late, F.lit(1))).alias("late_items"),
        )
    )
    return per_seller.join(merchants.select("seller_id"), "seller_id", "left_semi").withColumn(
        "late_share_pct", F.lit(100.0) * F.col("late_items") / F.col("items_shipped")
    )


def category_revenue_by_month(
    purchase_lines: DataFrame, purchases: DataFrame, catalog: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Per (category, purchase year, month) over lines of delivered orders:
    item rows and revenue (price + freight, exact; NULL when nothing adds).
    NULL category and NULL purchase time form their own groups. Lines are
    folded per (product, year, month) before the catalog is joined."""
    lines = purchase_lines.where(F.col("product_id").isNotNull()).select(
        "order_id", "product_id", line_amount().alias("amount")
    )
    orders = delivered_orders(purchases, status).select(
        "order_id", F.year(TS).alias("year"), F.month(TS).alias("month")
    )
    per_product = (
        lines.join(orders, "order_id")
        .groupBy("product_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    return (
        per_product.join(catalog.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "year", "month")
        .agg(F.sum("n").alias("item_rows"), as_number(F.sum("amount")).alias("revenue"))
    )


# Reference SQL (DuckDB dialect).

DELIVERY_PERFORMANCE_BY_STATE_SQL = """
WITH o AS (
  SELECT b.customer_state,
         floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
               / 86400000000.0)::BIGINT AS days,
         CAST(o.order_delivered_customer_date AS DATE)
             > CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM purchases o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT customer_state, count(*) AS delivered_orders, avg(days) AS avg_delivery_days,
       count(*) FILTER (WHERE late) AS late_orders,
       100.0 * (count(*) FILTER (WHERE late))::DOUBLE / count(*)::DOUBLE AS late_share_pct
FROM o GROUP BY customer_state
"""

SELLER_REVENUE_SQL = """
SELECT m.seller_id, m.seller_zip_code_prefix, m.seller_city, count(*) AS item_rows,
       count(DISTINCT l.order_id) AS distinct_orders,
       sum(round(l.price * 100)::BIGINT + round(l.freight_value * 100)::BIGINT)::DOUBLE / 100.0
           AS revenue
FROM purchase_lines l
JOIN purchases o ON o.order_id = l.order_id
JOIN merchants m ON m.seller_id = l.seller_id
WHERE o.order_status = 'delivered'
GROUP BY m.seller_id, m.seller_zip_code_prefix, m.seller_city
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH p AS (
  SELECT b.customer_unique_id, min(o.order_purchase_timestamp) AS first_purchase,
         count(*) AS orders
  FROM purchases o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND b.customer_unique_id IS NOT NULL
  GROUP BY b.customer_unique_id
)
SELECT year(first_purchase)::INTEGER AS cohort_year, month(first_purchase)::INTEGER AS cohort_month,
       count(*) AS people, count(*) FILTER (WHERE orders >= 2) AS repeat_people,
       100.0 * (count(*) FILTER (WHERE orders >= 2))::DOUBLE / count(*)::DOUBLE AS repeat_share_pct
FROM p GROUP BY 1, 2
"""

SELLER_SHIPPING_DELAYS_SQL = """
SELECT l.seller_id, count(*) AS items_shipped,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date) AS late_items,
       100.0 * (count(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date))::DOUBLE
           / count(*)::DOUBLE AS late_share_pct
FROM purchase_lines l JOIN purchases o ON o.order_id = l.order_id
WHERE o.order_delivered_carrier_date IS NOT NULL
  AND l.seller_id IN (SELECT seller_id FROM merchants)
GROUP BY l.seller_id
"""

CATEGORY_REVENUE_BY_MONTH_SQL = """
SELECT c.product_category_name, year(o.order_purchase_timestamp)::INTEGER AS year,
       month(o.order_purchase_timestamp)::INTEGER AS month, count(*) AS item_rows,
       sum(round(l.price * 100)::BIGINT + round(l.freight_value * 100)::BIGINT)::DOUBLE / 100.0
           AS revenue
FROM purchase_lines l
JOIN purchases o ON o.order_id = l.order_id
JOIN catalog c ON c.product_id = l.product_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2, 3
"""

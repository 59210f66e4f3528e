"""Each item sold beside the price its product last sold at."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.operators.orders import ORDERED

EARLIER_THAT_DAY = """
max(sale) OVER (PARTITION BY product, day ORDER BY sold_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)
"""
"""The product's latest sale of the day at an earlier time."""


def price_at_last_sale(purchase_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every item (order_id, order_item_id) with its product's latest sale at an earlier time.

    Sales without a price are passed over; of several at one time the one with
    the greatest order and item id counts. Items without a product, order or
    purchase time have no last sale.

    Items meet their product's others of the same day first, in one task for
    each product and day. Only each day's last sale then goes to the days after
    it, so a task holds one day of a product at most, however well it sells.
    """
    lines = purchase_lines.select("order_id", "order_item_id", "product_id", "price").repartition("order_id")
    lines = lines.groupBy("order_id", "order_item_id").agg(F.first(F.struct("product_id", "price")).alias("line")).select("order_id", "order_item_id", "line.*")
    times = purchases.select("order_id", F.col(ORDERED).alias("sold_at")).dropDuplicates(["order_id"])
    known = F.col("product_id").isNotNull() & F.col("sold_at").isNotNull()
    # Items without a product or time go by their order, so that they don't meet in one task.
    # Keys without NULL also keep filters out of the join below: both its sides use one shuffle of the items.
    product = F.coalesce(F.when(known, F.col("product_id")), "order_id", F.lit(""))
    day = F.coalesce(F.to_date("sold_at"), F.lit(dt.date(1970, 1, 1)))
    items = lines.join(times, "order_id", "left").withColumns({"product": product, "day": day}).repartition("product", "day")
    sale = F.when(known & F.col("price").isNotNull(), F.struct(F.col("sold_at").alias("time"), "order_id", "order_item_id", "price"))
    items = items.withColumn("sale", sale)

    days = items.groupBy("product", "day").agg(F.max("sale").alias("sale")).select("product", "day", "sale.time", "sale.price")
    day_before = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.last(c, ignorenulls=True).over(day_before).alias(f"{c}_before") for c in ("time", "price")]
    found = items.withColumn("earlier", F.expr(EARLIER_THAT_DAY)).join(days.select("product", "day", *before), ["product", "day"])
    return found.select(
        "order_id", "order_item_id", "product_id", "price",
        F.when(known, F.coalesce("earlier.price", "price_before")).alias("previous_price"),
        F.when(known, F.coalesce("earlier.time", "time_before")).alias("previous_sale_time"),
    )


# Reference SQL (DuckDB dialect): looks through all earlier sales of each item's product.

PRICE_AT_LAST_SALE_SQL = """
WITH items AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, price FROM purchase_lines),
times AS (SELECT DISTINCT ON (order_id) order_id, order_purchase_timestamp AS t FROM purchases),
sold AS (SELECT * FROM items LEFT JOIN times USING (order_id)),
ranked AS (
  SELECT a.order_id, a.order_item_id, b.price, b.t,
         row_number() OVER (PARTITION BY a.order_id, a.order_item_id ORDER BY b.t DESC, b.order_id DESC, b.order_item_id DESC) AS place
  FROM sold a JOIN sold b ON a.product_id = b.product_id AND b.t < a.t AND b.price IS NOT NULL
)
SELECT s.order_id, s.order_item_id, s.product_id, s.price, r.price AS previous_price, r.t AS previous_sale_time
FROM sold s LEFT JOIN ranked r ON r.order_id = s.order_id AND r.order_item_id = s.order_item_id AND r.place = 1
"""

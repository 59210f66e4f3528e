"""Category and seller sales: counts, mean prices and rankings.

Lines are aggregated per product or per seller *before* they meet the
catalog or the merchants table. Both are unique on their key, so the
pre-aggregation gives the same result as joining first, but the join then
moves one row per product or seller instead of every line, and hot products
or sellers are folded map-side by the partial aggregation.

``num_orders`` counts item rows, not distinct orders, as the project has
always reported it; the ``*_distinct_orders`` operators count orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.money import as_number, exact
from bazaarlens.operators.ranking import rank_all, top_k, top_k_per_group

CATEGORY = "product_category_name"


def _product_line_stats(purchase_lines: DataFrame) -> DataFrame:
    """Per product: item rows with an order id, and price total and count."""
    return (
        purchase_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("order_id").alias("n_items"),
            F.sum(exact("price")).alias("price_total"),
            F.count(exact("price")).alias("n_priced"),
        )
    )


def category_line_stats(purchase_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category: item rows with an order id, and price total and count."""
    products = catalog.select("product_id", CATEGORY)
    return (
        _product_line_stats(purchase_lines)
        .join(products, "product_id")
        .groupBy(CATEGORY)
        .agg(
            F.sum("n_items").alias("n_items"),
            F.sum("price_total").alias("price_total"),
            F.sum("n_priced").alias("n_priced"),
        )
    )


def category_sales(purchase_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item rows sold per category (NULL category as one row), most first."""
    return (
        category_line_stats(purchase_lines, catalog)
        .select(CATEGORY, F.col("n_items").alias("num_orders"))
        .orderBy(F.col("num_orders").desc(), F.col(CATEGORY).asc_nulls_last())
    )


def category_avg_price(purchase_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean item price per category, freight excluded, dearest first.

    The mean is the exact total divided by the number of priced items,
    NULL when no item of the category has a price.
    """
    return (
        category_line_stats(purchase_lines, catalog)
        .select(
            CATEGORY,
            F.try_divide(as_number("price_total"), F.col("n_priced").cast("double")).alias(
                "average_price"
            ),
        )
        .orderBy(F.col("average_price").desc_nulls_last(), F.col(CATEGORY).asc_nulls_last())
    )


def translated_category_prices(
    purchase_lines: DataFrame, catalog: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Mean item price per category under its English name, dearest first.

    Names match on the exact slug; untranslated categories and the NULL
    category drop out.
    """
    names = category_names.select(CATEGORY, "product_category_name_english")
    return (
        category_avg_price(purchase_lines, catalog)
        .join(names, CATEGORY)
        .select(F.col("product_category_name_english").alias(CATEGORY), "average_price")
        .orderBy(F.col("average_price").desc_nulls_last(), F.col(CATEGORY).asc_nulls_last())
    )


def seller_sales(purchase_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Item rows sold per known seller, with its zip prefix and city, most first."""
    per_seller = (
        purchase_lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("num_orders"))
    )
    sellers = merchants.select("seller_id", "seller_zip_code_prefix", "seller_city")
    return (
        per_seller.join(sellers, "seller_id")
        .select("seller_id", "seller_zip_code_prefix", "seller_city", "num_orders")
        .orderBy(F.col("num_orders").desc(), F.col("seller_id").asc())
    )


def category_distinct_orders(purchase_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct orders per category: an order with three items of it counts once."""
    pairs = (
        purchase_lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .select("product_id", "order_id")
        .distinct()
    )
    products = catalog.select("product_id", CATEGORY)
    return pairs.join(products, "product_id").groupBy(CATEGORY).agg(
        F.countDistinct("order_id").alias("num_orders")
    )


def seller_distinct_orders(purchase_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct orders per known seller."""
    known = merchants.select("seller_id")
    return (
        purchase_lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.countDistinct("order_id").alias("num_orders"))
        .join(known, "seller_id", "left_semi")
    )


def category_sales_by_state(
    purchase_lines: DataFrame, purchases: DataFrame, buyers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Item rows per (customer state, category); every join combination counts.

    Lines meet their orders and buyer records first (repeated rows multiply
    the counts), are folded to one row per (state, product), and only then
    meet the catalog, which is unique on product. The join on the hot product
    keys therefore moves one row per state and product, not every line.
    """
    lines = purchase_lines.select("order_id", "product_id").where(F.col("product_id").isNotNull())
    orders = purchases.select("order_id", "customer_id")
    states = buyers.select("customer_id", "customer_state")
    per_product = (
        lines.join(orders, "order_id")
        .join(states, "customer_id")
        .groupBy("customer_state", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_product.join(catalog.select("product_id", CATEGORY), "product_id")
        .groupBy("customer_state", CATEGORY)
        .agg(F.sum("n").alias("num_orders"))
    )


def top_categories(purchase_lines: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most item rows; ties by name, NULL last."""
    return top_k(
        category_sales(purchase_lines, catalog),
        [F.col("num_orders").desc(), F.col(CATEGORY).asc_nulls_last()],
        k,
        "sales_rank",
    )


def top_priced_categories(
    purchase_lines: DataFrame, catalog: DataFrame, category_names: DataFrame, k: int = 10
) -> DataFrame:
    """The k dearest translated categories; ranked after translation."""
    return top_k(
        translated_category_prices(purchase_lines, catalog, category_names),
        [F.col("average_price").desc_nulls_last(), F.col(CATEGORY).asc_nulls_last()],
        k,
        "price_rank",
    )


def top_sellers(purchase_lines: DataFrame, merchants: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with most item rows over the whole period; ties by id."""
    return top_k(
        seller_sales(purchase_lines, merchants),
        [F.col("num_orders").desc(), F.col("seller_id").asc()],
        k,
        "sales_rank",
    )


def ranked_sellers(purchase_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every seller with ``sales_rank`` 1..n (most item rows first, ties by id)."""
    return rank_all(
        seller_sales(purchase_lines, merchants),
        [F.col("num_orders").desc_nulls_last(), F.col("seller_id").asc()],
        "sales_rank",
    )


def top_sellers_per_year(
    purchase_lines: DataFrame, purchases: DataFrame, k: int = 10
) -> DataFrame:
    """The k sellers with most item rows in each purchase year; ties by id."""
    lines = purchase_lines.select("order_id", "seller_id").where(F.col("seller_id").isNotNull())
    years = purchases.select(
        "order_id", F.year("order_purchase_timestamp").alias("year")
    ).where(F.col("year").isNotNull())
    counts = (
        lines.join(years, "order_id")
        .groupBy("year", "seller_id")
        .agg(F.count(F.lit(1)).alias("num_orders"))
    )
    return top_k_per_group(
        counts,
        ["year"],
        [F.col("num_orders").desc(), F.col("seller_id").asc()],
        k,
        "sales_rank",
    ).select("year", "seller_id", "num_orders", "sales_rank")


# Reference SQL (DuckDB dialect) over the raw tables registered under their
# names. Amounts have two decimals there, so whole cents are exact.

CATEGORY_SALES_SQL = """
SELECT c.product_category_name, count(l.order_id) AS num_orders
FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id
GROUP BY c.product_category_name
ORDER BY num_orders DESC, c.product_category_name ASC NULLS LAST
"""

CATEGORY_AVG_PRICE_SQL = """
SELECT c.product_category_name,
       (sum(round(l.price * 100)::BIGINT)::DOUBLE / 100.0) / count(l.price)::DOUBLE
           AS average_price
FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id
GROUP BY c.product_category_name
ORDER BY average_price DESC NULLS LAST
"""

TRANSLATED_CATEGORY_PRICES_SQL = """
WITH avg_price AS (
  SELECT c.product_category_name,
         (sum(round(l.price * 100)::BIGINT)::DOUBLE / 100.0) / count(l.price)::DOUBLE
             AS average_price
  FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id
  GROUP BY c.product_category_name
)
SELECT n.product_category_name_english AS product_category_name, a.average_price
FROM avg_price a
JOIN category_names n ON n.product_category_name = a.product_category_name
ORDER BY a.average_price DESC NULLS LAST
"""

SELLER_SALES_SQL = """
SELECT m.seller_id, m.seller_zip_code_prefix, m.seller_city, count(*) AS num_orders
FROM purchase_lines l JOIN merchants m ON m.seller_id = l.seller_id
GROUP BY m.seller_id, m.seller_zip_code_prefix, m.seller_city
ORDER BY num_orders DESC, m.seller_id
"""

CATEGORY_DISTINCT_ORDERS_SQL = """
SELECT c.product_category_name, count(DISTINCT l.order_id) AS num_orders
FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id
GROUP BY c.product_category_name
"""

SELLER_DISTINCT_ORDERS_SQL = """
SELECT m.seller_id, count(DISTINCT l.order_id) AS num_orders
FROM purchase_lines l JOIN merchants m ON m.seller_id = l.seller_id
GROUP BY m.seller_id
"""

CATEGORY_SALES_BY_STATE_SQL = """
SELECT b.customer_state, c.product_category_name, count(*) AS num_orders
FROM purchase_lines l
JOIN purchases o ON o.order_id = l.order_id
JOIN buyers b ON b.customer_id = o.customer_id
JOIN catalog c ON c.product_id = l.product_id
GROUP BY b.customer_state, c.product_category_name
"""

TOP_CATEGORIES_SQL = """
SELECT product_category_name, num_orders, sales_rank FROM (
  SELECT c.product_category_name, count(l.order_id) AS num_orders,
         row_number() OVER (ORDER BY count(l.order_id) DESC,
                                     c.product_category_name ASC NULLS LAST)::INTEGER
             AS sales_rank
  FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id
  GROUP BY c.product_category_name
) WHERE sales_rank <= 10
ORDER BY sales_rank
"""

TOP_PRICED_CATEGORIES_SQL = """
WITH avg_price AS (
  SELECT c.product_category_name,
         (sum(round(l.price * 100)::BIGINT)::DOUBLE / 100.0) / count(l.price)::DOUBLE
             AS average_price
  FROM purchase_lines l JOIN catalog c ON c.product_id = l.product_id
  GROUP BY c.product_category_name
), translated AS (
  SELECT n.product_category_name_english AS product_category_name, a.average_price
  FROM avg_price a
  JOIN category_names n ON n.product_category_name = a.product_category_name
)
SELECT product_category_name, average_price, price_rank FROM (
  SELECT *, row_number() OVER (ORDER BY average_price DESC NULLS LAST,
                                        product_category_name ASC NULLS LAST)::INTEGER
                AS price_rank
  FROM translated
) WHERE price_rank <= 10
ORDER BY price_rank
"""

TOP_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, num_orders, sales_rank FROM (
  SELECT m.seller_id, m.seller_zip_code_prefix, m.seller_city, count(*) AS num_orders,
         row_number() OVER (ORDER BY count(*) DESC, m.seller_id)::INTEGER AS sales_rank
  FROM purchase_lines l JOIN merchants m ON m.seller_id = l.seller_id
  GROUP BY m.seller_id, m.seller_zip_code_prefix, m.seller_city
) WHERE sales_rank <= 10
ORDER BY sales_rank
"""

RANKED_SELLERS_SQL = """
SELECT m.seller_id, m.seller_zip_code_prefix, m.seller_city, count(*) AS num_orders,
       row_number() OVER (ORDER BY count(*) DESC NULLS LAST, m.seller_id)::INTEGER
           AS sales_rank
FROM purchase_lines l JOIN merchants m ON m.seller_id = l.seller_id
GROUP BY m.seller_id, m.seller_zip_code_prefix, m.seller_city
ORDER BY sales_rank
"""

TOP_SELLERS_PER_YEAR_SQL = """
SELECT year, seller_id, num_orders, sales_rank FROM (
  SELECT year(o.order_purchase_timestamp)::INTEGER AS year, l.seller_id,
         count(*) AS num_orders,
         row_number() OVER (PARTITION BY year(o.order_purchase_timestamp)
                            ORDER BY count(*) DESC, l.seller_id)::INTEGER AS sales_rank
  FROM purchase_lines l JOIN purchases o ON o.order_id = l.order_id
  WHERE l.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY year(o.order_purchase_timestamp), l.seller_id
) WHERE sales_rank <= 10
"""

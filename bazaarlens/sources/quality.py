"""Checks and clean-up of raw rows: validation counts, quarantine of bad
order lines, removal of exact repeats, and opt-in NULL removal.

Reference checks (unknown order, product, seller or buyer) fold the checked
table to one row per key before the anti-join where that shrinks it, and
join against distinct reference keys, so a hot key never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.plans.output import write_table, write_tables
from bazaarlens.sources.tables import Marketplace

# The order statuses the marketplace uses, exactly as stored.
ORDER_STATUSES = [
    "delivered", "shipped", "canceled", "unavailable",
    "invoiced", "processing", "created", "approved",
]


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in any ``subset`` column (default: all columns). NaN is a value and stays."""
    for column in subset or df.columns:
        df = df.where(df[column].isNotNull())
    return df


# --- validation -------------------------------------------------------------

def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _rows_where(cond: Column) -> Column:
    """Input rows, copies included, among distinct rows meeting ``cond``."""
    return F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).cast("long")


def _unknown_refs(df: DataFrame, key: str, reference: DataFrame, ref_key: str) -> DataFrame:
    """One row: rows of ``df`` whose non-NULL ``key`` is absent from ``reference``."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    known = reference.select(F.col(ref_key).alias(key))
    missing = per_key.join(known, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def _stack(table: str, row: DataFrame) -> DataFrame:
    """A one-row frame of named counts as (table_name, check_name, violations) rows."""
    cols = row.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    return row.selectExpr(
        f"'{table}' AS table_name", f"stack({len(cols)}, {pairs}) AS (check_name, violations)"
    )


def _as_check(table: str, check: str, one_row: DataFrame) -> DataFrame:
    return one_row.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "violations"
    )


def raw_table_validation(tables: Marketplace) -> DataFrame:
    """Violation counts per (table, check); zero counts are listed too.

    Every table: ``rows``, ``repeated_rows`` (rows minus distinct rows) and
    ``null_key`` (NULL first column). purchases adds ``unknown_customer`` and
    ``bad_status``; purchase_lines adds ``unknown_order``, ``unknown_product``,
    ``unknown_seller``, ``null_price`` and ``null_freight``.
    """
    parts: list[DataFrame] = []
    for name, df in tables.as_dict().items():
        # One row per distinct row with its number of copies: every count of
        # this table comes from this one aggregation (copies fold map-side).
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        key = df.columns[0]
        aggs = [
            _rows_where(F.lit(True)).alias("rows"),
            (_rows_where(F.lit(True)) - F.count(F.lit(1))).alias("repeated_rows"),
            _rows_where(F.col(key).isNull()).alias("null_key"),
        ]
        if name == "purchases":
            status = F.col("order_status")
            aggs.append(_rows_where(status.isNull() | ~status.isin(*ORDER_STATUSES)).alias("bad_status"))
        if name == "purchase_lines":
            aggs += [
                _rows_where(F.col("price").isNull()).alias("null_price"),
                _rows_where(F.col("freight_value").isNull()).alias("null_freight"),
            ]
        parts.append(_stack(name, copies.agg(*aggs)))
    parts.append(
        _as_check(
            "purchases",
            "unknown_customer",
            _unknown_refs(tables.purchases, "customer_id", tables.buyers, "customer_id"),
        )
    )
    for check, key, ref, ref_key in [
        ("unknown_order", "order_id", tables.purchases, "order_id"),
        ("unknown_product", "product_id", tables.catalog, "product_id"),
        ("unknown_seller", "seller_id", tables.merchants, "seller_id"),
    ]:
        parts.append(
            _as_check("purchase_lines", check, _unknown_refs(tables.purchase_lines, key, ref, ref_key))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- quarantine -------------------------------------------------------------

def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).withColumn(flag, F.lit(True))


def flag_invalid_lines(
    purchase_lines: DataFrame, purchases: DataFrame, catalog: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Every line with ``reason``: its first failed check, or NULL if it passes.

    Left joins against unique reference keys keep exactly one output row per
    input line. Products and sellers are unique in their tables; joined as
    they are, without an aggregation in between, hot ones can be split.
    """
    lines = (
        purchase_lines.join(_known(purchases, "order_id", "_has_order").distinct(), "order_id", "left")
        .join(_known(catalog, "product_id", "_has_product"), "product_id", "left")
        .join(_known(merchants, "seller_id", "_has_seller"), "seller_id", "left")
    )
    reason = (
        F.when(F.col("product_id").isNull(), "null_product")
        .when(F.col("seller_id").isNull(), "null_seller")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("freight_value").isNull(), "null_freight")
        .when((F.col("price") < 0) | (F.col("freight_value") < 0), "negative_amount")
        .when(F.col("_has_order").isNull(), "unknown_order")
        .when(F.col("_has_product").isNull(), "unknown_product")
        .when(F.col("_has_seller").isNull(), "unknown_seller")
    )
    return lines.select(*purchase_lines.columns, reason.alias("reason"))


def quarantine_invalid_lines(
    purchase_lines: DataFrame,
    purchases: DataFrame,
    catalog: DataFrame,
    merchants: DataFrame,
    clean_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write passing lines to ``clean_path`` and failing lines, with their
    reason, to ``quarantine_path``; returns the quarantined rows.

    The flagged lines are computed once and persisted for the two writes;
    persisted blocks lost with an executor are recomputed from lineage.
    """
    flagged = flag_invalid_lines(purchase_lines, purchases, catalog, merchants).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        flagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            clean_path
        )
        quarantined = write_table(flagged.where(F.col("reason").isNotNull()), quarantine_path)
    finally:
        flagged.unpersist()
    return quarantined


# --- repeats ----------------------------------------------------------------

def dedupe_tables(tables: Marketplace, out_dir: str) -> DataFrame:
    """Write every table with exact repeated rows kept once (NULLs equal).

    Rows are compared whole, never by key, so near copies that differ in
    case or spaces both stay. The partial aggregation folds copies before the
    shuffle. Returns ``table_name``, ``rows_in`` and ``rows_out`` per table.
    """
    inputs = tables.as_dict()
    written = write_tables({name: df.distinct() for name, df in inputs.items()}, out_dir)
    parts = []
    for name, df in inputs.items():
        sides = df.select(F.lit(True).alias("_in")).unionByName(
            written[name].select(F.lit(False).alias("_in"))
        )
        parts.append(
            sides.agg(
                _count_if(F.col("_in")).alias("rows_in"),
                _count_if(~F.col("_in")).alias("rows_out"),
            ).select(F.lit(name).alias("table_name"), "rows_in", "rows_out")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect).

RAW_TABLE_VALIDATION_SQL = """
WITH t AS (
  SELECT 'buyers' AS table_name, (SELECT count(*) FROM buyers) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) AS d,
         (SELECT count(*) FROM buyers WHERE customer_id IS NULL) AS nk
  UNION ALL SELECT 'geo_points', (SELECT count(*) FROM geo_points),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_points)),
         (SELECT count(*) FROM geo_points WHERE geolocation_zip_code_prefix IS NULL)
  UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)),
         (SELECT count(*) FROM purchases WHERE order_id IS NULL)
  UNION ALL SELECT 'purchase_lines', (SELECT count(*) FROM purchase_lines),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_lines)),
         (SELECT count(*) FROM purchase_lines WHERE order_id IS NULL)
  UNION ALL SELECT 'catalog', (SELECT count(*) FROM catalog),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog)),
         (SELECT count(*) FROM catalog WHERE product_id IS NULL)
  UNION ALL SELECT 'merchants', (SELECT count(*) FROM merchants),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants)),
         (SELECT count(*) FROM merchants WHERE seller_id IS NULL)
  UNION ALL SELECT 'category_names', (SELECT count(*) FROM category_names),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)),
         (SELECT count(*) FROM category_names WHERE product_category_name IS NULL)
)
SELECT table_name, 'rows' AS check_name, r AS violations FROM t
UNION ALL SELECT table_name, 'repeated_rows', r - d FROM t
UNION ALL SELECT table_name, 'null_key', nk FROM t
UNION ALL SELECT 'purchases', 'unknown_customer', count(*) FROM purchases o
  WHERE o.customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)
UNION ALL SELECT 'purchases', 'bad_status', count(*) FROM purchases
  WHERE order_status IS NULL OR order_status NOT IN
    ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing',
     'created', 'approved')
UNION ALL SELECT 'purchase_lines', 'unknown_order', count(*) FROM purchase_lines l
  WHERE l.order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM purchases o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'purchase_lines', 'unknown_product', count(*) FROM purchase_lines l
  WHERE l.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = l.product_id)
UNION ALL SELECT 'purchase_lines', 'unknown_seller', count(*) FROM purchase_lines l
  WHERE l.seller_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.seller_id = l.seller_id)
UNION ALL SELECT 'purchase_lines', 'null_price', count(*) FROM purchase_lines
  WHERE price IS NULL
UNION ALL SELECT 'purchase_lines', 'null_freight', count(*) FROM purchase_lines
  WHERE freight_value IS NULL
"""

QUARANTINE_INVALID_LINES_SQL = """
SELECT * FROM (
  SELECT l.*,
    CASE WHEN l.product_id IS NULL THEN 'null_product'
         WHEN l.seller_id IS NULL THEN 'null_seller'
         WHEN l.price IS NULL THEN 'null_price'
         WHEN l.freight_value IS NULL THEN 'null_freight'
         WHEN l.price < 0 OR l.freight_value < 0 THEN 'negative_amount'
         WHEN NOT EXISTS (SELECT 1 FROM purchases o WHERE o.order_id = l.order_id)
           THEN 'unknown_order'
         WHEN NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = l.product_id)
           THEN 'unknown_product'
         WHEN NOT EXISTS (SELECT 1 FROM merchants m WHERE m.seller_id = l.seller_id)
           THEN 'unknown_seller'
    END AS reason
  FROM purchase_lines l
) WHERE reason IS NOT NULL
"""

DEDUPE_RAW_TABLES_SQL = """
SELECT 'buyers' AS table_name, (SELECT count(*) FROM buyers) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) AS rows_out
UNION ALL SELECT 'geo_points', (SELECT count(*) FROM geo_points),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_points))
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
UNION ALL SELECT 'purchase_lines', (SELECT count(*) FROM purchase_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_lines))
UNION ALL SELECT 'catalog', (SELECT count(*) FROM catalog),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog))
UNION ALL SELECT 'merchants', (SELECT count(*) FROM merchants),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants))
UNION ALL SELECT 'category_names', (SELECT count(*) FROM category_names),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names))
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM purchase_lines
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
  AND seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL AND price IS NOT NULL
  AND freight_value IS NOT NULL
"""

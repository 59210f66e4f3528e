"""Co-located copies of the large tables.

Most analyses join orders to their lines on ``order_id`` and orders to buyer
records on ``customer_id``. Writing purchases and purchase_lines bucketed
(and sorted) by ``order_id``, and buyers by ``customer_id``, once per data
snapshot lets every later aggregation and join on those keys run without
shuffling the two largest tables. The copies are catalog tables, so the
bucket layout travels with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.sources.tables import Marketplace

BUCKET_KEYS = {"purchases": "order_id", "purchase_lines": "order_id", "buyers": "customer_id"}


def _save_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> None:
    df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def bucket_marketplace(
    spark: SparkSession, tables: Marketplace, database: str, buckets: int
) -> Marketplace:
    """Write bucketed copies of purchases, purchase_lines and buyers into
    ``database`` (created if missing) and return the tables with those copies
    in their place. ``buckets`` should match the shuffle partition count the
    analyses run with, so the other side of a join lines up without a shuffle.
    """
    if not database.replace("_", "").isalnum():
        raise ValueError(f"database name must be letters, digits and underscores: {database!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    current = tables.as_dict()
    for name, key in BUCKET_KEYS.items():
        _save_bucketed(current[name], f"`{database}`.`{name}`", key, buckets)
        current[name] = spark.table(f"`{database}`.`{name}`")
    return Marketplace(**current)

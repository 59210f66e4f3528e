"""A third of all lines on one product and one seller: joins split the hot
partitions and aggregations fold them, with exact results. Rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import joins, sales
from bazaarlens.schema import CATALOG, MERCHANTS, PURCHASE_LINES

N = 30_000


@pytest.fixture()
def skew_conf(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _tables(spark):
    ids = spark.range(N)
    hot = F.col("id") % 3 == 0
    lines = ids.select(
        F.concat(F.lit("o"), (F.col("id") % 9000).cast("string")).alias("order_id"),
        F.lit(1).alias("order_item_id"),
        F.when(hot, F.lit("p_hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 500).cast("string"))).alias("product_id"),
        F.when(hot, F.lit("s_hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 200).cast("string"))).alias("seller_id"),
        F.lit(None).cast("timestamp_ntz").alias("shipping_limit_date"),
        F.lit(10.0).alias("price"),
        F.lit(1.0).alias("freight_value"),
    ).repartition(8)
    catalog = spark.range(500).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"),
        F.concat(F.lit("cat"), (F.col("id") % 7).cast("string")).alias("product_category_name"),
    ).unionByName(spark.createDataFrame([("p_hot", "cat_hot")], "product_id string, product_category_name string"))
    catalog = catalog.select(*[F.col(f.name) if f.name in catalog.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CATALOG.fields])
    merchants = spark.range(200).select(
        F.concat(F.lit("s"), F.col("id").cast("string")).alias("seller_id"),
        F.lit("01000").alias("seller_zip_code_prefix"),
        F.lit("alfa").alias("seller_city"),
        F.lit("SP").alias("seller_state"),
    ).unionByName(spark.createDataFrame([("s_hot", "02000", "beta", "RJ")], MERCHANTS))
    assert lines.schema.fieldNames() == PURCHASE_LINES.fieldNames()
    return lines, catalog, merchants


def test_row_level_joins_split_the_hot_key(spark, skew_conf):
    lines, catalog, merchants = _tables(spark)
    items = joins.items_with_products(lines, catalog)
    rows = items.collect()
    assert "skew=true" in items._jdf.queryExecution().executedPlan().toString()
    assert len(rows) == N and sum(r.product_id == "p_hot" for r in rows) == N // 3
    with_sellers = joins.items_with_sellers(lines, merchants)
    rows = with_sellers.collect()
    assert "skew=true" in with_sellers._jdf.queryExecution().executedPlan().toString()
    assert sum(r.seller_id == "s_hot" for r in rows) == N // 3


def test_aggregations_fold_the_hot_key_before_joining(spark, skew_conf):
    lines, catalog, merchants = _tables(spark)
    cats = {r.product_category_name: r.num_orders for r in sales.category_sales(lines, catalog).collect()}
    assert cats["cat_hot"] == N // 3 and sum(cats.values()) == N
    sellers = {r.seller_id: r.num_orders for r in sales.seller_sales(lines, merchants).collect()}
    assert sellers["s_hot"] == N // 3

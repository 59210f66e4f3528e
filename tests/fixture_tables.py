"""A small hand-made marketplace, built as DataFrames with the declared schemas.

Rows are made up for the tests. Columns a table does not list are NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.schema import RAW_TABLES
from bazaarlens.sources.tables import Marketplace


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark: SparkSession, table: str, columns: list[str], rows: list[tuple]) -> DataFrame:
    schema = RAW_TABLES[table]
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def marketplace(spark: SparkSession) -> Marketplace:
    buyers = frame(
        spark, "buyers", ["customer_id", "customer_unique_id", "customer_state"],
        [
            ("c1", "u1", "SP"), ("c2", "u1", "RJ"), ("c3", "u1", "SP"), ("c4", "u2", "SP"),
            ("c5", "u3", "RJ"), ("c6", "u4", "MG"), ("c7", "u5", "SP"), ("c8", "u6", "AC"),
            ("c9", "u7", "RJ"),
        ],
    )
    purchases = frame(
        spark, "purchases", ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        [
            ("o1", "c1", "delivered", ts("2018-04-11 09:00:00")),
            ("o2", "c2", "delivered", ts("2018-02-05 10:00:00")),
            ("o3", "c3", "delivered", ts("2017-04-02 10:00:00")),
            ("o4", "c4", "delivered", ts("2018-03-31 18:00:00")),
            ("o5", "c5", "delivered", ts("2018-03-12 12:00:00")),
            ("o6", "c6", "delivered", ts("2018-02-10 08:00:00")),
            ("o7", "c7", "delivered", ts("2018-01-01 08:00:00")),
            ("o8", "c8", "delivered", ts("2017-01-01 08:00:00")),
            ("o9", "c9", "canceled", ts("2018-04-11 10:00:00")),
        ],
    )
    lines = frame(
        spark, "purchase_lines", ["order_id", "product_id", "seller_id", "price", "freight_value"],
        [
            ("o1", "p1", "s1", 100.0, 10.0), ("o1", "p1", "s1", 100.0, 10.0),
            ("o2", "p2", "s2", 280.0, 20.0), ("o4", "p1", "s1", 40.0, 5.0),
            ("o5", "p3", "s2", 110.0, 10.0), ("o5", "p3", "s2", 500.0, None),
            ("o6", "p4", "s3", 250.0, 20.0), ("o7", "p2", "s1", 15.0, 5.0),
            ("o9", "p2", "s3", 65.0, 5.0),
        ],
    )
    catalog = frame(
        spark, "catalog", ["product_id", "product_category_name"],
        [("p1", "livros"), ("p2", "brinquedos"), ("p3", "jogos"), ("p4", None)],
    )
    names = frame(
        spark, "category_names", ["product_category_name", "product_category_name_english"],
        [("livros", "books"), ("brinquedos", "toys")],
    )
    merchants = frame(
        spark, "merchants", ["seller_id", "seller_zip_code_prefix", "seller_city"],
        [("s1", "01234", "alfa"), ("s2", "20000", "beta"), ("s3", "30000", "gama"), ("s4", "40000", "alfa")],
    )
    geo = frame(
        spark, "geo_points", ["geolocation_state", "geolocation_city", "geolocation_lat", "geolocation_lng"],
        [
            ("SP", "alfa", -23.0, -46.0), ("SP", "alfa", -23.0, -46.0), ("SP", "beta", -20.0, -49.0),
            ("RJ", "beta", -22.0, -43.0), ("MG", "gama", -19.0, -44.0),
        ],
    )
    return Marketplace(
        buyers=buyers, geo_points=geo, purchases=purchases, purchase_lines=lines,
        catalog=catalog, merchants=merchants, category_names=names,
    )


AS_OF = "2018-04-11 12:00:00"

"""Declared schemas of the seven raw marketplace tables.

Reading with a declared schema skips schema inference and footer merging,
which matters when a table is spread over many thousands of files.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DoubleType()
_I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUYERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

GEO_POINTS = _struct(
    ("geolocation_zip_code_prefix", _S),
    ("geolocation_lat", _D),
    ("geolocation_lng", _D),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)

PURCHASES = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

PURCHASE_LINES = _struct(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _D),
    ("freight_value", _D),
)

CATALOG = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_lenght", _I),
    ("product_description_lenght", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

MERCHANTS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)

CATEGORY_NAMES = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

# Table name -> declared schema, in the order the analyses list them.
RAW_TABLES: dict[str, T.StructType] = {
    "buyers": BUYERS,
    "geo_points": GEO_POINTS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "catalog": CATALOG,
    "merchants": MERCHANTS,
    "category_names": CATEGORY_NAMES,
}

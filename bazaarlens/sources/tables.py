"""Reading the seven raw marketplace tables.

Each table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of part
files). Tables are read with their declared schemas, so a scan reads only the
columns a query asks for and filters reach the Parquet reader.

Loading keeps every row: rows holding NULLs and repeated rows stay. Removing
incomplete rows is a separate, opt-in step (``quality.drop_incomplete_rows``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.calendar import month_name, weekday_name
from bazaarlens.schema import RAW_TABLES


@dataclass(frozen=True)
class Marketplace:
    """The seven raw tables as lazy DataFrames."""

    buyers: DataFrame
    geo_points: DataFrame
    purchases: DataFrame
    purchase_lines: DataFrame
    catalog: DataFrame
    merchants: DataFrame
    category_names: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))


def read_marketplace(spark: SparkSession, base_dir: str) -> Marketplace:
    """All seven raw tables of one data folder, unread until an action runs."""
    return Marketplace(**{name: read_table(spark, base_dir, name) for name in RAW_TABLES})


def add_calendar_names(purchases: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Add ``day`` (weekday name) and ``month`` (month name) of the purchase time."""
    return purchases.withColumns({"day": weekday_name(ts), "month": month_name(ts)})


def register_marketplace(tables: Marketplace, prefix: str = "") -> dict[str, DataFrame]:
    """Expose the tables to SQL as temporary views named ``<prefix><table>``.

    ``purchases`` is registered with its calendar names added, so analyses by
    weekday or month can be written in SQL over the view. Returns the views.
    """
    views = tables.as_dict()
    views["purchases"] = add_calendar_names(views["purchases"])
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return views


def table_row_counts(views: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``num_rows``, computed in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("table_name"), "num_rows"
        )
        for name, df in views.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_marketplace_tables(spark: SparkSession, base_dir: str, prefix: str = "") -> DataFrame:
    """Load the seven tables, add calendar names to purchases, register each by name.

    Returns the row count of every table as loaded.
    """
    views = register_marketplace(read_marketplace(spark, base_dir), prefix)
    return table_row_counts(views)


_ABSENT = "\0"
"""What the CSV reader takes an empty field without quotes for; a quoted one is empty text."""


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    options = {"header": True, "multiLine": multi_line, "escape": '"', "nullValue": _ABSENT, "emptyValue": ""}
    return spark.read.options(**options)


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a raw CSV table with a header row and inferred column types.

    Nothing is dropped. Values are kept as written: outer spaces survive
    (leading and trailing white space are not trimmed on read), quoted
    commas stay inside their value, and quoted empty text is told from a
    missing value. Type inference turns an all-digit column
    such as a zip prefix into an integer, so its leading zeros are lost; read
    with ``read_table`` when declared types are wanted. Inference costs one
    extra pass over the input.

    Large files are split across tasks; set ``multi_line`` when quoted values
    may hold line breaks, which makes each file a single task.
    """
    return _csv_reader(spark, multi_line).option("inferSchema", True).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read a raw table from CSV with its declared types.

    Every column is read as text (no inference pass) and cast by name to the
    declared type, so zip prefixes keep their leading zeros and timestamps
    stay zone-free. A value that does not parse as its type becomes NULL.
    """
    raw = _csv_reader(spark, multi_line).csv(path)
    return raw.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_TABLES[name].fields]
    )


def read_marketplace_csv(spark: SparkSession, csv_dir: str, multi_line: bool = True) -> Marketplace:
    """All seven raw tables from ``<csv_dir>/<table>.csv``, each a file or a folder of files."""
    return Marketplace(**{name: read_csv_table(spark, os.path.join(csv_dir, f"{name}.csv"), name, multi_line) for name in RAW_TABLES})

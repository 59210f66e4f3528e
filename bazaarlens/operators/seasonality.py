"""Order counts over the calendar: per date, month, weekday, hour and more.

Every purchases row counts, whatever its status, and repeated rows count per
copy. Grouping is on small integers (month number, day of week, hour) and
the names are attached to the handful of result rows afterwards, so the
partial aggregation before the shuffle emits at most a few dozen rows per
task. A NULL purchase time forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.calendar import (
    month_name,
    month_name_of_number,
    weekday_name,
    weekday_name_of_number,
)

TS = "order_purchase_timestamp"


def _count(df: DataFrame, *keys, counted: str | None = None) -> DataFrame:
    """Orders per key: the rows, or the sum of ``counted`` where rows are counts already."""
    orders = F.sum(counted) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(orders.alias("num_orders"))


def calendar_names(purchases: DataFrame, ts: str = TS) -> DataFrame:
    """Every order row with ``day`` (weekday name) and ``month`` (month name)."""
    return purchases.withColumns({"day": weekday_name(ts), "month": month_name(ts)})


def orders_per_date(purchases: DataFrame, ts: str = TS) -> DataFrame:
    """Orders per calendar purchase date, ascending, the NULL date first."""
    return _count(purchases, F.to_date(ts).alias("datetime")).orderBy(
        F.col("datetime").asc_nulls_first()
    )


def _per_month_number(purchases: DataFrame, ts: str, counted: str | None) -> DataFrame:
    return _count(purchases, F.month(ts).alias("_m"), counted=counted)


def _per_weekday_number(purchases: DataFrame, ts: str, counted: str | None) -> DataFrame:
    return _count(purchases, F.dayofweek(ts).alias("_d"), counted=counted)


def orders_per_month(purchases: DataFrame, ts: str = TS, counted: str | None = None) -> DataFrame:
    """Orders per month name, years pooled; January first, the NULL row first.

    ``counted`` names the column of order counts if the rows are counts per
    time, such as those of ``orders_per_date``.
    """
    return (
        _per_month_number(purchases, ts, counted)
        .orderBy(F.col("_m").asc_nulls_first())
        .select(month_name_of_number("_m").alias("month"), "num_orders")
    )


def orders_per_weekday(purchases: DataFrame, ts: str = TS, counted: str | None = None) -> DataFrame:
    """Orders per weekday name; Sunday first, the NULL row first. ``counted`` is that of ``orders_per_month``."""
    return (
        _per_weekday_number(purchases, ts, counted)
        .orderBy(F.col("_d").asc_nulls_first())
        .select(weekday_name_of_number("_d").alias("day"), "num_orders")
    )


def orders_per_hour_of_day(purchases: DataFrame, ts: str = TS) -> DataFrame:
    """Orders per hour 0..23 of the stored purchase time, dates pooled."""
    return _count(purchases, F.hour(ts).alias("hour")).orderBy(F.col("hour").asc_nulls_first())


def orders_per_weekday_hour(purchases: DataFrame, ts: str = TS) -> DataFrame:
    """Orders per (weekday name, hour), for a weekly heat map."""
    return (
        _count(purchases, F.dayofweek(ts).alias("_d"), F.hour(ts).alias("hour"))
        .orderBy(F.col("_d").asc_nulls_first(), F.col("hour").asc_nulls_first())
        .select(weekday_name_of_number("_d").alias("day"), "hour", "num_orders")
    )


def orders_per_year_month(purchases: DataFrame, ts: str = TS) -> DataFrame:
    """Orders per (year, month number), years kept apart, for a trend line."""
    return _count(purchases, F.year(ts).alias("year"), F.month(ts).alias("month")).orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def calendar_order(purchases: DataFrame, ts: str = TS) -> DataFrame:
    """Month and weekday counts in calendar order, with each name's position.

    ``grain`` is 'month' or 'weekday'; ``position`` is the name's calendar
    position (January and Sunday are 1), NULL for the NULL-time row.
    """
    dates = _count(purchases, F.to_date(ts).alias("date"))  # read once, folded to a row per date
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), F.month("date").alias("position")),
        F.struct(F.lit("weekday").alias("grain"), F.dayofweek("date").alias("position")),
    )
    counts = dates.select(F.inline(grains), "num_orders").groupBy("grain", "position").agg(F.sum("num_orders").alias("num_orders"))
    name = F.when(F.col("grain") == "month", month_name_of_number("position")).otherwise(weekday_name_of_number("position"))
    return counts.select("grain", name.alias("name"), "position", "num_orders").orderBy(
        F.col("grain").asc(), F.col("position").asc_nulls_first()
    )


# Reference SQL (DuckDB dialect). DuckDB numbers Sunday 0, so names come
# from strftime on the stored time.

ORDERS_PER_DATE_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS datetime, count(*) AS num_orders
FROM purchases GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

ORDERS_PER_MONTH_SQL = """
SELECT strftime(order_purchase_timestamp, '%B') AS month, count(*) AS num_orders
FROM purchases GROUP BY 1, month(order_purchase_timestamp)
ORDER BY month(order_purchase_timestamp) NULLS FIRST
"""

ORDERS_PER_WEEKDAY_SQL = """
SELECT strftime(order_purchase_timestamp, '%A') AS day, count(*) AS num_orders
FROM purchases GROUP BY 1, dayofweek(order_purchase_timestamp)
ORDER BY dayofweek(order_purchase_timestamp) NULLS FIRST
"""

ORDERS_PER_HOUR_OF_DAY_SQL = """
SELECT hour(order_purchase_timestamp)::INTEGER AS hour, count(*) AS num_orders
FROM purchases GROUP BY 1
"""

ORDERS_PER_WEEKDAY_HOUR_SQL = """
SELECT strftime(order_purchase_timestamp, '%A') AS day,
       hour(order_purchase_timestamp)::INTEGER AS hour, count(*) AS num_orders
FROM purchases GROUP BY 1, 2
"""

ORDERS_PER_YEAR_MONTH_SQL = """
SELECT year(order_purchase_timestamp)::INTEGER AS year,
       month(order_purchase_timestamp)::INTEGER AS month, count(*) AS num_orders
FROM purchases GROUP BY 1, 2
"""

CALENDAR_NAMES_SQL = """
SELECT *, strftime(order_purchase_timestamp, '%A') AS day,
          strftime(order_purchase_timestamp, '%B') AS month
FROM purchases
"""

CALENDAR_ORDER_SQL = """
SELECT 'month' AS grain, strftime(order_purchase_timestamp, '%B') AS name,
       month(order_purchase_timestamp)::INTEGER AS position, count(*) AS num_orders
FROM purchases GROUP BY 2, 3
UNION ALL
SELECT 'weekday', strftime(order_purchase_timestamp, '%A'),
       (dayofweek(order_purchase_timestamp) + 1)::INTEGER, count(*)
FROM purchases GROUP BY 2, 3
ORDER BY grain, position NULLS FIRST
"""

"""Elapsed-time helpers and the as-of clock.

Times are zone-free (TIMESTAMP_NTZ). Elapsed time is computed on wall-clock
microseconds since 1970-01-01 00:00:00, read field by field, so neither the
session time zone nor a daylight-saving change enters the arithmetic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.datetime(1970, 1, 1)


@dataclass(frozen=True)
class ReportDate:
    """An as-of time derived from the data, as wall-clock epoch microseconds
    (a one-value scalar subquery evaluated once inside the query using it)."""

    micros: Column


LATEST = "latest"
"""As-of choice of the jobs: the midnight after the latest purchase in the data."""

AsOf = dt.datetime | str | Column | ReportDate | None


def resolve_as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    """The as-of time for recency: the given one, or now, read once.

    Reading the clock once in the caller and passing it down as a literal
    keeps every bound and score of one run on the same clock.
    """
    if as_of is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    # Raw times are wall-clock times without a zone; a zone-aware as-of time
    # is taken at its own wall clock.
    return as_of.replace(tzinfo=None)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-free timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.unix_date(F.to_date(col)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), col)  # seconds with their fraction
    time_of_day = (
        F.hour(col).cast("long") * 3_600_000_000
        + F.minute(col).cast("long") * 60_000_000
        + (seconds * 1_000_000).cast("long")
    )
    return days * _MICROS_PER_DAY + time_of_day


def as_of_micros(as_of: AsOf) -> Column:
    """The as-of time as wall-clock epoch microseconds.

    A datetime, ISO text or None (now) becomes a literal; a report date keeps
    its subquery; a timestamp column is converted row by row.
    """
    if isinstance(as_of, ReportDate):
        return as_of.micros
    if isinstance(as_of, Column):
        return wall_clock_micros(as_of)
    delta = resolve_as_of(as_of) - _EPOCH
    return F.lit(delta // dt.timedelta(microseconds=1)).cast("long")


def report_date(purchases: DataFrame, ts: str = "order_purchase_timestamp") -> ReportDate:
    """The midnight after the latest purchase: the date a data extract reports on.

    The as-of time of a report is then fixed by its data, not by the wall
    clock, and the same data always gives the same recency.
    """
    midnight = F.date_add(F.to_date(F.max(ts)), 1).cast("timestamp_ntz")
    return ReportDate(purchases.agg(wall_clock_micros(midnight).alias("as_of")).scalar())


def read_report_date(purchases: DataFrame, ts: str = "order_purchase_timestamp") -> dt.datetime | None:
    """The midnight after the latest purchase, read once as a value.

    One aggregate over one column returns a single timestamp; queries built
    with it carry a literal instead of a subquery, which keeps their plans
    small. None when no purchase has a time.
    """
    latest = purchases.agg(F.max(ts).alias("latest")).first()["latest"]
    if latest is None:
        return None
    return dt.datetime.combine(latest.date() + dt.timedelta(days=1), dt.time())


def whole_days_between(start: Column | str, end_micros: Column) -> Column:
    """Whole 24-hour periods from ``start`` to the wall-clock epoch
    microseconds ``end_micros``, rounded down; NULL if start is NULL.

    23:00 to 01:00 the next day is 0 days, unlike a calendar-date difference.
    """
    micros = end_micros - wall_clock_micros(start)
    day = F.lit(_MICROS_PER_DAY)
    # Floor division that also rounds negative spans down.
    return ((micros - F.pmod(micros, day)) / day).cast("long")

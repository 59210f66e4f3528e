"""Calendar names and positions of purchase times.

Names are derived from the stored wall-clock time: the raw timestamps carry
no zone (TIMESTAMP_NTZ), so no session time zone shifts a purchase into
another day or month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; the list position is the month number.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# English weekday names, Sunday first; the list position matches Spark's
# dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = [
    "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
]


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name ('Sunday' ... 'Saturday'); NULL for NULL."""
    return F.date_format(ts, "EEEE")


def month_name(ts: Column | str) -> Column:
    """Full English month name ('January' ... 'December'); NULL for NULL."""
    return F.date_format(ts, "MMMM")


def _name_lookup(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def month_name_of_number(month: Column | str) -> Column:
    """Month number 1..12 to its name; anything else gives NULL."""
    return F.try_element_at(_name_lookup(MONTH_NAMES), F.col(month) if isinstance(month, str) else month)


def weekday_name_of_number(day: Column | str) -> Column:
    """Spark day-of-week number (1 = Sunday) to its name; else NULL."""
    return F.try_element_at(_name_lookup(WEEKDAY_NAMES), F.col(day) if isinstance(day, str) else day)


def _position_map(names: list[str]) -> Column:
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def month_position(name: Column | str) -> Column:
    """Calendar position of a month name, January = 1; unknown or NULL gives NULL."""
    col = F.col(name) if isinstance(name, str) else name
    return F.try_element_at(_position_map(MONTH_NAMES), col).cast("int")


def weekday_position(name: Column | str) -> Column:
    """Calendar position of a weekday name, Sunday = 1; unknown or NULL gives NULL."""
    col = F.col(name) if isinstance(name, str) else name
    return F.try_element_at(_position_map(WEEKDAY_NAMES), col).cast("int")

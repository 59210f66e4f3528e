"""Exact money arithmetic.

Summing doubles gives a result that depends on the order rows meet in, which
in Spark depends on partitioning. Amounts are therefore summed as decimals
with ten places, which is exact and order-free, and the total is turned back
into a double once, at the end. An amount that is not a number, or too large
for a decimal, counts as unknown, like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(28,10)"
TOTAL = "decimal(38,10)"


def exact(amount: Column | str) -> Column:
    """An amount as a decimal (NULL stays NULL)."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.when(~F.isnan(col.cast("double")), col).try_cast(AMOUNT)


def as_number(total: Column | str) -> Column:
    """A decimal total as a double."""
    col = F.col(total) if isinstance(total, str) else total
    return col.cast("double")


def line_amount(price: str = "price", freight: str = "freight_value") -> Column:
    """Price plus freight of one line; NULL if either is unknown."""
    return (exact(price) + exact(freight)).cast(AMOUNT)

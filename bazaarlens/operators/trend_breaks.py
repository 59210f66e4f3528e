"""Dates on which a state's daily order level changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.orders import ORDERED

EQUAL = 1e-6
"""Costs that differ by no more are equal."""


def level_runs(counts: np.ndarray, shortest: int, weight: float) -> list[int]:
    """Starts of the runs that a series is best split into.

    The cost of a split is the summed squared distance of all days from their
    run's mean, and per run a penalty of ``weight`` times the series's noise
    times the log of its length. Of equal costs the fewest runs win, then the
    earliest breaks. Solved from the end: the best split of each remainder.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    noise = (np.diff(counts) ** 2).mean() / 2
    penalty = weight * np.log(n) * noise
    centred = counts - counts.mean()  # keeps the sums of squares small
    total, squares = np.append(0, centred.cumsum()), np.append(0, (centred**2).cumsum())
    best, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        cost = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start) + penalty + best[ends]
        equal = np.flatnonzero(cost <= cost.min() + EQUAL)
        at = equal[np.argmin(runs[ends[equal]])]
        best[start], runs[start], following[start] = cost[at], runs[ends[at]] + 1, ends[at]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def order_trend_breaks(purchases: DataFrame, buyers: DataFrame, shortest: int = 28, weight: float = 3.0) -> DataFrame:
    """Runs of days with a steady order level per customer state: first_day, last_day, orders_per_day.

    Orders are counted per state and day first; a state's series then has a row
    per calendar day at most, whatever the number of orders.
    """
    states = buyers.select("customer_id", "customer_state").dropna().dropDuplicates(["customer_id"])
    orders = purchases.select("order_id", "customer_id", F.to_date(ORDERED).alias("day")).dropna().dropDuplicates(["order_id"])
    daily = orders.join(states, "customer_id").groupBy("customer_state", "day").agg(F.count("*").alias("n"))
    span = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()

    def split(series: pd.DataFrame) -> pd.DataFrame:
        first, last = series["first"].iloc[0], series["last"].iloc[0]
        days = pd.date_range(first, last)
        counts = np.zeros(len(days))
        counts[(pd.to_datetime(series["day"]) - pd.Timestamp(first)).dt.days] = series["n"]
        starts = level_runs(counts, shortest, weight)
        ends = [*starts[1:], len(days)]
        return pd.DataFrame(
            {
                "customer_state": series["customer_state"].iloc[0],
                "first_day": days[starts].date,
                "last_day": days[np.array(ends) - 1].date,
                "orders_per_day": [counts[a:b].mean() for a, b in zip(starts, ends)],
            }
        )

    series = daily.withColumn("span", span).select("customer_state", "day", "n", "span.*")
    return series.groupBy("customer_state").applyInPandas(split, "customer_state string, first_day date, last_day date, orders_per_day double")

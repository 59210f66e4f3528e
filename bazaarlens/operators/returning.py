"""How long people take to order again, and how many orders to expect from them."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.timing import as_of_micros, wall_clock_micros
from bazaarlens.operators.joins import DELIVERED
from bazaarlens.operators.orders import ORDERED
from bazaarlens.operators.ranking import top_k_per_group
from bazaarlens.plans.output import checkpoint_root

PERSON = "customer_unique_id"
DAY = 86_400_000_000
_log = logging.getLogger(__name__)


def _delivered_times(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Person, order and purchase time of every delivered order, copies left out."""
    orders = purchases.where((F.col("order_status") == DELIVERED) & F.col(ORDERED).isNotNull()).select("order_id", "customer_id", ORDERED)
    people = buyers.select("customer_id", PERSON).dropna().dropDuplicates(["customer_id"])
    return orders.dropDuplicates(["order_id"]).join(people, "customer_id").withColumn("micros", wall_clock_micros(ORDERED))


def time_to_next_order(purchases: DataFrame, buyers: DataFrame, as_of: str) -> DataFrame:
    """Per cohort (month of the first order) and waiting time in days, the share of people still waiting.

    People without a second order by ``as_of`` count as waiting until then and
    not beyond (the Kaplan-Meier estimate), so young cohorts are not taken for
    disloyal ones. Only each person's first two orders leave a task.
    """
    end = as_of_micros(as_of)
    orders = _delivered_times(purchases, buyers).where(F.col("micros") < end)
    two = top_k_per_group(orders, [PERSON], [F.col("micros"), F.col("order_id")], 2, "place")
    people = two.groupBy(PERSON).agg(F.min(ORDERED).alias("first"), F.min("micros").alias("start"), F.max("micros").alias("next"), F.count("*").alias("n"))
    again = F.col("n") == 2
    waited = F.floor((F.when(again, F.col("next")).otherwise(end) - F.col("start")) / DAY).cast("long")
    counts = people.groupBy(F.year("first").alias("year"), F.month("first").alias("month"), waited.alias("days")).agg(
        F.count("*").alias("people"), F.count_if(again).alias("returned")
    )
    cohort = Window.partitionBy("year", "month")  # a row per day at most
    steps = counts.withColumn("at_risk", F.sum("people").over(cohort.orderBy(F.desc("days")))).where("returned > 0")
    waiting = F.product(1 - F.col("returned") / F.col("at_risk")).over(cohort.orderBy("days"))
    return steps.select("year", "month", "days", "at_risk", "returned", waiting.alias("share_waiting"))


def _shape(above: np.ndarray, log_sum: float) -> float:
    """The gamma shape that is most likely for a given rate, by halving.

    ``above[j]`` people ordered more than j times again; ``log_sum`` is the sum of ln(1 + t / a).
    """
    steps = np.arange(len(above))
    low, high = -40.0, 40.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (above / (np.exp(middle) + steps)).sum() > log_sum else (low, middle)
    return float(np.exp(low))


def fit_order_rates(people: DataFrame, points: int = 12, passes: int = 11) -> tuple[float, float] | None:
    """Shape and rate of the gamma distribution of people's daily order rates, by maximum likelihood.

    ``people`` has x, orders after the first, and t, days since the first. For
    a given rate the best shape follows from how many people have each x, which
    is a short table. Each pass over the people tries several rates at once and
    closes in on where the likelihood stops rising. None if it rises without
    end: then all people share one rate as far as the data can tell.
    """
    total = people.agg(F.sum("x").alias("x"), F.sum("t").alias("t"), F.count("*").alias("n")).first()
    if not total.x:
        return None
    expected = F.col("t") * (total.x / total.t)
    if people.agg(F.sum(F.pow(F.col("x") - expected, 2) - F.col("x"))).first()[0] <= 0:
        return None
    counts = {r.x: r.n for r in people.groupBy("x").agg(F.count("*").alias("n")).collect()}
    uses = np.zeros(max(counts) + 1)
    uses[list(counts)] = list(counts.values())
    above = uses[::-1].cumsum()[::-1][1:]
    mean = total.t / total.n
    low, high = np.log(mean) - 12, np.log(mean) + 18
    for _ in range(passes):
        rates = np.exp(np.linspace(low, high, points))
        sums = []
        for a in rates.tolist():
            sums += [F.sum(F.log1p(F.col("t") / a)), F.sum(F.col("t") / (a + F.col("t"))), F.sum(F.col("x") * a / (a + F.col("t")))]
        found = np.array(people.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first(), float).reshape(-1, 3)
        rising = [_shape(above, log_sum) * share > orders for log_sum, share, orders in found]
        last = max((i for i, up in enumerate(rising) if up), default=0)
        low, high = np.log(rates[last]), np.log(rates[min(last + 1, points - 1)])
    a = float(np.exp((low + high) / 2))
    return _shape(above, float(people.agg(F.sum(F.log1p(F.col("t") / a))).first()[0])), a


def expected_orders(purchases: DataFrame, buyers: DataFrame, cutoff: str, days: int = 90) -> DataFrame:
    """Per person with an order before ``cutoff``, the orders to expect in the next ``days`` and those that came.

    People order at constant rates of their own, which follow a gamma
    distribution fitted on what was known at the cutoff. The totals of expected
    and actual orders are logged.
    """
    checkpoint_root(purchases.sparkSession)
    end, micros = as_of_micros(cutoff), F.col("micros")
    past = micros < end
    people = _delivered_times(purchases, buyers).groupBy(PERSON).agg(
        F.count_if(past).alias("past_orders"),
        ((end - F.min("micros")) / DAY).alias("t"),
        F.count_if(~past & (micros < end + days * DAY)).alias("actual_orders"),
    )
    people = people.where("past_orders > 0").withColumn("x", F.col("past_orders") - 1).checkpoint()
    fitted = fit_order_rates(people)
    if fitted:
        shape, rate = fitted
        expected = days * (shape + F.col("x")) / (rate + F.col("t"))
    else:
        total = people.agg(F.coalesce(F.sum("x") / F.sum("t"), F.lit(0.0))).first()[0]
        expected = F.lit(days * float(total))
    result = people.select(PERSON, "past_orders", expected.alias("expected_orders"), "actual_orders")
    totals = order_forecast_totals(result).first()
    _log.info("expected %s orders of %s people, got %s", totals.expected_orders, totals.people, totals.actual_orders)
    return result


def order_forecast_totals(forecast: DataFrame) -> DataFrame:
    """People, expected and actual orders in total, to judge a forecast by."""
    return forecast.agg(
        F.count("*").alias("people"),
        F.coalesce(F.sum("expected_orders"), F.lit(0.0)).alias("expected_orders"),
        F.coalesce(F.sum("actual_orders"), F.lit(0)).alias("actual_orders"),
    )


# Reference SQL (DuckDB dialect), as of 2021-10-01.

TIME_TO_NEXT_ORDER_SQL = """
WITH orders AS (
  SELECT DISTINCT p.order_id, b.customer_unique_id AS person, p.order_purchase_timestamp AS t
  FROM purchases p JOIN buyers b USING (customer_id)
  WHERE p.order_status = 'delivered' AND p.order_purchase_timestamp < TIMESTAMP '2021-10-01' AND b.customer_unique_id IS NOT NULL
),
people AS (SELECT person, list_sort(list(t)) AS times FROM orders GROUP BY person),
waits AS (
  SELECT year(times[1])::INT AS year, month(times[1])::INT AS month, len(times) > 1 AS again,
         (epoch_us(coalesce(times[2], TIMESTAMP '2021-10-01')) - epoch_us(times[1])) // 86400000000 AS days
  FROM people
),
steps AS (
  SELECT e.year, e.month, e.days,
         (SELECT count(*) FROM waits w WHERE w.year = e.year AND w.month = e.month AND w.days >= e.days) AS at_risk, count(*) AS returned
  FROM waits e WHERE e.again GROUP BY ALL
)
SELECT year, month, days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY year, month ORDER BY days) AS share_waiting
FROM steps
"""

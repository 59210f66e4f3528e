"""Regional summaries: customers and people per state, coordinate centres and
map layers.

State and city text is compared exactly, so case, accents and padding make
different groups. Centres are plain means of every coordinate sample, repeats
and outliers included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.money import as_number, line_amount
from bazaarlens.operators.joins import DELIVERED, delivered_orders

LAT, LNG = "geolocation_lat", "geolocation_lng"


def customers_per_state(buyers: DataFrame, include_ids: bool = True) -> DataFrame:
    """Buyer records per state; optionally the sorted list of their ids.

    ``num_customers`` counts rows with a customer id, so repeated rows and
    several records of one person all count. The id list of a state holds
    every one of those ids and grows with the state; leave it out
    (``include_ids=False``) when only counts are needed, or use
    ``state_customer_ids`` for a long table that stays distributed.
    """
    aggs = [F.count("customer_id").alias("num_customers")]
    if include_ids:
        aggs.append(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return buyers.groupBy("customer_state").agg(*aggs)


def state_customer_ids(buyers: DataFrame) -> DataFrame:
    """(customer_state, customer_id) pairs, one per buyer row with an id."""
    return buyers.where(F.col("customer_id").isNotNull()).select("customer_state", "customer_id")


def persons_per_state(buyers: DataFrame) -> DataFrame:
    """Exact distinct people per state; a state whose rows lack a person shows 0."""
    return buyers.groupBy("customer_state").agg(
        F.countDistinct("customer_unique_id").alias("num_persons")
    )


def persons_per_state_approx(buyers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct people per state estimated with HyperLogLog++.

    Each state keeps a fixed-size sketch whatever its size, so the hot state
    costs no more memory than a small one. ``rsd`` is the target relative
    standard deviation.
    """
    return buyers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_persons")
    )


def _centres(geo_points: DataFrame, *keys: str) -> DataFrame:
    return geo_points.groupBy(*keys).agg(F.avg(LAT).alias(LAT), F.avg(LNG).alias(LNG))


def state_centroids(geo_points: DataFrame) -> DataFrame:
    """Mean latitude and longitude of every state's samples."""
    return _centres(geo_points, "geolocation_state")


def city_centroids(geo_points: DataFrame) -> DataFrame:
    """Mean coordinates per city name; namesakes in different states merge."""
    return _centres(geo_points, "geolocation_city")


def city_centroids_by_state(geo_points: DataFrame) -> DataFrame:
    """Mean coordinates per (state, city), so namesake cities stay apart."""
    return _centres(geo_points, "geolocation_state", "geolocation_city")


def state_bubble_layer(buyers: DataFrame, geo_points: DataFrame) -> DataFrame:
    """Each customer state with its count, centre, bubble radius and label.

    A state without coordinate samples, and the NULL state, keep NULL
    coordinates. The centres table has one row per state, so the left join
    never multiplies rows.
    """
    counts = customers_per_state(buyers, include_ids=False)
    centres = state_centroids(geo_points).withColumnRenamed("geolocation_state", "customer_state")
    return counts.join(centres, "customer_state", "left").select(
        "customer_state",
        "num_customers",
        LAT,
        LNG,
        (F.col("num_customers") * 10).alias("radius"),
        F.concat(
            F.col("customer_state"),
            F.lit(": "),
            F.col("num_customers").cast("string"),
            F.lit(" customers"),
        ).alias("label"),
    )


def state_spend_summary(
    purchases: DataFrame,
    purchase_lines: DataFrame,
    buyers: DataFrame,
    geo_points: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """Delivered orders, people and spend per customer state, with its centre.

    Lines are summed per order first (exact amounts; a line with a NULL price
    or freight adds nothing), then each (order, buyer record) combination
    carries its order's total, as the three-way join would.
    """
    per_order = purchase_lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("amount")
    )
    orders = delivered_orders(purchases, status).select("order_id", "customer_id")
    records = buyers.select("customer_id", "customer_unique_id", "customer_state")
    # Two levels, (state, person) then state, count people exactly without
    # the row duplication a distinct count next to other aggregates needs.
    per_person = (
        orders.join(per_order, "order_id", "left")
        .join(records, "customer_id")
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    summary = per_person.groupBy("customer_state").agg(
        F.sum("n").alias("delivered_orders"),
        F.count("customer_unique_id").alias("num_persons"),
        as_number(F.sum("amount")).alias("spend"),
    )
    centres = state_centroids(geo_points).withColumnRenamed("geolocation_state", "customer_state")
    return summary.join(centres, "customer_state", "left").select(
        "customer_state", "delivered_orders", "num_persons", "spend", LAT, LNG
    )


def persons_in_several_states(buyers: DataFrame) -> DataFrame:
    """People whose buyer records lie in more than one state: how many
    records and states they have, and the sorted list of those states.

    A person counts in every state of ``persons_per_state`` and
    ``tier_by_state``; this table sizes that double counting. Records with a
    NULL state are counted as records but name no state. The state list is
    bounded by the number of states, whatever the person's record count.
    """
    per_state = (
        buyers.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id", "customer_state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_state.groupBy("customer_unique_id")
        .agg(
            F.sum("n").alias("num_records"),
            F.count("customer_state").alias("num_states"),
            F.sort_array(F.collect_list("customer_state")).alias("states"),
        )
        .where(F.col("num_states") > 1)
    )


# Reference SQL (DuckDB dialect).

CUSTOMERS_PER_STATE_SQL = """
SELECT customer_state, count(customer_id) AS num_customers,
       list_sort(list(customer_id) FILTER (WHERE customer_id IS NOT NULL)) AS customer_ids
FROM buyers GROUP BY customer_state
"""

PERSONS_PER_STATE_SQL = """
SELECT customer_state, count(DISTINCT customer_unique_id) AS num_persons
FROM buyers GROUP BY customer_state
"""

STATE_CUSTOMER_IDS_SQL = "SELECT customer_state, customer_id FROM buyers WHERE customer_id IS NOT NULL"

STATE_CENTROIDS_SQL = """
SELECT geolocation_state, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM geo_points GROUP BY geolocation_state
"""

CITY_CENTROIDS_SQL = """
SELECT geolocation_city, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM geo_points GROUP BY geolocation_city
"""

CITY_CENTROIDS_BY_STATE_SQL = """
SELECT geolocation_state, geolocation_city, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM geo_points GROUP BY geolocation_state, geolocation_city
"""

STATE_BUBBLE_LAYER_SQL = """
WITH counts AS (
  SELECT customer_state, count(customer_id) AS num_customers
  FROM buyers GROUP BY customer_state
), centres AS (
  SELECT geolocation_state, avg(geolocation_lat) AS geolocation_lat,
         avg(geolocation_lng) AS geolocation_lng
  FROM geo_points GROUP BY geolocation_state
)
SELECT c.customer_state, c.num_customers, g.geolocation_lat, g.geolocation_lng,
       10 * c.num_customers AS radius,
       c.customer_state || ': ' || c.num_customers::VARCHAR || ' customers' AS label
FROM counts c LEFT JOIN centres g ON g.geolocation_state = c.customer_state
"""

STATE_SPEND_SUMMARY_SQL = """
WITH delivered AS (
  SELECT o.order_id, b.customer_unique_id, b.customer_state
  FROM purchases o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
), item_spend AS (
  SELECT d.customer_state,
         sum(round(l.price * 100)::BIGINT + round(l.freight_value * 100)::BIGINT) AS cents
  FROM delivered d JOIN purchase_lines l ON l.order_id = d.order_id
  GROUP BY d.customer_state
), per_state AS (
  SELECT customer_state, count(*) AS delivered_orders,
         count(DISTINCT customer_unique_id) AS num_persons
  FROM delivered GROUP BY customer_state
), centres AS (
  SELECT geolocation_state, avg(geolocation_lat) AS geolocation_lat,
         avg(geolocation_lng) AS geolocation_lng
  FROM geo_points GROUP BY geolocation_state
)
SELECT p.customer_state, p.delivered_orders, p.num_persons,
       s.cents::DOUBLE / 100.0 AS spend, g.geolocation_lat, g.geolocation_lng
FROM per_state p
LEFT JOIN item_spend s ON s.customer_state IS NOT DISTINCT FROM p.customer_state
LEFT JOIN centres g ON g.geolocation_state = p.customer_state
"""

PERSONS_IN_SEVERAL_STATES_SQL = """
WITH per_state AS (
  SELECT customer_unique_id, customer_state, count(*) AS n
  FROM buyers WHERE customer_unique_id IS NOT NULL
  GROUP BY customer_unique_id, customer_state
)
SELECT customer_unique_id, sum(n)::BIGINT AS num_records, count(customer_state) AS num_states,
       list_sort(list(customer_state) FILTER (WHERE customer_state IS NOT NULL)) AS states
FROM per_state GROUP BY customer_unique_id
HAVING count(customer_state) > 1
"""

"""Recency, frequency and monetary (RFM) segmentation of people.

A *person* is a ``customer_unique_id``; one person may own several buyer
records (``customer_id``). Only orders whose status is exactly the delivered
status count.

Plan. The three per-person metrics are built in one aggregation, not as
three joins of orders to buyers joined again afterwards:

1. lines are summed per order (exact amounts, line count) - one shuffle on
   ``order_id`` with map-side partial sums, none if lines are bucketed by it;
2. delivered orders meet the per-order totals on ``order_id`` (left join, so
   orders without lines still count for frequency and recency), then their
   buyer records on ``customer_id``;
3. one ``groupBy`` on the person gives frequency, last purchase, spend and
   the number of lines, with partial aggregation folding the hot person.

Scores need the minimum and maximum of each metric over all scored people.
The six bounds come from one global aggregate (a single row) read through a
scalar subquery, so no window without a partition key ever pulls all people
into one task; Spark reuses the shuffles of the person table for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.money import as_number, line_amount
from bazaarlens.functions.timing import (
    AsOf,
    ReportDate,
    as_of_micros,
    wall_clock_micros,
    whole_days_between,
)
from bazaarlens.operators.joins import DELIVERED, delivered_orders

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"
METRICS = ("recency", "frequency", "spend")

# Tier names by tier number, best tier first.
SEGMENT_NAMES = {
    5: "Top Customers",
    4: "High Value Customer",
    3: "Medium Customer",
    2: "Low Value Customer",
    1: "Lost Customer",
}


@dataclass(frozen=True)
class RfmParams:
    """Scales, weights and cut points of the RFM score, with the project's defaults.

    ``recency_scale`` is 200 while the others are 100, so recency alone can
    reach 0.05 * 0.45 * 200 = 4.5 and the latest buyer always lands in tier 5.
    ``cut_points`` are inclusive upper edges of tiers 1 to 4; anything above
    the last is tier 5. ``null_tier`` is the tier of a NULL or NaN score
    (``None`` leaves it NULL).
    """

    status: str = DELIVERED
    recency_scale: float = 200.0
    frequency_scale: float = 100.0
    monetary_scale: float = 100.0
    recency_weight: float = 0.45
    frequency_weight: float = 0.30
    monetary_weight: float = 0.25
    score_factor: float = 0.05
    cut_points: tuple[float, float, float, float] = (1.2, 2.5, 3.5, 4.2)
    null_tier: int | None = 5


DEFAULT = RfmParams()


# --- per-person metrics -----------------------------------------------------

def _order_line_totals(purchase_lines: DataFrame) -> DataFrame:
    """Per order: total of price + freight (NULL if no line adds) and line count."""
    return purchase_lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("_amount"),
        F.count(F.lit(1)).alias("_lines"),
    )


def _delivered_with_people(purchases: DataFrame, buyers: DataFrame, status: str) -> DataFrame:
    orders = delivered_orders(purchases, status).select("order_id", "customer_id", TS)
    people = buyers.select("customer_id", PERSON)
    return orders.join(people, "customer_id")


def customer_frequency(purchases: DataFrame, buyers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders per person (NULL person as one row), most first."""
    return (
        _delivered_with_people(purchases, buyers, status)
        .groupBy(PERSON)
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col(PERSON).asc_nulls_last())
    )


def customer_last_purchase(
    purchases: DataFrame, buyers: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Latest delivered purchase time per person, latest first."""
    return (
        _delivered_with_people(purchases, buyers, status)
        .groupBy(PERSON)
        .agg(F.max(TS).alias("last_purchase_time"))
        .orderBy(F.col("last_purchase_time").desc_nulls_last(), F.col(PERSON).asc_nulls_last())
    )


def customer_spend(
    purchases: DataFrame, purchase_lines: DataFrame, buyers: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Price plus freight over items of delivered orders per person, highest first.

    People whose delivered orders have no lines are absent; spend is NULL when
    every line has a NULL price or freight.
    """
    orders = delivered_orders(purchases, status).select("order_id", "customer_id")
    return (
        orders.join(_order_line_totals(purchase_lines), "order_id")
        .join(buyers.select("customer_id", PERSON), "customer_id")
        .groupBy(PERSON)
        .agg(as_number(F.sum("_amount")).alias("spend"))
        .orderBy(F.col("spend").desc_nulls_last(), F.col(PERSON).asc_nulls_last())
    )


def person_metrics(
    purchases: DataFrame, purchase_lines: DataFrame, buyers: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Per non-NULL person with at least one line on a delivered order:
    frequency, last purchase time and spend, in one aggregation."""
    orders = delivered_orders(purchases, status).select("order_id", "customer_id", TS)
    people = buyers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull())
    # Orders meet their line totals on order_id first: the totals come out of
    # an aggregation already partitioned by order_id, and tables bucketed by
    # order_id need no shuffle at all for this join.
    return (
        orders.join(_order_line_totals(purchase_lines), "order_id", "left")
        .join(people, "customer_id")
        .groupBy(PERSON)
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.max(TS).alias("last_purchase_time"),
            as_number(F.sum("_amount")).alias("spend"),
            F.sum("_lines").alias("_lines"),
        )
        .where(F.col("_lines") > 0)
        .drop("_lines")
    )


def rfm_table(
    purchases: DataFrame,
    purchase_lines: DataFrame,
    buyers: DataFrame,
    as_of: AsOf = None,
    status: str = DELIVERED,
) -> DataFrame:
    """One row per scored person: recency in whole days before ``as_of``,
    spend and delivered-order frequency. ``as_of`` defaults to now, read once."""
    as_of_col = as_of_micros(as_of)
    return person_metrics(purchases, purchase_lines, buyers, status).select(
        PERSON,
        whole_days_between("last_purchase_time", as_of_col).alias("recency"),
        "spend",
        "frequency",
    )


# --- bounds and scores ------------------------------------------------------

def _bounds_row(rfm: DataFrame) -> DataFrame:
    aggs = []
    for m in METRICS:
        aggs += [
            F.min(F.col(m).cast("double")).alias(f"{m}_min"),
            F.max(F.col(m).cast("double")).alias(f"{m}_max"),
        ]
    return rfm.agg(*aggs)


def metric_bounds(rfm: DataFrame) -> DataFrame:
    """Three rows (recency, frequency, spend) with ``min_val`` and ``max_val``."""
    row = _bounds_row(rfm)
    stacked = ", ".join(f"'{m}', {m}_min, {m}_max" for m in METRICS)
    return row.selectExpr(f"stack({len(METRICS)}, {stacked}) AS (metric, min_val, max_val)")


def _bounds(rfm: DataFrame) -> Column:
    """The six bounds as one struct-valued scalar subquery."""
    row = _bounds_row(rfm)
    return row.select(F.struct(*row.columns).alias("b")).scalar()


def _scaled(value: Column, lo: Column, hi: Column, scale: float, reverse: bool) -> Column:
    span = hi - lo
    if reverse:
        scaled = F.lit(scale) * (F.lit(1.0) - (value - lo) / span)
    else:
        scaled = F.lit(scale) * (value - lo) / span
    # A constant metric scores 0; NULL stays NULL.
    return F.when(value.isNull(), F.lit(None).cast("double")).when(span == 0, F.lit(0.0)).otherwise(scaled)


def _score_columns(params: RfmParams) -> dict[str, Column]:
    b = F.col("_bounds")
    return {
        "recency_score": _scaled(
            F.col("recency").cast("double"), b["recency_min"], b["recency_max"],
            params.recency_scale, reverse=True,
        ),
        "frequency_score": _scaled(
            F.col("frequency").cast("double"), b["frequency_min"], b["frequency_max"],
            params.frequency_scale, reverse=False,
        ),
        "monetary_score": _scaled(
            F.col("spend"), b["spend_min"], b["spend_max"], params.monetary_scale, reverse=False
        ),
    }


def with_scores(rfm: DataFrame, params: RfmParams = DEFAULT) -> DataFrame:
    """Adds ``recency_score`` (reversed, 0..recency_scale), ``frequency_score``
    and ``monetary_score`` (0..scale) against the bounds over ``rfm``.

    The bounds subquery is bound to one column first, so the plan holds it
    once rather than once per use.
    """
    with_bounds = rfm.withColumn("_bounds", _bounds(rfm))
    scores = _score_columns(params)
    return with_bounds.select(*rfm.columns, *[col.alias(name) for name, col in scores.items()])


def weighted_score(params: RfmParams = DEFAULT) -> Column:
    """factor * (wR * R + wF * F + wM * M): a weighted sum; NULL if any score is NULL."""
    return F.lit(params.score_factor) * (
        F.lit(params.recency_weight) * F.col("recency_score")
        + F.lit(params.frequency_weight) * F.col("frequency_score")
        + F.lit(params.monetary_weight) * F.col("monetary_score")
    )


def tier_of(score: Column, params: RfmParams = DEFAULT) -> Column:
    """Tier 1..5 by inclusive upper cut points; NULL or NaN gives ``null_tier``."""
    c1, c2, c3, c4 = params.cut_points
    valid = score.isNotNull() & ~F.isnan(score)
    tier = (
        F.when(score <= c1, 1)
        .when(score <= c2, 2)
        .when(score <= c3, 3)
        .when(score <= c4, 4)
        .otherwise(5)
    )
    null_tier = F.lit(params.null_tier) if params.null_tier is not None else F.lit(None)
    return F.when(valid, tier).otherwise(null_tier).cast("int")


def segment_name(tier: Column) -> Column:
    """The fixed name of a tier (5 'Top Customers' ... 1 'Lost Customer')."""
    lookup = F.create_map(*[x for t, n in SEGMENT_NAMES.items() for x in (F.lit(t), F.lit(n))])
    return F.try_element_at(lookup, tier)


def scored_people(
    purchases: DataFrame,
    purchase_lines: DataFrame,
    buyers: DataFrame,
    as_of: AsOf = None,
    params: RfmParams = DEFAULT,
) -> DataFrame:
    """Every scored person with metrics, the three scores, weighted score,
    tier (``rfm_final_score``) and segment name, from one clock reading."""
    rfm = rfm_table(purchases, purchase_lines, buyers, as_of, params.status)
    # One projection per derived column, each reading the column before it,
    # so no score expression is copied into the next (which would inflate the
    # generated code several times over).
    scored = with_scores(rfm, params).select("*", weighted_score(params).alias("rfm_score"))
    tiered = scored.select("*", tier_of(F.col("rfm_score"), params).alias("rfm_final_score"))
    return tiered.select("*", segment_name(F.col("rfm_final_score")).alias("segment"))


def rfm_profile(
    purchases: DataFrame,
    purchase_lines: DataFrame,
    buyers: DataFrame,
    as_of: AsOf = None,
    params: RfmParams = DEFAULT,
) -> DataFrame:
    """The per-person marketing table, in its published column order."""
    return scored_people(purchases, purchase_lines, buyers, as_of, params).select(
        PERSON, "recency", "frequency", "spend", "recency_score", "frequency_score",
        "monetary_score", "rfm_score", "rfm_final_score", "segment",
    )


def segment_sizes(scored: DataFrame) -> DataFrame:
    """People per tier; empty tiers are absent."""
    return scored.groupBy(F.col("rfm_final_score").alias("cluster")).agg(
        F.count(F.lit(1)).alias("num_customers")
    )


def segment_shares(scored: DataFrame) -> DataFrame:
    """Each non-empty tier's name, size and percentage of all scored people.

    The total comes from a window over the tier rows, at most six of them.
    """
    sizes = segment_sizes(scored)
    total = F.sum("num_customers").over(Window.partitionBy())
    return sizes.select(
        F.col("cluster"),
        segment_name(F.col("cluster")).alias("segment"),
        "num_customers",
        (F.lit(100.0) * F.col("num_customers") / total).alias("share_pct"),
    ).orderBy(F.col("cluster").desc_nulls_last())


def tier_by_state(scored: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct scored people per (customer state, tier).

    A person counts in every state where one of their records lies; the
    (person, state) pairs are made distinct before they meet the tiers.
    """
    homes = buyers.select(PERSON, "customer_state").where(F.col(PERSON).isNotNull()).distinct()
    tiers = scored.select(PERSON, F.col("rfm_final_score").alias("cluster"))
    return (
        homes.join(tiers, PERSON)
        .groupBy("customer_state", "cluster")
        .agg(F.count(F.lit(1)).alias("num_customers"))
    )


def late_delivery_by_tier(
    scored: DataFrame, purchases: DataFrame, buyers: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Per tier, delivered orders with a delivery time and those that arrived
    on a later day than promised (count and percent).

    Orders are folded per person before they meet the tiers. A tier whose
    orders all lack a delivery time has ``late_pct`` NULL.
    """
    arrived = F.to_date("order_delivered_customer_date")
    per_person = (
        delivered_orders(purchases, status)
        .join(buyers.select("customer_id", PERSON), "customer_id")
        .groupBy(PERSON)
        .agg(
            F.count(arrived).alias("num_orders"),
            F.count_if(arrived > F.to_date("order_estimated_delivery_date")).alias("late_orders"),
        )
    )
    return (
        scored.select(PERSON, F.col("rfm_final_score").cast("int").alias("cluster"))
        .join(per_person, PERSON, "left")
        .groupBy("cluster")
        .agg(
            F.coalesce(F.sum("num_orders"), F.lit(0)).alias("num_orders"),
            F.coalesce(F.sum("late_orders"), F.lit(0)).alias("late_orders"),
        )
        .withColumn("late_pct", F.try_divide(F.lit(100.0) * F.col("late_orders"), F.col("num_orders").cast("double")))
    )


def spend_quantiles_by_tier(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact tier sizes and approximate spend quartiles per tier.

    ``percentile_approx`` keeps a bounded summary per tier and returns values
    that occur in the data, with rank error at most n / ``accuracy``.
    """
    q = F.percentile_approx("spend", [0.25, 0.5, 0.75], accuracy)
    return (
        scored.groupBy(F.col("rfm_final_score").alias("cluster"))
        .agg(F.count(F.lit(1)).alias("num_customers"), q.alias("_q"))
        .select(
            "cluster",
            "num_customers",
            F.col("_q")[0].alias("spend_p25"),
            F.col("_q")[1].alias("spend_p50"),
            F.col("_q")[2].alias("spend_p75"),
        )
    )


def tier_transitions(
    purchases: DataFrame,
    purchase_lines: DataFrame,
    buyers: DataFrame,
    before: AsOf,
    after: AsOf,
    params: RfmParams = DEFAULT,
) -> DataFrame:
    """People per (tier at ``before``, tier at ``after``).

    Each side scores people as of its own time over the orders placed
    before that time (orders without a purchase time belong to neither), as
    a report run on that date would have. ``from_tier`` is NULL for people
    not yet scored at ``before``.
    """

    def tiers(as_of: Column, name: str) -> DataFrame:
        orders = purchases.where(wall_clock_micros(TS) < as_of)
        scored = scored_people(orders, purchase_lines, buyers, ReportDate(as_of), params)
        return scored.select(PERSON, F.col("rfm_final_score").alias(name))

    moved = tiers(as_of_micros(after), "to_tier").join(
        tiers(as_of_micros(before), "from_tier"), PERSON, "full_outer"
    )
    return moved.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("num_customers"))


def orders_without_items(purchases: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Orders with no line at all, one row per distinct order id."""
    with_lines = purchase_lines.select("order_id")
    return (
        purchases.join(with_lines, "order_id", "left_anti")
        .select("order_id", "customer_id", "order_status", TS)
        .dropDuplicates(["order_id"])
    )


# Reference SQL (DuckDB dialect), for as_of 2021-10-01 00:00:00.

def rfm_chain_sql(as_of: str, orders: str = "purchases", suffix: str = "") -> str:
    """DuckDB common table expressions scoring people as of ``as_of`` (text
    timestamp) over the order rows ``orders`` (a table or subquery); each name
    carries ``suffix`` so two chains can share one query."""
    s = suffix
    return f"""delivered{s} AS (
  SELECT o.order_id, o.order_purchase_timestamp, b.customer_unique_id
  FROM {orders} o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
), freq{s} AS (
  SELECT customer_unique_id, count(*) AS frequency,
         max(order_purchase_timestamp) AS last_purchase_time
  FROM delivered{s} GROUP BY customer_unique_id
), spend{s} AS (
  SELECT d.customer_unique_id,
         sum(round(l.price * 100)::BIGINT + round(l.freight_value * 100)::BIGINT)::DOUBLE
             / 100.0 AS spend
  FROM delivered{s} d JOIN purchase_lines l ON l.order_id = d.order_id
  GROUP BY d.customer_unique_id
), rfm{s} AS (
  SELECT f.customer_unique_id,
         floor((epoch_us(TIMESTAMP '{as_of}')
                - epoch_us(f.last_purchase_time)) / 86400000000.0)::BIGINT AS recency,
         sp.spend, f.frequency
  FROM freq{s} f JOIN spend{s} sp ON sp.customer_unique_id = f.customer_unique_id
), b{s} AS (
  SELECT min(recency)::DOUBLE AS rmin, max(recency)::DOUBLE AS rmax,
         min(frequency)::DOUBLE AS fmin, max(frequency)::DOUBLE AS fmax,
         min(spend) AS mmin, max(spend) AS mmax
  FROM rfm{s}
), scored{s} AS (
  SELECT rfm{s}.*,
         CASE WHEN recency IS NULL THEN NULL WHEN rmax = rmin THEN 0.0
              ELSE 200.0 * (1.0 - (recency::DOUBLE - rmin) / (rmax - rmin)) END AS recency_score,
         CASE WHEN frequency IS NULL THEN NULL WHEN fmax = fmin THEN 0.0
              ELSE 100.0 * (frequency::DOUBLE - fmin) / (fmax - fmin) END AS frequency_score,
         CASE WHEN spend IS NULL THEN NULL WHEN mmax = mmin THEN 0.0
              ELSE 100.0 * (spend - mmin) / (mmax - mmin) END AS monetary_score
  FROM rfm{s}, b{s}
), weighted{s} AS (
  SELECT *, 0.05::DOUBLE * (0.45::DOUBLE * recency_score + 0.30::DOUBLE * frequency_score
                            + 0.25::DOUBLE * monetary_score) AS rfm_score
  FROM scored{s}
), tiered{s} AS (
  SELECT *, (CASE WHEN rfm_score IS NULL OR isnan(rfm_score) THEN 5
                  WHEN rfm_score <= 1.2 THEN 1 WHEN rfm_score <= 2.5 THEN 2
                  WHEN rfm_score <= 3.5 THEN 3 WHEN rfm_score <= 4.2 THEN 4
                  ELSE 5 END)::INTEGER AS rfm_final_score
  FROM weighted{s}
), named{s} AS (
  SELECT *, CASE rfm_final_score WHEN 5 THEN 'Top Customers'
                 WHEN 4 THEN 'High Value Customer' WHEN 3 THEN 'Medium Customer'
                 WHEN 2 THEN 'Low Value Customer' WHEN 1 THEN 'Lost Customer' END AS segment
  FROM tiered{s}
)"""


RFM_SCORES_CTE_SQL = "\nWITH " + rfm_chain_sql("2021-10-01 00:00:00") + "\n"

_WINDOW_START = "2021-07-03 00:00:00"
_WINDOW_END = "2021-10-01 00:00:00"

RFM_TIER_TRANSITIONS_SQL = (
    "WITH "
    + rfm_chain_sql(
        _WINDOW_START,
        f"(SELECT * FROM purchases WHERE order_purchase_timestamp < TIMESTAMP '{_WINDOW_START}')",
        "_before",
    )
    + ",\n"
    + rfm_chain_sql(
        _WINDOW_END,
        f"(SELECT * FROM purchases WHERE order_purchase_timestamp < TIMESTAMP '{_WINDOW_END}')",
        "_after",
    )
    + """
SELECT p.rfm_final_score AS from_tier, n.rfm_final_score AS to_tier, count(*) AS num_customers
FROM tiered_after n FULL OUTER JOIN tiered_before p ON p.customer_unique_id = n.customer_unique_id
GROUP BY 1, 2
"""
)

CUSTOMER_FREQUENCY_SQL = """
SELECT b.customer_unique_id, count(*) AS frequency
FROM purchases o JOIN buyers b ON b.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY b.customer_unique_id ORDER BY frequency DESC
"""

CUSTOMER_LAST_PURCHASE_SQL = """
SELECT b.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase_time
FROM purchases o JOIN buyers b ON b.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY b.customer_unique_id ORDER BY last_purchase_time DESC
"""

CUSTOMER_SPEND_SQL = """
SELECT b.customer_unique_id,
       sum(round(l.price * 100)::BIGINT + round(l.freight_value * 100)::BIGINT)::DOUBLE / 100.0
           AS spend
FROM purchases o
JOIN purchase_lines l ON l.order_id = o.order_id
JOIN buyers b ON b.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY b.customer_unique_id ORDER BY spend DESC
"""

RFM_TABLE_SQL = RFM_SCORES_CTE_SQL + "SELECT customer_unique_id, recency, spend, frequency FROM rfm"

METRIC_BOUNDS_SQL = RFM_SCORES_CTE_SQL + """
SELECT 'recency' AS metric, rmin AS min_val, rmax AS max_val FROM b
UNION ALL SELECT 'frequency', fmin, fmax FROM b
UNION ALL SELECT 'spend', mmin, mmax FROM b
"""

MINMAX_SCORE_SQL = RFM_SCORES_CTE_SQL + "SELECT customer_unique_id, frequency_score, monetary_score FROM scored"

MINMAX_SCORE_REVERSED_SQL = RFM_SCORES_CTE_SQL + "SELECT customer_unique_id, recency_score FROM scored"

RFM_WEIGHTED_SCORE_SQL = RFM_SCORES_CTE_SQL + "SELECT customer_unique_id, rfm_score FROM weighted"

RFM_TIER_SQL = RFM_SCORES_CTE_SQL + "SELECT customer_unique_id, rfm_score, rfm_final_score FROM tiered"

RFM_SEGMENT_SIZES_SQL = RFM_SCORES_CTE_SQL + """
SELECT rfm_final_score AS cluster, count(*) AS num_customers FROM tiered GROUP BY 1
"""

RFM_SEGMENT_SHARES_SQL = RFM_SCORES_CTE_SQL + """
SELECT rfm_final_score AS cluster, any_value(segment) AS segment, count(*) AS num_customers,
       100.0 * count(*)::DOUBLE / (SELECT count(*) FROM named)::DOUBLE AS share_pct
FROM named GROUP BY 1 ORDER BY 1 DESC
"""

CUSTOMER_RFM_PROFILE_SQL = RFM_SCORES_CTE_SQL + """
SELECT customer_unique_id, recency, frequency, spend, recency_score, frequency_score,
       monetary_score, rfm_score, rfm_final_score, segment
FROM named
"""

TIER_BY_STATE_SQL = RFM_SCORES_CTE_SQL + """
SELECT h.customer_state, t.rfm_final_score AS cluster,
       count(DISTINCT t.customer_unique_id) AS num_customers
FROM tiered t JOIN buyers h ON h.customer_unique_id = t.customer_unique_id
GROUP BY 1, 2
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp
FROM purchases o
WHERE NOT EXISTS (SELECT 1 FROM purchase_lines l WHERE l.order_id = o.order_id)
"""

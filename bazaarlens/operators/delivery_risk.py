"""Which new orders are likely to arrive after their promised date."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.timing import resolve_as_of, wall_clock_micros
from bazaarlens.operators.joins import DELIVERED
from bazaarlens.operators.orders import ORDERED
from bazaarlens.plans.output import checkpoint_root

PROMISE_KNOTS = (6, 10, 14, 18, 24, 32)
"""Days from purchase to promised date at which the effect of another day may change."""
ARRIVED, PROMISED = "order_delivered_customer_date", "order_estimated_delivery_date"


def order_features(purchases: DataFrame, purchase_lines: DataFrame, buyers: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per order with its times and what is known of it at purchase, as columns named f_*."""
    orders = purchases.select("order_id", "customer_id", "order_status", ORDERED, ARRIVED, PROMISED).dropDuplicates(["order_id"])
    people = buyers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    sellers = merchants.select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    lines = purchase_lines.select("order_id", "order_item_id", "seller_id").repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
    held = lines.join(sellers, "seller_id", "left").groupBy("order_id").agg(F.count("*").alias("items"), F.collect_set("seller_state").alias("states"))
    joined = orders.join(held, "order_id", "left").join(people, "customer_id", "left")
    promise = (wall_clock_micros(PROMISED) - wall_clock_micros(ORDERED)) / 86_400_000_000
    columns = {
        "f_promise": promise,
        **{f"f_promise_{knot}": F.greatest(promise - knot, F.lit(0.0)) for knot in PROMISE_KNOTS},
        "f_no_promise": F.col(PROMISED).isNull().cast("double"),
        "f_items": F.least(F.col("items"), F.lit(10)).cast("double"),
        "f_other_state": F.exists("states", lambda s: s != F.col("customer_state")).cast("double"),
        "f_weekend": F.dayofweek(ORDERED).isin(1, 6, 7).cast("double"),
    }
    return joined.select("order_id", "order_status", ORDERED, ARRIVED, PROMISED, *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in columns.items()])


def late_delivery_risk(purchases: DataFrame, purchase_lines: DataFrame, buyers: DataFrame, merchants: DataFrame, cutoff: str) -> DataFrame:
    """Score every order from ``cutoff`` on: late_probability, and arrived_late once it is known.

    A logistic regression learns from all orders purchased and delivered before
    the cutoff. It mostly weighs how many days were promised. If these were all
    late or all on time, every order gets their smoothed share.
    """
    checkpoint_root(purchases.sparkSession)
    start = F.lit(resolve_as_of(cutoff).isoformat(sep=" ")).cast("timestamp_ntz")
    orders = order_features(purchases, purchase_lines, buyers, merchants)
    late = F.when(F.col("order_status") == DELIVERED, F.to_date(ARRIVED) > F.to_date(PROMISED))
    names = [c for c in orders.columns if c.startswith("f_")]
    ready = VectorAssembler(inputCols=names, outputCol="features").transform(orders.withColumn("arrived_late", late))
    ready = ready.select("order_id", ORDERED, ARRIVED, "arrived_late", "features").checkpoint()
    known = ready.where((F.col(ORDERED) < start) & (F.col(ARRIVED) < start) & F.col("arrived_late").isNotNull())
    known = known.select("features", F.col("arrived_late").cast("double").alias("label"))
    new = ready.where(F.col(ORDERED) >= start)
    n, n_late = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if n_late in (0, n):
        return new.select("order_id", F.lit((n_late + 1) / (n + 2)).alias("late_probability"), "arrived_late")
    model = LogisticRegression(maxIter=100, regParam=1e-5).fit(known)
    return model.transform(new).select("order_id", vector_to_array("probability")[1].alias("late_probability"), "arrived_late")

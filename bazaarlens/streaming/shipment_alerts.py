"""Alerts for orders that sellers did not hand to the carrier in time.

Orders and their lines arrive as two streams, in any order and however late.
An order must be handed over by the earliest shipping limit of its lines. It
is overdue if it was handed over later, or if it still lies with the seller
when the clock has passed that time. The clock is the latest purchase time that has
arrived, so old files can be replayed. A watermark would drop late rows, so
the stream's state keeps what is known of every order.

A batch looks at the orders it changes and at those still waiting for their
handover. Alerts, waiting orders and the clock are written per batch; a batch
that runs again after a crash starts from what earlier batches left and
replaces its own rows, so no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarlens.streaming.batches import BatchFolders, SnapshotTable
from bazaarlens.streaming.counts import TS, finish, purchase_lines_stream, purchases_stream, state_settings
from bazaarlens.streaming.rfm_merge import FOLD_EVERY, STATE_STORE

NEVER_SHIPPED = ("canceled", "unavailable")
ALERTS = "order_id string, ship_by timestamp_ntz"
WAITING = "order_id string, ship_by timestamp_ntz, handed_over timestamp_ntz, waits boolean"
CLOCK = "clock timestamp_ntz"


def order_states(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """What is known of each order: ship_by, its latest handover, whether it waits for one, and its purchase time.

    Each value only ever moves one way as rows arrive, so repeated rows and
    the order of arrival change nothing. Orders that will not be shipped
    neither wait nor count as handed over.
    """
    shipped = ~F.coalesce(F.col("order_status").isin(*NEVER_SHIPPED), F.lit(False))
    carrier = F.col("order_delivered_carrier_date")
    nowhere = carrier.isNull() & F.col("order_delivered_customer_date").isNull()
    never = F.lit(None).cast("timestamp_ntz")
    orders = purchases.select(
        "order_id", never.alias("ship_by"), F.when(shipped, carrier).alias("handed_over"), (shipped & nowhere).alias("waits"), F.col(TS).alias("bought")
    )
    limits = lines.select(
        "order_id", F.col("shipping_limit_date").alias("ship_by"), never.alias("handed_over"), F.lit(False).alias("waits"), never.alias("bought")
    )
    return orders.unionByName(limits).groupBy("order_id").agg(
        F.min("ship_by").alias("ship_by"), F.max("handed_over").alias("handed_over"), F.max("waits").alias("waits"), F.max("bought").alias("bought")
    )


class AlertTable(BatchFolders):
    """Alerts per batch, folded into one table now and then. An order has a further row if its limit moved to an earlier time."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}/alerts", ALERTS)

    def before(self, batch_id: int | None = None) -> DataFrame:
        """One row per order alerted before a batch, or so far."""
        past = {kind: [i for i in self.finished(kind) if batch_id is None or i < batch_id] for kind in ("folded", "new")}
        folded = past["folded"][-1:]
        new = [i for i in past["new"] if i > (folded or [-1])[0]]
        rows = self.read("folded", folded).unionByName(self.read("new", new))
        return rows.groupBy("order_id").agg(F.min("ship_by").alias("ship_by"))

    def add(self, alerts: DataFrame, batch_id: int) -> None:
        self.write(alerts, "new", batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            known = self.before(batch_id).unionByName(self.read("new", [batch_id]))
            self.write(known.groupBy("order_id").agg(F.min("ship_by").alias("ship_by")), "folded", batch_id)
            self.forget("new", batch_id - FOLD_EVERY + 1)
            self.forget("folded", batch_id - FOLD_EVERY)


def start_late_shipment_alerts(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the query that raises alerts; ``partitions`` sets its state partitions on first start."""
    BatchFolders(spark, output_path, ALERTS).check_progress(checkpoint_path)
    alerts = AlertTable(spark, output_path)
    waiting = SnapshotTable(spark, f"{output_path}/waiting", WAITING)
    clocks = SnapshotTable(spark, f"{output_path}/clock", CLOCK)
    states = order_states(
        purchases_stream(spark, orders_dir, max_files_per_trigger), purchase_lines_stream(spark, lines_dir, max_files_per_trigger)
    )

    def watch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # read three times; the state behind it is updated once
        try:
            times = clocks.before(batch_id).unionByName(batch.select(F.col("bought").alias("clock")))
            clocks.replace(times.agg(F.max("clock").alias("clock")), batch_id)
            clock = F.lit(clocks.read("batch", [batch_id]).first()["clock"]).cast("timestamp_ntz")
            changed = batch.where("order_id IS NOT NULL").drop("bought")
            seen = waiting.before(batch_id).join(changed, "order_id", "left_anti").unionByName(changed)
            late = (F.col("ship_by") < F.col("handed_over")) | (F.col("waits") & (F.col("ship_by") < clock))
            seen = seen.where("ship_by IS NOT NULL").withColumn("late", F.coalesce(late, F.lit(False)))
            known = alerts.before(batch_id).withColumnRenamed("ship_by", "known")
            news = seen.where("late").join(known, "order_id", "left").where("known IS NULL OR ship_by < known")
            alerts.add(news.select("order_id", "ship_by"), batch_id)
            waiting.replace(seen.where("waits AND NOT late").drop("late"), batch_id)
        finally:
            batch.unpersist()

    writer = states.writeStream.outputMode("update").foreachBatch(watch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_settings(spark, partitions, STATE_STORE):
        return writer.start()


def late_shipments(spark: SparkSession, output_path: str) -> DataFrame:
    """The orders alerted so far, one row each, with the time by which they should have been handed over."""
    return AlertTable(spark, output_path).before()


def run_late_shipment_alerts(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Process the files that have arrived; return all alerts so far."""
    finish(start_late_shipment_alerts(spark, orders_dir, lines_dir, output_path, checkpoint_path, max_files_per_trigger, partitions=partitions))
    return late_shipments(spark, output_path)

"""Incremental per-person RFM table fed by order and line streams.

Orders and lines arrive as two streams, in any order relative to each other;
buyer records are a fixed table. The person table is keyed by
``customer_unique_id`` and holds delivered-order frequency, last purchase
time and spend, plus the number of lines behind the spend.

* A delivered order row contributes frequency 1 and its purchase time.
* A line contributes its price + freight once it has met its delivered
  order. The stream-stream inner join keeps both sides in its state store
  and emits each (line, order row) pair exactly once, when the second of the
  two arrives, so a line that comes before its order still counts.

Each micro-batch's contributions meet the buyer records (copies multiply, as
in the batch joins), are summed per person and merged (upsert) into the
person table. A batch writes only the people it touches, in a folder of its
own; readers add up what the batches wrote. Every ``FOLD_EVERY`` batches the
changes are folded into one table, so reading stays cheap and the cost of a
batch follows the batch. A batch that runs again after a crash rewrites its
folder instead of counting twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.money import TOTAL, as_number, line_amount
from bazaarlens.operators.joins import DELIVERED
from bazaarlens.streaming.batches import BatchFolders
from bazaarlens.streaming.counts import finish, purchase_lines_stream, purchases_stream, state_settings

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"

PERSON_TABLE = f"{PERSON} string, frequency bigint, last_purchase_time timestamp_ntz, amount {TOTAL}, lines bigint"
FOLD_EVERY = 20
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
"""Keeps the orders and lines seen so far on disk rather than in executor memory."""


def contribution_stream(orders: DataFrame, lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per-buyer-record contributions from the two streams, append-only."""
    delivered = orders.where(F.col("order_status") == F.lit(status)).select(
        "order_id", "customer_id", F.col(TS).alias("last_purchase_time")
    )
    order_events = delivered.select(
        "customer_id",
        "last_purchase_time",
        F.lit(1).cast("long").alias("frequency"),
        F.lit(None).cast(TOTAL).alias("amount"),
        F.lit(0).cast("long").alias("lines"),
    )
    line_events = (
        lines.select("order_id", line_amount().cast(TOTAL).alias("amount"))
        .join(delivered.select("order_id", "customer_id"), "order_id")
        .select(
            "customer_id",
            F.lit(None).cast("timestamp_ntz").alias("last_purchase_time"),
            F.lit(0).cast("long").alias("frequency"),
            "amount",
            F.lit(1).cast("long").alias("lines"),
        )
    )
    return order_events.unionByName(line_events)


def summed(rows: DataFrame) -> DataFrame:
    """Contributions or table rows added up per person."""
    return rows.groupBy(PERSON).agg(
        F.sum("frequency").alias("frequency"),
        F.max("last_purchase_time").alias("last_purchase_time"),
        F.sum("amount").cast(TOTAL).alias("amount"),
        F.sum("lines").alias("lines"),
    )


def person_changes(events: DataFrame, buyers: DataFrame) -> DataFrame:
    """A batch of contributions summed per non-NULL person."""
    people = buyers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull())
    return summed(events.join(people, "customer_id"))


class PersonTable(BatchFolders):
    """Changes per batch, and all changes up to some batch folded into one table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PERSON_TABLE)

    def current(self, upto: int | None = None) -> DataFrame:
        """Everyone's totals, over the batches up to one or over all."""
        inside = lambda i: upto is None or i <= upto
        # A batch that folds reads the fold before it, also when it runs again.
        folded = [i for i in self.finished("folded") if upto is None or i < upto][-1:]
        changes = [i for i in self.finished("changes") if inside(i) and i > (folded or [-1])[0]]
        return summed(self.read("folded", folded).unionByName(self.read("changes", changes)))

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        self.write(changes, "changes", batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            self.write(self.current(batch_id), "folded", batch_id)
            # What the last fold replaced; its readers have had a whole fold's time.
            self.forget("changes", batch_id - FOLD_EVERY + 1)
            self.forget("folded", batch_id - FOLD_EVERY)


def start_rfm_merge(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    buyers: DataFrame,
    table_path: str,
    checkpoint_path: str,
    status: str = DELIVERED,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    partitions: int | None = None,
):
    """Start the merging query; returns the StreamingQuery. ``partitions``
    sets the state partitions of the join on first start."""
    table = PersonTable(spark, table_path)
    table.check_progress(checkpoint_path)
    events = contribution_stream(
        purchases_stream(spark, orders_dir, max_files_per_trigger),
        purchase_lines_stream(spark, lines_dir, max_files_per_trigger),
        status,
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch plan holds the stateful join, which runs without adaptive
        # execution; persisting its contributions (bounded by the batch size)
        # lets the merge that follows be planned adaptively. Lost blocks are
        # recomputed from the same batch.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.merge(person_changes(batch, buyers), batch_id)
        finally:
            batch.unpersist()

    writer = (
        events.writeStream.outputMode("append")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_settings(spark, partitions, STATE_STORE):
        return writer.start()


def current_rfm_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The person table as it stands: people with at least one line on a
    delivered order, with frequency, last purchase time and spend."""
    return PersonTable(spark, table_path).current().where(F.col("lines") > 0).select(
        PERSON, "frequency", "last_purchase_time", as_number("amount").alias("spend")
    )


def run_rfm_merge(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    buyers: DataFrame,
    table_path: str,
    checkpoint_path: str,
    status: str = DELIVERED,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Merge everything that has arrived, then return the person table."""
    finish(
        start_rfm_merge(
            spark, orders_dir, lines_dir, buyers, table_path, checkpoint_path, status,
            max_files_per_trigger, partitions=partitions,
        )
    )
    return current_rfm_table(spark, table_path)

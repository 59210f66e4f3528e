"""Streaming order and item counts that survive stops and restarts.

Sources are folders of Parquet files read with ``readStream``; each new file
is new rows. Progress (source offsets and aggregation state) lives in the
query's checkpoint folder, so a restarted query neither loses nor recounts
rows.

Lines are counted per product or seller within the stream. Only these counts
meet the catalog or merchants table, once per micro-batch, so a product or
seller with very many lines costs no more than any other. Every batch writes
the result as a new snapshot; readers see the newest finished one.

``run_*`` helpers drive a query with the available-now trigger (process what
has arrived, then stop), the usual shape of a scheduled incremental job;
``start_*`` helpers return the running query for continuous use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarlens.functions.timing import wall_clock_micros
from bazaarlens.schema import PURCHASE_LINES, PURCHASES
from bazaarlens.streaming.batches import SnapshotTable

TS = "order_purchase_timestamp"


def read_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def purchases_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The purchases files of ``source_dir`` as a stream."""
    return read_stream(spark, source_dir, PURCHASES, max_files_per_trigger)


def purchase_lines_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order-line files of ``source_dir`` as a stream."""
    return read_stream(spark, source_dir, PURCHASE_LINES, max_files_per_trigger)


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None, store: str | None = None) -> Iterator[None]:
    """Start a stateful query with ``partitions`` state partitions in a ``store`` of that class.

    A streaming query takes both from the session when it first starts and
    keeps them in its checkpoint; the session settings are changed only while
    the query starts and restored afterwards.
    """
    wanted = {"spark.sql.shuffle.partitions": partitions, "spark.sql.streaming.stateStore.providerClass": store}
    wanted = {name: str(value) for name, value in wanted.items() if value}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


# --- counts ---------------------------------------------------------------

DATE_COUNTS = "datetime date, num_orders bigint"
CATEGORY_COUNTS = "product_category_name string, num_orders bigint"
SELLER_COUNTS = "seller_id string, seller_zip_code_prefix string, seller_city string, num_orders bigint"
DAY_COUNTS = "day date, num_orders bigint"


def date_counts(purchases: DataFrame) -> DataFrame:
    """Orders per purchase date; late rows count toward their own date."""
    return purchases.groupBy(F.to_date(TS).alias("datetime")).agg(
        F.count(F.lit(1)).alias("num_orders")
    )


def lines_per(purchase_lines: DataFrame, key: str) -> DataFrame:
    """Item rows per product or seller id; lines without one drop out."""
    return purchase_lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("num_orders"))


def category_totals(per_product: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item rows per category; unknown products drop out."""
    products = catalog.select("product_id", "product_category_name")
    return per_product.join(products, "product_id").groupBy("product_category_name").agg(F.sum("num_orders").alias("num_orders"))


def seller_totals(per_seller: DataFrame, merchants: DataFrame) -> DataFrame:
    """Item rows per known seller with its zip prefix and city."""
    sellers = merchants.select("seller_id", "seller_zip_code_prefix", "seller_city")
    return per_seller.join(sellers, "seller_id").select("seller_id", "seller_zip_code_prefix", "seller_city", "num_orders")


# --- running ----------------------------------------------------------------

def start_snapshots(
    counts: DataFrame,
    mode: str,
    table: SnapshotTable,
    result: Callable[[DataFrame, int], DataFrame],
    checkpoint_path: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that makes a new snapshot of ``table`` of each batch by ``result(batch, batch id)``;
    ``partitions`` sets its state partitions on first start."""
    table.check_progress(checkpoint_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # a merge reads the counts twice; their state is updated once
        try:
            table.replace(result(batch, batch_id), batch_id)
        finally:
            batch.unpersist()

    writer = (
        counts.writeStream.outputMode(mode)
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_settings(counts.sparkSession, partitions):
        return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait until the query has processed what has arrived; raise what made it fail."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_orders_per_date_stream(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Process the purchases files that have arrived; return the date counts."""
    counts = date_counts(purchases_stream(spark, source_dir, max_files_per_trigger))
    table = SnapshotTable(spark, output_path, DATE_COUNTS)
    finish(start_snapshots(counts, "complete", table, lambda batch, _: batch, checkpoint_path, partitions=partitions))
    return table.current()


def run_category_sales_stream(
    spark: SparkSession,
    source_dir: str,
    catalog: DataFrame,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Process the order-line files that have arrived; return item rows per category."""
    counts = lines_per(purchase_lines_stream(spark, source_dir, max_files_per_trigger), "product_id")
    table = SnapshotTable(spark, output_path, CATEGORY_COUNTS)
    finish(start_snapshots(counts, "complete", table, lambda batch, _: category_totals(batch, catalog), checkpoint_path, partitions=partitions))
    return table.current()


def run_seller_sales_stream(
    spark: SparkSession,
    source_dir: str,
    merchants: DataFrame,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Process the order-line files that have arrived; return item rows per seller."""
    counts = lines_per(purchase_lines_stream(spark, source_dir, max_files_per_trigger), "seller_id")
    table = SnapshotTable(spark, output_path, SELLER_COUNTS)
    finish(start_snapshots(counts, "complete", table, lambda batch, _: seller_totals(batch, merchants), checkpoint_path, partitions=partitions))
    return table.current()


# --- event-time counts with a lateness limit ------------------------------

def wall_clock_event_time(ts: str = TS) -> F.Column:
    """A zone-free purchase time as an event-time TIMESTAMP.

    Watermarks need a zoned TIMESTAMP; the raw times carry no zone. Reading
    the stored wall-clock time as UTC keeps day windows on stored calendar
    days whatever the session time zone is.
    """
    return F.timestamp_micros(wall_clock_micros(ts))


def watermarked_day_counts(purchases: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Orders per purchase day, event time, dropping rows later than ``lateness``.

    The watermark is the latest purchase time seen minus ``lateness``. A row older than the watermark as it stood before its micro-batch
    is dropped; a row for a day still open is counted. Rows without a
    purchase time are dropped.
    """
    day_micros = F.lit(86_400_000_000)
    return (
        purchases.where(F.col(TS).isNotNull())
        .select(wall_clock_event_time().alias("event_time"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("num_orders"))
        .select(
            F.date_from_unix_date((F.unix_micros(F.col("window.start")) / day_micros).cast("int")).alias(
                "day"
            ),
            "num_orders",
        )
    )


def run_orders_per_day_watermarked(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_path: str,
    lateness: str = "3 days",
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Process the purchases files that have arrived; return the orders of every day so far.

    Days still open are included and grow as their rows arrive. The state
    holds open days only; the table keeps the others.
    """
    counts = watermarked_day_counts(purchases_stream(spark, source_dir, max_files_per_trigger), lateness)
    table = SnapshotTable(spark, output_path, DAY_COUNTS)

    def merged(changed: DataFrame, batch_id: int) -> DataFrame:
        return table.before(batch_id).join(changed, "day", "left_anti").unionByName(changed)

    finish(start_snapshots(counts, "update", table, merged, checkpoint_path, partitions=partitions))
    return table.current()

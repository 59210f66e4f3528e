"""Stream jobs over made-up files arriving in several batches, with restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import rfm, sales, seasonality
from bazaarlens.streaming import counts, rfm_merge, shipment_alerts
from fixture_tables import frame, marketplace, ts


_ARRIVALS = [1_700_000_000]


def arrive(df, folder, name):
    """Write ``df`` as one new file in ``folder`` (a new arrival).

    Each file gets a later modification time than the one before, since the
    file source takes new files in modification-time order."""
    staging = folder + "_staging_" + name
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(staging, part), "rb") as src, open(os.path.join(folder, f"{name}.parquet"), "wb") as dst:
        dst.write(src.read())
    _ARRIVALS[0] += 10
    os.utime(os.path.join(folder, f"{name}.parquet"), (_ARRIVALS[0], _ARRIVALS[0]))


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.fixture(scope="module")
def t(spark):
    return marketplace(spark)


def test_date_counts_survive_restart_and_count_late_rows(spark, t, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    rows = t.purchases.orderBy("order_id").collect()
    arrive(spark.createDataFrame(rows[:4], t.purchases.schema), src, "a")
    arrive(spark.createDataFrame(rows[4:6], t.purchases.schema), src, "b")
    counts.run_orders_per_date_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    # Late rows: older purchase times than rows already seen, plus a NULL time.
    late = rows[6:] + [rows[0]]
    arrive(spark.createDataFrame(late, t.purchases.schema), src, "c")
    null_time = frame(spark, "purchases", ["order_id", "customer_id"], [("o10", "c1")])
    arrive(null_time, src, "d")
    got = counts.run_orders_per_date_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    everything = t.purchases.unionByName(spark.createDataFrame([rows[0]], t.purchases.schema)).unionByName(null_time)
    assert as_set(got) == as_set(seasonality.orders_per_date(everything))
    # A restart with nothing new changes nothing.
    again = counts.run_orders_per_date_stream(spark, src, out, ckpt)
    assert as_set(again) == as_set(got)


def test_category_and_seller_stream_counts(spark, t, scratch_dir):
    rows = t.purchase_lines.collect()
    src = os.path.join(scratch_dir, "lines")
    for i in range(0, len(rows), 3):
        arrive(spark.createDataFrame(rows[i:i + 3], t.purchase_lines.schema), src, f"l{i}")
    cats = counts.run_category_sales_stream(
        spark, src, t.catalog, os.path.join(scratch_dir, "c_out"), os.path.join(scratch_dir, "c_ck"), 1
    )
    assert as_set(cats) == as_set(sales.category_sales(t.purchase_lines, t.catalog))
    sellers = counts.run_seller_sales_stream(
        spark, src, t.merchants, os.path.join(scratch_dir, "s_out"), os.path.join(scratch_dir, "s_ck"), 2
    )
    assert as_set(sellers) == as_set(sales.seller_sales(t.purchase_lines, t.merchants))


def test_rfm_merge_counts_lines_that_arrive_before_their_order(spark, t, scratch_dir):
    orders_dir, lines_dir = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "lines")
    table, ckpt = os.path.join(scratch_dir, "people"), os.path.join(scratch_dir, "ckpt")
    orders = t.purchases.orderBy("order_id").collect()
    lines = t.purchase_lines.orderBy("order_id", "price").collect()
    # Every line arrives first; orders follow in two later runs, one repeated.
    arrive(spark.createDataFrame(lines, t.purchase_lines.schema), lines_dir, "all")
    arrive(spark.createDataFrame(orders[:1], t.purchases.schema), orders_dir, "first")
    rfm_merge.run_rfm_merge(spark, orders_dir, lines_dir, t.buyers, table, ckpt, max_files_per_trigger=1)
    arrive(spark.createDataFrame(orders[1:5], t.purchases.schema), orders_dir, "second")
    rfm_merge.run_rfm_merge(spark, orders_dir, lines_dir, t.buyers, table, ckpt, max_files_per_trigger=1)
    arrive(spark.createDataFrame(orders[5:] + orders[:1], t.purchases.schema), orders_dir, "third")
    got = rfm_merge.run_rfm_merge(spark, orders_dir, lines_dir, t.buyers, table, ckpt, max_files_per_trigger=1)

    all_orders = t.purchases.unionByName(spark.createDataFrame(orders[:1], t.purchases.schema))
    expected = rfm.person_metrics(all_orders, t.purchase_lines, t.buyers).select(
        "customer_unique_id", "frequency", "last_purchase_time", "spend"
    )
    assert as_set(got) == as_set(expected)
    u1 = {r.customer_unique_id: r for r in got.collect()}["u1"]
    assert u1.frequency == 4 and u1.spend == pytest.approx(740.0)


def test_watermark_drops_rows_later_than_the_limit(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    cols = ["order_id", "customer_id", "order_purchase_timestamp"]
    arrive(frame(spark, "purchases", cols, [("a", "c", ts("2020-01-01 10:00:00")), ("b", "c", ts("2020-01-02 10:00:00"))]), src, "1")
    arrive(frame(spark, "purchases", cols, [("c", "c", ts("2020-01-10 10:00:00"))]), src, "2")
    arrive(frame(spark, "purchases", cols, [("e", "c", ts("2020-01-20 10:00:00"))]), src, "3")
    # Two batches after the watermark (Jan 10 minus 1 day) passed Jan 1: dropped.
    arrive(frame(spark, "purchases", cols, [("d", "c", ts("2020-01-01 12:00:00"))]), src, "4")
    got = counts.run_orders_per_day_watermarked(spark, src, out, ckpt, lateness="1 day", max_files_per_trigger=1)
    days = {r.day.isoformat(): r.num_orders for r in got.collect()}
    # All days are there, the last one too, which is still open.
    assert days == {"2020-01-01": 1, "2020-01-02": 1, "2020-01-10": 1, "2020-01-20": 1}


def test_person_table_adds_up_batches_across_folds_and_replays(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rfm_merge, "FOLD_EVERY", 2)
    table = rfm_merge.PersonTable(spark, os.path.join(scratch_dir, "people"))
    change = spark.createDataFrame([("u1", 1, None, 100, 1)], rfm_merge.PERSON_TABLE.replace("decimal(38,10)", "int"))
    change = change.withColumn("amount", F.col("amount").cast("decimal(38,10)"))
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.merge(change, batch_id)
        row = table.current().first()
        assert (row.frequency, float(row.amount), row.lines) == (batch_id + 1, 100.0 * (batch_id + 1), batch_id + 1)
    assert table.finished("folded") == [1, 3]
    assert table.finished("changes") == [2, 3, 4]


def test_new_stream_does_not_add_to_old_results(spark, t, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    arrive(t.purchases, src, "all")
    counts.run_orders_per_date_stream(spark, src, out, os.path.join(scratch_dir, "one"))
    with pytest.raises(ValueError, match="progress"):
        counts.run_orders_per_date_stream(spark, src, out, os.path.join(scratch_dir, "two"))


def _forget_last_commit(checkpoint):
    """Remove the newest commit marker, as a crash between the sink's write
    and the commit would leave it, so a restart replays that batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_replayed_batches_count_once(spark, t, scratch_dir):
    orders_dir, lines_dir = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "lines")
    table, ckpt = os.path.join(scratch_dir, "people"), os.path.join(scratch_dir, "ckpt")
    orders = t.purchases.orderBy("order_id").collect()
    lines = t.purchase_lines.orderBy("order_id", "price").collect()
    arrive(spark.createDataFrame(orders[:4], t.purchases.schema), orders_dir, "o1")
    arrive(spark.createDataFrame(lines, t.purchase_lines.schema), lines_dir, "l1")
    arrive(spark.createDataFrame(orders[4:], t.purchases.schema), orders_dir, "o2")
    first = as_set(rfm_merge.run_rfm_merge(spark, orders_dir, lines_dir, t.buyers, table, ckpt, max_files_per_trigger=1))
    last = _forget_last_commit(ckpt)
    replayed = as_set(rfm_merge.run_rfm_merge(spark, orders_dir, lines_dir, t.buyers, table, ckpt, max_files_per_trigger=1))
    assert os.path.exists(os.path.join(ckpt, "commits", str(last)))  # the batch ran again
    assert replayed == first

    src, out, cck = (os.path.join(scratch_dir, p) for p in ("src", "out", "cck"))
    arrive(spark.createDataFrame(orders[:5], t.purchases.schema), src, "a")
    arrive(spark.createDataFrame(orders[5:], t.purchases.schema), src, "b")
    counted = as_set(counts.run_orders_per_date_stream(spark, src, out, cck, max_files_per_trigger=1))
    last = _forget_last_commit(cck)
    assert as_set(counts.run_orders_per_date_stream(spark, src, out, cck, max_files_per_trigger=1)) == counted
    assert os.path.exists(os.path.join(cck, "commits", str(last)))
    assert counted == as_set(seasonality.orders_per_date(t.purchases))


def test_state_partitions_are_set_for_the_query_only(spark, t, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    arrive(t.purchases, src, "all")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counts.run_orders_per_date_stream(spark, src, out, ckpt, partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with open(os.path.join(ckpt, "offsets", "0")) as f:
        assert '"spark.sql.shuffle.partitions":"3"' in f.read()


def test_one_alert_per_late_shipment(spark, scratch_dir):
    """Made-up orders: the clock passes their limits, lines come late, and the last batch runs again."""
    orders, lines, out, ckpt = (os.path.join(scratch_dir, p) for p in ("orders", "lines", "out", "ckpt"))
    columns = ["order_id", "order_status", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date"]
    limit = ts("2020-01-05 00:00:00")

    def bought(name, *rows):
        arrive(frame(spark, "purchases", columns, list(rows)), orders, name)

    def sold(name, *rows):
        arrive(frame(spark, "purchase_lines", ["order_id", "shipping_limit_date"], list(rows)), lines, name)

    def run():
        return dict(tuple(r) for r in shipment_alerts.run_late_shipment_alerts(spark, orders, lines, out, ckpt, partitions=2).collect())

    start = ts("2020-01-01 00:00:00")
    handed_late = ("late", "shipped", start, ts("2020-01-05 00:00:01"), None)
    bought("a", handed_late, ("on time", "shipped", start, limit, None), ("waits", "approved", start, None, None))
    bought("b", ("off", "canceled", start, None, None), ("no status", None, start, None, None), (None, "approved", start, None, None))
    sold("a", *[(i, limit) for i in ("late", "on time", "waits", "off", "no status", "no order", None)], ("late", None))
    assert run() == {"late": limit}
    # A later purchase moves the clock to the limit, which is still in time, then past it.
    bought("c", ("new", "approved", limit, None, None), handed_late)
    assert run() == {"late": limit}
    bought("d", ("newer", "approved", ts("2020-01-06 00:00:00"), None, None))
    overdue = {"late": limit, "waits": limit, "no status": limit}
    assert run() == overdue
    written = shipment_alerts.AlertTable(spark, out)
    assert sum(written.read("new", written.finished("new")).groupBy("order_id").count().toPandas()["count"]) == 3
    # A crash before the commit: the batch runs again.
    commits = os.path.join(ckpt, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert run() == overdue
    # An earlier limit arrives after the alert, and the first line of an old order.
    sold("b", ("late", ts("2020-01-04 00:00:00")), ("new", ts("2020-01-05 12:00:00")))
    assert run() == overdue | {"late": ts("2020-01-04 00:00:00"), "new": ts("2020-01-05 12:00:00")}

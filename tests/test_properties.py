"""Randomly generated small marketplaces checked against brute-force answers
computed in plain Python from the definitions. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from bazaarlens.operators import rfm, seasonality
from fixture_tables import frame

AS_OF = dt.datetime(2021, 10, 1)
STATUSES = ["delivered", "delivered", "Delivered", " delivered", "shipped", None]
START = dt.datetime(2020, 1, 1)
# Each example runs Spark jobs; shrinking a failure would take many minutes.
NO_SHRINK = [Phase.explicit, Phase.reuse, Phase.generate]

times = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=600 * 86400).map(lambda s: START + dt.timedelta(seconds=s)),
)
money = st.one_of(st.none(), st.integers(min_value=0, max_value=50_000).map(lambda c: c / 100))

orders_st = st.lists(
    st.tuples(st.sampled_from([f"o{i}" for i in range(12)]), st.sampled_from([f"c{i}" for i in range(8)]),
              st.sampled_from(STATUSES), times),
    max_size=25,
)
buyers_st = st.lists(
    st.tuples(st.sampled_from([f"c{i}" for i in range(7)]), st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3", "u4"]))),
    max_size=12,
)
lines_st = st.lists(st.tuples(st.sampled_from([f"o{i}" for i in range(14)]), money, money), max_size=30)


def brute_rfm(orders, buyers, lines):
    """Recency, spend and frequency per person, straight from the joins."""
    freq, last, cents, matched = defaultdict(int), {}, {}, set()
    for oid, cid, status, ts in orders:
        if status != "delivered":
            continue
        for bcid, person in buyers:
            if bcid != cid or person is None:
                continue
            freq[person] += 1
            if ts is not None and (last.get(person) is None or ts > last[person]):
                last[person] = ts
            for loid, price, freight in lines:
                if loid != oid:
                    continue
                matched.add(person)
                if price is not None and freight is not None:
                    cents[person] = cents.get(person, 0) + round(price * 100) + round(freight * 100)
    out = {}
    for person in matched:
        ts = last.get(person)
        recency = None if ts is None else (AS_OF - ts) // dt.timedelta(days=1)
        spend = None if person not in cents else cents[person] / 100
        out[person] = (recency, spend, freq[person])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck), phases=NO_SHRINK)
@given(orders=orders_st, buyers=buyers_st, lines=lines_st)
def test_rfm_table_matches_brute_force(spark, orders, buyers, lines):
    o = frame(spark, "purchases", ["order_id", "customer_id", "order_status", "order_purchase_timestamp"], orders)
    b = frame(spark, "buyers", ["customer_id", "customer_unique_id"], buyers)
    li = frame(spark, "purchase_lines", ["order_id", "price", "freight_value"], lines)
    got = {r.customer_unique_id: (r.recency, r.spend, r.frequency) for r in rfm.rfm_table(o, li, b, AS_OF).collect()}
    assert got == brute_rfm(orders, buyers, lines)
    scored = rfm.scored_people(o, li, b, AS_OF)
    sizes = rfm.segment_sizes(scored).collect()
    assert sum(r.num_customers for r in sizes) == len(got)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck), phases=NO_SHRINK)
@given(orders=orders_st)
def test_calendar_counts_sum_to_rows(spark, orders):
    o = frame(spark, "purchases", ["order_id", "customer_id", "order_status", "order_purchase_timestamp"], orders)
    for counts in (seasonality.orders_per_date(o), seasonality.orders_per_month(o), seasonality.orders_per_weekday(o),
                   seasonality.orders_per_hour_of_day(o), seasonality.orders_per_year_month(o)):
        assert sum(r.num_orders for r in counts.collect()) == len(orders)


ids = st.sampled_from(["a", "b", "c", None])
line_rows = st.lists(
    st.tuples(ids, st.integers(1, 3), ids, ids, money, st.one_of(money, st.just(-1.0))),
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck), phases=NO_SHRINK)
@given(rows=line_rows)
def test_quarantine_reasons_match_brute_force(spark, rows):
    from bazaarlens.sources.quality import flag_invalid_lines

    lines = frame(spark, "purchase_lines",
                  ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"], rows)
    orders = frame(spark, "purchases", ["order_id"], [("a",), ("a",), ("b",)])
    catalog = frame(spark, "catalog", ["product_id"], [("a",), ("c",)])
    merchants = frame(spark, "merchants", ["seller_id"], [("b",)])

    def reason(order, product, seller, price, freight):
        checks = [
            (lambda: product is None, "null_product"), (lambda: seller is None, "null_seller"),
            (lambda: price is None, "null_price"), (lambda: freight is None, "null_freight"),
            (lambda: price < 0 or freight < 0, "negative_amount"),
            (lambda: order not in {"a", "b"}, "unknown_order"),
            (lambda: product not in {"a", "c"}, "unknown_product"),
            (lambda: seller != "b", "unknown_seller"),
        ]
        for failed, name in checks:
            if failed():
                return name
        return None

    want = sorted((r[0] or "", r[1], reason(r[0], r[2], r[3], r[4], r[5]) or "") for r in rows)
    got = sorted((r.order_id or "", r.order_item_id, r.reason or "") for r in flag_invalid_lines(lines, orders, catalog, merchants).collect())
    assert got == want

"""RFM metrics, scores and tiers on the hand-made marketplace, and edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import rfm
from fixture_tables import AS_OF, frame, marketplace, ts


@pytest.fixture(scope="module")
def t(spark):
    return marketplace(spark)


def by_person(df):
    return {r["customer_unique_id"]: r for r in df.collect()}


def test_rfm_metrics_and_scores(t):
    got = by_person(rfm.rfm_profile(t.purchases, t.purchase_lines, t.buyers, AS_OF))
    expected = {
        # person: recency, frequency, spend, R, F, M, score, tier
        "u1": (0, 3, 520.0, 200, 100, 100, 7.25, 5),
        "u2": (10, 1, 45.0, 180, 0, 5, 4.1125, 4),
        "u3": (30, 1, 120.0, 140, 0, 20, 3.4, 3),
        "u4": (60, 1, 270.0, 80, 0, 50, 2.425, 2),
        "u5": (100, 1, 20.0, 0, 0, 0, 0.0, 1),
    }
    # u6 has no lines on a delivered order; u7 has nothing delivered.
    assert set(got) == set(expected)
    for person, (rec, freq, spend, r, f, m, score, tier) in expected.items():
        row = got[person]
        assert (row.recency, row.frequency) == (rec, freq)
        assert row.spend == pytest.approx(spend, abs=1e-9)
        assert row.recency_score == pytest.approx(r, abs=1e-9)
        assert row.frequency_score == pytest.approx(f, abs=1e-9)
        assert row.monetary_score == pytest.approx(m, abs=1e-9)
        assert row.rfm_score == pytest.approx(score, abs=1e-9)
        assert row.rfm_final_score == tier
        assert row.segment == rfm.SEGMENT_NAMES[tier]


def test_one_pass_table_equals_joined_metrics(t):
    one_pass = by_person(rfm.rfm_table(t.purchases, t.purchase_lines, t.buyers, AS_OF))
    freq = by_person(rfm.customer_frequency(t.purchases, t.buyers))
    last = by_person(rfm.customer_last_purchase(t.purchases, t.buyers))
    spend = by_person(rfm.customer_spend(t.purchases, t.purchase_lines, t.buyers))
    people = set(freq) & set(last) & set(spend) - {None}
    assert set(one_pass) == people
    for p in people:
        assert one_pass[p].frequency == freq[p].frequency
        assert one_pass[p].spend == spend[p].spend


def test_segment_shares_one_person_per_tier(t):
    scored = rfm.scored_people(t.purchases, t.purchase_lines, t.buyers, AS_OF)
    rows = rfm.segment_shares(scored).collect()
    assert [r.cluster for r in rows] == [5, 4, 3, 2, 1]
    assert all(r.num_customers == 1 and r.share_pct == pytest.approx(20.0) for r in rows)
    assert rows[0].segment == "Top Customers" and rows[-1].segment == "Lost Customer"


def test_metric_bounds_three_rows(t):
    table = rfm.rfm_table(t.purchases, t.purchase_lines, t.buyers, AS_OF)
    got = {r.metric: (r.min_val, r.max_val) for r in rfm.metric_bounds(table).collect()}
    assert got == {"recency": (0.0, 100.0), "frequency": (1.0, 3.0), "spend": (20.0, 520.0)}


def test_tier_cut_points_are_inclusive(spark):
    values = [1.2, 2.5, 3.5, 4.2, 1.2 + 1e-9, 2.5 + 1e-9, 3.5 + 1e-9, 4.2 + 1e-9, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r.t for r in df.select(rfm.tier_of(F.col("s")).alias("t")).collect()]
    assert got == [1, 2, 3, 4, 2, 3, 4, 5, 5, 5]
    params = rfm.RfmParams(null_tier=None)
    got = [r.t for r in df.select(rfm.tier_of(F.col("s"), params).alias("t")).collect()]
    assert got[-2:] == [None, None]


def test_constant_metric_scores_zero_and_null_stays_null(spark):
    df = spark.createDataFrame(
        [("a", 7, 7.0, 7), ("b", 7, 7.0, 7), ("c", None, None, 7)],
        "customer_unique_id string, recency bigint, spend double, frequency bigint",
    )
    rows = {r.customer_unique_id: r for r in rfm.with_scores(df).collect()}
    assert rows["a"].recency_score == 0.0 and rows["a"].monetary_score == 0.0
    assert rows["a"].frequency_score == 0.0
    assert rows["c"].recency_score is None and rows["c"].monetary_score is None


def test_whole_days_are_24_hour_periods(spark):
    orders = frame(
        spark, "purchases", ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        [("o1", "c1", "delivered", ts("2018-04-10 23:00:00"))],
    )
    buyers = frame(spark, "buyers", ["customer_id", "customer_unique_id"], [("c1", "u1")])
    lines = frame(spark, "purchase_lines", ["order_id", "price", "freight_value"], [("o1", 1.0, 1.0)])
    row = rfm.rfm_table(orders, lines, buyers, "2018-04-11 01:00:00").collect()[0]
    assert row.recency == 0


def test_null_freight_only_person_keeps_null_spend(spark):
    orders = frame(
        spark, "purchases", ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        [("o1", "c1", "delivered", ts("2018-04-10 10:00:00")), ("o2", "c2", "delivered", ts("2018-03-10 10:00:00"))],
    )
    buyers = frame(spark, "buyers", ["customer_id", "customer_unique_id"], [("c1", "u1"), ("c2", "u2")])
    lines = frame(
        spark, "purchase_lines", ["order_id", "price", "freight_value"],
        [("o1", 10.0, None), ("o2", 5.0, 1.0)],
    )
    rows = by_person(rfm.scored_people(orders, lines, buyers, "2018-04-11 00:00:00"))
    assert rows["u1"].spend is None and rows["u1"].monetary_score is None
    assert rows["u1"].rfm_score is None and rows["u1"].rfm_final_score == 5
    nulls = by_person(
        rfm.scored_people(orders, lines, buyers, "2018-04-11 00:00:00", rfm.RfmParams(null_tier=None))
    )
    assert nulls["u1"].rfm_final_score is None


def test_no_delivered_orders_gives_empty_results(t):
    nothing = t.purchases.where(F.lit(False))
    scored = rfm.scored_people(nothing, t.purchase_lines, t.buyers, AS_OF)
    assert scored.count() == 0
    assert rfm.segment_shares(scored).count() == 0
    assert rfm.segment_sizes(scored).columns == ["cluster", "num_customers"]
    bounds = rfm.metric_bounds(rfm.rfm_table(nothing, t.purchase_lines, t.buyers, AS_OF)).collect()
    assert len(bounds) == 3 and all(r.min_val is None and r.max_val is None for r in bounds)


def test_null_person_is_a_group_in_metrics_but_not_scored(spark):
    orders = frame(
        spark, "purchases", ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        [("o1", "c1", "delivered", ts("2018-04-10 10:00:00")), ("o2", "c2", "delivered", ts("2018-04-09 10:00:00"))],
    )
    buyers = frame(spark, "buyers", ["customer_id", "customer_unique_id"], [("c1", None), ("c2", "u2")])
    lines = frame(spark, "purchase_lines", ["order_id", "price", "freight_value"], [("o1", 1.0, 1.0), ("o2", 2.0, 1.0)])
    assert None in by_person(rfm.customer_frequency(orders, buyers))
    assert None in by_person(rfm.customer_spend(orders, lines, buyers))
    assert set(by_person(rfm.rfm_table(orders, lines, buyers, "2018-04-11 00:00:00"))) == {"u2"}


def test_status_must_match_exactly(spark):
    orders = frame(
        spark, "purchases", ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        [
            ("o1", "c1", "Delivered", ts("2018-04-10 10:00:00")),
            ("o2", "c1", " delivered", ts("2018-04-10 10:00:00")),
            ("o3", "c1", None, ts("2018-04-10 10:00:00")),
            ("o4", "c1", "delivered", ts("2018-04-10 10:00:00")),
        ],
    )
    buyers = frame(spark, "buyers", ["customer_id", "customer_unique_id"], [("c1", "u1")])
    assert rfm.customer_frequency(orders, buyers).collect()[0].frequency == 1


def test_scores_lie_within_their_ranges(t):
    rows = rfm.scored_people(t.purchases, t.purchase_lines, t.buyers, AS_OF).collect()
    for r in rows:
        assert 0 <= r.recency_score <= 200 and 0 <= r.frequency_score <= 100
        assert 0 <= r.monetary_score <= 100
        assert 0 <= r.rfm_score <= 7.25 + 1e-12 and not math.isnan(r.rfm_score)


def test_whole_days_ignore_the_session_time_zone(spark):
    from bazaarlens.functions.timing import wall_clock_micros, whole_days_between

    # 2018-11-04 was a daylight-saving change in Sao Paulo; the span is 48 hours of wall clock.
    df = spark.createDataFrame([("2018-11-03 12:00:00", "2018-11-05 12:00:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(whole_days_between("a", wall_clock_micros("b"))).collect()[0][0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_as_of_accepts_text_naive_and_zoned_times(t):
    import datetime as dt

    naive = rfm.rfm_table(t.purchases, t.purchase_lines, t.buyers, dt.datetime(2018, 4, 11, 12)).collect()
    zoned = rfm.rfm_table(
        t.purchases, t.purchase_lines, t.buyers, dt.datetime(2018, 4, 11, 12, tzinfo=dt.timezone(dt.timedelta(hours=-3)))
    ).collect()
    text = rfm.rfm_table(t.purchases, t.purchase_lines, t.buyers, AS_OF).collect()
    assert sorted(map(tuple, naive)) == sorted(map(tuple, zoned)) == sorted(map(tuple, text))


def test_tier_transitions_score_each_date_over_its_own_orders(t):
    # Before 2018-03-01: u1 (o2, o3; recency 23, 2 orders, 300), u4 (o6; 18, 1,
    # 270) and u5 (o7; 58, 1, 20) are scored, u6 has no lines. Scores: u1 6.69
    # and u4 5.62 (tier 5), u5 0 (tier 1). u2 and u3 are new by the later date.
    got = {(r.from_tier, r.to_tier): r.num_customers for r in rfm.tier_transitions(
        t.purchases, t.purchase_lines, t.buyers, "2018-03-01 00:00:00", AS_OF).collect()}
    assert got == {(5, 5): 1, (5, 2): 1, (1, 1): 1, (None, 4): 1, (None, 3): 1}

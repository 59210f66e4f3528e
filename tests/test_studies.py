"""Forecasts, price history, nearest sellers, trend breaks and seller groups against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import communities, delivery_risk, price_history, proximity, returning, suggestions, trend_breaks
from bazaarlens.operators.communities import seller_communities
from bazaarlens.operators.delivery_risk import late_delivery_risk
from bazaarlens.operators.trend_breaks import level_runs, order_trend_breaks
from bazaarlens.plans import studies
from bazaarlens.plans.output import checkpoint_root
from bazaarlens.sources.tables import read_marketplace
from compare import assert_same_rows
from conftest import data_root, duck_for

WITH_SQL = {
    "price_at_last_sale": (studies.price_at_last_sale, price_history.PRICE_AT_LAST_SALE_SQL),
    "nearest_sellers": (studies.nearest_sellers, proximity.NEAREST_SELLERS_SQL),
    "product_suggestions": (studies.product_suggestions, suggestions.PRODUCT_SUGGESTIONS_SQL),
    "time_to_next_order": (studies.time_to_next_order, returning.TIME_TO_NEXT_ORDER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_study_matches_sql(spark, folder, name):
    job, sql = WITH_SQL[name]
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck_for(path).execute(sql).df())


def empty(spark, path):
    """The raw tables without rows."""
    t = read_marketplace(spark, path)
    return {name: getattr(t, name).where("false") for name in ("purchases", "purchase_lines", "buyers", "merchants", "geo_points", "catalog")}


def test_empty_tables_give_empty_results(spark):
    t = empty(spark, os.path.join(data_root(), "sf0.001"))
    lines, orders, buyers = t["purchase_lines"], t["purchases"], t["buyers"]
    for result in (
        price_history.price_at_last_sale(lines, orders),
        proximity.nearest_sellers(buyers, t["merchants"], t["geo_points"]),
        returning.time_to_next_order(orders, buyers, "2021-10-01"),
        returning.expected_orders(orders, buyers, "2021-07-01"),
        trend_breaks.order_trend_breaks(orders, buyers),
        suggestions.product_suggestions(lines, orders, buyers, t["catalog"]),
        communities.seller_communities(lines, orders, buyers),
        delivery_risk.late_delivery_risk(orders, lines, buyers, t["merchants"], "2021-07-01"),
    ):
        assert result.count() == 0


# --- suggestions --------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("long", [1, 4, 20])
def test_long_lists_give_the_same_suggestions(spark, folder, long):
    path = os.path.join(data_root(), folder)
    t = read_marketplace(spark, path)
    found = suggestions.product_suggestions(t.purchase_lines, t.purchases, t.buyers, t.catalog, long=long)
    assert_same_rows(found, duck_for(path).execute(suggestions.PRODUCT_SUGGESTIONS_SQL).df())


def test_repeated_lines_count_once_without_a_shuffle_of_their_own(spark):
    """Made-up tables: repeated lines and orders, and lines and buyers that lack an id."""
    lines = spark.createDataFrame([("a", "p"), ("a", "p"), ("a", "q"), ("b", "p"), ("b", None), ("c", "q"), ("c", "x"), ("d", "q")], "order_id string, product_id string")
    orders = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2"), ("c", "3"), ("d", "4")], "order_id string, customer_id string")
    buyers = spark.createDataFrame([("1", "ann"), ("2", "ann"), ("2", "ann"), ("3", "bob"), ("4", None)], "customer_id string, customer_unique_id string")
    products = spark.createDataFrame([("p", 0), ("q", 1)], "product_id string, item long")
    held = suggestions.products_of_people(lines, orders, buyers, products)
    assert {r.customer_unique_id: r.held for r in held.collect()} == {"ann": [0, 1], "bob": [1]}
    assert not re.search(r"hashpartitioning\(order_id#\d+, item", held._jdf.queryExecution().executedPlan().toString())


def test_scores_are_not_added_up_again_after_looking_up_long_lists(spark):
    """Made-up sets, of which the last has no long list."""
    sets = spark.createDataFrame([(0, [1, 2, 3], 2), (1, [1, 4], 3), (2, [5, 6], 1), (3, [6], 1)], "set long, held array<long>, people long")
    best = suggestions.best_of_sets(sets, 2, 2)
    rows = sorted(tuple(r) for r in best.select("set", "suggestion_rank", "other", "score").collect())
    assert rows == [(0, 1, 4, 3), (1, 1, 2, 2), (1, 2, 3, 2), (3, 1, 5, 1)]
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join LeftOuter, ((group")]


def test_a_person_with_very_many_products_is_not_paired_out(spark):
    sets = spark.createDataFrame([(0, list(range(3000)), 1), (1, [5, 7], 2), (2, [7], 9)], "set long, held array<long>, people long")
    lists, uses = suggestions.companions(sets, suggestions.LONG)
    assert lists.count() == 3000 + 2
    assert sorted(tuple(r) for r in uses.where("set > 0").collect()) == [(1, -1, 2), (1, 5, 1), (1, 7, 1), (2, -1, 1), (2, 7, 1)]
    best = [tuple(r) for r in suggestions.best_of_sets(sets, 2, suggestions.LONG).orderBy("set", "suggestion_rank").select("set", "other", "score").collect()]
    assert best == [(1, 0, 2), (1, 1, 2), (2, 5, 3), (2, 0, 1)]


# --- late deliveries --------------------------------------------------------------

def test_late_orders_get_higher_scores(spark):
    rows = studies.late_delivery_risk(spark, os.path.join(data_root(), "sf0.1")).collect()
    assert len({r.order_id for r in rows}) == len(rows)
    assert all(0 <= r.late_probability <= 1 for r in rows)
    late, fine = (np.array([r.late_probability for r in rows if r.arrived_late is known]) for known in (True, False))
    better = (late[:, None] > fine).mean() + (late[:, None] == fine).mean() / 2
    assert len(late) >= 30 and better >= 0.8


def test_risk_does_not_look_at_what_comes_later(spark):
    t = read_marketplace(spark, os.path.join(data_root(), "sf0.01"))
    new = F.col("order_purchase_timestamp") >= "2021-07-01"
    unknown = F.lit(None).cast("timestamp_ntz")
    blank = t.purchases.withColumns(
        {
            "order_status": F.when(new, F.lit("created")).otherwise(F.col("order_status")),
            **{c: F.when(~new, F.col(c)).otherwise(unknown) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")},
        }
    )
    first, second = (
        {r.order_id: (round(r.late_probability, 9), r.arrived_late) for r in late_delivery_risk(p, t.purchase_lines, t.buyers, t.merchants, "2021-07-01").collect()}
        for p in (t.purchases, blank)
    )
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}
    assert any(v[1] is not None for v in first.values()) and all(v[1] is None for v in second.values())


# --- price history -----------------------------------------------------------------

def test_a_hot_product_is_split_by_day(spark):
    t0 = dt.datetime(2020, 1, 1)
    n = 3000
    orders = [(f"o{i:05}", t0 + dt.timedelta(hours=i // 2)) for i in range(n)]
    lines = [(o, 1, "hot", None if i % 7 == 0 else float(i)) for i, (o, _) in enumerate(orders)]
    purchases = spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz")
    table = spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string, price double")
    found = {r.order_id: (r.previous_price, r.previous_sale_time) for r in price_history.price_at_last_sale(table, purchases).collect()}
    last, best = (None, None), {}
    for hour, group in itertools.groupby(range(n), key=lambda i: i // 2):
        group = list(group)
        best.update({f"o{i:05}": last for i in group})
        priced = [i for i in group if i % 7]
        last = (float(priced[-1]), t0 + dt.timedelta(hours=hour)) if priced else last
    assert found == best


def test_items_are_moved_to_their_products_once(spark):
    """Made-up sales: a repeated line, lines without product, price, order or time, and a time that two orders share."""
    one, two, three = (dt.datetime(2020, 1, d, 12) for d in (1, 1, 2))
    purchases = spark.createDataFrame([("a", one), ("b", two), ("c", three), ("c", three), ("d", None)], "order_id string, order_purchase_timestamp timestamp_ntz")
    rows = [("a", 1, "p", 1.0), ("a", 1, "p", 1.0), ("a", 2, "p", None), ("b", 1, "p", 3.0), ("c", 1, "p", 4.0), ("c", 2, None, 5.0), ("d", 1, "p", 6.0), ("e", 1, "p", 7.0), ("p", 1, None, None)]
    lines = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, price double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        prices = price_history.price_at_last_sale(lines, purchases)
        found = sorted(((*r[:2], *r[4:]) for r in prices.collect()))
        plan = prices._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    last = {("c", 1): (3.0, two)}
    assert found == [(*key, *last.get(key, (None, None))) for key in sorted({r[:2] for r in rows})]
    assert plan.count("LeftOuter") == 1 and plan.count("ReusedExchange") == 1


# --- expected orders ---------------------------------------------------------------

def likelihood(x: np.ndarray, t: np.ndarray, shape: float, rate: float) -> float:
    gamma = np.array([math.lgamma(shape + v) - math.lgamma(shape) for v in range(int(x.max()) + 1)])
    return float((gamma[x.astype(int)] + shape * np.log(rate / (rate + t)) - x * np.log(rate + t)).sum())


def test_order_rates_are_the_most_likely_ones(spark):
    draw = np.random.default_rng(7)
    t = draw.uniform(5, 900, 4000)
    x = draw.poisson(draw.gamma(0.6, 1 / 150, 4000) * t)
    people = spark.createDataFrame([(int(a), float(b)) for a, b in zip(x, t)], "x long, t double")
    shape, rate = returning.fit_order_rates(people)
    assert 0.5 < shape < 0.7 and 120 < rate < 190
    best = likelihood(x, t, shape, rate)
    for a, b in itertools.product((0.999, 1, 1.001), repeat=2):
        assert likelihood(x, t, shape * a, rate * b) <= best + 1e-7


def test_people_who_all_order_alike_share_one_rate(spark):
    people = spark.createDataFrame([(2, 100.0), (2, 100.0), (1, 100.0)], "x long, t double")
    assert returning.fit_order_rates(people) is None
    assert returning.fit_order_rates(people.withColumn("x", F.lit(0))) is None


def test_expected_orders_of_a_table(spark):
    path = os.path.join(data_root(), "sf0.1")
    found = studies.expected_orders(spark, path)
    totals = returning.order_forecast_totals(found).first()
    assert totals.people == found.select("customer_unique_id").distinct().count()
    assert 0.5 * totals.actual_orders < totals.expected_orders < 2 * totals.actual_orders
    sql = """
        SELECT customer_unique_id, count(DISTINCT order_id) FILTER (order_purchase_timestamp < TIMESTAMP '2021-07-01') AS past_orders,
               count(DISTINCT order_id) FILTER (order_purchase_timestamp >= TIMESTAMP '2021-07-01' AND order_purchase_timestamp < TIMESTAMP '2021-09-29') AS actual_orders
        FROM purchases JOIN buyers USING (customer_id)
        WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL GROUP BY 1 HAVING past_orders > 0
    """
    assert_same_rows(found.drop("expected_orders"), duck_for(path).execute(sql).df())


# --- trend breaks ------------------------------------------------------------------

def best_split(counts: list[float], shortest: int) -> list[int]:
    """Tries every split."""
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    penalty = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2
    options = []
    for runs in range(1, n // shortest + 1):
        for breaks in itertools.combinations(range(shortest, n - shortest + 1), runs - 1):
            bounds = [0, *breaks, n]
            if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
                parts = [counts[a:b] for a, b in zip(bounds, bounds[1:])]
                cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + penalty * runs
                options.append((round(cost, 6), runs, breaks))
    return [0, *min(options)[2]]


def test_runs_equal_trying_every_split():
    draw = np.random.default_rng(9)
    for n in (1, 5, 11, 12, 13, 26, 30):
        for _ in range(12):
            level = np.repeat(draw.integers(0, 9, 6), 6)[:n]
            counts = (level + draw.integers(0, 3, len(level))).astype(float)
            assert level_runs(counts, 6, 3.0) == best_split(counts.tolist(), 6)
    assert level_runs(np.full(400, 7.0), 28, 3.0) == [0]


def test_planted_breaks_are_found(spark):
    day, draw, orders = dt.datetime(2021, 1, 1), np.random.default_rng(2), []
    for state, levels in (("AA", (3, 12, 5)), ("BB", (6, 6, 6))):
        for i in range(180):
            orders += [(f"{state}{i}-{k}", state, day + dt.timedelta(days=i, hours=k % 24)) for k in range(levels[i // 60] + int(draw.integers(0, 2)))]
    purchases = spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    buyers = spark.createDataFrame([("AA", "AA"), ("BB", "BB"), ("BB", "BB")], "customer_id string, customer_state string")
    found = sorted((r.customer_state, r.first_day, r.last_day) for r in order_trend_breaks(purchases, buyers).collect())
    start = day.date()
    at = lambda i: start + dt.timedelta(days=i)
    assert found == [("AA", at(0), at(59)), ("AA", at(60), at(119)), ("AA", at(120), at(179)), ("BB", at(0), at(179))]


# --- seller groups -------------------------------------------------------------------

def plain_communities(bought: set[tuple[str, str]], rounds: int = 50) -> dict[str, str]:
    """The same rounds on (seller, person) pairs, in one process."""
    people = defaultdict(set)
    for seller, person in bought:
        people[seller].add(person)
    n = len({p for _, p in bought})
    strength = defaultdict(dict)
    for a, b in itertools.permutations(people, 2):
        value = len(people[a] & people[b]) * n - len(people[a]) * len(people[b])
        if value > 0:
            strength[a][b] = value
    labels = {s: s for s in people}
    for _ in range(rounds):
        new = dict(labels)
        for seller, links in strength.items():
            votes = Counter({labels[seller]: max(links.values())})
            for other, value in links.items():
                votes[labels[other]] += value
            new[seller] = min(votes, key=lambda label: (-votes[label], label))
        if new == labels:
            break
        labels = new
    return labels


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_equal_plain_rounds(spark, folder):
    path = os.path.join(data_root(), folder)
    pairs = duck_for(path).execute(
        """SELECT DISTINCT seller_id, customer_unique_id FROM purchase_lines JOIN purchases USING (order_id) JOIN buyers USING (customer_id)
           WHERE seller_id IS NOT NULL AND customer_unique_id IS NOT NULL"""
    ).fetchall()
    found = {r.seller_id: r.community_id for r in studies.seller_communities(spark, path).collect()}
    assert found == plain_communities(set(pairs))


@pytest.mark.parametrize("long", [1, 3, 6])
def test_links_by_kind_give_the_same_communities(spark, long):
    draw = np.random.default_rng(long)
    bought = {(f"s{s:02}", f"p{p}") for p in range(60) for s in draw.integers(0, 24, int(draw.integers(1, 5)))}
    bought |= {(f"s{s:02}", f"long{p}") for p in range(3) for s in draw.permutation(30)[:14]}
    lines = spark.createDataFrame([(f"{s}/{p}", s) for s, p in bought], "order_id string, seller_id string")
    purchases = spark.createDataFrame([(f"{s}/{p}", p) for s, p in bought], "order_id string, customer_id string")
    buyers = spark.createDataFrame([(p, p) for p in {p for _, p in bought}], "customer_id string, customer_unique_id string")
    for rounds in (1, 50):
        found = {r.seller_id: r.community_id for r in seller_communities(lines, purchases, buyers, rounds, long).collect()}
        assert found == plain_communities(bought, rounds)


def test_a_person_with_very_many_sellers_does_not_link_each_two(spark):
    checkpoint_root(spark)
    baskets = spark.createDataFrame([(0, list(range(2000)), 1), (1, [3, 4], 5), (2, [5000], 100)], "basket long, held array<long>, people long")
    sellers, votes, kinds = communities.seller_links(baskets)
    assert (sellers.count(), votes.count(), kinds.count()) == (2001, 2000 + 2, 4)


def test_planted_groups_are_found(spark):
    bought = [(f"{group}{s}", f"{group}-{p}") for group in "ab" for s in range(4) for p in range(12) if p % 6 != s]
    bought += [("a0", "b-1"), ("lonely", "x")]
    lines = spark.createDataFrame([(f"{s}/{p}", s) for s, p in bought], "order_id string, seller_id string")
    purchases = spark.createDataFrame([(f"{s}/{p}", p) for s, p in bought], "order_id string, customer_id string")
    buyers = spark.createDataFrame([(p, p) for p in {p for _, p in bought}], "customer_id string, customer_unique_id string")
    groups = defaultdict(set)
    for r in seller_communities(lines, purchases, buyers).collect():
        groups[r.community_id].add(r.seller_id)
    assert sorted(map(sorted, groups.values())) == [["a0", "a1", "a2", "a3"], ["b0", "b1", "b2", "b3"], ["lonely"]]

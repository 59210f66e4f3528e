"""Late deliveries per tier against a plain count over the tiers of all people."""

from __future__ import annotations

import os

import pandas as pd
from conftest import data_root

from bazaarlens.plans import jobs


def test_late_deliveries_per_tier(spark):
    folder = os.path.join(data_root(), "odd")
    purchases, buyers = (pd.read_parquet(f"{folder}/{name}.parquet") for name in ("purchases", "buyers"))
    tiers = jobs.rfm_tier(spark, folder, as_of="2021-10-01").toPandas()[["customer_unique_id", "rfm_final_score"]]
    orders = purchases[purchases.order_status == "delivered"].merge(buyers, on="customer_id").merge(tiers, on="customer_unique_id")
    orders = orders[orders.order_delivered_customer_date.notna()]
    late = orders.order_delivered_customer_date.dt.normalize() > orders.order_estimated_delivery_date.dt.normalize()
    wanted = {tier: (0, 0) for tier in tiers.rfm_final_score}
    wanted |= {tier: (len(g), int(g.sum())) for tier, g in late.groupby(orders.rfm_final_score)}
    found = jobs.late_delivery_by_tier(spark, folder, as_of="2021-10-01").collect()
    assert {r.cluster: (r.num_orders, r.late_orders) for r in found} == wanted
    assert all(r.late_pct == 100 * r.late_orders / r.num_orders for r in found if r.num_orders)

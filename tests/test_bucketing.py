"""Bucketed copies give the same RFM results with fewer shuffles."""

from __future__ import annotations

import os

from bazaarlens.operators import rfm
from bazaarlens.sources.bucketing import bucket_marketplace
from bazaarlens.sources.tables import read_marketplace
from conftest import data_root

AS_OF = "2021-10-01 00:00:00"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_skip_the_order_id_shuffles(spark):
    plain = read_marketplace(spark, os.path.join(data_root(), "odd"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed = bucket_marketplace(spark, plain, "bazaarlens_test", 8)
        want = rfm.rfm_table(plain.purchases, plain.purchase_lines, plain.buyers, AS_OF)
        got = rfm.rfm_table(bucketed.purchases, bucketed.purchase_lines, bucketed.buyers, AS_OF)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        plain_plan, bucketed_plan = _plan(want), _plan(got)
        assert "hashpartitioning(order_id" in plain_plan
        assert "hashpartitioning(order_id" not in bucketed_plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

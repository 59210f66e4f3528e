"""Approximate distinct counts, spend quartiles and k-means segments,
checked against exact brute-force answers."""

from __future__ import annotations

import os

import pytest

from bazaarlens.operators import clustering, geo, rfm
from bazaarlens.sources.tables import read_marketplace
from conftest import data_root

AS_OF = "2021-10-01 00:00:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_persons_within_five_percent(spark, folder):
    t = read_marketplace(spark, os.path.join(data_root(), folder))
    exact = {r[0]: r[1] for r in geo.persons_per_state(t.buyers).collect()}
    approx = {r[0]: r[1] for r in geo.persons_per_state_approx(t.buyers).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        if n == 0:
            assert approx[state] == 0
        else:
            assert abs(approx[state] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spend_quartiles_rank_error(spark, folder):
    t = read_marketplace(spark, os.path.join(data_root(), folder))
    scored = rfm.scored_people(t.purchases, t.purchase_lines, t.buyers, AS_OF)
    spends: dict[int, list[float]] = {}
    sizes: dict[int, int] = {}
    for r in scored.select("rfm_final_score", "spend").collect():
        sizes[r[0]] = sizes.get(r[0], 0) + 1
        if r[1] is not None:
            spends.setdefault(r[0], []).append(r[1])
    rows = rfm.spend_quantiles_by_tier(scored).collect()
    assert {r.cluster: r.num_customers for r in rows} == sizes
    for r in rows:
        values = sorted(spends.get(r.cluster, []))
        n = len(values)
        for q, got in ((0.25, r.spend_p25), (0.5, r.spend_p50), (0.75, r.spend_p75)):
            if n == 0:
                assert got is None
                continue
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_kmeans_segments_are_ordered_by_strength(spark):
    t = read_marketplace(spark, os.path.join(data_root(), "sf0.01"))
    scored = rfm.scored_people(t.purchases, t.purchase_lines, t.buyers, AS_OF)
    seg = clustering.kmeans_segments(scored, k=4)
    rows = seg.collect()
    assert len(rows) == scored.count()
    assert {r.segment for r in rows} <= {1, 2, 3, 4}
    strength: dict[int, list[float]] = {}
    for r in rows:
        # Unknown scores are clustered as 0.
        w = 0.45 * (r.recency_score or 0.0) + 0.30 * r.frequency_score + 0.25 * (r.monetary_score or 0.0)
        strength.setdefault(r.segment, []).append(w)
    means = [sum(v) / len(v) for _, v in sorted(strength.items())]
    assert means == sorted(means)


def test_kmeans_assigns_points_to_the_nearest_segment_mean(spark):
    import numpy as np

    t = read_marketplace(spark, os.path.join(data_root(), "sf0.01"))
    scored = rfm.scored_people(t.purchases, t.purchase_lines, t.buyers, AS_OF)
    rows = clustering.kmeans_segments(scored, k=5).collect()
    points = np.array([[r.recency_score or 0.0, r.frequency_score, r.monetary_score or 0.0] for r in rows])
    labels = np.array([r.segment for r in rows])
    segments = sorted(set(labels))
    means = np.array([points[labels == s].mean(axis=0) for s in segments])
    nearest = np.array(segments)[np.argmin(((points[:, None, :] - means[None, :, :]) ** 2).sum(axis=2), axis=1)]
    assert (nearest == labels).mean() >= 0.98

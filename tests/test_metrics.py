"""Worked values of the ranking and classification metrics, and properties."""

import math

import numpy as np
import pytest

from tests.conftest import sf_dir
from tidewire.operators import monitoring as mon
from tidewire.plans import models

# labels, scores, k, global NDCG (ties averaged), per-query NDCG@k (ties by position)
WORKED = [
    ([1, 0, 1, 0], [0.9, 0.8, 0.7, 0.1], 10, 0.919721, 0.919721),
    ([1, 0, 0, 0], [0.5, 0.5, 0.5, 0.5], 10, 0.640402, 1.0),
    ([0, 1, 0, 1], [0.9, 0.5, 0.5, 0.5], 2, 0.257902, 0.386853),
    ([2, 0, 1], [0.1, 0.9, 0.5], 10, 0.619906, 0.586883),
    ([0, 0, 0], [0.3, 0.2, 0.1], 10, 0.0, 1.0),
]


def _metrics(spark, latencies):
    rows = [(i, "U1", 3, float(x), None) for i, x in enumerate(latencies)]
    return spark.createDataFrame(rows, "id long, user_id string, num_items int, latency_ms double, created_at timestamp")


def test_latency_summary_and_status(spark):
    got = mon.latency_summary(_metrics(spark, [10, 20, 40])).first()
    assert tuple(got) == (3, 23.33, 10.0, 40.0)
    empty = _metrics(spark, [])
    assert tuple(mon.latency_summary(empty).first()) == (0, 0.0, 0.0, 0.0)
    status = mon.request_status(empty).first()
    assert status.total_requests == 0 and status.avg_latency_ms == 0.0 and status.last_request_at is None


def test_percentiles_exact_and_approximate(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.lognormal(3.7, 0.5, 5001), 3)
    df = _metrics(spark, x)
    got = mon.latency_percentiles(df).first()
    for q, v in ((0.5, got.p50), (0.95, got.p95), (0.99, got.p99)):
        assert v == pytest.approx(np.quantile(x, q), abs=1e-9)
    approx = mon.latency_percentiles_approx(df).first()
    xs = np.sort(x)
    n = len(xs)
    for q, v in ((0.5, approx.p50), (0.95, approx.p95), (0.99, approx.p99)):
        ranks = np.flatnonzero(xs == v) + 1
        assert len(ranks) and np.min(np.abs(ranks - math.ceil(q * n))) <= max(1, 0.001 * n)
    none = mon.latency_percentiles(_metrics(spark, [])).first()
    assert none.p50 is None and none.meets_p50 is None


def test_recent_latencies_limit_is_checked(spark):
    with pytest.raises(ValueError):
        mon.recent_latencies(_metrics(spark, [1.0]), 0)
    with pytest.raises(ValueError):
        mon.recent_latencies(_metrics(spark, [1.0]), 1001)


def test_blend_weight_search_agrees_with_the_even_blend(spark):
    base = sf_dir("sf0.001")
    found = {r.ranker_percent: r for r in models.blend_weight_search(spark, base).collect()}
    even = models.validation_ndcg(spark, base).first()["mean_ndcg_at_10"]
    assert sorted(found) == list(range(0, 101, 10))
    assert abs(found[50].mean_ndcg_at_10 - even) < 1e-9
    best = [r for r in found.values() if r.best]
    assert len(best) == 1 and round(best[0].mean_ndcg_at_10, 9) == max(round(r.mean_ndcg_at_10, 9) for r in found.values())

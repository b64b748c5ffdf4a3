"""Request validation, cleaning, candidate expansion and ranking on hand-built payloads."""

import json

import pytest
from pyspark.sql import functions as F

from tidewire.operators import ranking as rk
from tidewire.sources import schemas


def _raw(spark, bodies):
    rows = [(i, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RANK_REQUESTS_RAW).withColumn(
        "created_at", F.lit("2026-11-02 10:00:00").cast("timestamp")
    )


def test_rank_ties_keep_input_order(spark):
    rows = [(1, "U1", None, 0, "C", 0.5), (1, "U1", None, 1, "A", 0.5), (1, "U1", None, 2, "B", 0.9),
            (1, "U1", None, 3, "A", 0.5)]
    df = spark.createDataFrame(rows, "request_id long, user_id string, created_at timestamp, pos int, item_id string, score double")
    got = rk.collect_rankings(df).first()
    assert [x.item_id for x in got.ranked_items] == ["B", "C", "A", "A"]
    assert got.num_items == 4
    top = rk.collect_rankings(df, top_k=2).first()
    assert [x.item_id for x in top.ranked_items] == ["B", "C"] and top.num_items == 4
    with pytest.raises(ValueError):
        rk.collect_rankings(df, top_k=0)


def test_rank_job_quarantines_audits_and_is_rerun_safe(spark, scratch):
    import os

    from tidewire.plans.requests import rank_requests_job
    from tests.test_models import FIXED_NET, FIXED_TREES
    from tidewire.operators.trees import TreeEnsemble

    # Made-up payloads: two valid (one delivered twice) and one malformed.
    bodies = [
        json.dumps({"user_id": "U1", "item_ids": ["N1", "N2"], "context_features": {"impressions": 2, "hour_of_day": 13}}),
        '{"user_id": "U2", "item_ids": [',
        json.dumps({"user_id": "U3", "item_ids": ["N3"]}),
    ]
    raw = _raw(spark, bodies).unionByName(_raw(spark, bodies[:1]))
    src = os.path.join(scratch, "requests")
    raw.write.parquet(src)
    TreeEnsemble(FIXED_TREES, "fixed").save(spark, os.path.join(scratch, "ranker"))
    FIXED_NET.save(spark, os.path.join(scratch, "click"))
    paths = [os.path.join(scratch, x) for x in ("out", "quarantine", "audit")]
    args = (spark, src, os.path.join(scratch, "ranker"), os.path.join(scratch, "click"), *paths)
    first = rank_requests_job(*args).collect()
    again = rank_requests_job(*args).collect()
    assert sorted(r.request_id for r in first) == [0, 2] and len(again) == 2
    q = spark.read.parquet(paths[1]).collect()
    assert [(r.request_id, r.reject_reason) for r in q] == [(1, "malformed_json")]
    assert spark.read.parquet(paths[2]).count() == 2
    with pytest.raises(Exception):
        rank_requests_job(spark, src, os.path.join(scratch, "nope"), os.path.join(scratch, "click"), *paths)


def test_rank_candidates_window_matches_collected_order(spark):
    rows = [(1, "U1", None, 0, "C", 0.5), (1, "U1", None, 1, "A", 0.5), (1, "U1", None, 2, "B", 0.9),
            (1, "U1", None, 3, "A", None)]
    df = spark.createDataFrame(rows, "request_id long, user_id string, created_at timestamp, pos int, item_id string, score double")
    ranked = rk.rank_candidates(df).orderBy("rank").collect()
    assert [(r.item_id, r.rank) for r in ranked] == [("B", 1), ("C", 2), ("A", 3), ("A", 4)]
    assert [x.item_id for x in rk.collect_rankings(df).first().ranked_items] == ["B", "C", "A", "A"]

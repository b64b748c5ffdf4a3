"""Steps that must not move or hold more than their results need."""

import numpy as np
from pyspark.sql import functions as F
from tidewire.operators.impressions import aggregate_impressions
from tidewire.plans import models
from tidewire.plans.features import build_features, write_features
from tidewire.sources import schemas


def _log(spark, count=3):
    rows = [(f"U{i % 2}", str(i), "11/2/2026 12:03:10 AM", "N1", f"N1-1 N2-0 N{i + 3}-0") for i in range(count)]
    return spark.createDataFrame(rows, "user_id string, imp_id string, imp_time string, history string, impressions string")


def _catalog(spark):
    rows = [{"news_id": n, "category": c} for n, c in (("N1", "a"), ("N1", "b"), ("N1", "b"), ("N2", "a"))]
    return spark.createDataFrame(rows, schemas.NEWS)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_without_content_repeat_like_the_feature_table_and_need_one_shuffle(spark):
    log, news = _log(spark), _catalog(spark)
    lean, full = build_features(log, news, content=False), build_features(log, news)
    assert sorted(lean.collect()) == sorted(full.select(lean.columns).collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(build_features(log, news, content=False))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_partitions_of_the_log_grow_with_its_lines(spark, monkeypatch):
    monkeypatch.setattr("tidewire.operators.impressions.LINES_PER_TASK", 2)
    assert aggregate_impressions(_log(spark, 60)).rdd.getNumPartitions() == 30


def test_written_features_keep_their_partitions(spark, scratch):
    rows = spark.range(40, numPartitions=4)
    write_features(rows, f"{scratch}/features")
    assert spark.read.parquet(f"{scratch}/features").select(F.input_file_name()).distinct().count() == 4


def test_rows_of_a_large_log_are_ranked_in_many_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidewire.operators.impressions.LINES_PER_TASK", 2)
    _log(spark, 60).write.parquet(f"{scratch}/behaviors.parquet")
    lists = spark.range(60).select(F.col("id").cast("string").alias("user_id"), F.col("id").cast("string").alias("imp_id"), F.lit("N1").alias("news_id"), F.lit(0.5).alias("score"))
    monkeypatch.setattr(models, "scored_matrix", lambda *args: lists)
    assert models.rerank_impressions(spark, scratch).rdd.getNumPartitions() == 30

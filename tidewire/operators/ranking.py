"""Blending, ranking and list collection for candidates and displayed lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.network import ClickNetwork
from tidewire.operators.requests import request_features
from tidewire.operators.trees import TreeEnsemble

W_RANKER = W_CLICK = 0.5


def blend_scores(df: DataFrame, w_ranker: float = 0.5, w_click: float = 0.5,
                 ranker_col: str = "ranker_score", click_col: str = "click_prob") -> DataFrame:
    """score = w_ranker * raw tree score + w_click * click probability, without rescaling."""
    return df.withColumn("score", F.lit(w_ranker) * F.col(ranker_col) + F.lit(w_click) * F.col(click_col))


def score_both(df: DataFrame, ranker: TreeEnsemble, click: ClickNetwork,
               w_ranker: float = W_RANKER, w_click: float = W_CLICK) -> DataFrame:
    """Adds ranker_score, click_prob and their blend ``score`` from impressions and avg_hour."""
    scored = click.transform(ranker.transform(df, "ranker_score"), "click_prob")
    return blend_scores(scored, w_ranker, w_click)


def _sort_key(score: Column) -> Column:
    """Ascending key for 'score descending, nulls last'."""
    return F.when(score.isNull(), F.lit(float("inf"))).otherwise(-score)


def rank_candidates(scored: DataFrame, top_k: int | None = None) -> DataFrame:
    """Adds ``rank`` from 1 per request: score descending, ties in input position order, duplicates kept.

    A request holds at most 1000 candidates, so each window partition is
    small; with ``top_k`` Spark limits rows per request before the shuffle.
    """
    order = Window.partitionBy("request_id").orderBy(_sort_key(F.col("score")), F.col("pos"))
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top_k) if top_k is not None else ranked


def collect_rankings(scored: DataFrame, top_k: int | None = None, scorer: str = "models") -> DataFrame:
    """One row per request: its candidates as (item_id, score), best first, ties by position.

    The candidate list of a request is at most 1000 items (validation bounds
    it), so it is sorted as one array inside the aggregation. ``scored`` is
    usually already hash-partitioned by request_id, so this adds no shuffle.
    """
    entry = F.struct(
        _sort_key(F.col("score")).alias("k"), F.col("pos").alias("pos"),
        F.col("item_id").alias("item_id"), F.col("score").alias("score"),
    )
    agg = scored.groupBy("request_id", "user_id", "created_at").agg(
        F.count(F.lit(1)).cast("int").alias("num_items"),
        F.sort_array(F.collect_list(entry)).alias("_ranked"),
    )
    items = F.transform("_ranked", lambda e: F.struct(e["item_id"].alias("item_id"), e["score"].alias("score")))
    if top_k is not None:
        if top_k < 1:
            raise ValueError("top_k must be at least 1")
        items = F.slice(items, 1, top_k)
    return agg.select(
        "request_id", "user_id", "created_at", "num_items", items.alias("ranked_items"),
        F.lit(scorer).alias("scorer"),
    )


def rank_valid_requests(valid: DataFrame, ranker: TreeEnsemble, click: ClickNetwork, top_k: int | None = None,
                        w_ranker: float = W_RANKER, w_click: float = W_CLICK) -> DataFrame:
    """Ranked item lists of valid, de-duplicated requests.

    Every candidate of a request has the request's inputs and so its score.
    Ties keep the order of the request, which is therefore the ranking.
    """
    if top_k is not None and top_k < 1:
        raise ValueError("top_k must be at least 1")
    scored = score_both(request_features(valid), ranker, click, w_ranker, w_click)
    count = F.size("item_ids")
    items = F.arrays_zip("item_ids", F.array_repeat("score", count)).cast("array<struct<item_id: string, score: double>>")
    return scored.select(
        "request_id", "user_id", "created_at", count.alias("num_items"),
        (items if top_k is None else F.slice(items, 1, top_k)).alias("ranked_items"), F.lit("models").alias("scorer"),
    )


def rank_within(df: DataFrame, group: list[str], score: str = "score", tie: str = "news_id") -> DataFrame:
    """Adds ``rank`` 1..n within each group: score descending, ties by ``tie`` in binary order."""
    order = Window.partitionBy(*group).orderBy(_sort_key(F.col(score)), F.col(tie).cast("binary"))
    return df.withColumn("rank", F.row_number().over(order).cast("int"))

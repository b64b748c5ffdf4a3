"""Explicit schemas of every input and output table."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BEHAVIORS_COLUMNS = ("user_id", "imp_id", "imp_time", "history", "impressions")
NEWS_COLUMNS = ("news_id", "category", "subcategory", "title", "abstract", "url", "title_ent", "abs_ent")

BEHAVIORS = struct(*[(c, S) for c in BEHAVIORS_COLUMNS])
NEWS = struct(*[(c, S) for c in NEWS_COLUMNS])

RANK_REQUESTS_RAW = struct(("request_id", L), ("created_at", TS), ("body", S))

REQUEST_LOG = struct(
    ("id", L), ("user_id", S), ("num_items", I), ("latency_ms", D), ("status", I), ("created_at", TS)
)
RANKING_METRICS = struct(("id", L), ("user_id", S), ("num_items", I), ("latency_ms", D), ("created_at", TS))

USER_FEEDBACK = struct(
    ("id", L), ("user_id", S), ("item_id", S), ("feedback_score", I), ("feedback_text", S), ("created_at", TS)
)

MODEL_METADATA = struct(
    ("id", L), ("model_name", S), ("version", S), ("accuracy", D), ("ndcg_at_10", D),
    ("deployed_at", TS), ("created_at", TS),
)

RANKER_TREES = struct(
    ("version", S), ("tree", I), ("node", I), ("feature", S), ("threshold", D),
    ("left", I), ("right", I), ("value", D),
)

CLICK_WEIGHTS = struct(("version", S), ("layer", I), ("unit", I), ("input", I), ("weight", D))

FEATURES = struct(
    ("news_id", S), ("user_id", S), ("imp_id", S), ("impressions", L), ("clicks", L),
    ("avg_hour", D), ("ctr", D), ("category_idx", D), ("title_len", I), ("abstract_len", I),
)

RANKED_ITEM = T.ArrayType(struct(("item_id", S), ("score", D)), True)

SERVED_REQUESTS = struct(("id", L), ("request_id", L), ("latency_ms", D), ("served_at", TS))

TABLES = {
    "behaviors": BEHAVIORS,
    "news": NEWS,
    "news_previous": NEWS,
    "rank_requests": RANK_REQUESTS_RAW,
    "request_log": REQUEST_LOG,
    "served_requests": SERVED_REQUESTS,
    "user_feedback": USER_FEEDBACK,
    "model_metadata": MODEL_METADATA,
    "ranker_trees": RANKER_TREES,
    "click_weights": CLICK_WEIGHTS,
}

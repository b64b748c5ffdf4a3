"""Service monitoring over the request log: latency, errors, status and the model registry.

The request log holds one row per rank call (``status`` 200 for a served
call). The metrics views of the service only ever saw successes, so latency
reports filter to status 200 while error reports use every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.running import exact_percentiles

METRIC_COLUMNS = ("id", "user_id", "num_items", "latency_ms", "created_at")

# Service-level targets: latency percentiles in ms, and the failed-call share.
P50_TARGET_MS, P95_TARGET_MS, P99_TARGET_MS = 40.0, 100.0, 150.0
ERROR_RATE_TARGET = 0.001


def successes(request_log: DataFrame) -> DataFrame:
    """Metrics rows of served calls (status 200)."""
    return request_log.where(F.col("status") == 200).select(*METRIC_COLUMNS)


def is_failure(status: Column) -> Column:
    """Server-side failures only; client errors such as 422 do not count."""
    return status >= 500


def latency_summary(metrics: DataFrame) -> DataFrame:
    """One row: count and mean, min, max latency rounded half up to 2 decimals; zeros when empty."""
    return metrics.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.coalesce(F.round(F.avg("latency_ms"), 2), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(F.round(F.min("latency_ms"), 2), F.lit(0.0)).alias("min_latency_ms"),
        F.coalesce(F.round(F.max("latency_ms"), 2), F.lit(0.0)).alias("max_latency_ms"),
    )


def request_status(metrics: DataFrame) -> DataFrame:
    """One row: total requests, sum of latency / max(count, 1) unrounded, last request time."""
    return metrics.agg(
        F.count(F.lit(1)).alias("total_requests"),
        (F.coalesce(F.sum("latency_ms"), F.lit(0.0)) / F.greatest(F.count(F.lit(1)), F.lit(1))).alias(
            "avg_latency_ms"
        ),
        F.max("created_at").alias("last_request_at"),
    )


def recent_latencies(metrics: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` (1 to 1000) rows, newest first, ties by id descending.

    Spark plans the sort + limit as a per-partition top-k, so only ``limit``
    rows per partition move; the final numbering runs over at most ``limit``
    rows.
    """
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= 1000:
        raise ValueError("limit must be an integer from 1 to 1000")
    newest = metrics.orderBy(F.desc("created_at"), F.desc("id")).limit(limit)
    order = Window.orderBy(F.desc("created_at"), F.desc("id"))
    return newest.select(
        F.row_number().over(order).cast("int").alias("position"), "id", "latency_ms", "created_at", "user_id"
    )


def _flag(value: Column, target: float) -> Column:
    return F.when(value.isNotNull(), value < F.lit(target))


#: Latency percentiles of the service-level report.
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def latency_percentiles(metrics: DataFrame) -> DataFrame:
    """Exact P50, P95, P99 (linear interpolation between order statistics) and target flags."""
    return exact_percentiles(metrics, "latency_ms", PERCENTILES).select(
        "p50", "p95", "p99",
        _flag(F.col("p50"), P50_TARGET_MS).alias("meets_p50"),
        _flag(F.col("p95"), P95_TARGET_MS).alias("meets_p95"),
        _flag(F.col("p99"), P99_TARGET_MS).alias("meets_p99"),
    )


def latency_percentiles_approx(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P50, P95, P99 with a rank error of at most n / accuracy."""
    p = metrics.agg(
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p")
    )
    return p.select(F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def hourly(df: DataFrame, ts: str = "created_at", every: str = "1 hour") -> DataFrame:
    """Adds ``window_start``: the start of the tumbling UTC window holding ``ts``."""
    return df.withColumn("window_start", F.window(ts, every).start)


def latency_trend(metrics: DataFrame, every: str = "1 hour") -> DataFrame:
    """Per tumbling window: requests, requests per second, mean, min and max latency."""
    seconds = {"1 hour": 3600.0, "1 minute": 60.0, "1 day": 86400.0}.get(every)
    if seconds is None:
        raise ValueError("every must be '1 minute', '1 hour' or '1 day'")
    agg = hourly(metrics, every=every).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return agg.select(
        "window_start", "requests", (F.col("requests") / F.lit(seconds)).alias("requests_per_second"),
        "avg_latency_ms", "min_latency_ms", "max_latency_ms",
    )


def error_rate(request_log: DataFrame) -> DataFrame:
    """One row: total calls, failed calls, their share and whether it meets the target."""
    agg = request_log.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_failure(F.col("status"))).alias("failed"),
    )
    rate = F.try_divide(F.col("failed").cast("double"), F.col("total"))
    return agg.withColumn("error_rate", rate).withColumn(
        "meets_target", _flag(F.col("error_rate"), ERROR_RATE_TARGET)
    )


def error_rate_by_hour(request_log: DataFrame) -> DataFrame:
    """Per UTC hour: total, failed, error rate and whether it breaches the target."""
    agg = hourly(request_log).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_failure(F.col("status"))).alias("failed"),
    )
    rate = F.col("failed").cast("double") / F.col("total")
    return agg.withColumn("error_rate", rate).withColumn("breach", F.col("error_rate") >= ERROR_RATE_TARGET)


def latency_by_user(metrics: DataFrame) -> DataFrame:
    """Per user: requests, mean and max latency, last request time (partial aggregation absorbs hot users)."""
    return metrics.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.max("created_at").alias("last_request_at"),
    )


# Candidate-list size classes of a rank call, by upper bound.
LIST_SIZE_BUCKETS = ((10, "1-10"), (100, "11-100"), (1000, "101-1000"))


def latency_by_list_size(metrics: DataFrame) -> DataFrame:
    """Served calls by candidate-list size class: calls, mean latency and exact P95.

    Sizes above 1000 (never served) fall in "over 1000".
    """
    size = F.col("num_items")
    bucket = F.lit("over 1000")
    for upper, name in reversed(LIST_SIZE_BUCKETS):
        bucket = F.when(size <= upper, F.lit(name)).otherwise(bucket)
    sized = metrics.select(bucket.alias("list_size"), "latency_ms")
    calls = sized.groupBy("list_size").agg(F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("avg_latency_ms"))
    return calls.join(exact_percentiles(sized, "latency_ms", {"p95_latency_ms": 0.95}, ["list_size"]), "list_size", "left")


def slo_report(request_log: DataFrame) -> DataFrame:
    """Latency percentiles of successes and the error rate of all calls."""
    rate = error_rate(request_log).select("error_rate")
    both = exact_percentiles(successes(request_log), "latency_ms", PERCENTILES).unionByName(rate, allowMissingColumns=True)
    out = both.agg(*(F.max(c).alias(c) for c in both.columns))
    checks = [
        F.col("p50") < P50_TARGET_MS, F.col("p95") < P95_TARGET_MS,
        F.col("p99") < P99_TARGET_MS, F.col("error_rate") < ERROR_RATE_TARGET,
    ]
    any_null = F.col("p50").isNull() | F.col("p95").isNull() | F.col("p99").isNull() | F.col("error_rate").isNull()
    all_met = checks[0] & checks[1] & checks[2] & checks[3]
    return out.withColumn("all_met", F.when(~any_null, all_met))


def deployed_models(registry: DataFrame) -> DataFrame:
    """Per model name the row with the latest deployed_at, ties by larger id."""
    latest = registry.groupBy("model_name").agg(
        F.max_by(
            F.struct("version", "deployed_at", "accuracy", "ndcg_at_10"), F.struct("deployed_at", "id")
        ).alias("r")
    )
    return latest.select("model_name", "r.version", "r.deployed_at", "r.accuracy", "r.ndcg_at_10")


def feedback_reject_reason() -> Column:
    """First failing rule of a feedback row, or null when it is valid."""
    score = F.col("feedback_score")
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("item_id").isNull(), F.lit("missing_item_id"))
        .when(score.isNull() | ~score.between(1, 5), F.lit("bad_score"))
    )


def ingest_feedback(feedback: DataFrame) -> DataFrame:
    """Every feedback row unchanged, plus ``reject_reason`` (null when valid)."""
    return feedback.withColumn("reject_reason", feedback_reject_reason())


def item_feedback_summary(checked_feedback: DataFrame) -> DataFrame:
    """Per item over valid feedback: ratings, mean score and distinct users."""
    valid = checked_feedback.where(F.col("reject_reason").isNull())
    return valid.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("feedback_score").alias("mean_score"),
        F.count_distinct("user_id").alias("users"),
    )


def request_sessions(request_log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user's calls: one ends when the next call comes more than the gap later.

    Calls in the same slot of ``gap_seconds`` always share a session, so calls are
    first summed by slot. Only those sums are put in order for each user, and
    their number depends on the time span, not on how busy the user is. Calls
    without a time form one session of their own.
    """
    micros = F.unix_micros("created_at")
    served = F.when(F.col("status") == 200, F.col("latency_ms"))
    slots = request_log.groupBy("user_id", F.floor(micros / F.lit(gap_seconds * 1_000_000)).alias("slot")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("calls"),
        F.sum(served).alias("total"), F.count(served).alias("served"), F.max(served).alias("longest"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    fresh = F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = slots.withColumn("fresh", fresh).withColumn("session", F.sum("fresh").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("calls").alias("calls"),
        F.try_divide(F.sum("total"), F.sum("served")).alias("avg_latency_ms"), F.max("longest").alias("max_latency_ms"),
    ).drop("session")

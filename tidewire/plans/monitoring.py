"""Named monitoring jobs over the request log, user feedback and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators import deployments, feedback
from tidewire.operators import monitoring as mon
from tidewire.session import use_utc, work_dir
from tidewire.sources import schemas
from tidewire.sources.sinks import append_new_keys
from tidewire.sources.tables import read_metrics, read_table, table_path


def _log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "request_log")


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    return mon.successes(_log(spark, base))


def latency_summary(spark, base):
    return mon.latency_summary(_metrics(spark, base))


def request_status(spark, base):
    return mon.request_status(_metrics(spark, base))


def recent_latencies(spark, base, limit: int = 100):
    return mon.recent_latencies(_metrics(spark, base), limit)


def latency_percentiles(spark, base):
    return mon.latency_percentiles(_metrics(spark, base))


def latency_percentiles_approx(spark, base):
    return mon.latency_percentiles_approx(_metrics(spark, base))


def latency_trend(spark, base):
    return mon.latency_trend(_metrics(spark, base))


def error_rate(spark, base):
    return mon.error_rate(_log(spark, base))


def error_rate_by_hour(spark, base):
    return mon.error_rate_by_hour(_log(spark, base))


def latency_by_user(spark, base):
    return mon.latency_by_user(_metrics(spark, base))


def latency_by_list_size(spark, base):
    return mon.latency_by_list_size(_metrics(spark, base))


def slo_report(spark, base):
    return mon.slo_report(_log(spark, base))


def request_sessions(spark, base):
    return mon.request_sessions(_log(spark, base))


def deployed_models(spark, base):
    use_utc(spark)
    return mon.deployed_models(read_table(spark, base, "model_metadata"))


def model_live_report(spark, base):
    """Click-through rate, latency and ratings while each model version was deployed."""
    use_utc(spark)
    tables = (read_table(spark, base, name) for name in ("model_metadata", "behaviors", "request_log", "user_feedback"))
    return deployments.model_live_report(*tables)


def ingest_feedback(spark, base):
    """Store this feedback in a fresh feedback table and its quarantine, and return the rows of both."""
    root = work_dir(spark, "feedback")
    return ingest_feedback_job(spark, table_path(base, "user_feedback"), f"{root}/accepted", f"{root}/quarantine")


def item_feedback_summary(spark, base):
    use_utc(spark)
    return mon.item_feedback_summary(mon.ingest_feedback(read_table(spark, base, "user_feedback")))


def feedback_on_rankings(spark, base):
    """Each valid rating with the displayed list that it judges."""
    use_utc(spark)
    return feedback.feedback_on_rankings(read_table(spark, base, "user_feedback"), read_table(spark, base, "behaviors"))


def ingest_feedback_job(spark: SparkSession, feedback_path: str, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Append valid feedback to the feedback table and rejected rows, with reasons, to quarantine.

    Both writes skip ids already present, so a rerun adds nothing twice. Returns the rows of both tables.
    """
    use_utc(spark)
    checked = mon.ingest_feedback(spark.read.schema(schemas.USER_FEEDBACK).parquet(feedback_path)).cache()
    append_new_keys(spark, checked.where("reject_reason IS NULL"), accepted_path, ["id"])
    append_new_keys(spark, checked.where("reject_reason IS NOT NULL"), quarantine_path, ["id"])
    checked.unpersist()
    return spark.read.schema(checked.schema).parquet(accepted_path, quarantine_path)


def append_metrics_job(spark: SparkSession, request_log_path: str, target: str) -> DataFrame:
    """Append the metrics row of every served call to ``target``, skipping ids already there.

    The target is kept by day, so that an append reads only the days that it adds to.
    """
    use_utc(spark)
    log = spark.read.schema(schemas.REQUEST_LOG).parquet(request_log_path)
    append_new_keys(spark, mon.successes(log), target, ["id"], time="created_at")
    return read_metrics(spark, target)


def append_metrics(spark, base):
    """Appends this log's served calls to a fresh metrics table and returns the table."""
    return append_metrics_job(spark, table_path(base, "request_log"), work_dir(spark, "ranking_metrics"))


# --- The same results stated in SQL --------------------------------------

_OK = "(SELECT id, user_id, num_items, latency_ms, timezone('UTC', created_at) AS created_at FROM request_log WHERE status = 200)"

LATENCY_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_requests,
       coalesce(round(avg(latency_ms), 2), 0.0) AS avg_latency_ms,
       coalesce(round(min(latency_ms), 2), 0.0) AS min_latency_ms,
       coalesce(round(max(latency_ms), 2), 0.0) AS max_latency_ms
FROM {_OK}
"""

REQUEST_STATUS_SQL = f"""
SELECT count(*)::BIGINT AS total_requests,
       coalesce(sum(latency_ms), 0.0) / greatest(count(*), 1) AS avg_latency_ms,
       max(created_at) AS last_request_at
FROM {_OK}
"""

RECENT_LATENCIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS position,
       id, latency_ms, created_at, user_id
FROM {_OK} ORDER BY created_at DESC, id DESC LIMIT 100
"""

LATENCY_PERCENTILES_SQL = f"""
WITH p AS (SELECT quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
                  quantile_cont(latency_ms, 0.99) AS p99 FROM {_OK})
SELECT p50, p95, p99, p50 < 40 AS meets_p50, p95 < 100 AS meets_p95, p99 < 150 AS meets_p99 FROM p
"""

LATENCY_TREND_SQL = f"""
SELECT date_trunc('hour', created_at) AS window_start, count(*)::BIGINT AS requests,
       count(*) / 3600.0 AS requests_per_second, avg(latency_ms) AS avg_latency_ms,
       min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms
FROM {_OK} GROUP BY 1
"""

ERROR_RATE_SQL = """
WITH a AS (SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE status >= 500)::BIGINT AS failed FROM request_log)
SELECT total, failed, CASE WHEN total > 0 THEN failed / total END AS error_rate,
       CASE WHEN total > 0 THEN failed / total < 0.001 END AS meets_target
FROM a
"""

ERROR_RATE_BY_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', created_at)) AS window_start, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS failed,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate,
       count(*) FILTER (WHERE status >= 500) / count(*) >= 0.001 AS breach
FROM request_log GROUP BY 1
"""

LATENCY_BY_USER_SQL = f"""
SELECT user_id, count(*)::BIGINT AS requests, avg(latency_ms) AS avg_latency_ms,
       max(latency_ms) AS max_latency_ms, max(created_at) AS last_request_at
FROM {_OK} GROUP BY user_id
"""

SLO_REPORT_SQL = f"""
WITH p AS (SELECT quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
                  quantile_cont(latency_ms, 0.99) AS p99 FROM {_OK}),
e AS (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status >= 500) / count(*) END AS error_rate
      FROM request_log)
SELECT p50, p95, p99, error_rate,
       CASE WHEN p50 IS NULL OR p95 IS NULL OR p99 IS NULL OR error_rate IS NULL THEN NULL
            ELSE p50 < 40 AND p95 < 100 AND p99 < 150 AND error_rate < 0.001 END AS all_met
FROM p, e
"""

DEPLOYED_MODELS_SQL = """
SELECT model_name, version, timezone('UTC', deployed_at) AS deployed_at, accuracy, ndcg_at_10
FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY deployed_at DESC, id DESC) AS r
      FROM model_metadata) WHERE r = 1
"""

_FEEDBACK_CHECKED = """
SELECT id, user_id, item_id, feedback_score, feedback_text, timezone('UTC', created_at) AS created_at,
  CASE WHEN user_id IS NULL THEN 'missing_user_id'
       WHEN item_id IS NULL THEN 'missing_item_id'
       WHEN feedback_score IS NULL OR feedback_score NOT BETWEEN 1 AND 5 THEN 'bad_score' END AS reject_reason
FROM user_feedback
"""

INGEST_FEEDBACK_SQL = _FEEDBACK_CHECKED

ITEM_FEEDBACK_SUMMARY_SQL = f"""
SELECT item_id, count(*)::BIGINT AS ratings, avg(feedback_score) AS mean_score,
       count(DISTINCT user_id)::BIGINT AS users
FROM ({_FEEDBACK_CHECKED}) WHERE reject_reason IS NULL GROUP BY item_id
"""

APPEND_METRICS_SQL = f"SELECT * FROM {_OK}"

LATENCY_BY_LIST_SIZE_SQL = f"""
SELECT CASE WHEN num_items <= 10 THEN '1-10' WHEN num_items <= 100 THEN '11-100'
            WHEN num_items <= 1000 THEN '101-1000' ELSE 'over 1000' END AS list_size,
       count(*)::BIGINT AS requests, avg(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM {_OK} GROUP BY 1
"""

REQUEST_SESSIONS_SQL = """
WITH o AS (SELECT *, CASE WHEN created_at - lag(created_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
           FROM request_log WINDOW w AS (PARTITION BY user_id ORDER BY created_at NULLS FIRST)),
s AS (SELECT *, CASE WHEN created_at IS NOT NULL THEN
        sum(fresh) OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST ROWS UNBOUNDED PRECEDING) END AS session FROM o)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS calls,
       avg(latency_ms) FILTER (status = 200) AS avg_latency_ms, max(latency_ms) FILTER (status = 200) AS max_latency_ms
FROM s GROUP BY user_id, session
"""

MODEL_LIVE_REPORT_SQL = f"""
WITH live AS (
  SELECT id, model_name, version, ndcg_at_10, deployed_at AS live_from,
         lead(deployed_at) OVER (PARTITION BY model_name ORDER BY deployed_at, id) AS live_until
  FROM model_metadata),
lines AS (
  SELECT timezone('UTC', try_strptime(imp_time, '%-m/%-d/%Y %-I:%M:%S %p')) AS ts, string_split(impressions, ' ') AS tokens
  FROM behaviors),
clicks AS (SELECT ts, TRY_CAST(split_part(t.token, '-', 2) AS INTEGER) AS click FROM lines, unnest(tokens) AS t(token)),
feed AS (
  SELECT id, count(*) AS impressions, sum(click)::BIGINT AS clicks
  FROM live JOIN clicks ON ts >= live_from AND (live_until IS NULL OR ts < live_until) GROUP BY id),
calls AS (
  SELECT live.id, count(*) AS requests, avg(latency_ms) AS avg_latency_ms
  FROM live JOIN {_OK} r ON created_at >= live_from AND (live_until IS NULL OR created_at < live_until) GROUP BY live.id),
rated AS (
  SELECT live.id, count(*) AS ratings, avg(feedback_score) AS mean_rating
  FROM live JOIN ({_FEEDBACK_CHECKED}) f
    ON reject_reason IS NULL AND created_at >= live_from AND (live_until IS NULL OR created_at < live_until)
  GROUP BY live.id)
SELECT live.*, coalesce(impressions, 0)::BIGINT AS impressions, clicks, clicks / impressions AS ctr,
       coalesce(requests, 0)::BIGINT AS requests, avg_latency_ms, coalesce(ratings, 0)::BIGINT AS ratings, mean_rating
FROM live LEFT JOIN feed USING (id) LEFT JOIN calls USING (id) LEFT JOIN rated USING (id)
"""

LATENCY_ROLLUP_SQL = f"""
SELECT width, date_trunc(width, timezone('UTC', created_at)) AS window_start, count(*)::BIGINT AS requests,
       count(*) / any_value(seconds) AS requests_per_second, avg(latency_ms) AS avg_latency_ms,
       min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms
FROM {_OK}, (VALUES ('minute', 60.0), ('hour', 3600.0), ('day', 86400.0)) AS w(width, seconds)
GROUP BY 1, 2
"""

FEEDBACK_ON_RANKINGS_SQL = f"""
WITH lines AS (
  SELECT user_id, imp_id, try_strptime(imp_time, '%-m/%-d/%Y %-I:%M:%S %p') AS ts, string_split(impressions, ' ') AS tokens
  FROM behaviors),
places AS (SELECT *, unnest(range(1, len(tokens) + 1)) AS place FROM lines WHERE ts IS NOT NULL),
displays AS (
  SELECT user_id, split_part(tokens[place], '-', 1) AS item_id, imp_id, ts AS shown_at, min(place)::INTEGER AS position,
         coalesce(bool_or(TRY_CAST(split_part(tokens[place], '-', 2) AS INTEGER) > 0), false) AS clicked
  FROM places GROUP BY ALL)
SELECT f.id, f.user_id, f.item_id, f.feedback_score, d.imp_id, d.shown_at, d.position, d.clicked
FROM (SELECT * FROM ({_FEEDBACK_CHECKED}) WHERE reject_reason IS NULL) f
LEFT JOIN displays d ON f.user_id = d.user_id AND f.item_id = d.item_id AND d.shown_at <= f.created_at
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY d.shown_at DESC NULLS LAST, d.imp_id DESC) = 1
"""

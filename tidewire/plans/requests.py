"""Named jobs over raw rank requests: parsing, validation, cleaning and fallback ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import ranking as rk
from tidewire.operators import requests as rq
from tidewire.session import use_utc, work_dir
from tidewire.sources import schemas
from tidewire.sources.sinks import append_new_keys
from tidewire.sources.tables import read_table, table_path


def _raw(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "rank_requests")


def parse_rank_requests(spark, base):
    return rq.parse_rank_requests(_raw(spark, base))


def validate_requests(spark, base):
    """Check all requests and put the rejected ones into a fresh quarantine table."""
    return validate_requests_job(spark, table_path(base, "rank_requests"), work_dir(spark, "rejected-requests"))


def normalize_requests(spark, base):
    return rq.normalize_requests(_raw(spark, base))


def candidates(spark, base):
    return rq.expand_candidates(rq.valid_requests(_raw(spark, base)))


def expand_candidates(spark, base):
    return candidates(spark, base).drop("created_at")


def baseline_scores(spark, base):
    return rq.baseline_scores(candidates(spark, base)).select("request_id", "pos", "item_id", "score")


def rank_requests_fallback(spark, base):
    return rk.collect_rankings(rq.baseline_scores(candidates(spark, base)), scorer="baseline")


def audit_requests(spark, base):
    """Append the audit rows of all valid requests to a fresh audit table, and return the table."""
    rows, path = rq.audit_rows(rq.valid_requests(_raw(spark, base))), work_dir(spark, "audit")
    append_new_keys(spark, rows, path, ["id"])
    return spark.read.schema(rows.schema).parquet(path)


def request_rejections_by_hour(spark, base):
    return rq.rejections_by_hour(rq.check_requests(rq.parse_rank_requests(_raw(spark, base))))


def request_reconciliation(spark, base):
    return rq.reconcile_requests(_raw(spark, base), read_table(spark, base, "served_requests"))


def validate_requests_job(spark: SparkSession, requests_path: str, quarantine_path: str) -> DataFrame:
    """Validate raw payloads and append rejected requests, with their reason, to a quarantine table."""
    use_utc(spark)
    raw = spark.read.schema(schemas.RANK_REQUESTS_RAW).parquet(requests_path)
    checked = rq.validate_requests(raw)
    append_new_keys(spark, checked.where(F.col("reject_reason").isNotNull()), quarantine_path, ["request_id"])
    return checked


def rank_requests_job(
    spark: SparkSession,
    requests_path: str,
    ranker_path: str,
    click_path: str,
    output_path: str,
    quarantine_path: str,
    audit_path: str,
    top_k: int | None = None,
    w_ranker: float = 0.5,
    w_click: float = 0.5,
) -> DataFrame:
    """Rank every valid request of a payload table with two saved models.

    Payloads are parsed with explicit types; malformed and invalid requests
    go to the quarantine table with their reason; a request delivered twice
    is ranked once; each ranked request gets one audit row. All three
    writes skip keys already present, so a rerun adds nothing twice. An
    unreadable model path raises instead of falling back to baseline scores.
    """
    from tidewire.operators.network import ClickNetwork
    from tidewire.operators.trees import TreeEnsemble

    use_utc(spark)
    ranker = TreeEnsemble.load(spark, ranker_path)
    click = ClickNetwork.load(spark, click_path)
    raw = spark.read.schema(schemas.RANK_REQUESTS_RAW).parquet(requests_path)
    checked = rq.check_requests(rq.parse_rank_requests(raw)).persist()
    try:
        rejected = checked.where(F.col("reject_reason").isNotNull()).select(
            "request_id", "created_at", "user_id", "reject_reason"
        )
        append_new_keys(spark, rejected, quarantine_path, ["request_id"])
        valid = checked.where(F.col("reject_reason").isNull()).drop("reject_reason", "corrupt").dropDuplicates(
            ["request_id"]
        )
        ranked = rk.rank_valid_requests(valid, ranker, click, top_k, w_ranker, w_click)
        append_new_keys(spark, ranked, output_path, ["request_id"])
        append_new_keys(spark, rq.audit_rows(valid), audit_path, ["id"])
    finally:
        checked.unpersist()
    return spark.read.schema(ranked.schema).parquet(output_path)


# --- The same results stated in SQL --------------------------------------

# Parsed and checked payloads, in DuckDB SQL.
CHECKED_SQL = """
r AS (
  SELECT request_id, timezone('UTC', created_at) AS created_at,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM rank_requests),
p AS (
  SELECT request_id, created_at, coalesce(json_type(j) <> 'OBJECT', true) AS corrupt,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') = 'VARCHAR'
         THEN json_extract_string(j, '$.user_id') END AS user_id,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.item_ids') = 'ARRAY'
         THEN CAST(json_extract(j, '$.item_ids') AS JSON[]) END AS items,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.item_ids') = 'ARRAY'
         THEN CAST(json_extract(j, '$.item_ids') AS VARCHAR[]) END AS items_s,
    CASE WHEN json_type(j, '$.user_features') = 'OBJECT'
         THEN CAST(json_extract(j, '$.user_features') AS MAP(VARCHAR, JSON)) ELSE MAP {} END AS uf,
    CASE WHEN json_type(j, '$.context_features') = 'OBJECT'
         THEN CAST(json_extract(j, '$.context_features') AS MAP(VARCHAR, JSON)) ELSE MAP {} END AS cf
  FROM r),
c AS (
  SELECT *, CASE
    WHEN corrupt THEN 'malformed_json'
    WHEN user_id IS NULL THEN 'missing_user_id'
    WHEN items IS NULL THEN 'missing_items'
    WHEN len(items) < 1 THEN 'too_few_items'
    WHEN len(items) > 1000 THEN 'too_many_items'
    WHEN list_bool_or(list_transform(items, lambda x: x IS NULL)) THEN 'null_item'
    WHEN list_bool_or(list_transform(list_concat(map_values(uf), map_values(cf)),
           lambda x: coalesce(json_type(x) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)))
      THEN 'non_numeric_feature'
  END AS reject_reason
  FROM p),
valid AS (
  SELECT DISTINCT ON (request_id) request_id, created_at, user_id, items_s AS items,
         TRY_CAST(map_extract_value(cf, 'impressions') AS DOUBLE) AS imp,
         TRY_CAST(map_extract_value(cf, 'hour_of_day') AS DOUBLE) AS hr
  FROM c WHERE reject_reason IS NULL),
cand AS (
  SELECT request_id, user_id, created_at, pos::INTEGER AS pos, items[pos + 1] AS item_id,
         coalesce(imp, 1.0) AS impressions, coalesce(hr, 0.0) AS avg_hour
  FROM (SELECT *, unnest(range(len(items))) AS pos FROM valid))
"""

VALIDATE_REQUESTS_SQL = f"""
WITH {CHECKED_SQL}
SELECT request_id, created_at, user_id, reject_reason FROM c
"""

EXPAND_CANDIDATES_SQL = f"""
WITH {CHECKED_SQL}
SELECT request_id, user_id, pos, item_id, impressions, avg_hour FROM cand
"""

# u(42, user_id, pos): MD5 of '42|user_id|pos', first 8 hex digits over 2^32.
BASELINE_SCORES_SQL = f"""
WITH {CHECKED_SQL}
SELECT request_id, pos, item_id,
       ('0x' || substr(md5('42|' || user_id || '|' || pos::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS score
FROM cand
"""

RANK_REQUESTS_FALLBACK_SQL = f"""
WITH {CHECKED_SQL},
s AS (SELECT *, ('0x' || substr(md5('42|' || user_id || '|' || pos::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS score
      FROM cand)
SELECT request_id, user_id, created_at, count(*)::INTEGER AS num_items,
       list({{'item_id': item_id, 'score': score}} ORDER BY score DESC, pos) AS ranked_items,
       'baseline' AS scorer
FROM s GROUP BY request_id, user_id, created_at
"""

REQUEST_REJECTIONS_BY_HOUR_SQL = f"""
WITH {CHECKED_SQL}
SELECT date_trunc('hour', created_at) AS window_start, coalesce(reject_reason, 'accepted') AS reason,
       count(*)::BIGINT AS requests
FROM c GROUP BY 1, 2
"""

# Leading white space of a form value and its longest leading decimal number.
_PREFIX = r"'^[\s\p{Z}\x{0B}\x{85}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)'"

NORMALIZE_REQUESTS_SQL = f"""
WITH {CHECKED_SQL},
n AS (
  SELECT request_id, user_id,
         list_filter(list_transform(items_s,
                     lambda x: regexp_replace(x, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+$', '', 'g')),
                     lambda x: x IS NOT NULL AND x <> '') AS item_ids,
         cf
  FROM p WHERE items IS NOT NULL),
v AS (
  SELECT *,
    map_contains(cf, 'impressions') AS has_imp,
    map_contains(cf, 'hour_of_day') AS has_hod,
    map_contains(cf, 'avg_hour') AS has_avg
  FROM n)
SELECT request_id, user_id, item_ids,
  CASE WHEN has_imp THEN {{num_imp}} ELSE 0.0 END AS impressions,
  CASE WHEN has_hod THEN {{num_hod}} WHEN has_avg THEN {{num_avg}} ELSE 0.0 END AS hour_of_day
FROM v
"""


def _form_number_sql(key: str) -> str:
    x = f"map_extract_value(cf, '{key}')"
    return (
        f"coalesce(CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({x} AS DOUBLE) "
        f"WHEN json_type({x}) = 'VARCHAR' THEN TRY_CAST(nullif(regexp_extract(({x})->>'$', {_PREFIX}, 1), '') AS DOUBLE) "
        f"END, 0.0)"
    )


NORMALIZE_REQUESTS_SQL = NORMALIZE_REQUESTS_SQL.replace("{num_imp}", _form_number_sql("impressions")).replace(
    "{num_hod}", _form_number_sql("hour_of_day")
).replace("{num_avg}", _form_number_sql("avg_hour"))

PARSE_RANK_REQUESTS_SQL = f"""
WITH {CHECKED_SQL}
SELECT request_id, created_at, user_id, items_s AS item_ids,
  CASE WHEN NOT corrupt THEN map_from_entries(list_transform(map_entries(uf), lambda e: {{'key': e.key,
       'value': CASE WHEN json_type(e.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e.value AS DOUBLE) END}})) END
    AS user_features,
  CASE WHEN NOT corrupt THEN map_from_entries(list_transform(map_entries(cf), lambda e: {{'key': e.key,
       'value': CASE WHEN json_type(e.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e.value AS DOUBLE) END}})) END
    AS context_features,
  corrupt
FROM p
"""

REQUEST_RECONCILIATION_SQL = f"""
WITH {CHECKED_SQL},
q AS (SELECT request_id, any_value(user_id) AS user_id, any_value(len(items_s))::INTEGER AS num_items,
             any_value(reject_reason) AS reject_reason, true AS has_payload FROM c GROUP BY request_id),
v AS (SELECT request_id, count(*) AS servings, avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
      FROM served_requests GROUP BY request_id)
SELECT coalesce(q.request_id, v.request_id) AS request_id, coalesce(has_payload, false) AS has_payload, user_id, num_items,
       reject_reason, coalesce(servings, 0) AS servings, avg_latency_ms, max_latency_ms
FROM q FULL JOIN v ON q.request_id IS NOT DISTINCT FROM v.request_id
"""

"""Named jobs that score, rank and evaluate with the stored models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators import evaluation as ev
from tidewire.operators import ranking as rk
from tidewire.operators import requests as rq
from tidewire.operators.impressions import partitions_for
from tidewire.operators.input_skew import training_serving_skew as input_skew
from tidewire.operators.network import ClickNetwork
from tidewire.operators.ranking import rank_valid_requests, score_both
from tidewire.operators.training_data import query_group_sizes as group_sizes
from tidewire.operators.training_data import training_matrix as to_matrix
from tidewire.operators.trees import TreeEnsemble
from tidewire.plans.log_reports import FEATURES_SQL, features
from tidewire.plans.requests import CHECKED_SQL, rank_requests_job
from tidewire.session import use_utc, work_dir
from tidewire.sources import schemas
from tidewire.sources.sinks import read_latest_version, write_version
from tidewire.sources.tables import read_table, table_path

RANKER_VERSION = "2026.11.1"
CLICK_VERSION = "2026.11.1"
ROW_KEY = ["user_id", "news_id", "imp_id"]


def load_ranker(spark: SparkSession, base: str, version: str = RANKER_VERSION) -> TreeEnsemble:
    return TreeEnsemble.from_table(read_table(spark, base, "ranker_trees"), version)


def load_click_model(spark: SparkSession, base: str, version: str = CLICK_VERSION) -> ClickNetwork:
    return ClickNetwork.from_table(read_table(spark, base, "click_weights"), version)


def scored_matrix(spark: SparkSession, base: str, ranker: TreeEnsemble | None = None,
                  click: ClickNetwork | None = None) -> DataFrame:
    """The training matrix of the feature table with both model scores and the blend."""
    ranker = ranker or load_ranker(spark, base)
    click = click or load_click_model(spark, base)
    return score_both(to_matrix(features(spark, base, content=False)), ranker, click)


def score_ranker(spark, base, version: str = RANKER_VERSION):
    model = load_ranker(spark, base, version)
    f = features(spark, base, content=False)
    return model.transform(f.withColumn("impressions", F.col("impressions").cast("double")), "ranker_score").select(
        *ROW_KEY, "ranker_score"
    )


def score_click_model(spark, base, version: str = CLICK_VERSION):
    model = load_click_model(spark, base, version)
    f = features(spark, base, content=False).withColumn("impressions", F.col("impressions").cast("double"))
    return model.transform(f, "click_prob").select(*ROW_KEY, "click_prob")


def score_features(spark, base):
    return scored_matrix(spark, base).select(*ROW_KEY, "ranker_score", "click_prob", "score")


def _rank(spark: SparkSession, base: str, top_k: int | None = None, item_features: bool = False) -> DataFrame:
    use_utc(spark)
    ranker, click = load_ranker(spark, base), load_click_model(spark, base)
    valid = rq.valid_requests(read_table(spark, base, "rank_requests"))
    if not item_features:
        return rank_valid_requests(valid, ranker, click, top_k)
    cands = with_item_features(rq.expand_candidates(valid), features(spark, base, content=False))
    return rk.collect_rankings(score_both(cands, ranker, click), top_k=top_k)


def with_item_features(candidates: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Replace the request-wide inputs with per-article ones from the feature table.

    Per article: the mean impressions and mean avg_hour of its feature rows.
    Articles without feature rows keep the request context values. The
    per-article table is one row per catalog article; Spark broadcasts it only
    when its measured size is under the threshold, else it sort-merge joins.
    """
    per_item = feature_table.groupBy("news_id").agg(
        F.avg("impressions").alias("_imp"), F.avg("avg_hour").alias("_hour")
    )
    joined = candidates.join(per_item, candidates["item_id"] == per_item["news_id"], "left")
    return joined.select(
        *[c for c in candidates.columns if c not in ("impressions", "avg_hour")],
        F.coalesce("_imp", "impressions").alias("impressions"),
        F.coalesce("_hour", "avg_hour").alias("avg_hour"),
    )


def rank_requests(spark, base):
    """Run the ranking job with both stored models: rankings, quarantine and audit rows in fresh tables."""
    root = work_dir(spark, "rankings")
    load_ranker(spark, base).save(spark, f"{root}/ranker")
    load_click_model(spark, base).save(spark, f"{root}/click")
    return rank_requests_job(
        spark, table_path(base, "rank_requests"), f"{root}/ranker", f"{root}/click",
        f"{root}/ranked", f"{root}/quarantine", f"{root}/audit",
    )


def rank_requests_top_k(spark, base, k: int = 10):
    return _rank(spark, base, top_k=k)


def rank_requests_with_item_features(spark, base):
    return _rank(spark, base, item_features=True)


def rerank_impressions(spark, base):
    # Partitions hold as many lists as those in which the log was read, so that sorting them needs no disk.
    scored = scored_matrix(spark, base).repartition(partitions_for(read_table(spark, base, "behaviors")), "user_id", "imp_id")
    return rk.rank_within(scored, ["user_id", "imp_id"], "score", "news_id").select(
        "user_id", "imp_id", "news_id", "score", "rank"
    )


def evaluate_scored(scored: DataFrame, k: int = 10) -> DataFrame:
    """Global NDCG@k of both model scores (gain ctr), rounded to 4 decimals; one row per model."""
    rows = scored.where(F.col("ctr").isNotNull())
    # Both models' scores are stacked so the scoring pass runs once.
    stacked = rows.select(
        "ctr",
        F.explode(F.array(
            F.struct(F.lit("lambdamart").alias("model"), F.col("ranker_score").alias("s")),
            F.struct(F.lit("ctr").alias("model"), F.col("click_prob").alias("s")),
        )).alias("m"),
    ).select("m.model", "m.s", "ctr")
    ndcg = ev.ndcg_global_by(stacked, "model", "s", "ctr", k)
    # Both models always get a row: with no labelled rows the NDCG is 0.
    names = scored.sparkSession.createDataFrame([("lambdamart", 0), ("ctr", 1)], "model string, _o int")
    return names.join(ndcg, "model", "left").orderBy("_o").select(
        "model", F.round(F.coalesce("ndcg", F.lit(0.0)), 4).alias("ndcg_at_10")
    )


def compare_models(feature_table: DataFrame, ranker: TreeEnsemble, click: ClickNetwork, k: int = 10) -> DataFrame:
    """Score one feature table with both models and report each one's global NDCG@k."""
    scored = score_both(to_matrix(feature_table), ranker, click)
    return evaluate_scored(scored, k)


def evaluate_models(spark, base):
    return evaluate_scored(scored_matrix(spark, base))


def click_model_auc(spark, base):
    return ev.roc_auc(scored_matrix(spark, base), "click", "click_prob")


def click_model_auc_exact(spark, base):
    return ev.roc_auc_exact(scored_matrix(spark, base), "click", "click_prob")


def click_model_log_loss(spark, base):
    return ev.log_loss(scored_matrix(spark, base), "click", "click_prob")


def click_model_accuracy(spark, base):
    return ev.accuracy(scored_matrix(spark, base), "click", "click_prob")


def training_matrix(spark, base):
    return to_matrix(features(spark, base, content=False))


def query_group_sizes(spark, base):
    return group_sizes(training_matrix(spark, base))


def validation_rows(scored: DataFrame) -> DataFrame:
    return scored.where((F.col("ranker_split") == "validation") & F.col("ctr").isNotNull())


def ndcg_by_query(spark, base):
    return ev.ndcg_by_query(validation_rows(scored_matrix(spark, base)), "qid", "ctr", "score", "news_id")


def validation_ndcg(spark, base):
    return ev.mean_ndcg(ndcg_by_query(spark, base))


def blend_weight_search(spark, base, step: int = 10):
    """Mean validation NDCG@10 of every blend of the two models, and which blend is best.

    Each row is scored once and ranked under every weight. Ties go to the blend
    nearest half and half, then to the smaller ranker weight.
    """
    rows = validation_rows(scored_matrix(spark, base))
    parts = partitions_for(read_table(spark, base, "behaviors"))
    means = ev.ndcg_by_blend(rows, "qid", "ctr", ("ranker_score", "click_prob"), "news_id", list(range(0, 101, step)), parts)
    means = means.withColumnRenamed("percent", "ranker_percent")
    blends = spark.range(0, 101, step).select(F.col("id").cast("int").alias("ranker_percent")).join(means, "ranker_percent", "left")
    best_first = Window.partitionBy(F.lit(0)).orderBy(
        F.round("mean_ndcg_at_10", 9).desc_nulls_last(), F.abs(F.col("ranker_percent") - 50), "ranker_percent"
    )
    return blends.withColumn("best", F.row_number().over(best_first) == 1)


def upsert_registry(registry: DataFrame, updates: DataFrame, recorded_at: dt.datetime) -> DataFrame:
    """Merge (model_name, version, accuracy, ndcg_at_10) updates into the model registry.

    Matching rows take the new accuracy and NDCG@10 and keep everything else;
    unmatched pairs are added with the next ids and ``recorded_at`` as both
    times. The merge is deterministic, so rerunning it changes nothing.
    """
    keys = ["model_name", "version"]
    u = updates.select(*keys, F.col("accuracy").alias("_acc"), F.col("ndcg_at_10").alias("_ndcg"),
                       F.lit(True).alias("_matched"))
    hit = F.col("_matched").isNotNull()
    merged = registry.join(u, keys, "left").select(
        "id", *keys,
        F.when(hit, F.col("_acc")).otherwise(F.col("accuracy")).alias("accuracy"),
        F.when(hit, F.col("_ndcg")).otherwise(F.col("ndcg_at_10")).alias("ndcg_at_10"),
        "deployed_at", "created_at",
    )
    matched = registry.select(*keys).distinct()
    added = u.join(matched, keys, "left_anti")
    # The registry holds one row per model version, so its largest id is a
    # single number read back to number the added rows.
    max_id = registry.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    ts = F.lit(recorded_at).cast("timestamp")
    new_rows = added.select(
        (F.lit(max_id) + F.row_number().over(Window.orderBy(*keys))).cast("bigint").alias("id"),
        *keys, F.col("_acc").alias("accuracy"), F.col("_ndcg").alias("ndcg_at_10"),
        ts.alias("deployed_at"), ts.alias("created_at"),
    )
    return merged.unionByName(new_rows)


RECORDED_AT = dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc)


def model_metrics(scored: DataFrame, ranker_version: str = RANKER_VERSION,
                  click_version: str = CLICK_VERSION) -> DataFrame:
    """(model_name, version, accuracy, ndcg_at_10) of both models on one scored table."""
    ndcg = evaluate_scored(scored).select("model", F.lit(None).cast("double").alias("accuracy"), "ndcg_at_10")
    acc = ev.accuracy(scored, "click", "click_prob").select(
        F.lit("ctr").alias("model"), "accuracy", F.lit(None).cast("double").alias("ndcg_at_10")
    )
    both = ndcg.unionByName(acc).groupBy("model").agg(
        F.max("accuracy").alias("accuracy"), F.max("ndcg_at_10").alias("ndcg_at_10")
    )
    version = F.when(F.col("model") == "lambdamart", F.lit(ranker_version)).otherwise(F.lit(click_version))
    return both.select(F.col("model").alias("model_name"), version.alias("version"), "accuracy", "ndcg_at_10")


def record_model_metrics(spark, base):
    """Merge the stored models' metrics into the registry, and return it as stored."""
    use_utc(spark)
    return record_model_metrics_job(spark, table_path(base, "model_metadata"), scored_matrix(spark, base), work_dir(spark, "registry"))


def record_model_metrics_job(spark: SparkSession, registry_path: str, scored: DataFrame, output_path: str,
                             recorded_at: dt.datetime = RECORDED_AT) -> DataFrame:
    """Write the merged registry as the newest version below ``output_path`` and return it."""
    registry = spark.read.schema(schemas.MODEL_METADATA).parquet(registry_path)
    merged = upsert_registry(registry, model_metrics(scored), recorded_at)
    write_version(merged, output_path)
    return read_latest_version(spark, output_path, schemas.MODEL_METADATA)


def training_serving_skew(spark, base):
    """Distance between the model inputs of the feature table and those of valid requests."""
    use_utc(spark)
    return input_skew(features(spark, base, content=False), rq.valid_requests(read_table(spark, base, "rank_requests")))


def model_roundtrip(spark, base):
    """Save both stored models in the engine's format, reload them and score the feature table."""
    root = work_dir(spark, "models")
    load_ranker(spark, base).save(spark, f"{root}/ranker")
    load_click_model(spark, base).save(spark, f"{root}/click")
    ranker = TreeEnsemble.load(spark, f"{root}/ranker")
    click = ClickNetwork.load(spark, f"{root}/click")
    return scored_matrix(spark, base, ranker, click).select(*ROW_KEY, "ranker_score", "click_prob", "score")


# --- The same results stated in SQL --------------------------------------


# Feature rows with both model scores, in DuckDB SQL. The ranker is reduced
# to leaf boxes (one interval per feature along the root-to-leaf path) and
# the network is evaluated with list dot products, once per distinct input.
SCORED_SQL = f"""
f AS ({FEATURES_SQL}),
t AS (SELECT DISTINCT * FROM ranker_trees WHERE version = '2026.11.1'),
paths AS (
  WITH RECURSIVE p(tree, node, ilo, ihi, hlo, hhi, depth) AS (
    SELECT tree, node, '-infinity'::DOUBLE, 'infinity'::DOUBLE, '-infinity'::DOUBLE, 'infinity'::DOUBLE, 0
    FROM t WHERE node = 0
    UNION ALL
    SELECT c.tree, c.node,
      CASE WHEN n.feature = 'impressions' AND c.node = n."right" AND n.threshold IS NOT NULL
           THEN greatest(p.ilo, n.threshold) ELSE p.ilo END,
      CASE WHEN c.node = n."left" AND n.threshold IS NULL THEN '-infinity'::DOUBLE
           WHEN n.feature = 'impressions' AND c.node = n."left" THEN least(p.ihi, n.threshold) ELSE p.ihi END,
      CASE WHEN n.feature = 'avg_hour' AND c.node = n."right" AND n.threshold IS NOT NULL
           THEN greatest(p.hlo, n.threshold) ELSE p.hlo END,
      CASE WHEN n.feature = 'avg_hour' AND c.node = n."left" THEN least(p.hhi, n.threshold) ELSE p.hhi END,
      p.depth + 1
    FROM p JOIN t n ON n.tree = p.tree AND n.node = p.node
           JOIN t c ON c.tree = n.tree AND (c.node = n."left" OR c.node = n."right")
    WHERE n.feature IS NOT NULL AND p.depth < 64)
  SELECT * FROM p),
leaves AS (SELECT p.*, t.value FROM paths p JOIN t ON t.tree = p.tree AND t.node = p.node WHERE t.feature IS NULL),
cw AS (SELECT * FROM click_weights WHERE version = '2026.11.1'),
units AS (
  SELECT layer, unit, list(weight ORDER BY input) FILTER (WHERE input >= 0) AS ws,
         max(weight) FILTER (WHERE input = -1) AS b
  FROM cw GROUP BY layer, unit),
mats AS (SELECT layer, list(ws ORDER BY unit) AS W, list(b ORDER BY unit) AS B FROM units GROUP BY layer),
x AS (SELECT DISTINCT impressions::DOUBLE AS imp, avg_hour FROM inputs),
rs AS (
  SELECT x.imp, x.avg_hour, list_sum(list(l.value ORDER BY l.tree)) AS ranker_score
  FROM x LEFT JOIN leaves l ON x.imp > l.ilo AND x.imp <= l.ihi AND x.avg_hour > l.hlo AND x.avg_hour <= l.hhi
  GROUP BY x.imp, x.avg_hour),
h1 AS (SELECT imp, avg_hour, list_transform(range(len(B)), lambda j: greatest(B[j + 1] + list_dot_product(W[j + 1], [imp, avg_hour]), 0.0)) AS a
       FROM x, (SELECT * FROM mats WHERE layer = 1)),
h2 AS (SELECT imp, avg_hour, list_transform(range(len(B)), lambda j: greatest(B[j + 1] + list_dot_product(W[j + 1], a), 0.0)) AS a
       FROM h1, (SELECT * FROM mats WHERE layer = 2)),
h3 AS (SELECT imp, avg_hour, list_transform(range(len(B)), lambda j: greatest(B[j + 1] + list_dot_product(W[j + 1], a), 0.0)) AS a
       FROM h2, (SELECT * FROM mats WHERE layer = 3)),
cp AS (SELECT imp, avg_hour, 1.0 / (1.0 + exp(-(B[1] + list_dot_product(W[1], a)))) AS click_prob
       FROM h3, (SELECT * FROM mats WHERE layer = 4)),
scores AS (SELECT rs.imp, rs.avg_hour, rs.ranker_score, cp.click_prob, 0.5 * rs.ranker_score + 0.5 * cp.click_prob AS score
           FROM rs JOIN cp ON rs.imp = cp.imp AND rs.avg_hour = cp.avg_hour)
"""

_FEATURE_INPUTS = "inputs AS (SELECT * FROM f),"

# The training matrix: query id, inputs, labels and the two hash splits.
MATRIX_SQL = """
m AS (
  SELECT user_id || '_' || imp_id AS qid, user_id, news_id, imp_id, impressions::DOUBLE AS impressions,
         avg_hour, ctr, CASE WHEN ctr > 0 THEN 1 ELSE 0 END AS click,
         CASE WHEN ('0x' || substr(md5('42|' || user_id || '_' || imp_id), 1, 8))::BIGINT / 4294967296.0 < 0.2
              THEN 'validation' ELSE 'train' END AS ranker_split,
         CASE WHEN ('0x' || substr(md5('42|' || user_id || '|' || news_id || '|' || imp_id), 1, 8))::BIGINT / 4294967296.0 < 0.2
              THEN 'validation' ELSE 'train' END AS click_split
  FROM f),
sm AS (SELECT m.*, s.ranker_score, s.click_prob, s.score FROM m JOIN scores s ON m.impressions = s.imp AND m.avg_hour = s.avg_hour)
"""

_SCORED_ROWS = f"WITH {_FEATURE_INPUTS.replace('inputs AS (SELECT * FROM f),', '')} {SCORED_SQL.replace('x AS (SELECT DISTINCT impressions::DOUBLE AS imp, avg_hour FROM inputs)', 'x AS (SELECT DISTINCT impressions::DOUBLE AS imp, avg_hour FROM f)')}, {MATRIX_SQL}"

SCORE_RANKER_SQL = f"{_SCORED_ROWS} SELECT user_id, news_id, imp_id, ranker_score FROM sm"
SCORE_CLICK_MODEL_SQL = f"{_SCORED_ROWS} SELECT user_id, news_id, imp_id, click_prob FROM sm"
SCORE_FEATURES_SQL = f"{_SCORED_ROWS} SELECT user_id, news_id, imp_id, ranker_score, click_prob, score FROM sm"
MODEL_ROUNDTRIP_SQL = SCORE_FEATURES_SQL
TRAINING_MATRIX_SQL = f"""{_SCORED_ROWS}
SELECT qid, user_id, news_id, imp_id, impressions, avg_hour, ctr, click, ranker_split, click_split FROM m"""
QUERY_GROUP_SIZES_SQL = f"""{_SCORED_ROWS}
SELECT any_value(ranker_split) AS split, qid, count(*)::BIGINT AS rows FROM m WHERE ctr IS NOT NULL GROUP BY qid"""

RERANK_IMPRESSIONS_SQL = f"""{_SCORED_ROWS}
SELECT user_id, imp_id, news_id, score,
       (row_number() OVER (PARTITION BY user_id, imp_id ORDER BY round(score, 12) DESC, news_id))::INTEGER AS rank
FROM sm"""

_NDCG_GLOBAL = """
(WITH rows AS (SELECT round({col}, 12) AS s, ctr AS g FROM sm WHERE ctr IS NOT NULL),
 blocks AS (SELECT s, count(*)::BIGINT AS c, sum(g) AS gs FROM rows GROUP BY s),
 placed AS (SELECT *, (sum(c) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING))::BIGINT AS e FROM blocks),
 d AS (SELECT coalesce(sum(gs / c * list_sum(list_transform(range(e - c + 1, least(e, 10) + 1), lambda r: 1.0 / log2(r + 1)))), 0.0) AS dcg
       FROM placed WHERE e - c + 1 <= 10),
 ig AS (SELECT g, row_number() OVER (ORDER BY g DESC) AS r FROM rows ORDER BY g DESC LIMIT 10),
 i AS (SELECT coalesce(sum(g / log2(r + 1)), 0.0) AS idcg FROM ig)
 SELECT '{model}' AS model, round(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0.0 END, 4) AS ndcg_at_10 FROM d, i)
"""

EVALUATE_MODELS_SQL = f"""{_SCORED_ROWS}
{_NDCG_GLOBAL.format(col='ranker_score', model='lambdamart')} UNION ALL {_NDCG_GLOBAL.format(col='click_prob', model='ctr')}
"""

CLICK_MODEL_LOG_LOSS_SQL = f"""{_SCORED_ROWS}
SELECT avg(-(click * ln(least(greatest(click_prob, 1e-7), 1 - 1e-7))
        + (1 - click) * ln(1 - least(greatest(click_prob, 1e-7), 1 - 1e-7)))) AS log_loss FROM sm"""

CLICK_MODEL_ACCURACY_SQL = f"""{_SCORED_ROWS}
SELECT avg(CASE WHEN (CASE WHEN click_prob > 0.5 THEN 1 ELSE 0 END) = click THEN 1.0 ELSE 0.0 END) AS accuracy FROM sm"""

CLICK_MODEL_AUC_SQL = f"""{_SCORED_ROWS},
th AS (SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / 199.0 END AS t FROM range(200) r(i)),
pts AS (SELECT th.i,
          (SELECT count(*) FROM sm WHERE click = 1 AND click_prob > th.t) AS tp,
          (SELECT count(*) FROM sm WHERE click = 0 AND click_prob > th.t) AS fp
        FROM th),
tot AS (SELECT count(*) FILTER (WHERE click = 1) AS P, count(*) FILTER (WHERE click = 0) AS N FROM sm),
seg AS (SELECT i, tp / P AS tpr, fp / N AS fpr, lead(tp / P) OVER (ORDER BY i) AS tpr2,
               lead(fp / N) OVER (ORDER BY i) AS fpr2 FROM pts, tot)
SELECT CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0
            THEN sum((fpr - fpr2) * (tpr + tpr2) / 2) ELSE 0.0 END AS auc FROM seg"""

CLICK_MODEL_AUC_EXACT_SQL = f"""{_SCORED_ROWS},
v AS (SELECT click_prob AS p, count(*) FILTER (WHERE click = 1)::DOUBLE AS pos,
             count(*) FILTER (WHERE click = 0)::DOUBLE AS neg FROM sm GROUP BY 1),
b AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM v)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc FROM b"""

_NDCG_BY_QUERY = """
vr AS (SELECT * FROM sm WHERE ranker_split = 'validation' AND ctr IS NOT NULL),
rk AS (SELECT qid, pow(2, ctr) - 1 AS g,
              row_number() OVER (PARTITION BY qid ORDER BY round(score, 12) DESC, news_id) AS r,
              row_number() OVER (PARTITION BY qid ORDER BY ctr DESC) AS ir FROM vr),
q AS (SELECT qid, count(*)::BIGINT AS rows,
        sum(CASE WHEN r <= 5 THEN g / log2(r + 1) END) AS d5, sum(CASE WHEN ir <= 5 THEN g / log2(ir + 1) END) AS i5,
        sum(CASE WHEN r <= 10 THEN g / log2(r + 1) END) AS d10, sum(CASE WHEN ir <= 10 THEN g / log2(ir + 1) END) AS i10
      FROM rk GROUP BY qid),
nq AS (SELECT qid, rows, CASE WHEN i5 > 0 THEN d5 / i5 ELSE 1.0 END AS ndcg_at_5,
              CASE WHEN i10 > 0 THEN d10 / i10 ELSE 1.0 END AS ndcg_at_10 FROM q)
"""

NDCG_BY_QUERY_SQL = f"{_SCORED_ROWS}, {_NDCG_BY_QUERY} SELECT qid, rows, ndcg_at_5, ndcg_at_10 FROM nq"
VALIDATION_NDCG_SQL = f"""{_SCORED_ROWS}, {_NDCG_BY_QUERY}
SELECT count(*)::BIGINT AS queries, avg(ndcg_at_5) AS mean_ndcg_at_5, avg(ndcg_at_10) AS mean_ndcg_at_10 FROM nq"""

_MODEL_SQL = SCORED_SQL[SCORED_SQL.index("t AS (SELECT"):]

# Candidates of valid requests scored by both models and ranked, in DuckDB SQL.
_RANKED_CANDIDATES = (
    f"WITH {CHECKED_SQL}, "
    + _MODEL_SQL.replace("FROM inputs", "FROM cand")
    + ", sc AS (SELECT c.*, s.score FROM cand c JOIN scores s ON c.impressions = s.imp AND c.avg_hour = s.avg_hour)"
)

RANK_REQUESTS_SQL = _RANKED_CANDIDATES + """
SELECT request_id, user_id, created_at, count(*)::INTEGER AS num_items,
       list({'item_id': item_id, 'score': score} ORDER BY round(score, 12) DESC, pos) AS ranked_items,
       'models' AS scorer
FROM sc GROUP BY request_id, user_id, created_at
"""

RANK_REQUESTS_TOP_K_SQL = _RANKED_CANDIDATES + """
SELECT request_id, user_id, created_at, count(*)::INTEGER AS num_items,
       list({'item_id': item_id, 'score': score} ORDER BY round(score, 12) DESC, pos)[1:10] AS ranked_items,
       'models' AS scorer
FROM sc GROUP BY request_id, user_id, created_at
"""

RECORD_MODEL_METRICS_SQL = f"""{_SCORED_ROWS},
ev AS ({_NDCG_GLOBAL.format(col='ranker_score', model='lambdamart')} UNION ALL {_NDCG_GLOBAL.format(col='click_prob', model='ctr')}),
acc AS (SELECT avg(CASE WHEN (CASE WHEN click_prob > 0.5 THEN 1 ELSE 0 END) = click THEN 1.0 ELSE 0.0 END) AS accuracy FROM sm),
upd AS (
  SELECT 'lambdamart' AS model_name, '2026.11.1' AS version, NULL::DOUBLE AS accuracy,
         (SELECT ndcg_at_10 FROM ev WHERE model = 'lambdamart') AS ndcg_at_10
  UNION ALL
  SELECT 'ctr', '2026.11.1', (SELECT accuracy FROM acc), (SELECT ndcg_at_10 FROM ev WHERE model = 'ctr')),
mx AS (SELECT coalesce(max(id), 0) AS m FROM model_metadata)
SELECT r.id, r.model_name, r.version,
       CASE WHEN u.model_name IS NOT NULL THEN u.accuracy ELSE r.accuracy END AS accuracy,
       CASE WHEN u.model_name IS NOT NULL THEN u.ndcg_at_10 ELSE r.ndcg_at_10 END AS ndcg_at_10,
       timezone('UTC', r.deployed_at) AS deployed_at, timezone('UTC', r.created_at) AS created_at
FROM model_metadata r LEFT JOIN upd u ON r.model_name = u.model_name AND r.version = u.version
UNION ALL
SELECT (mx.m + row_number() OVER (ORDER BY u.model_name, u.version))::BIGINT, u.model_name, u.version,
       u.accuracy, u.ndcg_at_10, TIMESTAMP '2026-11-30 00:00:00', TIMESTAMP '2026-11-30 00:00:00'
FROM upd u, mx
WHERE NOT EXISTS (SELECT 1 FROM model_metadata r WHERE r.model_name = u.model_name AND r.version = u.version)
"""

# Status counters of served calls, the result the live stream converges to.
STREAM_STATUS_SQL = """
SELECT count(*)::BIGINT AS total_requests, avg(latency_ms) AS avg_latency_ms, min(latency_ms) AS min_latency_ms,
       max(latency_ms) AS max_latency_ms, max(timezone('UTC', created_at)) AS last_request_at
FROM request_log WHERE status = 200
"""

TRAINING_SERVING_SKEW_SQL = f"""
WITH {CHECKED_SQL},
f AS ({FEATURES_SQL}),
x AS (
  SELECT 'impressions' AS input, impressions::DOUBLE AS v, 1 AS t, 0 AS s, 0 AS d FROM f
  UNION ALL SELECT 'avg_hour', avg_hour, 1, 0, 0 FROM f
  UNION ALL SELECT 'impressions', coalesce(imp, 1.0), 0, len(items), CASE WHEN imp IS NULL THEN len(items) ELSE 0 END FROM valid
  UNION ALL SELECT 'avg_hour', coalesce(hr, 0.0), 0, len(items), CASE WHEN hr IS NULL THEN len(items) ELSE 0 END FROM valid),
shares AS (
  SELECT input, sum(sum(t)) OVER up_to / nullif(sum(sum(t)) OVER whole, 0) - sum(sum(s)) OVER up_to / nullif(sum(sum(s)) OVER whole, 0) AS gap
  FROM x GROUP BY input, v
  WINDOW whole AS (PARTITION BY input), up_to AS (PARTITION BY input ORDER BY v)),
sides AS (
  SELECT input, sum(t)::BIGINT AS training_rows, sum(s)::BIGINT AS serving_rows, sum(v * t) / nullif(sum(t), 0) AS training_mean,
         sum(v * s) / nullif(sum(s), 0) AS serving_mean, sum(d)::BIGINT AS defaulted_rows
  FROM x GROUP BY input)
SELECT sides.*, distance FROM sides JOIN (SELECT input, max(abs(gap)) AS distance FROM shares GROUP BY input) USING (input)
"""

"""Named jobs over the impression log and the catalog.

Each function takes a session and the folder that holds the feed tables as
``<name>.parquet`` and returns the report as a lazy DataFrame. The SQL
constants state the same results in plain SQL over tables of the same names;
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators import catalog as cat
from tidewire.operators import impressions as imp
from tidewire.operators import popularity
from tidewire.operators.candidates import user_candidates as best_unseen_articles
from tidewire.plans.features import build_features as build_feature_table
from tidewire.plans.features import build_features_job
from tidewire.session import use_utc, work_dir
from tidewire.sources import schemas
from tidewire.sources.sinks import read_latest_version, write_version
from tidewire.sources.tables import read_table, table_path


def _log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "behaviors")


def features(spark: SparkSession, base: str, content: bool = True) -> DataFrame:
    """The click-through feature table of the log and catalog below ``base``, with or without its content columns."""
    return build_feature_table(_log(spark, base), read_table(spark, base, "news"), content=content)


def build_features(spark: SparkSession, base: str) -> DataFrame:
    """Write the feature table and return it as stored."""
    return build_features_job(spark, table_path(base, "behaviors"), table_path(base, "news"), f"{work_dir(spark, 'feature-table')}/features")


def parse_impressions(spark: SparkSession, base: str) -> DataFrame:
    return imp.parse_impressions(_log(spark, base))


def content_features(spark: SparkSession, base: str) -> DataFrame:
    return cat.content_features(read_table(spark, base, "news"))


def category_index(spark: SparkSession, base: str) -> DataFrame:
    """Fit and keep the category vocabulary, and return it as stored."""
    path = work_dir(spark, "category-index")
    cat.CategoryIndex.fit(read_table(spark, base, "news")).save(path)
    return cat.CategoryIndex.load(spark, path).vocabulary


def unknown_articles(spark: SparkSession, base: str) -> DataFrame:
    return imp.unknown_articles(_log(spark, base), read_table(spark, base, "news"))


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Part the log into usable and failing lines, and return the quarantine table."""
    root = work_dir(spark, "checked-log")
    return quarantine_bad_lines_job(spark, table_path(base, "behaviors"), f"{root}/lines", f"{root}/quarantine")


def quarantine_bad_lines_job(spark: SparkSession, log_path: str, good_path: str, quarantine_path: str) -> DataFrame:
    """Write usable log lines unchanged to ``good_path`` and failing lines with their reason to quarantine.

    Returns the quarantine table.
    Each run writes a new version of both tables (read the newest with
    ``read_latest_version``), so a rerun after a stop yields the same tables.
    """
    use_utc(spark)
    lines = spark.read.schema(schemas.BEHAVIORS).parquet(log_path)
    checked = lines.withColumn("reason", imp.bad_line_reason()).persist()
    try:
        write_version(checked.where(F.col("reason").isNull()).drop("reason"), good_path)
        failing = checked.where(F.col("reason").isNotNull()).select("user_id", "imp_id", "imp_time", "impressions", "reason")
        write_version(failing, quarantine_path)
    finally:
        checked.unpersist()
    return read_latest_version(spark, quarantine_path, failing.schema)


def catalog_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return cat.catalog_conflicts(read_table(spark, base, "news"))


def category_share_drift(spark, base):
    return cat.category_share_drift(read_table(spark, base, "news_previous"), read_table(spark, base, "news"))


def article_ctr(spark: SparkSession, base: str) -> DataFrame:
    return imp.article_ctr(_log(spark, base))


def user_ctr(spark: SparkSession, base: str) -> DataFrame:
    return imp.user_ctr(_log(spark, base))


def hourly_ctr(spark: SparkSession, base: str) -> DataFrame:
    return imp.hourly_ctr(_log(spark, base))


def daily_ctr(spark: SparkSession, base: str) -> DataFrame:
    return imp.daily_ctr(_log(spark, base))


def history_ctr(spark: SparkSession, base: str) -> DataFrame:
    return imp.history_ctr(_log(spark, base))


def user_candidates(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return best_unseen_articles(_log(spark, base), read_table(spark, base, "news"), k)


def past_ctr_features(spark: SparkSession, base: str) -> DataFrame:
    return popularity.past_ctr_features(_log(spark, base))


def daily_active_users_approx(spark: SparkSession, base: str) -> DataFrame:
    return imp.daily_active_users_approx(_log(spark, base))


def article_reach_approx(spark: SparkSession, base: str) -> DataFrame:
    return imp.article_reach_approx(_log(spark, base))


def category_ctr_of(features_df: DataFrame) -> DataFrame:
    """Per category_idx (-1 for unknown articles): impressions, clicks and ctr."""
    agg = features_df.groupBy("category_idx").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )
    return agg.withColumn("ctr", F.col("clicks").cast("double") / F.col("impressions"))


def category_ctr(spark: SparkSession, base: str) -> DataFrame:
    return category_ctr_of(features(spark, base))


def user_category_affinity_of(features_df: DataFrame) -> DataFrame:
    """Per user and category index: impressions, clicks (null if none) and ctr.

    Partial aggregation runs before the shuffle, so a user with a large
    share of the log sends one row per category and partition.
    """
    agg = features_df.groupBy("user_id", "category_idx").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )
    return agg.withColumn("ctr", F.col("clicks").cast("double") / F.col("impressions"))


def user_category_affinity(spark: SparkSession, base: str) -> DataFrame:
    return user_category_affinity_of(features(spark, base))


def top_articles_of(features_df: DataFrame, k: int = 10) -> DataFrame:
    """The k most clicked articles per category_idx, ties by news_id in binary order.

    The filter on row_number lets Spark insert a map-side group limit, so
    each partition ships at most k rows per category to the final window.
    """
    per_article = features_df.groupBy("category_idx", "news_id").agg(
        F.sum(F.coalesce(F.col("clicks"), F.lit(0))).cast("bigint").alias("clicks")
    )
    order = Window.partitionBy("category_idx").orderBy(F.desc("clicks"), F.col("news_id").cast("binary"))
    ranked = per_article.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("category_idx", F.col("rank").cast("int").alias("rank"), "news_id", "clicks")


def top_articles_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The ten most clicked articles of each category. Clicks are summed by article before they meet the catalog."""
    clicks = imp.aggregate_impressions(_log(spark, base), keys=("news_id",))
    joined = cat.join_content(clicks, cat.content_features(read_table(spark, base, "news")))
    return top_articles_of(cat.fill_defaults(joined))


# --- The same results stated in SQL --------------------------------------

# Tokens of the log with their parsed hour and click, in DuckDB SQL.
TOKENS_SQL = """
lines AS (
  SELECT user_id, imp_id, impressions,
         try_strptime(imp_time, '%-m/%-d/%Y %-I:%M:%S %p') AS ts
  FROM behaviors),
tokens AS (
  SELECT user_id, imp_id, split_part(t.token, '-', 1) AS news_id,
         (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) / 3600.0 AS hour_of_day,
         1 AS imp,
         TRY_CAST(split_part(t.token, '-', 2) AS INTEGER) AS click
  FROM lines, unnest(string_split(impressions, ' ')) AS t(token))
"""

# Content features of every catalog row.
CONTENT_SQL = """
cats AS (SELECT category, count(*) AS n FROM news WHERE category IS NOT NULL GROUP BY category),
idx AS (SELECT category, (row_number() OVER (ORDER BY n DESC, category) - 1)::DOUBLE AS category_idx FROM cats),
k AS (SELECT count(*)::DOUBLE AS k FROM cats),
content AS (
  SELECT n.news_id, coalesce(i.category_idx, k.k) AS category_idx,
         length(n.title)::INTEGER AS title_len, length(n.abstract)::INTEGER AS abstract_len
  FROM news n LEFT JOIN idx i ON n.category = i.category CROSS JOIN k)
"""

FEATURES_SQL = f"""
WITH {TOKENS_SQL}, {CONTENT_SQL},
agg AS (
  SELECT user_id, news_id, imp_id, count(*)::BIGINT AS impressions, sum(click)::BIGINT AS clicks,
         coalesce(avg(hour_of_day), 0.0) AS avg_hour
  FROM tokens GROUP BY user_id, news_id, imp_id)
SELECT a.news_id, a.user_id, a.imp_id, a.impressions, a.clicks, a.avg_hour,
       a.clicks / a.impressions AS ctr,
       coalesce(c.category_idx, -1.0) AS category_idx,
       coalesce(c.title_len, 0) AS title_len, coalesce(c.abstract_len, 0) AS abstract_len
FROM agg a LEFT JOIN content c ON a.news_id = c.news_id
"""

PARSE_IMPRESSIONS_SQL = f"""
WITH {TOKENS_SQL}
SELECT user_id, imp_id, news_id, hour_of_day, imp, click FROM tokens
"""

CONTENT_FEATURES_SQL = f"""
WITH {CONTENT_SQL}
SELECT news_id, category_idx, title_len, abstract_len FROM content
"""

CATEGORY_INDEX_SQL = f"""
WITH {CONTENT_SQL},
allcats AS (SELECT category, count(*) AS n FROM news GROUP BY category)
SELECT a.category, a.n::BIGINT AS rows, coalesce(i.category_idx, k.k) AS category_idx
FROM allcats a LEFT JOIN idx i ON a.category = i.category CROSS JOIN k
"""

UNKNOWN_ARTICLES_SQL = f"""
WITH {TOKENS_SQL}
SELECT news_id, count(*)::BIGINT AS impressions, count(DISTINCT user_id)::BIGINT AS users
FROM tokens WHERE news_id NOT IN (SELECT news_id FROM news)
GROUP BY news_id
"""

QUARANTINE_BAD_LINES_SQL = """
SELECT user_id, imp_id, imp_time, impressions,
  CASE WHEN try_strptime(imp_time, '%-m/%-d/%Y %-I:%M:%S %p') IS NULL THEN 'bad_time'
       WHEN impressions IS NULL OR trim(impressions, ' ') = '' THEN 'no_impressions'
       WHEN list_bool_or(list_transform(string_split(impressions, ' '),
              lambda t: NOT regexp_full_match(t, '[^-]+-[01]'))) THEN 'bad_token'
  END AS reason
FROM behaviors
WHERE reason IS NOT NULL
"""

CATALOG_CONFLICTS_SQL = """
WITH v AS (
  SELECT news_id, count(*) AS n FROM news
  GROUP BY news_id, category, subcategory, title, abstract, url, title_ent, abs_ent)
SELECT news_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions
FROM v GROUP BY news_id HAVING sum(n) >= 2
"""

ARTICLE_CTR_SQL = f"""
WITH {TOKENS_SQL}
SELECT news_id, count(*)::BIGINT AS impressions, sum(click)::BIGINT AS clicks,
       sum(click) / count(*) AS ctr, count(DISTINCT user_id)::BIGINT AS users
FROM tokens GROUP BY news_id
"""

USER_CTR_SQL = f"""
WITH {TOKENS_SQL},
l AS (SELECT user_id, count(*)::BIGINT AS lines FROM behaviors GROUP BY user_id),
t AS (SELECT user_id, count(*)::BIGINT AS impressions, sum(click)::BIGINT AS clicks FROM tokens GROUP BY user_id)
SELECT l.user_id, l.lines, coalesce(t.impressions, 0) AS impressions, t.clicks,
       CASE WHEN coalesce(t.impressions, 0) > 0 THEN t.clicks / t.impressions END AS ctr
FROM l LEFT JOIN t ON l.user_id = t.user_id
"""

CATEGORY_CTR_SQL = f"""
WITH f AS ({FEATURES_SQL})
SELECT category_idx, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(clicks) / sum(impressions) AS ctr
FROM f GROUP BY category_idx
"""

HOURLY_CTR_SQL = f"""
WITH {TOKENS_SQL}
SELECT floor(hour_of_day)::INTEGER AS hour, count(*)::BIGINT AS impressions, sum(click)::BIGINT AS clicks,
       sum(click) / count(*) AS ctr
FROM tokens WHERE hour_of_day IS NOT NULL GROUP BY 1
"""

DAILY_CTR_SQL = f"""
WITH {TOKENS_SQL},
l AS (SELECT CAST(ts AS DATE) AS date, count(*)::BIGINT AS lines FROM lines WHERE ts IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(l2.ts AS DATE) AS date, count(*)::BIGINT AS impressions, sum(click)::BIGINT AS clicks
      FROM (SELECT ts, unnest(string_split(impressions, ' ')) AS token FROM lines WHERE ts IS NOT NULL) l2,
           LATERAL (SELECT TRY_CAST(split_part(l2.token, '-', 2) AS INTEGER) AS click) c
      GROUP BY 1)
SELECT l.date, l.lines, coalesce(t.impressions, 0) AS impressions, t.clicks,
       CASE WHEN coalesce(t.impressions, 0) > 0 THEN t.clicks / t.impressions END AS ctr
FROM l LEFT JOIN t ON l.date = t.date
"""

TOP_ARTICLES_BY_CATEGORY_SQL = f"""
WITH f AS ({FEATURES_SQL}),
a AS (SELECT category_idx, news_id, sum(coalesce(clicks, 0))::BIGINT AS clicks FROM f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category_idx ORDER BY clicks DESC, news_id) AS rank FROM a)
SELECT category_idx, rank::INTEGER AS rank, news_id, clicks FROM r WHERE rank <= 10
"""

HISTORY_CTR_SQL = """
WITH t AS (
  SELECT coalesce(list_contains(string_split(history, ' '), split_part(tok, '-', 1)), false) AS in_history,
         TRY_CAST(split_part(tok, '-', 2) AS INTEGER) AS click
  FROM (SELECT history, unnest(string_split(impressions, ' ')) AS tok FROM behaviors))
SELECT in_history, count(*)::BIGINT AS impressions, sum(click)::BIGINT AS clicks, sum(click) / count(*) AS ctr
FROM t GROUP BY in_history
"""

USER_CATEGORY_AFFINITY_SQL = f"""
WITH f AS ({FEATURES_SQL})
SELECT user_id, category_idx, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(clicks) / sum(impressions) AS ctr
FROM f GROUP BY user_id, category_idx
"""

CATEGORY_SHARE_DRIFT_SQL = """
WITH c AS (SELECT category, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after
           FROM (SELECT category, 1 AS b, 0 AS a FROM news_previous UNION ALL SELECT category, 0, 1 FROM news) GROUP BY category),
t AS (SELECT greatest(sum(rows_before), 1) AS tb, greatest(sum(rows_after), 1) AS ta FROM c)
SELECT category, rows_before, rows_after, rows_before / tb AS share_before, rows_after / ta AS share_after
FROM c, t WHERE rows_before * ta <> rows_after * tb
"""

PAST_CTR_FEATURES_SQL = """
WITH lines AS (
  SELECT user_id, imp_id, impressions, try_strptime(imp_time, '%-m/%-d/%Y %-I:%M:%S %p') AS ts
  FROM behaviors),
tokens AS (
  SELECT user_id, imp_id, ts, split_part(t.token, '-', 1) AS news_id,
         TRY_CAST(split_part(t.token, '-', 2) AS INTEGER) AS click
  FROM lines, unnest(string_split(impressions, ' ')) AS t(token)),
articles AS (
  SELECT news_id, ts, sum(count(*)) OVER earlier AS n, sum(coalesce(sum(click), 0)) OVER earlier AS c
  FROM tokens WHERE ts IS NOT NULL GROUP BY news_id, ts
  WINDOW earlier AS (PARTITION BY news_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
users AS (
  SELECT user_id, ts, sum(count(*)) OVER earlier AS n, sum(coalesce(sum(click), 0)) OVER earlier AS c
  FROM tokens WHERE ts IS NOT NULL GROUP BY user_id, ts
  WINDOW earlier AS (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
shown AS (SELECT DISTINCT user_id, news_id, imp_id, ts FROM tokens)
SELECT s.user_id, s.news_id, s.imp_id,
       CASE WHEN s.ts IS NOT NULL THEN coalesce(a.n, 0) END::BIGINT AS article_impressions,
       CASE WHEN s.ts IS NOT NULL THEN coalesce(a.c, 0) END::BIGINT AS article_clicks, a.c / a.n AS article_ctr,
       CASE WHEN s.ts IS NOT NULL THEN coalesce(u.n, 0) END::BIGINT AS user_impressions,
       CASE WHEN s.ts IS NOT NULL THEN coalesce(u.c, 0) END::BIGINT AS user_clicks, u.c / u.n AS user_ctr
FROM shown s LEFT JOIN articles a ON s.news_id = a.news_id AND s.ts = a.ts
LEFT JOIN users u ON s.user_id = u.user_id AND s.ts = u.ts
"""

USER_CANDIDATES_SQL = f"""
WITH {TOKENS_SQL},
articles AS (SELECT news_id, min(category) AS category FROM news GROUP BY news_id),
of_article AS (SELECT news_id, sum(click) AS n FROM tokens GROUP BY news_id),
of_user AS (SELECT user_id, category, sum(click) AS n FROM tokens JOIN articles USING (news_id) GROUP BY user_id, category),
seen AS (SELECT user_id, news_id FROM tokens UNION SELECT user_id, unnest(string_split(history, ' ')) FROM behaviors),
pairs AS (SELECT user_id, news_id, category FROM (SELECT DISTINCT user_id FROM behaviors), articles),
scored AS (
  SELECT p.user_id, p.news_id, coalesce(a.n, 0) AS clicks, coalesce(a.n, 0) * coalesce(u.n, 0) AS score
  FROM pairs p ANTI JOIN seen s ON p.user_id = s.user_id AND p.news_id = s.news_id
  LEFT JOIN of_article a ON p.news_id = a.news_id
  LEFT JOIN of_user u ON p.user_id = u.user_id AND p.category IS NOT DISTINCT FROM u.category)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, clicks DESC, news_id))::INTEGER AS rank, news_id
FROM scored QUALIFY rank <= 100
"""

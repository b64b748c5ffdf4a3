"""Impression-log operators: token parsing, click aggregation and log reports.

A log line holds one displayed list, ``N1-1 N2-0 ...``. Each token names an
article and, after a ``-``, whether it was clicked. Lines delivered twice
are exact copies and count again everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.time import EVENT_TIME_FORMAT, hour_of_day, parse_event_time
from tidewire.session import ensure_checkpoint_dir

#: Lines whose tokens one task aggregates.
LINES_PER_TASK = 20_000

#: Article ids that are sent to all executors instead of shuffling the log's tokens.
MAX_BROADCAST_IDS = 1_000_000

TOKEN_COLUMNS = ("user_id", "imp_id", "news_id", "hour_of_day", "imp", "click")


def with_event_time(lines: DataFrame, fmt: str = EVENT_TIME_FORMAT) -> DataFrame:
    """Adds ``event_ts`` (null when the time does not parse) and ``hour_of_day``."""
    ts = parse_event_time("imp_time", fmt)
    return lines.withColumn("event_ts", ts).withColumn("hour_of_day", hour_of_day("event_ts"))


def token_news_id(token: Column) -> Column:
    """Text before the first ``-``, or the whole token when there is none."""
    return F.substring_index(token, "-", 1)


def token_click(token: Column) -> Column:
    """The second ``-``-separated part as an integer; null if missing or not an integer."""
    return F.get(F.split(token, "-", -1), 1).try_cast("int")


def explode_tokens(lines: DataFrame, column: str = "impressions") -> DataFrame:
    """One row per token: split at every single space, empty tokens kept, null lists dropped."""
    return lines.withColumn("token", F.explode(F.split(F.col(column), " ", -1)))


def explode_impressions(lines: DataFrame) -> DataFrame:
    """One row per space-separated token of ``impressions`` (column ``token``); a null list gives no rows."""
    return explode_tokens(lines)


def parse_clicks(tokens: DataFrame) -> DataFrame:
    """Token to ``news_id`` and ``click``, plus ``imp = 1``; keeps the six token columns."""
    return tokens.select(
        "user_id", "imp_id", token_news_id(F.col("token")).alias("news_id"), "hour_of_day",
        F.lit(1).alias("imp"), token_click(F.col("token")).alias("click"),
    )


def parse_impressions(lines: DataFrame, fmt: str = EVENT_TIME_FORMAT) -> DataFrame:
    """One row per displayed token with its fractional UTC hour and click label.

    Output: user_id, imp_id, news_id, hour_of_day, imp (always 1), click.
    """
    tokens = explode_tokens(with_event_time(lines.select("user_id", "imp_id", "imp_time", "impressions"), fmt))
    return parse_clicks(tokens)


def click_through_rate(clicks: Column, impressions: Column) -> Column:
    """clicks / impressions when impressions > 0, else 0.0; null clicks give null."""
    return F.when(clicks.isNull(), F.lit(None).cast("double")).when(
        impressions > 0, clicks.cast("double") / impressions
    ).otherwise(F.lit(0.0))


def partitions_for(lines: DataFrame) -> int:
    """Partitions in which the tokens of a log fit into the memory of a task."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))


def aggregate_impressions(
    lines: DataFrame,
    keys: tuple[str, ...] = ("user_id", "news_id", "imp_id"),
    fmt: str = EVENT_TIME_FORMAT,
) -> DataFrame:
    """Per (user, article, impression list): impressions, clicks, avg_hour and ctr.

    The raw lines are hash-partitioned on ``imp_id`` before tokens are
    exploded: copies of a line share an ``imp_id``, so every group is then
    local to one partition, the aggregation needs no second exchange, and the
    shuffle carries compact lines instead of the ~20x more numerous tokens.
    Partitions are sized by lines, since Spark would size them by the bytes of
    the compact lines, and their tokens would fill a task's memory.
    """
    slim = lines.select("user_id", "imp_id", "imp_time", "impressions")
    if "imp_id" in keys:
        parts = [] if lines.isStreaming else [partitions_for(lines)]
        slim = slim.repartition(*parts, "imp_id")
    tokens = parse_impressions(slim, fmt)
    agg = tokens.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("click").cast("bigint").alias("clicks"),
        F.coalesce(F.avg("hour_of_day"), F.lit(0.0)).alias("avg_hour"),
    )
    return agg.withColumn("ctr", click_through_rate(F.col("clicks"), F.col("impressions")))


def token_rollup(tokens: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """impressions, clicks (null if all null) and ctr of tokens grouped by ``keys``."""
    agg = tokens.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("click").cast("bigint").alias("clicks"),
    )
    return agg.withColumn("ctr", F.col("clicks").cast("double") / F.col("impressions"))


def article_ctr(lines: DataFrame) -> DataFrame:
    """Per article over the whole log: impressions, clicks, ctr and distinct users."""
    tokens = parse_impressions(lines)
    agg = tokens.groupBy("news_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("click").cast("bigint").alias("clicks"),
        F.count_distinct("user_id").alias("users"),
    )
    return agg.select(
        "news_id", "impressions", "clicks",
        (F.col("clicks").cast("double") / F.col("impressions")).alias("ctr"), "users",
    )


def user_ctr(lines: DataFrame) -> DataFrame:
    """Per user: lines, token impressions, clicks and ctr.

    Tokens are counted inside each line (no explode), so the hot crawler
    account costs one pre-aggregated row per partition in the shuffle.
    """
    tokens = F.split(F.col("impressions"), " ", -1)
    per_line = lines.select(
        "user_id",
        F.coalesce(F.size(tokens), F.lit(-1)).alias("n"),
        F.aggregate(
            F.transform(tokens, lambda t: token_click(t).cast("bigint")),
            F.lit(None).cast("bigint"),
            lambda acc, c: F.when(c.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + c),
        ).alias("c"),
    )
    agg = per_line.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("n") >= 0, F.col("n")).otherwise(0)).cast("bigint").alias("impressions"),
        F.sum("c").cast("bigint").alias("clicks"),
    )
    return agg.withColumn(
        "ctr", F.when(F.col("impressions") > 0, F.col("clicks").cast("double") / F.col("impressions"))
    )


def hourly_ctr(lines: DataFrame) -> DataFrame:
    """Click-through rate by hour of day (0-23) over tokens with a parsed time."""
    tokens = parse_impressions(lines).where(F.col("hour_of_day").isNotNull())
    tokens = tokens.withColumn("hour", F.floor("hour_of_day").cast("int"))
    return token_rollup(tokens, ["hour"]).select("hour", "impressions", "clicks", "ctr")


def daily_ctr(lines: DataFrame, fmt: str = EVENT_TIME_FORMAT) -> DataFrame:
    """Per UTC date of lines whose time parses: lines, impressions, clicks and ctr.

    Counts are taken per line with array functions, so only one row per line
    reaches the aggregation.
    """
    tokens = F.split(F.col("impressions"), " ", -1)
    per_line = lines.select(
        F.to_date(parse_event_time("imp_time", fmt)).alias("date"),
        F.coalesce(F.size(tokens), F.lit(-1)).alias("n"),
        F.aggregate(
            F.transform(tokens, lambda t: token_click(t).cast("bigint")),
            F.lit(None).cast("bigint"),
            lambda acc, c: F.when(c.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + c),
        ).alias("c"),
    ).where(F.col("date").isNotNull())
    agg = per_line.groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("n") >= 0, F.col("n")).otherwise(0)).cast("bigint").alias("impressions"),
        F.sum("c").cast("bigint").alias("clicks"),
    )
    return agg.withColumn(
        "ctr", F.when(F.col("impressions") > 0, F.col("clicks").cast("double") / F.col("impressions"))
    )


def history_ctr(lines: DataFrame, fmt: str = EVENT_TIME_FORMAT) -> DataFrame:
    """Click-through rate of displayed articles split by whether the user had clicked them before.

    A token counts as a repeat when its article id is in the line's own
    click history (space-separated ids). The lookup is an array search
    inside each line, so no join or shuffle is needed before the final
    two-group aggregation.
    """
    tokens = explode_tokens(lines.select("user_id", "imp_id", "history", "impressions"))
    flagged = tokens.select(
        F.coalesce(F.array_contains(F.split(F.col("history"), " ", -1), token_news_id(F.col("token"))), F.lit(False))
        .alias("in_history"),
        token_click(F.col("token")).alias("click"),
    )
    return token_rollup(flagged, ["in_history"]).select("in_history", "impressions", "clicks", "ctr")


def unknown_articles(lines: DataFrame, news: DataFrame) -> DataFrame:
    """Articles shown in the log with no catalog row: impressions and distinct users.

    The missing ids are found first, from one row per article. So only their
    tokens are counted by user, not those of the whole log.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    tokens = parse_impressions(lines)
    shown = tokens.select("news_id").distinct()
    missing = shown.join(news.select("news_id").distinct(), "news_id", "left_anti").checkpoint()
    if missing.count() <= MAX_BROADCAST_IDS:
        missing = F.broadcast(missing)
    per_user = tokens.join(missing, "news_id", "left_semi").groupBy("news_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("news_id").agg(
        F.sum("n").cast("bigint").alias("impressions"), F.count(F.lit(1)).alias("users")
    )


def approx_distinct(col: str, lg_config_k: int = 14):
    """Approximate distinct count from a mergeable HLL sketch (Apache DataSketches).

    Up to a few thousand values the sketch stores the hashed values
    themselves, so small counts are exact; beyond that the relative standard
    error is 1.04 / sqrt(2^lg_config_k), 0.8% at the default, so a 5% bound
    is six standard errors. Sketches merge across partitions, so the
    aggregation is partial on the map side like any other.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def article_reach_approx(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per article."""
    tokens = parse_impressions(lines)
    return tokens.groupBy("news_id").agg(approx_distinct("user_id", lg_config_k).alias("users"))


def daily_active_users_approx(lines: DataFrame, lg_config_k: int = 14, fmt: str = EVENT_TIME_FORMAT) -> DataFrame:
    """Approximate distinct users per UTC date of lines whose time parses."""
    dated = lines.select("user_id", F.to_date(parse_event_time("imp_time", fmt)).alias("date"))
    dated = dated.where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(approx_distinct("user_id", lg_config_k).alias("users"))


def bad_line_reason(fmt: str = EVENT_TIME_FORMAT) -> Column:
    """First failing rule of a log line, or null when the line is usable."""
    tokens = F.split(F.col("impressions"), " ", -1)
    good_token = r"^[^-]+-[01]\z"
    return (
        F.when(parse_event_time("imp_time", fmt).isNull(), F.lit("bad_time"))
        .when(F.col("impressions").isNull() | (F.trim(F.col("impressions"), F.lit(" ")) == ""), F.lit("no_impressions"))
        .when(F.exists(tokens, lambda t: ~t.rlike(good_token)), F.lit("bad_token"))
    )


def quarantine_bad_lines(lines: DataFrame, fmt: str = EVENT_TIME_FORMAT) -> DataFrame:
    """Lines that fail validation with the first reason; all other lines are dropped here."""
    checked = lines.withColumn("reason", bad_line_reason(fmt))
    return checked.where(F.col("reason").isNotNull()).select(
        "user_id", "imp_id", "imp_time", "impressions", "reason"
    )


def split_bad_lines(lines: DataFrame, fmt: str = EVENT_TIME_FORMAT) -> tuple[DataFrame, DataFrame]:
    """(good lines unchanged, failing lines with their reason)."""
    checked = lines.withColumn("reason", bad_line_reason(fmt))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).select(
        "user_id", "imp_id", "imp_time", "impressions", "reason"
    )
    return good, bad

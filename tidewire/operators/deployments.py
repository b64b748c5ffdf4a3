"""How the feed did while each model version was deployed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.time import EVENT_TIME_FORMAT
from tidewire.operators.impressions import token_click, with_event_time
from tidewire.operators.monitoring import ingest_feedback, successes


def live_periods(registry: DataFrame) -> DataFrame:
    """Add ``live_from`` and ``live_until`` to registry rows.

    A version is live from its deployment until the next one of the same model
    name, by ``deployed_at`` and then ``id``; the last has no end.
    """
    in_order = Window.partitionBy("model_name").orderBy("deployed_at", "id")
    return registry.withColumns({"live_from": F.col("deployed_at"), "live_until": F.lead("deployed_at").over(in_order)})


def interval_number(time: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` (microseconds) are not after ``time``, by binary search."""
    micros = F.unix_micros(time)

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(micros < F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(time.isNotNull(), search(0, len(bounds)))


def model_live_report(registry: DataFrame, lines: DataFrame, request_log: DataFrame, feedback: DataFrame, fmt: str = EVENT_TIME_FORMAT) -> DataFrame:
    """Click-through rate, latency and ratings in each version's live period, beside its offline NDCG.

    Time is cut at every deployment. Events are summed by the interval they fall
    into, in the tasks that read them, and each version adds up the intervals
    of its period. So no event is compared with all versions, and only one row for
    each interval and task is shuffled. The registry's deployment times pass
    through the driver.
    """
    periods = live_periods(registry)
    bounds = sorted(r[0] for r in registry.select(F.unix_micros("deployed_at")).distinct().collect() if r[0] is not None)

    tokens = F.split("impressions", " ", -1)
    labels = F.filter(F.transform(tokens, token_click), lambda click: click.isNotNull())
    clicks = F.when(F.size(labels) > 0, F.aggregate(labels, F.lit(0).cast("long"), lambda total, click: total + click))
    shown = with_event_time(lines.select("imp_time", "impressions"), fmt).where(F.col("impressions").isNotNull())
    valid = ingest_feedback(feedback).where(F.col("reject_reason").isNull())
    sources = [
        shown.select(F.col("event_ts").alias("time"), F.size(tokens).cast("long").alias("impressions"), clicks.alias("clicks")),
        successes(request_log).select(F.col("created_at").alias("time"), F.lit(1).cast("long").alias("requests"), F.col("latency_ms").alias("latency")),
        valid.select(F.col("created_at").alias("time"), F.lit(1).cast("long").alias("ratings"), F.col("feedback_score").cast("long").alias("score")),
    ]
    measures = ["impressions", "clicks", "requests", "latency", "ratings", "score"]
    sums = None
    for source in sources:
        interval = interval_number(F.col("time"), bounds).alias("interval")
        part = source.groupBy(interval).agg(*(F.sum(c).alias(c) for c in source.columns[1:]))
        sums = part if sums is None else sums.unionByName(part, allowMissingColumns=True)

    first = interval_number(F.col("live_from"), bounds)
    last = F.coalesce(interval_number(F.col("live_until"), bounds) - 1, F.lit(len(bounds)))
    covered = F.when(first <= last, F.sequence(first, last))
    described = ["id", "model_name", "version", "ndcg_at_10", "live_from", "live_until"]
    versions = periods.select(*described, F.explode_outer(covered).alias("interval"))
    total = versions.join(sums, "interval", "left").groupBy(*described).agg(*(F.sum(c).alias(c) for c in measures))
    count = {c: F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("impressions", "requests", "ratings")}
    return total.select(
        *described,
        count["impressions"], "clicks", F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("ctr"),
        count["requests"], F.try_divide("latency", "requests").alias("avg_latency_ms"),
        count["ratings"], F.try_divide(F.col("score").cast("double"), F.col("ratings")).alias("mean_rating"),
    )

"""How far the model inputs of requests lie from those that the models are trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.operators.requests import request_features
from tidewire.operators.running import totals_before

#: Model inputs and the context key that a request carries each of them in.
CONTEXT_KEYS = {"impressions": "impressions", "avg_hour": "hour_of_day"}
_COUNTS = ["training", "serving", "defaulted"]


def training_serving_skew(features: DataFrame, requests: DataFrame) -> DataFrame:
    """One row for each model input: sizes and means of both sides, defaults used, and their distance.

    ``features`` are the rows that models are trained on; ``requests`` are valid requests,
    each counted once for every candidate. ``distance`` is the largest difference between
    the two cumulative distributions (Kolmogorov-Smirnov), null if a side is empty.
    ``defaulted_rows`` counts candidates whose request doesn't carry the input.

    Both sides are summed by value first, and the values are put in order in ranges.
    """
    spark = features.sparkSession

    def by_value(rows: DataFrame, **counts: Column) -> DataFrame:
        """Rows (input, value) with their counts, from rows that hold both inputs."""
        entries = [
            F.struct(F.lit(name).alias("input"), F.col(name).cast("double").alias("value"), F.lit(key).alias("key"))
            for name, key in CONTEXT_KEYS.items()
        ]
        each = rows.withColumn("entry", F.explode(F.array(*entries)))
        sums = [F.sum(counts.get(name, F.lit(0)).cast("long")).alias(name) for name in _COUNTS]
        return each.groupBy("entry.input", "entry.value").agg(*sums)

    candidates = F.size("item_ids")
    missing = ~F.coalesce(F.map_contains_key("context_features", F.col("entry.key")), F.lit(False))
    # Empty counts of a null value, so that both inputs are reported whatever the tables hold.
    least = by_value(spark.range(1).select(*(F.lit(None).cast("double").alias(name) for name in CONTEXT_KEYS)))
    counts = (
        by_value(features, training=F.lit(1))
        .unionByName(by_value(request_features(requests), serving=candidates, defaulted=F.when(missing, candidates).otherwise(0)))
        .unionByName(least)
        .groupBy("input", "value")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )

    def share(side: str) -> Column:
        return F.try_divide((F.col(f"{side}_before") + F.col(side)).cast("double"), F.col(f"{side}_total"))

    def mean(side: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{side}_mean")

    return totals_before(counts, ["input"], "value", ["training", "serving"]).groupBy("input").agg(
        F.sum("training").alias("training_rows"), F.sum("serving").alias("serving_rows"), mean("training"), mean("serving"),
        F.sum("defaulted").alias("defaulted_rows"), F.max(F.abs(share("training") - share("serving"))).alias("distance"),
    )

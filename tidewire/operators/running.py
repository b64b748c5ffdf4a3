"""Running totals and exact percentiles whose work is spread over tasks, whatever the keys.

A window function sums one key in one task. Here a busy key, or the whole table,
is first cut into ranges of its order. Each range is summed alone, and starts from
the totals of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.session import ensure_checkpoint_dir


def totals_before(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Add ``<value>_before`` and ``<value>_total`` for each of ``values``.

    The first is the sum over rows with the same ``keys`` that come earlier in
    ``order``, 0 if there are none; the second is the sum over all of them. Rows
    must be unique by ``keys`` and ``order``: sum equal ones first. The ranges are
    stored before they are used, as a lost range could be cut elsewhere the next time.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranges = rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy("_range", *keys).agg(*(F.sum(v).alias(v) for v in values))
    of_key = Window.partitionBy(*(keys or [F.lit(0)]))
    earlier = of_key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_range", *keys, F.lit(True).alias("_start"),
        *(F.sum(v).over(earlier).alias(v) for v in values), *(F.sum(v).over(of_key).alias(f"{v}_total") for v in values),
    )
    # A range's start is one more row in front of it, so it needs no join.
    both = ranges.withColumn("_start", F.lit(False)).unionByName(starts, allowMissingColumns=True)
    in_range = Window.partitionBy("_range", *keys)
    before = in_range.orderBy(F.desc("_start"), order).rowsBetween(Window.unboundedPreceding, -1)
    added = {f"{v}_before": F.coalesce(F.sum(v).over(before), F.lit(0)) for v in values}
    added |= {f"{v}_total": F.max(f"{v}_total").over(in_range) for v in values}
    return both.withColumns(added).where(~F.col("_start")).drop("_range", "_start")


def exact_percentiles(rows: DataFrame, value: str, fractions: Mapping[str, float], keys: Sequence[str] = ()) -> DataFrame:
    """Percentiles by linear interpolation between neighbouring values, one column for each name.

    Rows are counted by value, and only the two values next to each percentile are
    read, so no task holds all distinct values. Without ``keys`` there is one row, of
    nulls if there are no values; null values don't count.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    ranked = totals_before(counts, keys, "_value", ["_n"])

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_n_before") <= rank) & (rank < F.col("_n_before") + F.col("_n")), F.col("_value")))

    found, results = [], []
    for name, fraction in fractions.items():
        place = (F.col("_n_total") - 1) * F.lit(float(fraction))
        low, high, rest = f"_low_{name}", f"_high_{name}", f"_rest_{name}"
        found += [at(F.floor(place)).alias(low), at(F.ceil(place)).alias(high), F.max(place - F.floor(place)).alias(rest)]
        results.append((F.col(low) + F.col(rest) * (F.col(high) - F.col(low))).alias(name))
    return ranked.groupBy(*keys).agg(*found).select(*keys, *results)


def largest_so_far(rows: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Replace ``value`` by the largest one among the rows with the same ``keys`` up to and including each, in ``order``.

    Null values don't count. Where values grow with the order, as structs that start
    with a time do, this is the latest one. Ranges work as in ``totals_before``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranges = rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    ends = ranges.groupBy("_range", *keys).agg(F.max(value).alias(value))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_range", *keys, F.lit(True).alias("_start"), F.max(value).over(earlier).alias(value))
    both = ranges.withColumn("_start", F.lit(False)).unionByName(starts, allowMissingColumns=True)
    so_far = Window.partitionBy("_range", *keys).orderBy(F.desc("_start"), order).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(value, F.max(value).over(so_far)).where(~F.col("_start")).drop("_range", "_start")

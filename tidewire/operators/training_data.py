"""Model inputs from the feature table: query ids, features, labels and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.hashing import uniform_hash

SPLIT_SEED = 42
VALIDATION_FRACTION = 0.2


def query_id(*cols: str):
    """Ranking group key: the ids joined by '_'."""
    return F.concat_ws("_", *[F.col(c).cast("string") for c in cols])


def click_label(ctr: str = "ctr"):
    """1 when ctr > 0, else 0 (null gives 0)."""
    return F.when(F.col(ctr) > 0, 1).otherwise(0)


def split_flag(u, fraction: float = VALIDATION_FRACTION):
    return F.when(u < F.lit(fraction), F.lit("validation")).otherwise(F.lit("train"))


def train_validation_split(df: DataFrame, keys, fraction: float = VALIDATION_FRACTION,
                           seed: int = SPLIT_SEED, output: str = "split") -> DataFrame:
    """Adds ``output``: 'validation' when u(seed, keys) < fraction, else 'train'.

    Reproducible and independent of partitioning; hashing a group key keeps
    each group on one side.
    """
    return df.withColumn(output, split_flag(uniform_hash(seed, *keys), fraction))


def training_matrix(
    features: DataFrame,
    group_cols: tuple[str, ...] = ("user_id", "imp_id"),
    fraction: float = VALIDATION_FRACTION,
    seed: int = SPLIT_SEED,
    inputs: tuple[str, ...] = ("impressions", "avg_hour"),
) -> DataFrame:
    """One row per feature row: qid, the model inputs, ctr and click labels, and both splits.

    The ranker split hashes the query id, so no query straddles the split;
    the click split hashes the row key. Both depend only on the keys, never
    on row order or partitioning.
    """
    qid = query_id(*group_cols)
    return features.select(
        qid.alias("qid"),
        "user_id", "news_id", "imp_id",
        *[F.col(name).cast("double").alias(name) for name in inputs],
        "ctr",
        click_label().alias("click"),
        split_flag(uniform_hash(seed, qid), fraction).alias("ranker_split"),
        split_flag(uniform_hash(seed, "user_id", "news_id", "imp_id"), fraction).alias("click_split"),
    )


def query_group_sizes(matrix: DataFrame) -> DataFrame:
    """Rows per qid with its ranker split, over rows with a ctr."""
    return matrix.where(F.col("ctr").isNotNull()).groupBy("qid").agg(
        F.first("ranker_split").alias("split"), F.count(F.lit(1)).alias("rows")
    ).select("split", "qid", "rows")


def select_features(df: DataFrame, cols=("impressions", "avg_hour"), label: str = "ctr") -> DataFrame:
    """Model inputs as one array of doubles in a fixed order, next to the relevance target."""
    return df.select(
        *[c for c in ("qid", "user_id", "news_id", "imp_id") if c in df.columns],
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.col(label).alias("label"),
    )

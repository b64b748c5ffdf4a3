"""The feature ETL: impression log + article catalog -> click-through feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.time import EVENT_TIME_FORMAT
from tidewire.operators.catalog import CategoryIndex, content_features, fill_defaults, join_content, repeat_by_catalog
from tidewire.operators.impressions import aggregate_impressions
from tidewire.session import use_utc
from tidewire.sources import schemas
from tidewire.sources.sinks import replace_table
from tidewire.sources.tables import read_behaviors, read_news

FEATURE_COLUMNS = [f.name for f in schemas.FEATURES.fields]


def build_features(
    behaviors: DataFrame,
    news: DataFrame,
    fmt: str = EVENT_TIME_FORMAT,
    index: CategoryIndex | None = None,
    content: bool = True,
) -> DataFrame:
    """One row per (user, article, impression list) and catalog row of that article.

    impressions, clicks, avg_hour and ctr come from the log; category_idx,
    title_len and abstract_len from the catalog. An article with no catalog
    row gets category_idx -1.0 and zero lengths; a catalog row with a null
    category gets the vocabulary size. Without ``content`` the same rows come
    without the catalog's columns, and the much larger log side is not shuffled
    to meet the catalog.
    """
    clicks = aggregate_impressions(behaviors, fmt=fmt)
    if not content:
        fields = [f for f in schemas.FEATURES.fields if f.name in clicks.columns]
        return repeat_by_catalog(clicks, news).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    content = content_features(news, index)
    joined = fill_defaults(join_content(clicks, content))
    return joined.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FEATURES.fields]
    )


def write_features(features: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write the table as plain Parquet to ``path``, in place of an earlier one.

    ``num_files`` repartitions to that many evenly sized files; ``None``
    keeps the partitions that the features were computed in, without a shuffle.
    """
    out = features.repartition(num_files) if num_files else features
    replace_table(out, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table at ``path``."""
    return spark.read.schema(schemas.FEATURES).parquet(path)


def build_features_job(
    spark: SparkSession,
    log_path: str,
    catalog_path: str,
    output_path: str,
    fmt: str = EVENT_TIME_FORMAT,
    input_format: str = "parquet",
    num_files: int | None = None,
) -> DataFrame:
    """Read log and catalog with explicit all-string schemas, build and write the table.

    ``input_format`` is "parquet" or "tsv" (headerless tab-separated lines).
    Earlier output is replaced, so rerunning after a stop yields the same table.
    """
    use_utc(spark)
    if input_format == "tsv":
        behaviors = read_behaviors(spark, log_path)
        news = read_news(spark, catalog_path)
    elif input_format == "parquet":
        behaviors = spark.read.schema(schemas.BEHAVIORS).parquet(log_path)
        news = spark.read.schema(schemas.NEWS).parquet(catalog_path)
    else:
        raise ValueError(f"unknown input format {input_format!r}")
    write_features(build_features(behaviors, news, fmt), output_path, num_files)
    return read_features(spark, output_path)

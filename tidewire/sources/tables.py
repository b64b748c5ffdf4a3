"""Readers for the feed tables.

Every reader applies an explicit schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.sources import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_behaviors(spark: SparkSession, path: str, id_order: str = "user_first") -> DataFrame:
    """Headerless tab-separated impression log, five string columns; empty fields are null.

    ``id_order="impression_first"`` reads files that put the impression id
    before the user id.
    """
    cols = list(schemas.BEHAVIORS_COLUMNS)
    if id_order == "impression_first":
        cols[0], cols[1] = cols[1], cols[0]
    elif id_order != "user_first":
        raise ValueError(f"unknown id_order {id_order!r}")
    schema = schemas.struct(*[(c, schemas.S) for c in cols])
    df = spark.read.schema(schema).option("sep", "\t").option("header", "false").csv(path)
    return df.select(*schemas.BEHAVIORS_COLUMNS)


def read_news(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """Headerless tab-separated article catalog, eight string columns.

    With the default quote a title that opens with an unclosed ``"`` swallows
    the following tabs; ``quote=""`` reads every field literally.
    """
    reader = spark.read.schema(schemas.NEWS).option("sep", "\t").option("header", "false")
    reader = reader.option("quote", quote if quote else "\u0000")
    return reader.csv(path)


def read_log(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a log in ``fmt`` ("parquet" or "tsv") with an explicit schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "tsv":
        return spark.read.schema(schema).option("sep", "\t").csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_rank_requests(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines request payloads as (request_id, created_at, body) rows.

    Each line is one payload object; its optional "request_id" and
    "created_at" members key and time it. The text is kept whole in ``body``
    so that malformed lines are flagged by the parser instead of failing
    the read.
    """
    from pyspark.sql import functions as F

    lines = spark.read.text(path).withColumnRenamed("value", "body")
    return lines.select(
        F.get_json_object("body", "$.request_id").try_cast("bigint").alias("request_id"),
        F.try_to_timestamp(F.get_json_object("body", "$.created_at")).alias("created_at"),
        "body",
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The monitoring metrics table written by the metrics append job."""
    return spark.read.schema(schemas.RANKING_METRICS).parquet(path).select(schemas.RANKING_METRICS.names)


def read_metrics_jdbc(spark: SparkSession, url: str, table: str = "ranking_metrics",
                      properties: dict | None = None) -> DataFrame:
    """The metrics table from a relational database through Spark's JDBC source.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``properties`` to read id ranges in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in schemas.RANKING_METRICS.fields])

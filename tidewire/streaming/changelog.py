"""Idempotent per-batch sinks and readers for streaming results.

Update-mode aggregations emit, per micro-batch, the keys whose aggregate
changed, with their full new value. Each attempt at a batch is written to
its own folder ``<sink>/batch_id=<n>/attempt=<time>-<id>``; readers take the
newest attempt of every batch, so a batch re-run after a failure replaces
the earlier attempt without anything being deleted. The current result is,
per key, the row of the highest batch id. Appending-only outputs (validated
rows, rankings) are read as the union of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tidewire.sources.sinks import new_version_name

_STORE = "spark.sql.streaming.stateStore"
#: State lives on executor disks with a bounded cache in memory, and a checkpoint uploads its changes only.
#: A query that restarts keeps the kind of store that its checkpoint was made with.
STATE_STORE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def stream_source(spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in folder ``path``."""
    reader: DataStreamReader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_path(sink: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``."""
    return f"{sink}/batch_id={batch_id}/attempt={new_version_name()}"


def batch_writer(sink: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each attempt at a micro-batch to its own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        out.write.mode("errorifexists").parquet(batch_path(sink, batch_id))

    return write


def start(df: DataFrame, write, checkpoint: str, output_mode: str = "update", available_now: bool = True,
          refresh_seconds: int = 10, name: str | None = None) -> StreamingQuery:
    """Start a query publishing through ``write``; ``available_now`` drains the input and stops."""
    for setting, value in STATE_STORE.items():
        df.sparkSession.conf.set(setting, value)
    w = df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{refresh_seconds} seconds")
    return w.start()


def _with_batch(schema: T.StructType, key: str = "batch_id") -> T.StructType:
    return T.StructType(
        list(schema.fields) + [T.StructField(key, T.LongType(), True), T.StructField("attempt", T.StringType(), True)]
    )


def _newest_attempts(df: DataFrame, key: str) -> DataFrame:
    """Rows of the newest attempt of every ``key`` (one row per batch in the small lookup side)."""
    newest = df.groupBy(key).agg(F.max("attempt").alias("_a"))
    kept = df.join(newest, [key]).where(F.col("attempt") == F.col("_a"))
    return kept.drop("_a", "attempt")


def read_batches(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame | None:
    """All published batches with their ``batch_id``; None before the first batch."""
    try:
        df = spark.read.schema(_with_batch(schema)).option("basePath", sink).parquet(sink)
        df.limit(0).collect()
    except AnalysisException:
        return None
    return _newest_attempts(df, "batch_id")


def _latest_snapshot(spark: SparkSession, sink: str, schema: T.StructType):
    """(rows, upto) of the newest compacted snapshot, or (None, -1) when there is none."""
    snap_schema = _with_batch(schema, "upto")
    try:
        snaps = spark.read.schema(snap_schema).option("basePath", f"{sink}/_snapshot").parquet(f"{sink}/_snapshot")
        snaps = _newest_attempts(snaps, "upto")
        top = snaps.agg(F.max("upto").alias("u")).first()["u"]
    except AnalysisException:
        return None, -1
    if top is None:
        return None, -1
    rows = snaps.where(F.col("upto") == top).select(*[f.name for f in schema.fields])
    return rows.withColumn("batch_id", F.lit(top).cast("long")), int(top)


def read_latest(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Per key, the value published by the latest batch (the whole latest row when ``keys`` is empty).

    Reads the newest compacted snapshot, if any, plus only the batches after
    it; partition pruning on batch_id skips the older folders.
    """
    df = read_batches(spark, sink, schema)
    snap, upto = _latest_snapshot(spark, sink, schema)
    if df is None and snap is None:
        return spark.createDataFrame([], schema)
    parts = []
    if df is not None:
        parts.append(df.where(F.col("batch_id") > upto) if snap is not None else df)
    if snap is not None:
        parts.append(snap)
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [f.name for f in schema.fields if f.name not in keys]
    if not keys:
        top = df.agg(F.max("batch_id").alias("_b"))
        return df.join(top, df["batch_id"] == top["_b"]).select(*[f.name for f in schema.fields])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]).select(*[f.name for f in schema.fields])


def compact(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str]) -> int | None:
    """Write the current result as a snapshot covering every batch published so far.

    Later reads start from the snapshot and scan only newer batch folders.
    The snapshot folder is named after the last batch it covers; a rerun
    writes a newer attempt of the same snapshot, which readers then take.
    Returns that batch id (None when nothing was published yet).
    """
    df = read_batches(spark, sink, schema)
    if df is None:
        return None
    upto = df.agg(F.max("batch_id").alias("b")).first()["b"]
    if upto is None:
        return None
    current = read_latest(spark, sink, schema, keys)
    current.write.mode("errorifexists").parquet(f"{sink}/_snapshot/upto={int(upto)}/attempt={new_version_name()}")
    return int(upto)


def read_all(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Every row of every published batch."""
    df = read_batches(spark, sink, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])

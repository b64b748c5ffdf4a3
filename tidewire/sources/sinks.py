"""Writers with rerun-safe semantics: keyed appends, replaced tables and versioned snapshots.

Nothing here deletes data. A replaced table is renamed and stays beside the new one. A
versioned table gets a new folder ``<path>/version=<time>-<id>`` and readers take the
newest one, so an interrupted write never leaves a half-deleted table behind.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def append_new_keys(spark: SparkSession, rows: DataFrame, target: str, keys: list[str], time: str | None = None) -> None:
    """Append the rows whose key is not in ``target`` yet.

    Rerunning over the same input, or after a stop part way through, appends
    only the missing keys, so each key ends up in the target exactly once.
    Rows whose key is partly null are told apart by all of their columns.
    Files become visible only when Spark's commit protocol commits the job,
    so a lost executor only re-runs its tasks.

    With ``time``, the target has one folder for each day of that column, and only the
    days of the new rows are read. A key must then always come with the same day. A
    target that already holds files without day folders is read whole, as it is.
    """
    new = rows.withColumn("_identity", _identity(rows, keys)).dropDuplicates(["_identity"])
    by_day = time is not None and not _has_plain_files(spark, target)
    if by_day:
        days = [day for day, in rows.select(day_of(time)).distinct().collect()]
        existing = read_days(spark, target, rows.schema, days)
    else:
        existing = read_if_exists(spark, target, rows.schema)
    if existing is not None:
        old = existing.select(_identity(existing, keys).alias("_identity"))
        new = new.join(old, "_identity", "left_anti")
    if by_day:
        write_days(new.select(rows.columns), target, time)
    else:
        new.select(rows.columns).write.mode("append").parquet(target)


def day_of(time: str) -> Column:
    """The day of a time as text, and ``unknown`` for null."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit("unknown"))


def write_days(rows: DataFrame, path: str, time: str) -> None:
    """Append rows to a table with one folder for each day of ``time``; busy days get several files."""
    dated = rows.withColumn("day", day_of(time))
    dated.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(path)


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: list[str]) -> DataFrame | None:
    """The rows of these days, from their folders alone; None if there are none."""
    folders = [f"{path}/day={day}" for day in days]
    found = [folder for folder in folders if _files(spark, folder)]
    return spark.read.schema(schema).parquet(*found) if found else None


def _files(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [item.getPath().getName() for item in files.listStatus(folder)] if files.exists(folder) else []


def _has_plain_files(spark: SparkSession, path: str) -> bool:
    return any(name.endswith(".parquet") for name in _files(spark, path))


def _identity(rows: DataFrame, keys: list[str]) -> Column:
    """The key of a row as text, or all of the row when part of its key is null."""
    complete = F.lit(True)
    for key in keys:
        complete &= F.col(key).isNotNull()
    own, whole = F.struct(*keys), F.struct(*sorted(rows.columns))
    return F.when(complete, F.to_json(own)).otherwise(F.sha2(F.to_json(whole), 256))


def new_version_name() -> str:
    """A new, time-ordered folder name."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the Parquet table at ``path``, in place of an earlier one.

    The new table is complete before it takes the name, so readers never see a mix or
    a part of both, and ``df`` may read the earlier table. That one is kept as
    ``<path>.replaced-<time>-<id>``. After a stop between the two renames there is no table
    at ``path``; running the job again puts one there.
    """
    name, sc = new_version_name(), df.sparkSession.sparkContext
    df.write.mode("errorifexists").parquet(f"{path}.staged-{name}")
    table, staged, replaced = (sc._jvm.org.apache.hadoop.fs.Path(path + end) for end in ("", f".staged-{name}", f".replaced-{name}"))
    files = table.getFileSystem(sc._jsc.hadoopConfiguration())
    for old, new in ((table, replaced), (staged, table)):
        if files.exists(old) and not files.rename(old, new):
            raise OSError(f"could not rename {old} to {new}")


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version below ``path``; earlier versions stay. Returns the version."""
    version = new_version_name()
    df.write.mode("errorifexists").parquet(f"{path}/version={version}")
    return version


def read_latest_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version below ``path``, even if it is empty.

    A path without versions is read as an ordinary Parquet table.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [
        item.getPath().getName()
        for item in (files.listStatus(folder) if files.exists(folder) else [])
        if item.getPath().getName().startswith("version=")
        and not files.exists(item.getPath().suffix("/_temporary"))
    ]
    return spark.read.schema(schema).parquet(f"{path}/{max(versions)}" if versions else path)

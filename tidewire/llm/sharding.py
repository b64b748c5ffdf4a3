"""Shards of equal row counts, cut from a Hilbert curve over metadata.

Rows that lie close on the curve agree in all of its dimensions, so a shard
spans a narrow range of each, and readers that filter on any of them skip files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.common import number_rows, read_table
from tidewire.operators.running import totals_before
from tidewire.session import ship_package, work_dir

#: Bits of each dimension: values are cut into 2 to this power quantiles.
CURVE_BITS = 6


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (one per row) below ``2 ** bits``.

    Each point's coordinates are first turned into the curve's own frame, from
    the highest bit down, and then read off as a Gray code.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            is_set = (x[i] >> level) & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def _text_cuts(df: DataFrame, name: str, cells: int) -> list[str]:
    """The first value of each quantile but the lowest, from counts of the distinct values in order."""
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    cell = F.expr(f"n_before * {cells} div n_total").alias("cell")
    firsts = totals_before(counts, [], "value", ["n"]).groupBy(cell).agg(F.min("value").alias("first"))
    return [row["first"] for row in firsts.orderBy("cell").collect()][1:]


def _cells(df: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """The quantile of each dimension's value; null counts as the lowest value."""
    texts = [name for name in dimensions if isinstance(df.schema[name].dataType, T.StringType)]
    numbers = [name for name in dimensions if name not in texts]
    cuts = {name: _text_cuts(df, name, 1 << bits) for name in texts}
    if numbers:
        steps = [i / (1 << bits) for i in range(1, 1 << bits)]
        found = df.select(*(F.percentile_approx(F.col(name).cast("double"), steps) for name in numbers)).first()
        cuts |= {name: sorted(set(own or [])) for name, own in zip(numbers, found)}

    def cell(name: str) -> Column:
        value = F.col(name) if name in texts else F.col(name).cast("double")
        reached = F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut <= value)
        return F.coalesce(F.size(reached), F.lit(0)) if cuts[name] else F.lit(0)

    return [cell(name) for name in dimensions]


def hilbert_shards(df: DataFrame, key: str, dimensions: list[str], shards: int, bits: int = CURVE_BITS) -> tuple[DataFrame, int]:
    """Assign each row to one of ``shards`` runs along the curve, whose sizes differ by one row at most.

    Dimensions are texts or numbers; a null counts as the lowest value. Rows at the same
    point of the curve are ordered by ``key``; rows that repeat it follow each other and
    are all kept. Adds ``shard`` (int) and ``slot`` (long, from 0 without gaps in each
    shard) in place of columns of these names, and returns the number of rows too. The
    rows are shuffled once, whole, and stored in the order of the curve.
    """
    if not 0 < bits * len(dimensions) < 63:
        raise ValueError("the curve index must fit into 63 bits")
    ship_package(df.sparkSession)

    @F.pandas_udf("long")
    def along_curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    point = F.struct(*(cell.alias(f"d{i}") for i, cell in enumerate(_cells(df, dimensions, bits))))
    row = F.struct(*(c for c in df.columns if c.lower() not in ("shard", "slot"))).alias("row")
    placed = df.select(row, F.col(key).alias("key"), along_curve(point).alias("curve"))
    ranked, total = number_rows(placed, "rank", "curve", "key", compression="zstd")
    ranked = ranked.withColumn("shard", F.expr(f"rank * {shards} div {max(total, 1)}"))
    slot = F.expr(f"rank - (shard * {total} + {shards - 1}) div {shards}").alias("slot")
    return ranked.select("row.*", slot, F.col("shard").cast("int").alias("shard")), total


def write_shards(df: DataFrame, path: str) -> None:
    """Write the rows of ``hilbert_shards`` as one Parquet folder for each shard.

    They are stored in order already, so each task writes its run of them to the
    one or two shards that it belongs to, and nothing is shuffled.
    """
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path, compression="zstd")


def shard_documents(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write documents in shards along language, source and length to a new folder, and read them back.

    Every row is kept, also if its ``doc_id`` repeats or is null. Other columns are kept
    too, but for those named ``shard``, ``slot`` or ``text_bytes``.
    """
    size = F.octet_length(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    placed, _ = hilbert_shards(docs.withColumn("text_bytes", size), "doc_id", ["lang", "source", "text_bytes"], shards)
    placed = placed.drop("text_bytes")
    write_shards(placed, path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in 40 shards and describe what the files hold."""
    stored = shard_documents(read_table(spark, folder, "documents"), work_dir(spark, "shards"), shards=40)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    size = (F.octet_length(text) + 16).cast("long").alias("size")
    return stored.select("doc_id", size, F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

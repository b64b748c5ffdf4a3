"""Shared helpers: reading tables, scratch tables on shared storage, global numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.session import ship_package, work_dir

#: Bits that ``monotonically_increasing_id`` leaves for the position in a partition.
POSITION_BITS = 33


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps survive lost executors without running
    the earlier ones again, see one fixed copy of the rows, and know its size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(expression: Column) -> Column:
    """Compute an expensive expression once for each row.

    The optimizer copies deterministic expressions into filters above them, and
    into lambda functions there, where they would run for each element.
    """
    return F.when(F.spark_partition_id() >= 0, expression)


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[str]:
    """Values of a string column, with null read as the empty text."""
    return [x or "" for x in column.to_pylist()]


def row_slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs whose sizes sum to about ``most``; a larger row stands alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def number_rows(df: DataFrame, name: str, *order: str | Column, compression: str | None = None) -> tuple[DataFrame, int]:
    """Number all rows from 0 without gaps in the given order; rows that tie follow each other.

    Rows are range-partitioned, sorted and stored; only the row count of each
    partition goes through the driver. Returns the rows with column ``name``
    (long) and the number of rows.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ordered.withColumn(name, F.monotonically_increasing_id()), "numbered", compression)
    part = F.shiftright(F.col(name), POSITION_BITS)
    counts = sorted(stored.groupBy(part.alias("part")).count().collect())
    starts, total = {}, 0
    for partition, count in counts:
        starts[partition] = total
        total += count
    position = F.col(name).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return stored.withColumn(name, position + lookup(part, starts)), total


def lookup(key: Column, values: dict[int, int]) -> Column:
    """``values[key]`` for small non-negative keys, as a literal array."""
    dense = [values.get(i, 0) for i in range(max(values, default=0) + 1)]
    return F.element_at(F.lit(np.array(dense, dtype=np.int64)), (key + 1).cast("int"))


class WordMemory:
    """Values of words that a Python worker has met, in bounded space.

    When the newer half is full, it becomes the older half, and what the older
    half held without being asked for again is forgotten. Frequent words stay.
    """

    def __init__(self, most: int, learn: Callable[[list[str]], list[bytes]]):
        self._half, self._learn = most // 2, learn
        self._newer: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def __call__(self, texts: list[list[str]]) -> list[list[bytes]]:
        """The value of each word of each text; ``learn`` is asked for unknown words once."""
        if len(self._newer) > self._half:
            self._older, self._newer = self._newer, {}
        found = [list(map(self._newer.get, words)) for words in texts]
        gaps = [[i for i, value in enumerate(known) if value is None] for known in found]
        missing = {words[i] for words, places in zip(texts, gaps) for i in places}
        self._newer.update((word, self._older[word]) for word in missing if word in self._older)
        unknown = [word for word in missing if word not in self._older]
        self._newer.update(zip(unknown, self._learn(unknown)))
        for words, known, places in zip(texts, found, gaps):
            for i in places:
                known[i] = self._newer[words[i]]
        return found

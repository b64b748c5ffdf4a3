"""Token-id files: whole documents in ``doc_id`` order, in range-coded blocks.

A corpus is a Parquet folder with one row for each block. Spark's writer commits
it as a whole, so a lost executor leaves no half-written file. Blocks hold whole
documents and can be read alone.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import lookup, map_arrow, read_table, row_slices, texts_of
from tidewire.llm.token_codec import decode_ids, encode_ids
from tidewire.llm.tokens import BYTES_PER_ID, default_tokenizer, text_encoder
from tidewire.session import work_dir

#: Ids that a block holds before it is closed; a longer document makes a larger block.
BLOCK_IDS = 1 << 21
#: Bytes of text that are tokenized at once.
TEXT_BYTES = 1 << 20
END_ID = 2

BLOCKS = "part int, first long, doc_ids array<long>, lengths array<long>, data binary"


def _write_blocks(batches, tokenizer: str):
    """One row for each block: the ids before it in its part, its documents and their ids."""
    part, first = TaskContext.get().partitionId(), 0
    encoder, end = text_encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
    docs: list[int] = []
    ids: list[bytes] = []
    held = 0

    def block() -> pa.RecordBatch:
        lengths = [len(x) // BYTES_PER_ID for x in ids]
        data = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
        columns = [pa.array([part], pa.int32()), pa.array([first]), pa.array([docs], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([data])]
        return pa.RecordBatch.from_arrays(columns, ["part", "first", "doc_ids", "lengths", "data"])

    for batch in batches:
        keys, texts = batch["doc_id"].to_pylist(), texts_of(batch["text"])
        for a, b in row_slices(np.array([len(t) for t in texts]), TEXT_BYTES):
            for key, found in zip(keys[a:b], encoder.encode(texts[a:b])):
                docs.append(key)
                ids.append(found + end)
                held += len(ids[-1]) // BYTES_PER_ID
                if held >= BLOCK_IDS:
                    yield block()
                    first += held
                    docs, ids, held = [], [], 0
    if docs:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Tokenize ``text`` and write the ids in ascending ``doc_id`` order to a new folder.

    Each text (null counts as empty) is followed by the end id 2. Other columns
    are ignored; rows with equal ids stand next to each other.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_arrow(ordered, partial(_write_blocks, tokenizer=tokenizer), BLOCKS).write.parquet(path)


def _read_blocks(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            ids = decode_ids(batch["data"][row].as_py()).tobytes()
            lengths = batch["lengths"][row].values.to_numpy()
            ends = np.cumsum(lengths)
            cuts = [0, *(ends * BYTES_PER_ID).tolist()]
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, batch["part"][row].as_py(), np.int32)),
                    batch["doc_ids"][row].values,
                    pa.array(ends - lengths + batch["first"][row].as_py()),
                    pa.array(lengths),
                    pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ],
                ["part", "doc_id", "start", "n_tokens", "ids"],
            )


def _summarize(batches):
    for batch in _read_blocks(batches):
        checks = pa.array([zlib.crc32(x) for x in batch["ids"].to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], checks], [*batch.schema.names[:4], "ids_crc32"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before. ``ids`` are little-endian
    unsigned 32-bit integers; without ``with_ids`` their checksum ``ids_crc32``
    is returned instead, and no ids leave the task that decoded them.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    last = F.struct("first", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    ends = sorted(blocks.groupBy("part").agg(F.max(last).alias("last")).collect())
    starts, total = {}, 0
    for part, end in ends:
        starts[part] = total
        total += end["first"] + end["size"]
    read, column = (_read_blocks, "ids binary") if with_ids else (_summarize, "ids_crc32 long")
    rows = map_arrow(blocks, read, f"part int, doc_id long, start long, n_tokens long, {column}")
    return rows.withColumn("start", F.col("start") + lookup(F.col("part"), starts)).drop("part")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, read the files back and describe each document's ids."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_files(spark, path, with_ids=False)

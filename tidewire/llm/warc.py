"""WARC archives held as tables of chunks.

The ``data`` of an archive's rows, in order of record and chunk, is the byte
stream of a WARC file. An oversized payload spreads over many rows, so neither
writer nor reader ever builds a whole record: each row carries the SHA-1 of the
payload up to its end, which the reader continues and compares chunk by chunk.
"""

from __future__ import annotations

import hashlib
import re
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import POSITION_BITS, map_arrow, materialize, read_table
from tidewire.session import work_dir

CHUNK_BYTES = 1 << 20
#: Shorter payloads are always stored; a reference would save nothing.
SHORTEST_REVISIT = 1000

CHUNKS = "record long, chunk int, chunks int, data binary, digest string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BREAK = re.compile(r"[\r\n]+")


def _record_head(page_id: int, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """WARC and HTTP headers of a page; a revisit has the same HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    kind = "response" if refers_to is None else "revisit"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {_BREAK.sub(' ', url)}")
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return ("\r\n".join(fields) + "\r\n\r\n" + http).encode()


def _write_chunks(batches, date: str, chunk_bytes: int):
    """Chunk rows; records are numbered by task and place, since page ids may repeat."""
    record = TaskContext.get().partitionId() << POSITION_BITS
    names = ["record", "chunk", "chunks", "data", "digest"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.string()]
    for batch in batches:
        rows, held = [], 0
        for page in range(batch.num_rows):
            page_id, url, digest, refers_to = (batch[c][page].as_py() for c in ("page_id", "url", "digest", "refers_to"))
            whole = batch["html"][page].as_buffer() if batch["html"][page].is_valid else b""
            head = _record_head(page_id, url, len(whole), digest, refers_to, date)
            payload = memoryview(whole if refers_to is None else b"")
            count, running = max(1, -(-len(payload) // chunk_bytes)), hashlib.sha1()
            for i in range(count):
                part = payload[i * chunk_bytes : (i + 1) * chunk_bytes]
                running.update(part)
                data = b"".join([head if i == 0 else b"", part, b"\r\n\r\n" if i == count - 1 else b""])
                rows.append((record, i, count, data, running.hexdigest()))
                held += len(data)
                if held >= 8 * chunk_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            record += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``key``, ``digest`` and, for repeats of a payload, the page that holds it as ``refers_to``.

    Among equal payloads of at least 1000 bytes the page with the largest id is
    the one to keep. Rows with the same ``key`` are described once.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    described = materialize(pages.select("key", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).dropDuplicates(["key"]), "payloads")
    kept = described.where(F.col("size") >= SHORTEST_REVISIT).groupBy("digest").agg(F.max("key.page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    found = described.join(kept.select("digest", "kept"), "digest", "left")
    return found.select("key", "digest", F.when(F.col("kept") != F.col("key.page_id"), F.col("kept")).alias("refers_to"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record for each page to a new chunk table.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored.
    Repeated rows give a record each, and pages without id are always stored in full. A null ``html`` is an empty payload, a null ``url`` leaves
    its header out, and line breaks in a URL become spaces. ``date`` is the capture time.
    """
    key = F.struct("page_id", F.xxhash64("html").alias("hash")).alias("key")  # ids may repeat or be null
    pages = pages.select("page_id", "url", "html").select("*", key)
    marked = materialize(mark_revisits(pages), "revisits")
    write = partial(_write_chunks, date=date, chunk_bytes=chunk_bytes)
    map_arrow(pages.join(marked, "key").drop("key"), write, CHUNKS).write.parquet(path)


class _Record:
    """A record being read; ``add`` takes its chunks in order."""

    def __init__(self, record: int):
        self.record, self.next, self.running, self.size = record, 0, hashlib.sha1(), 0

    def add(self, chunk: int, chunks: int, data: bytes, digest: str) -> tuple | None:
        """The finished row after the last chunk."""
        start, end = 0, len(data)
        if chunk != self.next:
            raise ValueError(f"record {self.record} lacks chunk {self.next}")
        if chunk == 0:
            middle = data.index(b"\r\n\r\n") + 4
            start = data.index(b"\r\n\r\n", middle) + 4
            fields = lambda lines: dict(x.split(": ", 1) for x in lines.decode().split("\r\n") if ": " in x)
            self.head, self.http = fields(data[:middle]), fields(data[middle:start])
        if chunk == chunks - 1:
            end -= 4
        self.running.update(memoryview(data)[start:end])
        self.size += end - start
        self.next += 1
        if self.running.hexdigest() != digest:
            raise ValueError(f"record {self.record} is damaged in chunk {chunk}")
        if chunk < chunks - 1:
            return None
        kind, stated = self.head["WARC-Type"], self.head["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(self.http["Content-Length"])
        if kind == "response" and (self.running.hexdigest() != stated or self.size != size):
            raise ValueError(f"the payload of record {self.record} is not the one that its header names")
        page = lambda name: int(found) if (found := self.head.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
        return page("WARC-Record-ID"), self.head.get("WARC-Target-URI"), size, stated, kind, page("WARC-Refers-To")


def _read_records(batches):
    current = None
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        rows = []
        for i in range(batch.num_rows):
            record, chunk, chunks, data, digest = (column[i].as_py() for column in batch.columns)
            if chunk == 0:
                current = _Record(record)
            if current is None or current.record != record:
                raise ValueError(f"record {record} lacks its first chunk")
            if done := current.add(chunk, chunks, data, digest):
                rows.append(done)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of a chunk table, with size and SHA-1 of the full payload, all checked.

    Only records of several chunks are shuffled, to bring their chunks in order.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)
    long = chunks.where("chunks > 1").repartition("record").sortWithinPartitions("record", "chunk")
    return map_arrow(chunks.where("chunks = 1"), _read_records, RECORDS).union(map_arrow(long, _read_records, RECORDS))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive, read it back and describe each record."""
    path = work_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

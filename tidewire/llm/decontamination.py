"""Benchmark passages in training documents, found by winnowing.

Both sides keep the smallest hash of every run of ``RUN`` consecutive word
k-grams. A run of ``RUN`` k-grams spans exactly the window length, so a window
that occurs in a document leaves the same fingerprint on both sides: joining
fingerprints misses none. Hits are then extended: the item's windows are
compared word by word with the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import map_arrow, materialize, read_table, row_slices, texts_of

#: Words of a window, and of the k-grams within it.
WINDOW, GRAM = 13, 9
RUN = WINDOW - GRAM + 1
#: A fixed-size filter over benchmark fingerprints, so that few others leave the scan.
FILTER_BITS = 20
#: Bytes of text that are handled at once; a longer text is taken in parts.
SLICE_BYTES = 1 << 20
#: What tells documents apart; its fields may be null and are equal then.
KEY = "key struct<doc_id: long, hash: long>"

_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_NONE = np.uint64(2**64 - 1)

#: A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[0x30:0x3A] = _WORD_BYTE[0x61:0x7B] = _WORD_BYTE[0x80:] = True
_SEPARATE = bytes(b if _WORD_BYTE[b] else 0x20 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, in order; none for null."""
    return (text or "").encode().lower().translate(_SEPARATE).split()


def text_parts(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a text into parts of about ``size`` bytes. Each but the first repeats the last ``WINDOW - 1`` words of the one before.

    So every window lies whole in one part. A part that would hold no more words than that is made longer.
    """
    if len(text) <= size:
        yield text
        return
    text = text.lower().translate(_SEPARATE)
    start, length = 0, size
    while True:
        stop = text.find(b" ", start + length)
        part = text[start:stop] if stop >= 0 else text[start:]
        kept = part.rsplit(None, WINDOW - 1) if stop >= 0 else []
        if stop >= 0 and (len(kept) < WINDOW or not kept[0].strip()):
            length *= 2
            continue
        yield part
        if stop < 0:
            return
        start, length = start + len(kept[0]), size


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_STEP)
    return x ^ (x >> np.uint64(29))


class WordHashes:
    """Hashes of all words of several texts, computed on their joined UTF-8 bytes."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join(texts).lower() + b" ", dtype=np.uint8)
        inside = _WORD_BYTE[data]
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        start, end = edge[::2], edge[1::2]
        forward, back = _powers(len(data) + 1, _BASE), _powers(len(data) + 1, pow(_BASE, -1, 1 << 64))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:-1], out=sums[1:])
        self.word = _mix((sums[end] - sums[start]) * back[start])
        limits = np.cumsum([len(t) + 1 for t in texts])
        #: Words before each text, and after the last.
        self.bounds = np.concatenate([[0], np.searchsorted(start, limits)])
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def grams(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; the largest value where the text ends before."""
        n = len(self.word)
        out = np.full(n, _NONE)
        if n >= length:
            total = np.zeros(n - length + 1, dtype=np.uint64)
            for i in range(length):
                total = total * np.uint64(_BASE) + self.word[i : n - length + 1 + i]
            whole = self.text[: n - length + 1] == self.text[length - 1 :]
            out[: n - length + 1] = np.where(whole, _mix(total) >> np.uint64(1), _NONE)
        return out

    def winnowed(self) -> np.ndarray:
        """The smallest k-gram hash of the window from each word on."""
        gram, n = self.grams(GRAM), len(self.word) - RUN + 1
        out = np.full(len(self.word), _NONE)
        if n > 0:
            low = gram[:n].copy()
            for i in range(1, RUN):
                np.minimum(low, gram[i : n + i], out=low)
            out[:n] = np.where(gram[RUN - 1 :] == _NONE, _NONE, low)
        return out


def _item_fingerprints(batches):
    """Rows (item_id, length, fp); items shorter than a window are one gram of their own length."""
    for batch in batches:
        for item, text in zip(batch["item_id"].to_pylist(), texts_of(batch["text"])):
            hashed = WordHashes([text.encode()])
            n = len(hashed.word)
            found = hashed.winnowed() if n >= WINDOW else hashed.grams(n)[:1] if n else hashed.word
            found = np.unique(found[found != _NONE]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(found), pa.int64()), pa.array([min(n, WINDOW)] * len(found), pa.int32()), pa.array(found)],
                ["item_id", "length", "fp"],
            )


def _document_fingerprints(batches, slots: np.ndarray, short: list[int]):
    """Rows (key, n_words, fps): the fingerprints that may be among the benchmark's."""
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    known[slots] = True

    def scan(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text, and the distinct pairs of a text's number and a fingerprint."""
        hashed = WordHashes(texts)
        hits = []
        for prints in [hashed.winnowed(), *(hashed.grams(n) for n in short)]:
            at = np.flatnonzero(known[(prints & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)] & (prints != _NONE))
            hits.append(np.stack([hashed.text[at].astype(np.uint64), prints[at]], axis=1))
        return np.diff(hashed.bounds), np.unique(np.concatenate(hits), axis=0)

    for batch in batches:
        texts = [t.encode() for t in texts_of(batch["text"])]
        for a, b in row_slices(np.array([len(t) for t in texts]), SLICE_BYTES):
            if b - a > 1:
                n_words, hits = scan(texts[a:b])
            else:
                counts, found = zip(*(scan([part]) for part in text_parts(texts[a])))
                n_words = sum(counts) - (WINDOW - 1) * (len(counts) - 1)
                hits = np.unique(np.concatenate(found), axis=0)
            offsets = np.searchsorted(hits[:, 0], np.arange(b - a + 1))
            prints = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hits[:, 1].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["key"].slice(a, b - a), pa.array(n_words), prints], ["key", "n_words", "fps"])


def covered_words(text: str, items: list[dict]) -> tuple[int, set[int]]:
    """How many words of a text lie in a window of the items, and the ids of the items found."""
    #: Item ids by window, for each window length.
    wanted: dict[int, dict[bytes, list[int]]] = {}
    for item in items:
        other = words(item["item_text"])
        n = min(len(other), WINDOW)
        for i in range(len(other) - n + 1 if n else 0):
            wanted.setdefault(n, {}).setdefault(b" ".join(other[i : i + n]), []).append(item["item_id"])
    total, found, shared = 0, set(), np.zeros(0, dtype=bool)
    for part in text_parts(text.encode()):
        own = part.lower().translate(_SEPARATE).split()
        edges = np.zeros(len(own) + 1, dtype=np.int64)
        for n, windows in wanted.items():
            for i in range(len(own) - n + 1):
                if ids := windows.get(b" ".join(own[i : i + n])):
                    edges[i] += 1
                    edges[i + n] -= 1
                    found.update(ids)
        hit = np.cumsum(edges)[:-1] > 0
        # The first words were the last ones of the part before, and count once.
        total += int(np.count_nonzero(hit)) - int(np.count_nonzero(hit[: len(shared)] & shared))
        hit[: len(shared)] |= shared
        shared = hit[-(WINDOW - 1) :]
    return total, found


def _extend(batches):
    """Compare each document with the items it may share windows with, word by word."""
    for batch in batches:
        rows = []
        for row, (text, items) in enumerate(zip(texts_of(batch["text"]), batch["items"].to_pylist())):
            n_hit, found = covered_words(text, items)
            if found:
                rows.append((row, n_hit, sorted(found, key=str)))
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [batch["key"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.int64()))],
            ["key", "n_hit", "items"],
        )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the words of each document that lie in a window of a benchmark item.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``benchmark`` needs
    ``item_id`` (long) and ``text``; other columns are ignored. A window is 13
    consecutive words of an item, or all words of a shorter one. Returns for
    every row ``doc_id``, ``n_words``, ``n_hit`` and ``items``, the ids of the
    items with a window in it, in the order of their text form. Null, empty and
    wordless texts have no words and no hits, on either side; rows of an item
    that repeat its id count as one item. Documents that share an id, or have none, are told
    apart by their texts.
    """
    docs = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")).alias("key"), "text")
    benchmark = benchmark.select("item_id", F.col("text").alias("item_text"))
    known = map_arrow(benchmark.withColumnRenamed("item_text", "text"), _item_fingerprints, "item_id long, length int, fp long")
    known = materialize(known, "benchmark-fingerprints")
    slots = known.select(F.col("fp").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)
    short = sorted(r[0] for r in known.where(F.col("length") < WINDOW).select("length").distinct().collect())

    scan = partial(_document_fingerprints, slots=slots, short=short)
    scanned = materialize(map_arrow(docs, scan, f"{KEY}, n_words long, fps array<long>"), "document-fingerprints")
    pairs = scanned.select("key", F.explode("fps").alias("fp")).join(known, "fp").select("key", "item_id").distinct()
    pairs = materialize(pairs, "shared-fingerprints")
    items = pairs.join(benchmark, "item_id").groupBy("key").agg(F.collect_list(F.struct("item_id", "item_text")).alias("items"))
    likely = docs.join(pairs.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]).join(items, "key")
    hits = map_arrow(likely, _extend, f"{KEY}, n_hit long, items array<long>")
    return (
        scanned.select("key", "n_words")
        .join(materialize(hits, "benchmark-hits"), "key", "left")
        .select("key.doc_id", "n_words", "n_hit", "items")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
        .withColumn("items", F.coalesce("items", F.array().cast("array<long>")))
    )


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found in each."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.col("items").cast("array<string>"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )

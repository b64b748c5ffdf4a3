"""Importance resampling: draw documents that look like a target collection.

Every run of one to three words is a feature and falls into one of a fixed number
of buckets. How much more often the target uses a bucket than the documents do is
that bucket's gain; a document's weight is the gain of all its features. Random
noise that depends on the document's id alone turns the highest sums of weight and
noise into a sample drawn in proportion to the weights.

Features are counted for a whole batch at once. Its texts are joined with a
separator, one pass of a regular expression finds all words, and the places of the
separators tell which runs would cross from one text into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import map_arrow, materialize, number_rows, read_table, texts_of

BUCKETS = 10_000
#: Words of the longest feature.
LONGEST = 3
#: Bytes of text that are joined at once; longer texts are cut between words.
BATCH_BYTES = 1 << 20

_SEPARATOR = b"\n"
#: A word is a run of ASCII letters, digits and non-ASCII characters; all other bytes become spaces.
_CLEAN = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80 else 0x20 for b in range(256))
_WORD = re.compile(rb"[^ \n]+|\n")


def _next_byte(crc: np.ndarray) -> np.ndarray:
    """The register of a CRC-32 after one more zero byte."""
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


class ChecksumJoiner:
    """CRC-32 of joined strings from the checksums of their parts.

    Appending ``n`` bytes is a linear map of the checksum's bits. It is kept as
    one table of 256 values for each of the four bytes, and for each ``n`` met.
    """

    def __init__(self):
        self._table = (np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32))[None]

    def __call__(self, crc: np.ndarray, more: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Checksums of strings with ``crc``, each followed by ``sizes`` bytes with checksum ``more``."""
        if not len(crc):
            return crc
        short = sizes < 256
        most = int(sizes[short].max(initial=0))
        while len(self._table) <= most:
            self._table = np.concatenate([self._table, _next_byte(self._table[-1])[None]])
        flat, at = self._table.reshape(-1), np.where(short, sizes, 0) << 10
        moved = flat[at + (crc & 255)]
        for byte in range(1, 4):
            moved ^= flat[at + (byte << 8) + ((crc >> np.uint32(8 * byte)) & 255)]
        for i in np.flatnonzero(~short).tolist():
            moved[i] = _after_zeros(int(crc[i]), int(sizes[i]))
        return moved ^ more


def _after_zeros(crc: int, size: int) -> int:
    """The same map for one long string, by squaring the map of one byte."""
    columns = _next_byte(np.uint32(1) << np.arange(32, dtype=np.uint32))
    value = np.uint32(crc)

    def apply(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        bits = (np.atleast_1d(values)[:, None] >> np.arange(32, dtype=np.uint32)) & 1
        return np.bitwise_xor.reduce(np.where(bits == 1, columns, np.uint32(0)), axis=1)

    while size:
        if size & 1:
            value = apply(columns, value)[0]
        columns, size = apply(columns, columns), size >> 1
    return int(value)


def text_parts(texts: list[str], most: int):
    """Batches of (text number, cleaned bytes, words of context before it) of about ``most`` bytes.

    A longer text is cut between words; every later part starts with the last
    words of the part before, so that no run of words is lost.
    """
    batch, held = [], 0
    for i, text in enumerate(texts):
        data, start, end, context = text.encode().lower().translate(_CLEAN), 0, 0, 0
        while True:
            before, end = end, len(data)
            if end - before > most:
                end = data.rfind(b" ", before + 1, before + most)
                if end < 0:  # one word fills the part
                    end = data.find(b" ", before + most)
                    end = len(data) if end < 0 else end
            part = data[start:end]
            batch.append((i, part, context))
            held += len(part)
            if held >= most:
                yield batch
                batch, held = [], 0
            if end == len(data):
                break
            last = part.rsplit(None, LONGEST - 1)
            start += len(last[0]) if len(last) == LONGEST else 0
            context = min(len(last), LONGEST - 1)
    if batch:
        yield batch


class FeatureBuckets:
    """Buckets of all features of a batch of text parts.

    ``bucket`` and ``text`` hold the bucket of each feature and the place of its text
    part in the batch; ``words`` counts the words of each part.
    """

    def __init__(self, parts: list[tuple[int, bytes, int]], join: ChecksumJoiner, buckets: int):
        found = _WORD.findall(_SEPARATOR.join(part for _, part, _ in parts))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        crc = np.fromiter(map(zlib.crc32, found), np.uint32, len(found))
        is_word = np.fromiter(map(_SEPARATOR.__ne__, found), bool, len(found))
        limits = np.concatenate([[-1], np.flatnonzero(~is_word), [len(found)]])
        place = np.arange(len(found))
        own = np.searchsorted(limits, place, side="right") - 1
        first = limits[own] + 1
        context = np.array([c for _, _, c in parts])
        self.words = np.diff(limits) - 1 - context
        new = is_word & (place >= first + context[np.minimum(own, len(parts) - 1)])

        gram, space = crc, np.uint32(zlib.crc32(b" "))
        one = np.ones(len(found), np.int64)
        kept, texts = [crc[new]], [own[new]]
        for length in range(2, LONGEST + 1):
            # The run that ends at the word before, a space, and this word.
            spaced = join(gram[:-1], space, one[: len(gram) - 1])
            gram = join(spaced, crc[length - 1 :], sizes[length - 1 :])
            whole = new[length - 1 :] & (place[length - 1 :] - length + 1 >= first[length - 1 :])
            kept.append(gram[whole])
            texts.append(own[length - 1 :][whole])
        self.bucket = (np.concatenate(kept) % np.uint32(buckets)).astype(np.int64)
        self.text = np.concatenate(texts)


def _count(batches, buckets: int):
    """How many features of this task fall into each bucket."""
    total, join = np.zeros(buckets, np.int64), ChecksumJoiner()
    for batch in batches:
        for parts in text_parts(texts_of(batch["text"]), BATCH_BYTES):
            total += np.bincount(FeatureBuckets(parts, join, buckets).bucket, minlength=buckets)
    filled = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])


def _weigh(batches, gains: np.ndarray):
    """Rows (doc_id, n_words, n_features, weight)."""
    join = ChecksumJoiner()
    for batch in batches:
        words, features, weight = np.zeros((3, batch.num_rows), np.int64)
        for parts in text_parts(texts_of(batch["text"]), BATCH_BYTES):
            found, rows = FeatureBuckets(parts, join, len(gains)), np.array([i for i, _, _ in parts])
            np.add.at(words, rows, found.words)
            np.add.at(features, rows, np.bincount(found.text, minlength=len(parts)))
            # Sums of whole numbers are exact in doubles.
            np.add.at(weight, rows, np.bincount(found.text, gains[found.bucket], len(parts)).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket."""
    counted = map_arrow(texts.select("text"), partial(_count, buckets=buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down.

    One is added to every count, so that empty buckets have a gain as well.
    """
    source_size, target_size = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = ((t + 1) * source_size / ((s + 1) * target_size) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, min_words: int = 20, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those whose words resemble the target's.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``target`` needs ``text``; other columns
    are left out. Returns for every row ``doc_id``, ``n_words``, ``n_features``, ``weight``
    and ``score`` (all long), and ``rank``: 1, 2, 3 and so on for drawn documents, from the
    highest score, and null for others. Equal scores are ordered by ``doc_id``.
    Documents of fewer than ``min_words`` words are never drawn and don't count
    towards the percentage. Null, empty and wordless texts have weight 0. Repeated
    rows are drawn separately; rows with a null ``doc_id`` all get the same noise.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weighed = map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), partial(_weigh, gains=gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    short = F.col("n_words") < min_words
    scored = materialize(scored.withColumn("short", short), "scored-documents")
    ranked, _ = number_rows(scored, "place", F.col("short"), F.col("score").desc(), F.col("doc_id"))
    drawn = ranked.where("not short").count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, those that read most like the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=5, seed=42)

"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within ``r`` bits of each other share a midpoint. Each distinct
fingerprint therefore emits the values in a ball around it, the values are
shuffled, and fingerprints that meet on a value are linked. Balls of half the
radius suffice: ``r // 2`` for all, and for odd ``r`` one flip more for the
fingerprints with an odd number of ones, since two fingerprints at an odd
distance differ in that parity.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import map_arrow, materialize, read_table
from tidewire.llm.graph import connected_components

SEED = 42
BITS = 64
#: Variants that meet in one task; 10 bytes each.
BUCKET_VARIANTS = 4_000_000
#: Fingerprints whose balls are laid out at once.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in map(b" ".join, grams)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches, shingle: int):
    for batch in batches:
        values = np.array([fingerprint(x, shingle) for x in batch["text"].to_pylist()], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fp"])


@lru_cache
def flips(radius: int) -> tuple[np.ndarray, int]:
    """Masks of a ball, and how many of them every fingerprint uses.

    The masks after that count are for fingerprints of odd parity only. At
    radius 3 two of any three differing bits lie in one half of the word, so
    only double flips within a half are needed.
    """
    if not 0 <= radius <= 4:
        raise ValueError("the bit distance must lie between 0 and 4")
    choose = lambda places, n: [sum(1 << i for i in c) for c in combinations(places, n)]
    near = [m for n in range(radius // 2 + 1) for m in choose(range(BITS), n)]
    far: list[int] = []
    if radius % 2:
        halves = [range(32), range(32, 64)] if radius == 3 else [range(BITS)]
        far = [m for half in halves for m in choose(half, radius // 2 + 1)]
    return np.array(near + far, dtype=np.uint64), len(near)


def _variants(batches, radius: int, buckets: int):
    """Balls around fingerprints, packed by bucket: the values and the flips that made them."""
    masks, near = flips(radius)
    for batch in batches:
        all_fp = batch["fp"].to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(all_fp), BLOCK):
            fp = all_fp[at : at + BLOCK]
            odd = fp[np.bitwise_count(fp) % 2 == 1]
            value = np.concatenate([(fp[:, None] ^ masks[:near]).ravel(), (odd[:, None] ^ masks[near:]).ravel()])
            flip = np.concatenate([np.tile(np.arange(near), len(fp)), np.tile(np.arange(near, len(masks)), len(odd))]).astype(np.uint16)
            bucket = ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint32), kind="stable")
            value, flip = value[order], flip[order]
            found, starts = np.unique(bucket[order], return_index=True)
            ends = [*starts[1:].tolist(), len(value)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.astype(np.int64)),
                    pa.array([value[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary()),
                    pa.array([flip[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary()),
                ],
                ["bucket", "value", "flip"],
            )


def _meet(table: pa.Table, radius: int) -> pa.Table:
    """Link the fingerprints that share a value.

    All that share a value lie within the radius of one that used a small ball,
    so each is linked to the smallest such one, and no group emits all its pairs.
    """
    masks, near = flips(radius)
    value = np.frombuffer(b"".join(table["value"].to_pylist()), np.uint64)
    flip = np.frombuffer(b"".join(table["flip"].to_pylist()), np.uint16)
    order = np.argsort(value)
    value, flip = value[order], flip[order]
    same = value[1:] == value[:-1]
    shared = np.zeros(len(value), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    value, flip = value[shared], flip[shared]
    links = np.empty((0, 2), np.uint64)
    if len(value):
        centre = value ^ masks[flip]
        first = np.concatenate([[True], value[1:] != value[:-1]])
        hub = np.minimum.reduceat(np.where(flip < near, centre, np.uint64(2**64 - 1)), np.flatnonzero(first))[np.cumsum(first) - 1]
        met = np.logical_or.reduceat(flip < near, np.flatnonzero(first))[np.cumsum(first) - 1]
        close = met & (np.bitwise_count(centre ^ hub) <= radius) & (centre != hub)
        links = np.unique(np.stack([centre[close], hub[close]], axis=1), axis=0)
    return pa.table({"a": links[:, 0].copy().view(np.int64), "b": links[:, 1].copy().view(np.int64)})


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    ``fingerprints`` has one row for each distinct ``fp``. Two fingerprints in
    reach of each other are always connected, if not always directly.
    """
    masks, near = flips(distance)
    emitted = fingerprints.count() * (near + (len(masks) - near) / 2)
    buckets = 1 + int(emitted / BUCKET_VARIANTS)
    packed = map_arrow(fingerprints.select("fp"), partial(_variants, radius=distance, buckets=buckets), "bucket long, value binary, flip binary")

    def meet(table: pa.Table) -> pa.Table:
        return _meet(table, distance)

    return packed.groupBy("bucket").applyInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``fp`` (long) and ``component_id``, the smallest
    ``doc_id`` of the group, for every row. Null and wordless texts have
    fingerprint zero. Repeated ids give repeated rows, an empty table none.
    """
    marked = materialize(map_arrow(docs.select("doc_id", "text"), partial(_fingerprints, shingle=shingle), "doc_id long, fp long"), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

"""Packing of tokenized documents into fixed windows with little padding.

Documents are cut into full windows and one remainder. Remainders are then
combined by length: short combinations of lengths that fill a window exactly are
listed, non-negative least squares finds how often to use each so that together
they reproduce the histogram of lengths, the counts are rounded down, and what
is left is packed greedily. All of this works on the histogram, whose size
does not depend on the number of documents. Full windows are complete as they
are cut; only remainders are shuffled to the windows that they share.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.common import map_arrow, materialize, read_table, row_slices, texts_of
from tidewire.llm.tokens import BYTES_PER_ID, default_tokenizer, text_encoder

WINDOW_TOKENS = 1024
END_ID = 0
TEXT_BYTES = 1 << 20
#: Combinations of three lengths that are listed for each length, beside all pairs.
TRIPLES = 12
SOLVER_STEPS = 1500

PIECES = "doc_id long, start long, length long, doc_tokens long, part int, place long, ids binary"
WINDOWS = "sequence_id long, ids binary, pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
#: Columns that describe a piece within its window.
PIECE = ["doc_id", "start", "length", "doc_tokens", "offset"]


def _cut(batches, tokenizer: str, window: int):
    """Pieces of each document, numbered among the pieces of their length in this partition."""
    part, seen = TaskContext.get().partitionId(), Counter()
    encoder, end = text_encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        keys, texts = batch["doc_id"].to_pylist(), texts_of(batch["text"])
        for a, b in row_slices(np.array([len(t) for t in texts]), TEXT_BYTES):
            rows = []
            for key, ids in zip(keys[a:b], encoder.encode(texts[a:b])):
                ids += end
                total = len(ids) // BYTES_PER_ID
                for start in range(0, total, window):
                    length = min(window, total - start)
                    own = ids[start * BYTES_PER_ID : (start + length) * BYTES_PER_ID]
                    rows.append((key, start, length, total, part, seen[length], own))
                    seen[length] += 1
            kinds = [pa.int64()] * 4 + [pa.int32(), pa.int64(), pa.binary()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "part", "place", "ids"])


def _fill(batches, window: int):
    """Padded windows from pieces that are sorted by window and offset."""
    padding = np.array([END_ID], "<u4").tobytes() * window

    def windows(pieces: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, cuts = pieces["ids"].to_pylist(), [*starts.tolist(), len(pieces)]
        filled = [(b"".join(ids[a:b]) + padding)[: len(padding)] for a, b in zip(cuts, cuts[1:])]
        described = pa.StructArray.from_arrays([pieces[name].combine_chunks() for name in PIECE], PIECE)
        columns = [pieces["sequence_id"].combine_chunks().take(pa.array(starts)), pa.array(filled, pa.binary()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), described)]
        return pa.RecordBatch.from_arrays(columns, ["sequence_id", "ids", "pieces"])

    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            starts = np.flatnonzero(np.diff(held["sequence_id"].to_numpy(), prepend=-1))
            if len(starts) > 1:  # the last window may go on in the next batch
                yield windows(held.slice(0, starts[-1]), starts[:-1])
                held = held.slice(starts[-1])
    if held:
        yield windows(held, np.array([0]))


def combinations_filling(window: int) -> list[tuple[int, ...]]:
    """All pairs of lengths that sum to the window, and for each length some triples, evenly spread."""
    found = {(a, window - a) for a in range(1, window // 2 + 1)}
    for a in range(1, window - 1):
        for b in np.linspace(1, window - a - 1, TRIPLES).astype(int).tolist():
            found.add(tuple(sorted((a, b, window - a - b))))
    return sorted(found)


def solve_counts(patterns: list[tuple[int, ...]], histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram.

    Accelerated projected gradient descent; each pattern touches two or three
    lengths, so a step costs as much as listing them.
    """
    rows = np.concatenate([p for p in patterns])
    sizes = np.array([len(p) for p in patterns])
    columns = np.repeat(np.arange(len(patterns)), sizes)
    uses = np.bincount(rows, minlength=len(histogram))
    rate = 1.0 / (sizes.max() * max(1, uses.max()))
    x = y = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(SOLVER_STEPS):
        gap = np.bincount(rows, weights=y[columns], minlength=len(histogram)) - histogram
        new = np.maximum(0, y - rate * np.bincount(columns, weights=gap[rows], minlength=len(patterns)))
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        y = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    return x


def plan_windows(histogram: dict[int, int], window: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths and how many windows hold each, using up the histogram."""
    left = np.zeros(window + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0

    def take(pattern: tuple[int, ...], most: int) -> None:
        times = min(most, *(int(left[length]) // n for length, n in Counter(pattern).items()))
        if times > 0:
            plan.append((pattern, times))
            np.subtract.at(left, list(pattern), times)

    if left.any():
        patterns = combinations_filling(window)
        counts = np.floor(solve_counts(patterns, left.astype(float)) + 1e-6).astype(int)
        for i in np.argsort(-counts, kind="stable").tolist():
            if counts[i] > 0:
                take(patterns[i], int(counts[i]))
    while left.any():
        pattern, room, free = [], window, left.copy()
        while room and (fits := np.flatnonzero(free[: room + 1])).size:
            length = int(fits[-1])
            pattern.append(length)
            free[length] -= 1
            room -= length
        take(tuple(pattern), int(left.max()))
    return plan


class _Slots:
    """Where the n-th piece of a length goes, looked up in the plan."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        rows, used, first = [], Counter(), 0
        for pattern, times in plan:
            offset = 0
            for length in pattern:
                rows.append((length, used[length], first, offset))
                used[length] += times
                offset += length
            first += times
        table = np.array(sorted(rows) or [(0, 0, 0, 0)], dtype=np.int64)
        self.key = (table[:, 0] << 48) + table[:, 1]
        self.number, self.first, self.offset = table[:, 1], table[:, 2], table[:, 3]

    def __call__(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, (length << 48) + number, side="right") - 1
        return self.first[at] + number - self.number[at], self.offset[at]


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenize ``text``, end each document with id 0, and fill windows with all ids.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored and a
    null text is empty. Returns a row for each window: ``sequence_id`` (from 0),
    ``ids`` (``window`` little-endian unsigned 32-bit integers, padded with id 0)
    and ``pieces``, which tells for each piece its ``doc_id``, ``start`` and
    ``length`` in the document, the document's ``doc_tokens``, and its ``offset`` in
    the window. Pieces follow each other without gaps; padding comes last.
    """
    cut = partial(_cut, tokenizer=tokenizer, window=window)
    pieces = materialize(map_arrow(docs.select("doc_id", "text"), cut, PIECES), "pieces", "zstd")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = dict(pieces.groupBy("length").count().collect())
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    slots = _Slots(plan_windows(histogram, window))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = slots(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = pieces.join(materialize(bases, "piece-numbers"), ["length", "part"])
    placed = numbered.withColumn("at", place("length", F.col("base") + F.col("place"))).select("*", "at.*")
    full = placed.where(F.col("length") == window).select("sequence_id", "ids", F.array(F.struct(*PIECE)).alias("pieces"))
    rest = placed.where(F.col("length") < window).select("sequence_id", "ids", *PIECE)
    ordered = rest.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return full.union(map_arrow(ordered, partial(_fill, window=window), WINDOWS))


def packed_pieces(windows: DataFrame) -> DataFrame:
    """Where each piece of a document lies in the windows, and the checksum of the ids found there."""
    described = F.transform("pieces", lambda p: F.struct(
        p.doc_id.alias("doc_id"), p.start.alias("start"), p.length.alias("length"),
        F.crc32(F.substring("ids", (p.offset * BYTES_PER_ID + 1).cast("int"), (p.length * BYTES_PER_ID).cast("int"))).alias("ids_crc32"),
        p.doc_tokens.alias("doc_tokens"), F.col("sequence_id"), p.offset.alias("offset"),
    ))
    return windows.select(F.inline(described))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in windows of 1024 tokens, read them back and describe each piece."""
    windows = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return packed_pieces(materialize(windows, "windows", "zstd"))

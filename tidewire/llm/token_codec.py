"""A range coder for token ids with adaptive context mixing.

A block is cut into equally long lanes that are coded side by side, so that each
step handles the next id of all lanes at once. The probability of an id mixes
three predictions learned from the ids coded so far: the id that last followed the two
ids before it, the id that last followed the one before it, and how frequent each
id is in the block. The weights depend on how often the first two were right lately,
and adapt too. Encoder and decoder learn the same things in the same order; every
block starts afresh and ends with a checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID1"
#: Ids must lie below this.
MOST_IDS = 1 << 20
#: Magic, number of ids, number of lanes, highest id, checksum of the ids.
_HEADER = struct.Struct("<4sIIII")
MOST_LANES, LANE_IDS = 4096, 64
#: Slots of the hashed table for pairs of ids, and the highest confidence.
PAIR_BITS, SURE = 18, 7
WORD = np.uint64(32)
_LOW = np.uint64(2**32 - 1)
_TOP = np.uint64(2**32)
_SPREAD = 0x9E3779B97F4A7C15 - (1 << 64)


def _take(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return table.take(places, mode="clip")


class _Model:
    """Predictions for one block; ``predict`` and ``learn`` are called in turn."""

    def __init__(self, lanes: int, top: int):
        self.size = top + 1
        self.total = 1 << (self.size.bit_length() + 3)
        self.pairs = np.zeros(1 << PAIR_BITS, dtype=np.int64)
        self.singles = np.zeros(self.size, dtype=np.int64)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.counts = np.zeros(self.size, dtype=np.int64)
        self.right = np.zeros((3, (SURE + 1) ** 2), dtype=np.int64)
        self.right[2] = 4
        self.weights = np.zeros((2, (SURE + 1) ** 2), dtype=np.int64)
        self.step, self.recent = 0, []
        self._refresh()

    def _refresh(self) -> None:
        """Spread the slots of the id frequencies; every id keeps one at least."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent = []
        share = 1 + self.counts * (self.total - self.size) // max(1, int(self.counts.sum()))
        share[int(share.argmax())] += self.total - int(share.sum())
        self.share, self.end = share, np.cumsum(share)
        self.slot = np.repeat(np.arange(self.size, dtype=np.int64), share)

    def predict(self) -> None:
        self.place = ((self.before << 20 | self.last) * _SPREAD >> 40) & ((1 << PAIR_BITS) - 1)
        self.two, self.one = _take(self.pairs, self.place), _take(self.singles, self.last)
        self.guess2, self.guess1 = self.two >> 3, self.one >> 3
        self.state = (self.two & SURE) * (SURE + 1) + (self.one & SURE)
        self.weight2 = _take(self.weights[0], self.state)
        self.weight1 = np.where(self.guess1 == self.guess2, 0, _take(self.weights[1], self.state))
        self.sum = (self.weight2 + self.weight1 + self.total).view(np.uint64)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = _take(self.share, ids)
        start = _take(self.end, ids) - share + self.weight2 * (self.guess2 < ids) + self.weight1 * (self.guess1 < ids)
        width = share + self.weight2 * (self.guess2 == ids) + self.weight1 * (self.guess1 == ids)
        return start.view(np.uint64), width.view(np.uint64)

    def find(self, point: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the points."""
        first = self.guess2 < self.guess1
        low, low_weight = np.where(first, self.guess2, self.guess1), np.where(first, self.weight2, self.weight1)
        high, high_weight = np.where(first, self.guess1, self.guess2), np.where(first, self.weight1, self.weight2)
        for guess, weight in ((low, low_weight), (high, high_weight)):
            end = _take(self.end, guess)
            point = np.where(point < end + weight, np.minimum(point, end - 1), point - weight)
        return _take(self.slot, point)

    def learn(self, ids: np.ndarray) -> None:
        hit2, hit1 = ids == self.guess2, ids == self.guess1
        for table, place, old, hit in ((self.pairs, self.place, self.two, hit2), (self.singles, self.last, self.one, hit1)):
            table[place] = np.where(hit, old + ((old & SURE) < SURE), ids << 3)
        if self.step % 4 == 0:
            self._reweigh(hit2, hit1)
        self.before, self.last = self.last, ids
        self.recent.append(ids)
        self.step += 1
        if self.step % 64 == 0 or self.step & (self.step - 1) == 0:
            self._refresh()

    def _reweigh(self, hit2: np.ndarray, hit1: np.ndarray) -> None:
        """Weigh both guesses by how often they were right at each pair of confidences."""
        outcome = 3 * self.state + np.where(hit2, 0, np.where(hit1, 1, 2))
        self.right += np.bincount(outcome, minlength=self.right.size).reshape(-1, 3).T
        self.weights = np.minimum(self.total * self.right[:2] // self.right[2], self.total << 4)


def _lanes(n: int) -> int:
    return min(MOST_LANES, 1 + n // LANE_IDS)


def _narrow(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where fewer than 32 bits of the range are left, cut it to one upper word and drop that.

    Returns where, the words before the shift, and the new range sizes; ``low`` is shifted in place.
    """
    short = size < _TOP
    split = short & ((low ^ (low + size - np.uint64(1))) >= _TOP)
    size = np.where(split, (np.uint64(0) - low) & _LOW, size)
    shift = short.astype(np.uint64) << np.uint64(5)
    upper = low >> WORD
    low <<= shift
    return short, upper, size << shift


def encode_ids(ids: np.ndarray) -> bytes:
    """One block holding unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if ids.max(initial=0) >= MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    n, lanes, top = len(ids), _lanes(len(ids)), int(ids.max(initial=0))
    header = _HEADER.pack(MAGIC, n, lanes, top, zlib.crc32(ids))
    steps = -(-n // lanes)
    grid = np.zeros(steps * lanes, dtype=np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(lanes, top)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, owners = [], []
    for row in grid:
        model.predict()
        start, width = model.interval(row)
        unit = size // model.sum
        low += unit * start
        size = unit * width
        short, upper, size = _narrow(low, size)
        at = np.flatnonzero(short)
        words.append(upper.take(at).astype("<u4"))
        owners.append(at.astype(np.uint16))
        model.learn(row)
    words += [(low >> WORD).astype("<u4"), (low & _LOW).astype("<u4")]
    owners += [np.arange(lanes, dtype=np.uint16)] * 2
    owner = np.concatenate(owners)
    lengths = np.bincount(owner, minlength=lanes).astype("<u4")
    return header + lengths.tobytes() + np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it is damaged."""
    magic, n, lanes, top, checksum = _HEADER.unpack_from(block)
    if magic != MAGIC or lanes != _lanes(n):
        raise ValueError("not a block of token ids")
    lengths = np.frombuffer(block, "<u4", lanes, _HEADER.size).astype(np.int64)
    words = np.concatenate([np.frombuffer(block, "<u4", -1, _HEADER.size + 4 * lanes), [0, 0]]).astype(np.uint64)
    at = np.cumsum(lengths) - lengths
    steps = -(-n // lanes)
    grid = np.empty((steps, lanes), dtype=np.int64)
    model = _Model(lanes, top)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    code = words[at] << WORD | words[at + 1]
    at += 2
    for i in range(steps):
        model.predict()
        unit = size // model.sum
        point = np.minimum((code - low) // unit, model.sum - np.uint64(1)).astype(np.int32)
        ids = grid[i] = model.find(point)
        start, width = model.interval(ids)
        low += unit * start
        size = unit * width
        short, _, size = _narrow(low, size)
        code = np.where(short, code << WORD | _take(words, at), code)
        at += short
        model.learn(ids)
    ids = grid.T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids

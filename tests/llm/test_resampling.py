"""Importance resampling against a plain version that handles one text at a time."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidewire.llm.resampling import ChecksumJoiner, FeatureBuckets, resample, text_parts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Made-up texts: null, empty, blank, repeated, with odd separators, other scripts and a very long word.
TEXTS = [None, "", " \n.", "One", "one two", "A b, C-d é漢 e", "A b, C-d é漢 e", "x" * 700 + " yy " + "é" * 300, "the cat sat on the mat " * 30]
TEXTS += [" ".join(f"w{i * j % 37}" for j in range(15 + i)) for i in range(60)]


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets_of(text, buckets):
    words = words_of(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, seed, buckets=10_000):
    found = {i: buckets_of(t, buckets) for i, t in docs}
    source, wanted = Counter(b for own in found.values() for b in own), Counter(b for t in target for b in buckets_of(t, buckets))
    s, t = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(buckets)]
    rows = {}
    for i, own in found.items():
        u = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in own)
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    ranked = sorted((-rows[i][2], i) for i, text in docs if len(words_of(text)) >= 20)
    for rank, (_, i) in enumerate(ranked[: len(ranked) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("size", [7, 60, 1 << 20])
def test_texts_cut_anywhere_have_the_same_features(size):
    found, words = [Counter() for _ in TEXTS], Counter()
    for parts in text_parts([t or "" for t in TEXTS], size):
        batch = FeatureBuckets(parts, ChecksumJoiner(), 10_000)
        for bucket, place in zip(batch.bucket.tolist(), batch.text.tolist()):
            found[parts[place][0]][bucket] += 1
        words.update({i: 0 for i, _, _ in parts})
        for (i, _, _), n in zip(parts, batch.words.tolist()):
            words[i] += n
    assert found == [Counter(buckets_of(t, 10_000)) for t in TEXTS]
    assert [words[i] for i in range(len(TEXTS))] == [len(words_of(t)) for t in TEXTS]


def test_joined_checksums():
    join, rng = ChecksumJoiner(), np.random.default_rng(1)
    pairs = [(rng.bytes(int(rng.integers(0, 9))), rng.bytes(n)) for n in (0, 1, 2, 255, 256, 5000)]
    a, b = (np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    assert join(a, b, np.array([len(p[1]) for p in pairs])).tolist() == [zlib.crc32(x + y) for x, y in pairs]


def test_draw_equals_the_plain_version(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, weight int, rank string")
    target = spark.createDataFrame([("w1 w2 w3 w4",), (None,), ("the cat",)], "text string")
    drawn = {r[0]: tuple(r[2:]) for r in resample(docs, target, percent=30, seed=7).collect()}
    assert drawn == plain(list(enumerate(TEXTS)), ["w1 w2 w3 w4", None, "the cat"], 30, 7)
    assert max(r[3] or 0 for r in drawn.values()) > 10


def test_repeated_null_and_missing_rows(spark):
    long = "a b c d e f g h i j k l m n o p q r s t u v"
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (None, None)], "doc_id long, text string")
    rows = resample(docs, docs.where("false"), percent=100, seed=1).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert resample(docs.where("false"), docs, percent=5, seed=1).count() == 0

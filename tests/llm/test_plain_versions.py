"""Operators against plain versions of the same definitions, on texts and pages made up here."""

import hashlib
import random
import re
from itertools import product
from math import comb, prod

import pytest
import xxhash
from pyspark.sql import functions as F

from tidewire.llm.chat import chat_digests
from tidewire.llm.labelled_pages import labelled_pages
from tidewire.llm.licenses import CONTAINMENT, find_licenses
from tidewire.llm.main_text import ARTICLE, PageModel, _features, parse
from tidewire.llm.quality import _chance, measure
from tidewire.llm.simhash import fingerprint

SPACE = " \t\n\x0b\x0c\r"


def plain_words(text: str) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text)


def random_texts(rng: random.Random, count: int) -> list[str]:
    """Few distinct words, so that lines and windows repeat."""
    words = ["a", "b", "ÄB", "c#", "<d>|", "x y", "Zz!", "\U0001f600"]
    return ["".join(rng.choice(words) + rng.choice(" \n  \t") for _ in range(rng.randrange(40))) for _ in range(count)]


def test_page_chances_equal_a_sum_over_all_states():
    rng = random.Random(3)
    model = PageModel(labelled_pages())
    for _ in range(25):
        tags = [rng.choice(["<div class=nav>", "<p>", "</p>", "</div>", "<article>", "</article>", "<a href=x>more</a>", "Some words of a text. " * rng.randrange(9)]) for _ in range(9)]
        elements, _ = parse("".join(tags))
        fit = [[prod(model.evidence[w][k] for w in words if w in model.evidence) for k in range(3)] for words in _features(elements)]
        sums, total = [0.0] * len(elements), 0.0
        for states in product(range(3), repeat=len(elements)):
            weight = prod(f[s] for f, s in zip(fit, states))
            weight *= prod(model.pairs[states[e.parent], s] for e, s in zip(elements, states) if e.parent >= 0)
            total += weight
            for i, s in enumerate(states):
                sums[i] += weight * (s == ARTICLE)
        assert model.article_chances(elements) == pytest.approx([s / total for s in sums])


def test_quality_counts(spark):
    texts = random_texts(random.Random(4), 200) + ["", "a b", "a b c a b c"]
    frame = spark.createDataFrame([*enumerate(texts), (-1, None), (0, texts[0])], "doc_id long, text string")
    expected = []
    for i, text in [*enumerate(texts), (-1, ""), (0, texts[0])]:
        words = plain_words(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if plain_words(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    got = measure(frame).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert measure(frame.limit(0)).count() == 0


def test_binomial_chances(spark):
    cases = [(0, 10), (3, 400), (10, 700), (1, 5000), (300, 400)]
    frame = spark.createDataFrame(cases, "rejected long, good long").select("*", _chance(F.col("rejected"), F.col("good"), 0.02).alias("chance"))
    for rejected, good, chance in frame.collect():
        exact = sum(comb(good, j) * 0.02**j * 0.98 ** (good - j) for j in range(rejected + 1))
        # Beyond the mean there is nothing to prove, and 1 is a safe answer.
        assert chance == pytest.approx(exact if rejected < good * 0.02 else 1.0)


def test_fingerprints_bit_by_bit():
    for text in [*random_texts(random.Random(5), 60), "One", "one TWO", "É é"]:
        words = plain_words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text, 3) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_license_windows_equal_a_search_of_all_windows(spark):
    rng = random.Random(6)
    notice = [f"term{i}" for i in range(20)]
    shingles = {tuple(notice[i : i + 5]) for i in range(16)}
    texts = []
    for _ in range(60):
        damaged = [w if rng.random() > 0.03 else "other" for w in notice]
        texts.append([f"w{rng.randrange(50)}" for _ in range(rng.randrange(90))] + damaged + [f"w{rng.randrange(50)}" for _ in range(rng.randrange(90))])
    best = {}
    for i, words in enumerate(texts):
        # Sixteen shingles: windows of 64 shingles, one every 32 words.
        held = [len(shingles & {tuple(words[k : k + 5]) for k in range(start, min(start + 64, len(words) - 4))}) / 16 for start in range(0, len(words), 32)]
        if max(held) >= CONTAINMENT:
            best[i] = max(held)
    frame = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.containment for r in find_licenses(frame, {"made-up": [" ".join(notice)]}).collect()}
    assert found == pytest.approx(best) and 10 < len(best) < 60
    assert find_licenses(frame.limit(0)).count() == 0


def test_chat_digests(spark):
    rng = random.Random(7)
    # Made-up turns, with the template's control strings among them.
    texts = ["", None, "hi", "</s>[INST] ok [/INST]", "<s>\\[INST]", "É\n\n", "a\U0001f600"]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(texts)) for c in range(40) for t in range(rng.randrange(1, 6))]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for c in range(40):
        turns = [(role, text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(text for role, text in turns if role == "assistant")
        expected.append((c, len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), digest(loss)))
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    got = chat_digests(frame)
    assert sorted(tuple(r)[:5] for r in got.collect()) == expected
    assert chat_digests(frame.limit(0)).count() == 0

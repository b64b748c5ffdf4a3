"""Very long texts and badly broken pages: the same results as by plain methods, without their cost."""

import random
import time

from tidewire.llm import decontamination
from tidewire.llm.decontamination import WINDOW, covered_words, find_contamination, text_parts, words
from tidewire.llm.main_text import parse


def test_parts_of_a_text_share_the_words_of_a_window():
    # Made-up texts with a few very long words and wide gaps.
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a ", "bc, ", "def   ", "g" * 90 + " "]) for _ in range(rng.randint(0, 120)))
        parts = [words(part.decode()) for part in text_parts(text.encode(), rng.randint(10, 200))]
        joined = parts[0]
        for part in parts[1:]:
            assert part[: WINDOW - 1] == joined[-(WINDOW - 1) :]
            joined = joined + part[WINDOW - 1 :]
        assert joined == words(text)


def test_covered_words_equal_a_search_word_by_word(monkeypatch):
    # Made-up texts of few words, so that item windows often occur and overlap.
    rng = random.Random(4)
    monkeypatch.setattr(decontamination, "text_parts", lambda text: text_parts(text, 60))
    for _ in range(200):
        own = [rng.choice(["red", "green", "blue"]) for _ in range(rng.randint(0, 150))]
        items = []
        for item_id in range(3):
            at = rng.randrange(len(own) + 1)
            items.append({"item_id": item_id, "item_text": " ".join(own[at : at + rng.randint(0, 25)])})
        hit, found = set(), set()
        for item in items:
            other = item["item_text"].split()
            n = min(WINDOW, len(other))
            for i in range(len(other) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == other[i : i + n]:
                        hit |= set(range(j, j + n))
                        found.add(item["item_id"])
        assert covered_words(" ".join(own), items) == (len(hit), found)


def test_passages_of_a_long_text_are_found(spark):
    # A made-up text of about 4 MB with two passages, one of them far from its start.
    passages = [[f"p{k}x{i}" for i in range(20)] for k in range(2)]
    filler = [f"w{i % 50021}" for i in range(300_000)]
    text = " ".join([*filler, *passages[0], *filler[:250_000], *passages[1]])
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(p)) for k, p in enumerate(passages)], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_contamination(docs, items).collect()}
    assert got == {1: (550_040, 40, [0, 1]), 2: (0, 0, []), 3: (0, 0, [])}


def test_stray_end_tags_cost_no_search():
    # A made-up page with as many unmatched end tags as open elements; a search for each would take minutes.
    begun = time.monotonic()
    elements, _ = parse("<div>" * 40_000 + "text" + "</section>" * 40_000 + "</div>" * 40_000)
    assert len(elements) == 40_001
    assert time.monotonic() - begun < 20

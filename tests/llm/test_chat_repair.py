"""Conversation repair against a version that keeps all edits of all states. All chats here are made up."""

import hashlib
import random

import pytest

from tidewire.llm import chat_repair
from tidewire.llm.chat_repair import repair_conversations, repair_report, repaired_turns

ROWS = "conv_id long, turn long, role string, text string, piece string, cost int"


def plain(rows):
    """Every state's cheapest edits, least in text order, with what they build."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "")
        seen.add((role, text))

    def answer(state):
        return ("a", "assistant") if state == "u" else ("u", "user")

    def add(ways, state, way):
        ways[state] = min(way, ways.get(state, way))

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, edits, turns) in list(ways.items()):
                add(ways, answer(state)[0], (cost + 5, edits + "I", (*turns, f"{answer(state)[1]}:")))
        return ways

    ways = with_inserts({"": (0, "", ())})
    for (_, role, text), fault in zip(rows, faults):
        new = {}
        for state, (cost, edits, turns) in ways.items():
            add(new, state, (cost + 2, edits + "D", turns))
            if fault not in ("b", "d"):
                paid, initial = cost + 5 * (fault == "t"), role[:1]
                if (initial, state) in {("s", ""), ("u", ""), ("u", "s"), ("u", "a"), ("a", "u")}:
                    add(new, initial, (paid, edits + "K", (*turns, f"{role}:{text}")))
                add(new, answer(state)[0], (paid + 1, edits + "R", (*turns, f"{answer(state)[1]}:{text}")))
        ways = with_inserts(new)
    cost, edits, turns = min(ways[s] for s in ("", "a") if s in ways)
    numbers, initials = {t for t, _, _ in rows if t is not None}, [role[:1] for _, role, _ in rows]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *map(faults.count, "bdt"), illegal, cost, edits, hashlib.sha256("\n".join(turns).encode()).hexdigest()


def made_up(conversations, length, seed):
    rng, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(rng.randint(1, length)):
            if rng.random() < 0.9:
                text = rng.choice(["", " \n", "Yes.", "No", "Why?", *(f"text {turn} {rng.random()}." for _ in range(8))])
                rows.append((conv, turn if rng.random() < 0.95 else None, rng.choice(["user", "assistant", "user", "assistant", "system", ""]), text))
    return rows


def expected(rows):
    convs = {}
    for conv, *row in rows:
        convs.setdefault(conv, []).append(tuple(row))
    # Rows of equal turn have no order of their own here, so tests give each turn once.
    return {conv: plain(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0))) for conv, own in convs.items()}


def one_null_turn(rows):
    seen, kept = set(), []
    for row in rows:
        if row[:2] not in seen:
            kept.append(row)
        seen.add(row[:2])
    return kept


@pytest.mark.parametrize("piece_rows", [3, 4096])
def test_repairs_equal_the_plain_version(spark, monkeypatch, piece_rows):
    """Also if conversations are cut into many pieces: the piece size reaches the workers with the function."""
    import functools

    monkeypatch.setattr(chat_repair, "_cut", functools.partial(chat_repair._cut, most_rows=piece_rows))
    rows = one_null_turn(made_up(80, 12, 3) + [(100, *row[1:]) for row in made_up(1, 400, 8)])
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], ROWS)
    assert {r[0]: tuple(r[1:]) for r in repair_report(repair_conversations(frame)).collect()} == expected(rows)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi.", "", 0), (None, 2, None, None, "", 0), (5, None, "user", "Hi", "", 0), (6, 1, "user", "Hi.", "", 0), (6, 2, "assistant", "Yo.", "", 0)]
    repaired = repair_conversations(spark.createDataFrame(rows, ROWS))
    report = {r.conv_id: (r.blank, r.truncated, r.audit) for r in repair_report(repaired).collect()}
    assert report == {None: (1, 0, "DD"), 5: (0, 1, "D"), 6: (0, 0, "KK")}
    assert [tuple(r)[2:] for r in repaired_turns(repaired).orderBy("place").collect()] == [(0, "user", "Hi."), (1, "assistant", "Yo.")]
    assert repair_report(repair_conversations(spark.createDataFrame([], ROWS))).count() == 0

"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system turn, followed by pairs of a user and an
assistant turn. Rows may be kept, given another role or deleted, and empty turns may
be inserted. While rows are read, four states tell what has been built so far: nothing,
a system turn, a user turn, or a finished pair.

The cheapest edits are found by divide and conquer: the costs of reaching each state
from the start meet the costs of finishing from it in the middle of the conversation.
The best crossing splits the work in two, so no table of all rows and choices is kept.
Equally cheap crossings are told apart by the rank of the edits that lead to them.

A conversation may be too long for one task. Rows are sorted over all tasks and cut into
pieces. What a piece does to the four states is a small table, and the same divide and
conquer over these tables tells in which states each piece begins and ends.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import POSITION_BITS, map_arrow, materialize

#: Rows and characters of a piece; a longer text is a piece of its own.
PIECE_ROWS, PIECE_CHARS = 4096, 1 << 22

DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5
NOTHING, SYSTEM, USER, PAIR = range(4)
#: White space; a text of nothing else is blank.
BLANKS = " \t\n\v\f\r"

PIECES = "piece long, conv_id long, whole boolean, turns array<long>, roles array<string>, texts array<string>"
STEPS = "piece long, conv_id long, steps array<struct<start: int, stop: int, cost: long, rank: int>>"
ROUTES = "piece long, start int, stop int, inserts int"
REPAIRED = (
    "piece long, conv_id long, whole boolean, first_turn long, last_turn long, n_turns long, first_role string, last_role string,"
    " illegal long, blank long, duplicate long, truncated long, cost long, edits string, roles array<string>, texts array<string>, sha256 string"
)


def _built(state: int) -> int:
    """The state after an inserted or renamed turn: a user's, or the assistant's answer."""
    return PAIR if state == USER else USER


def _steps(initial: str, must_go: bool, cut_off: bool) -> list[tuple[int, int, int, str]]:
    """All ways past a row, as (state before, state after, cost, edits); the best for each two states."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start, inserts in product(range(4), range(3)):
        state = start
        for _ in range(inserts):
            state = _built(state)
        ways = [(state, DELETE, "D")]
        if not must_go:
            kept = {("s", NOTHING): SYSTEM, ("a", USER): PAIR}.get((initial, state))
            kept = USER if initial == "u" and state != USER else kept
            ways += [(kept, 0, "K")] if kept is not None else []
            ways = [ways[0]] + [(s, c + CUT_OFF * cut_off, e) for s, c, e in [*ways[1:], (_built(state), RENAME, "R")]]
        for stop, cost, edit in ways:
            way = (cost + INSERT * inserts, "I" * inserts + edit)
            best[start, stop] = min(way, best.get((start, stop), way))
    return [(*states, *way) for states, way in best.items()]


_ROW_STEPS = {kind: _steps(*kind) for kind in product(("s", "u", "a", ""), (False, True), (False, True))}
#: Turns to insert at the end of a conversation, so that no user is left without an answer.
_MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, PAIR: 0}


def forward(steps: list, reached: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state, and the rank of its edits in text order among the states'."""
    for ways in steps:
        best: dict[int, tuple] = {}
        for start, stop, cost, edits in ways:
            if start in reached:
                way = (reached[start][0] + cost, reached[start][1], edits)
                if stop not in best or way < best[stop]:
                    best[stop] = way
        ranks = sorted(way[1:] for way in best.values())
        reached = {state: (way[0], ranks.index(way[1:])) for state, way in best.items()}
    return reached


def backward(steps: list, stop: int) -> dict[int, int]:
    """Cost of ending in ``stop`` from each state."""
    left = {stop: 0}
    for ways in reversed(steps):
        best: dict[int, int] = {}
        for start, after, cost, _ in ways:
            if after in left:
                best[start] = min(cost + left[after], best.get(start, cost + left[after]))
        left = best
    return left


def route(steps: list, start: int, stop: int) -> list[int]:
    """The states after each step of the cheapest way from ``start`` to ``stop``, the first in text order."""
    if len(steps) < 2:
        return [stop] * len(steps)
    half = len(steps) // 2
    there, onward = forward(steps[:half], {start: (0, 0)}), backward(steps[half:], stop)
    middle = min((cost + onward[s], rank, s) for s, (cost, rank) in there.items() if s in onward)[2]
    return route(steps[:half], start, middle) + route(steps[half:], middle, stop)


def last_state(steps: list) -> int:
    """The state in which the cheapest repair ends, before turns that are added at the end."""
    return min((cost + INSERT * _MISSING[s], rank, s) for s, (cost, rank) in forward(steps, {NOTHING: (0, 0)}).items())[2]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, schema)], schema=schema)


def _cut(batches, schema: pa.Schema, most_rows: int = PIECE_ROWS):
    """Sorted rows as pieces; ``whole`` pieces certainly hold all rows of their conversation."""
    first = TaskContext.get().partitionId() << POSITION_BITS
    done, count, size, current, started = [], 0, 0, None, False
    rows: list[tuple] = []

    def close(whole: bool) -> None:
        nonlocal count, rows
        done.append((first + count, current, whole, *map(list, zip(*rows))))
        count, rows = count + 1, []

    inner = False  # the conversation began in this task, after another one, and has not been cut
    for batch in batches:
        for conv, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if started and conv != current:
                close(inner)
                inner, size = True, 0
            elif len(rows) >= most_rows or size + len(text) > PIECE_CHARS and rows:
                close(False)
                inner, size = False, 0
            current, started = conv, True
            rows.append((turn, role, text))
            size += len(text)
        if len(done) >= 64:
            yield _table(done, schema)
            done = []
    if rows:
        close(False)
    yield _table(done, schema)


def message_key(role: str, text: str) -> bytes:
    """Tells messages apart; equal for equal role and text only."""
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()


def _keys(batches, schema: pa.Schema):
    """The distinct messages of each piece, by key."""
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("piece", "conv_id", "roles", "texts")))
        yield _table([(piece, conv, key) for piece, conv, roles, texts in rows for key in set(map(message_key, roles, texts))], schema)


def _faults(roles: list[str], texts: list[str], seen: set[bytes]) -> list[str]:
    """The first fault of each row, or an empty text; ``seen`` has the messages of earlier pieces."""
    faults, seen = [], set(seen)
    for role, text in zip(roles, texts):
        end = text.rstrip(BLANKS)[-1:]
        key = message_key(role, text)
        faults.append("blank" if not end else "duplicate" if key in seen else "truncated" if end not in ".!?" else "")
        seen.add(key)
    return faults


def _row_steps(roles: list[str], faults: list[str]) -> list:
    kinds = ((role[:1] if role[:1] in ("s", "u", "a") else "", fault in ("blank", "duplicate"), fault == "truncated") for role, fault in zip(roles, faults))
    return [_ROW_STEPS[kind] for kind in kinds]


def _summarize(batches, schema: pa.Schema):
    """What each piece does to the four states."""
    for batch in batches:
        rows = []
        for piece, conv, roles, texts, seen in zip(*(batch[c].to_pylist() for c in ("piece", "conv_id", "roles", "texts", "seen"))):
            steps = _row_steps(roles, _faults(roles, texts, set(seen or ())))
            found = [(start, stop, *way) for start in range(4) for stop, way in forward(steps, {start: (0, 0)}).items()]
            rows.append((piece, conv, [dict(zip(("start", "stop", "cost", "rank"), way)) for way in found]))
        yield _table(rows, schema)


def _connect(batches, schema: pa.Schema):
    """Where each piece of a conversation begins and ends, from what all its pieces do."""
    for batch in batches:
        for pieces in batch["pieces"].to_pylist():
            steps = [[tuple(way.values()) for way in piece["steps"]] for piece in pieces]
            stop = last_state(steps)
            states = [NOTHING, *route(steps, NOTHING, stop)]
            inserts = [0] * (len(pieces) - 1) + [_MISSING[stop]]
            yield _table([(p["piece"], a, b, n) for p, a, b, n in zip(pieces, states, states[1:], inserts)], schema)


def _repair(batches, schema: pa.Schema):
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            roles, texts, turns = row["roles"], row["texts"], [t for t in row["turns"] if t is not None]
            faults = _faults(roles, texts, set(row["seen"] or ()))
            steps = _row_steps(roles, faults)
            start = NOTHING if row["start"] is None else row["start"]
            stop = last_state(steps) if row["stop"] is None else row["stop"]
            inserts = _MISSING[stop] if row["stop"] is None else row["inserts"]
            states, edits, cost = [start, *route(steps, start, stop)], [], INSERT * inserts
            for ways, a, b in zip(steps, states, states[1:]):
                paid, edit = next(way[2:] for way in ways if way[:2] == (a, b))
                edits.append(edit)
                cost += paid
            edits = "".join(edits) + "I" * inserts
            state, damaged, new = start, zip(roles, texts), []
            for edit in edits:
                role, text = ("", "") if edit == "I" else next(damaged)
                if edit != "D":
                    role = role if edit == "K" else "assistant" if state == USER else "user"
                    state = SYSTEM if role[0] == "s" else _built(state)
                    new.append((role, text))
            initials = [role[:1] for role in roles]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            told = "\n".join(f"{role}:{text}" for role, text in new).encode()
            rows.append((
                row["piece"], row["conv_id"], row["whole"], min(turns, default=None), max(turns, default=None), len(set(turns)), initials[0], initials[-1],
                illegal, *map(faults.count, ("blank", "duplicate", "truncated")), cost, edits, [r for r, _ in new], [t for _, t in new],
                hashlib.sha256(told).hexdigest() if row["whole"] else None,
            ))
        yield _table(rows, schema)


def _digest(batches, schema: pa.Schema):
    """SHA-256 of each conversation, from its pieces in order; the row names its last piece."""
    current, last, digest = object(), None, None
    for batch in batches:
        for piece, conv, roles, texts in zip(*(batch[c].to_pylist() for c in ("piece", "conv_id", "roles", "texts"))):
            if conv != current:
                if digest:
                    yield _table([(last, digest.hexdigest())], schema)
                current, digest, told = conv, hashlib.sha256(), False
            for role, text in zip(roles, texts):
                digest.update(f"{chr(10) if told else ''}{role}:{text}".encode())
                told = True
            last = piece
    if digest:
        yield _table([(last, digest.hexdigest())], schema)


def _map(df: DataFrame, function, schema: str) -> DataFrame:
    """Run a function that builds Arrow tables of the given Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)
    return map_arrow(df, partial(function, schema=arrow), schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Find the cheapest edits that make each conversation sound, and apply them.

    Needs ``conv_id`` and ``turn`` (long), ``role`` and ``text``; other columns are left
    out. Rows are taken by ``turn``, null first, and rows of equal turn by role and text. A
    null role or text is empty. All rows with a null ``conv_id`` are one conversation.

    A row's fault is the first of: blank (no text but white space), duplicate (role and text
    occurred before), truncated (the text does not end in ``.``, ``!`` or ``?``). Blank and
    duplicate rows must be deleted. Deleting costs 2, another role 1, an inserted turn 5, and
    keeping a truncated text 5. Equally cheap edits are told apart by their initials in text
    order: D(elete), I(nsert), K(eep), R(ename).

    Returns stored pieces of conversations; most have one. ``piece`` orders them. ``edits`` has the
    initials, ``roles`` and ``texts`` the repaired turns; the other columns describe the rows as
    they were. ``repair_report`` sums them up.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text)
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    pieces = materialize(_map(rows.repartitionByRange(*order).sortWithinPartitions(*order), _cut, PIECES), "conversation-pieces")

    # Messages and states of conversations that may lie in several pieces.
    parts = pieces.where("not whole")
    keys = _map(parts, _keys, "piece long, conv_id long, key binary")
    places = keys.groupBy("conv_id", "key").agg(F.array_sort(F.collect_list("piece")).alias("places")).where(F.size("places") > 1)
    later = places.select("key", F.explode(F.slice("places", F.lit(2), F.size("places"))).alias("piece"))
    parts = materialize(parts.join(later.groupBy("piece").agg(F.collect_list("key").alias("seen")), "piece", "left"), "conversation-parts")
    steps = _map(parts, _summarize, STEPS).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "steps"))).alias("pieces"))
    routed = parts.join(_map(steps, _connect, ROUTES), "piece")

    whole = pieces.where("whole").select(
        "*", F.lit(None).cast("array<binary>").alias("seen"), *(F.lit(None).cast("int").alias(c) for c in ("start", "stop", "inserts"))
    )
    return materialize(_map(whole.unionByName(routed), _repair, REPAIRED), "repaired-conversations")


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """Rows ``conv_id``, ``piece``, ``place`` (in the piece), ``role`` and ``text`` of repaired conversations."""
    turns = F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "turn")
    return repaired.select("conv_id", "piece", turns).select("conv_id", "piece", "place", F.col("turn.roles").alias("role"), F.col("turn.texts").alias("text"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong with it, and its repair.

    ``gaps`` counts turn numbers that are missing between the lowest and the highest,
    ``illegal`` neighbouring rows whose roles may not follow each other. ``audit`` has the
    edits, ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. A digest needs
    its input in order, so the pieces of one conversation pass through one task, a few at a time.
    """
    ordered = repaired.where("not whole").select("piece", "conv_id", "roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    digests = _map(ordered, _digest, "piece long, long_sha256 string")
    described = F.struct("piece", "first_turn", "last_turn", "first_role", "last_role", "edits")
    sums = [F.sum(c).alias(c) for c in ("n_turns", "illegal", "blank", "duplicate", "truncated", "cost")]
    report = repaired.drop("roles", "texts").join(digests, "piece", "left").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(described)).alias("p"), F.max(F.coalesce("sha256", "long_sha256")).alias("repaired_sha256"),
        F.min("first_turn").alias("low"), F.max("last_turn").alias("high"), *sums,
    )

    def between_pieces(test) -> Column:
        """How many neighbouring pieces pass a test."""
        rest = F.size("p") - 1
        pairs = F.zip_with(F.slice("p", F.lit(1), rest), F.slice("p", F.lit(2), rest), lambda a, b: F.coalesce(test(a, b), F.lit(False)))
        return F.size(F.filter(pairs, lambda hit: hit))

    shared = between_pieces(lambda a, b: a["last_turn"] == b["first_turn"])
    broken = between_pieces(lambda a, b: ~F.concat(a["last_role"], b["first_role"]).isin("su", "ua", "au"))
    return report.select(
        "conv_id",
        F.coalesce(F.col("high") - F.col("low") + 1 - F.col("n_turns") + shared, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated",
        (F.col("illegal") + broken).alias("illegal"),
        "cost",
        F.array_join("p.edits", "").alias("audit"),
        "repaired_sha256",
    )

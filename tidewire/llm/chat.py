"""Chat records of many layouts, formatted by one template with a loss mask.

A record is a column of JSON text or of nested fields. The paths of its fields are
hashed, and the hash selects a declarative mapping to turns of role and text. The template marks turns with
control strings; where a text holds one itself, a backslash breaks it, so that
the original can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """Field paths of a record layout and the SQL expression of its turns."""

    paths: tuple[str, ...]
    turns: str


def _listed(field: str, role: str, text: str) -> Layout:
    turns = f"transform(r.{field}, t -> named_struct('role', t.`{role}`, 'text', t.`{text}`))"
    return Layout((field, f"{field}[].{role}", f"{field}[].{text}"), turns)


def _asked(ask: str, answer: str) -> Layout:
    turns = f"array(named_struct('role', 'user', 'text', r.{ask}), named_struct('role', 'assistant', 'text', r.{answer}))"
    return Layout((ask, answer), turns)


#: All layouts; fields that appear in none of them are ignored.
LAYOUTS = (
    _listed("messages", "role", "content"),
    _listed("conversations", "from", "value"),
    _asked("prompt", "response"),
    _asked("prompt", "completion"),
    _asked("question", "answer"),
    _asked("instruction", "output"),
    Layout(
        ("instruction", "input", "output"),
        "array(named_struct('role', 'user', 'text', concat_ws('\\n', r.instruction, nullif(r.input, ''))),"
        " named_struct('role', 'assistant', 'text', r.output))",
    ),
)
_SCHEMA = (
    "messages array<struct<role: string, content: string>>, conversations array<struct<`from`: string, value: string>>,"
    " prompt string, response string, completion string, question string, answer string,"
    " instruction string, input string, output string"
)
#: The JSON reader's own limit would turn records with a text of over 20 million characters into null.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
#: Names of speakers in some layouts.
SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: The template: ``<s>[INST]role[/INST]text</s>`` for each turn.
_CONTROL = r"([<\[])(\\*)(s>|/s>|INST\]|/INST\])"
_ESCAPED = r"([<\[])\\(\\*)(s>|/s>|INST\]|/INST\])"
OPEN, MIDDLE, CLOSE = "<s>[INST]", "[/INST]", "</s>"


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "|"))


def field_paths(record: Column) -> Column:
    """Known paths of a JSON object: its fields, and those of objects in its lists."""
    known = F.array(*(F.lit(p) for p in sorted({p for layout in LAYOUTS for p in layout.paths})))

    lists = sorted({p.split("[]")[0] for layout in LAYOUTS for p in layout.paths if "[]" in p})
    items = F.from_json(record, ", ".join(f"{name} array<map<string, string>>" for name in lists), _ANY_LENGTH)

    def inner(name: str) -> Column:
        keys = F.flatten(F.transform(items[name], lambda item: F.coalesce(F.map_keys(item), F.array())))
        return F.coalesce(F.transform(keys, lambda key: F.concat(F.lit(f"{name}[]."), key)), F.array())

    top = F.coalesce(F.json_object_keys(record), F.array())
    return F.array_intersect(F.concat(top, *(inner(name) for name in lists)), known)


def schema_paths(record: T.StructType) -> frozenset[str]:
    """The same paths from the type of nested fields."""
    paths = set(record.names)
    for field in record.fields:
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            paths |= {f"{field.name}[].{name}" for name in field.dataType.elementType.names}
    return frozenset(paths & {p for layout in LAYOUTS for p in layout.paths})


def with_turns(records: DataFrame, column: str) -> DataFrame:
    """Add ``turns``, an array of (role, text), to rows with a record in ``column``.

    A column named ``turns`` is replaced. Missing roles and texts are empty. Records of no
    known layout, broken JSON and null have no turns.
    """
    df = records.select(F.struct("*").alias("row"), F.col(column).alias("record"))
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    if isinstance(records.schema[column].dataType, T.StructType):
        known = {frozenset(layout.paths): layout.turns for layout in LAYOUTS}
        df = df.select("row", F.col("record").alias("r"))
        if found := known.get(schema_paths(records.schema[column].dataType)):
            turns = F.expr(found)
    else:
        df = df.select("row", F.from_json("record", _SCHEMA, _ANY_LENGTH).alias("r"), _fingerprint(field_paths(F.col("record"))).alias("layout"))
        for layout in LAYOUTS:
            expected = _fingerprint(F.array(*(F.lit(p) for p in layout.paths)))
            turns = F.when(F.col("layout") == expected, F.expr(layout.turns)).otherwise(turns)
    speakers = F.create_map(*(F.lit(x) for pair in SPEAKERS.items() for x in pair))

    def filled(turn: Column) -> Column:
        role = F.coalesce(speakers[turn["role"]], turn["role"], F.lit(""))
        return F.struct(role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text"))

    others = (F.col(f"row.`{c}`") for c in records.columns if c.lower() != "turns")
    return df.select(*others, F.coalesce(F.transform(turns, filled), F.array()).alias("turns"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_chats(records: DataFrame, column: str) -> DataFrame:
    """Replace a record by ``chat``, the text of the template, and ``loss_mask``.

    The mask has an entry for each turn: how many characters to skip from its
    start, and how many to train on after them. Only assistant texts are trained on.
    Columns named ``chat``, ``loss_mask`` or ``turns`` are left out.
    """

    def marked(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), _escape(turn["role"]), F.lit(MIDDLE))
        text = _escape(turn["text"])
        take = F.when(turn["role"] == "assistant", F.length(text)).otherwise(0)
        return F.struct(F.concat(head, text, F.lit(CLOSE)).alias("text"), F.struct(F.length(head).alias("skip"), take.alias("take")).alias("mask"))

    df = with_turns(records, column).withColumn("turns", F.transform("turns", marked))
    joined = F.array_join(F.col("turns.text"), "").alias("chat")
    others = (F.col(f"`{c}`") for c in records.columns if c != column and c.lower() not in ("chat", "loss_mask", "turns"))
    return df.select(*others, joined, F.col("turns.mask").alias("loss_mask"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Recover ``turns`` and ``loss_text``, all text under the loss mask, from formatted chats."""
    pieces = F.filter(F.split("chat", "(?=<s>)"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, MIDDLE, 1)
        start = F.length(head) + len(MIDDLE) + 1
        text = F.substring(piece, start, F.length(piece) - start - len(CLOSE) + 1)
        return F.struct(_unescape(F.substring(head, F.lit(len(OPEN) + 1), F.length(head))).alias("role"), _unescape(text).alias("text"))

    def trained(piece: Column, mask: Column) -> Column:
        return _unescape(F.substring(piece, mask["skip"] + 1, mask["take"]))

    return (
        chats.withColumn("pieces", pieces)
        .withColumn("turns", F.transform("pieces", turn))
        .withColumn("loss_text", F.array_join(F.zip_with("pieces", "loss_mask", trained), ""))
        .drop("pieces")
    )


def conversation_records(conversations: DataFrame) -> DataFrame:
    """One record in message layout for each ``conv_id``, with its rows in order of ``turn``.

    Rows of equal turn are ordered by role and text, and repeated rows stay.
    """
    rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(rows, lambda t: F.struct(t["role"].alias("role"), F.coalesce(t["text"], F.lit("")).alias("content")))
    return conversations.groupBy("conv_id").agg(F.struct(messages.alias("messages")).alias("record"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe each one."""
    chats = read_chats(format_chats(conversation_records(conversations), "record"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"),
    )

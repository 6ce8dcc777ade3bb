"""Conversations as training text, from tables of different layouts.

The nested field paths of a record are hashed to a fingerprint, which selects the
declarative mapping that turns the record into canonical turns. A template then
writes the turns of a conversation as one text and marks what to learn. Everything
is built-in Spark expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.window import Window

LEARNED_ROLE = "assistant"


class Layout(NamedTuple):
    """Field paths of a layout, and the SQL expression of its turns (``turn``, ``role``, ``text``)."""

    paths: tuple[str, ...]
    turns: str


def _said(*turns: tuple[str, str]) -> str:
    """Turns of fixed roles, each with the expression of its text."""
    rows = (f"named_struct('turn', {i}L, 'role', '{role}', 'text', {text})" for i, (role, text) in enumerate(turns))
    return f"array({', '.join(rows)})"


_SPEAKER = "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"
LAYOUTS = {
    "a row for each turn": Layout(
        ("role", "text", "turn"), "array(named_struct('turn', bigint(turn), 'role', role, 'text', text))"),
    "messages": Layout(
        ("messages[].content", "messages[].role"),
        "transform(messages, (m, i) -> named_struct('turn', bigint(i), 'role', m.role, 'text', m.content))"),
    "speakers": Layout(
        ("conversations[].from", "conversations[].value"),
        f"transform(conversations, (m, i) -> named_struct('turn', bigint(i), 'role', {_SPEAKER}, 'text', m.value))"),
    "prompt": Layout(("prompt", "response"), _said(("user", "prompt"), ("assistant", "response"))),
    "instruction": Layout(("instruction", "output"), _said(("user", "instruction"), ("assistant", "output"))),
    "instruction with input": Layout(
        ("input", "instruction", "output"),
        _said(("user", "concat_ws('\\n\\n', instruction, nullif(input, ''))"), ("assistant", "output"))),
}
_KNOWN = {path for layout in LAYOUTS.values() for path in layout.paths}


def field_paths(kind: DataType, path: str) -> list[str]:
    """Paths of all plain fields below a column, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, path + "[]")
    if isinstance(kind, StructType):
        return [p for field in kind for p in field_paths(field.dataType, f"{path}.{field.name}")]
    return [path]


def _fingerprint(paths: list[str] | tuple[str, ...]) -> Column:
    return F.xxhash64(F.lit(" ".join(sorted(paths))))


def canonical_turns(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(conv_id, turn, role, text)`` of all records whose layout is known.

    Fields that no layout uses are ignored. If the columns are those of one layout, all
    records have it, whatever is null in them. A table that mixes layouts has the columns
    of all; then the fields that are not null make up each record's fingerprint, and a
    record that matches no layout has no turns.
    """
    paths = {field.name: [p for p in field_paths(field.dataType, field.name) if p in _KNOWN]
             for field in records.schema}
    present = {p for found in paths.values() for p in found}
    usable = [layout for layout in LAYOUTS.values() if present.issuperset(layout.paths)]
    if any(present == set(layout.paths) for layout in usable):
        fingerprint = _fingerprint(present)
    else:
        fingerprint = F.xxhash64(F.concat_ws(" ", *[
            F.when(F.col(f"`{name}`").isNotNull(), F.lit(" ".join(sorted(found))))
            for name, found in sorted(paths.items()) if found]))
    turns = F.lit(None).cast("array<struct<turn:bigint,role:string,text:string>>")
    for layout in usable:
        turns = F.when(fingerprint == _fingerprint(layout.paths), F.expr(layout.turns)).otherwise(turns)
    return records.select(F.col(id_column).alias("conv_id"), F.inline(turns))


def escape(text: Column) -> Column:
    """Put a backslash into each ``<turn`` and ``</turn``, so that only the template's marks read so."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text for each conversation: ``(conv_id, formatted, loss_spans)``.

    A turn reads ``<turn role>``, a line break, the text, ``</turn>`` and a line break.
    Turns follow their number, then role and text; repeated rows stay. Null roles and
    texts are empty. ``loss_spans`` has the start and length, in characters, of every
    assistant text within ``formatted``.
    """
    opening = F.concat(F.lit("<turn "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">\n"))
    pieces = turns.select("conv_id", "turn", "role", "text", opening.alias("opening"),
                          escape(F.coalesce("text", F.lit(""))).alias("body"))
    piece = F.concat("opening", "body", F.lit("</turn>\n"))
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum(F.char_length(piece)).over(before), F.lit(0))
    placed = pieces.select("conv_id", F.struct(
        start.alias("start"), piece.alias("piece"), (F.col("role") == LEARNED_ROLE).alias("learned"),
        (start + F.char_length("opening")).alias("from"), F.char_length("body").alias("length")).alias("p"))
    ordered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("p")).alias("p"))
    spans = F.transform(F.filter("p", lambda p: p["learned"]),
                        lambda p: F.struct(p["from"].alias("start"), p["length"].alias("length")))
    return ordered.select("conv_id", F.array_join("p.piece", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts that a formatted conversation holds."""
    pieces = F.split(formatted, "</turn>\n", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        F.url_decode(F.regexp_extract(piece, "^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(piece, "^<turn [^>]*>\n", "")).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the result."""
    read = format_conversations(canonical_turns(conversations)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))

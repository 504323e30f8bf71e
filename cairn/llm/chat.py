"""Conversations as training text that provably reads back as the same turns.

A turn is written as ``<|start|>role``, a line break, its text, ``<|end|>`` and a line break.
Each rendered turn is parsed again. If the result differs from its source, for instance
because the text holds a control string, the turn is escaped and checked once more.
Escaping puts a backslash behind the first character of a control string, and one more
where such backslashes stand already; the parser takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cairn.session import ship_package

START, END = "<|start|>", "<|end|>"
#: Control strings of this and other common templates; none may occur in a text unescaped.
CONTROLS = (START, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
            "<|endoftext|>", "<|eot_id|>")
PART_CHARS = 4_000_000
_ANY = re.compile("|".join(map(re.escape, CONTROLS)))
_HIDDEN = re.compile("|".join(rf"(?<={re.escape(c[0])})(\\+)(?={re.escape(c[1:])})" for c in CONTROLS))
_OPEN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS))


@dataclass(frozen=True)
class Turn:
    """A turn read from formatted text; ``start`` and ``end`` enclose its escaped text."""

    role: str
    text: str
    start: int
    end: int


def _unescaped(text: str) -> str:
    return _HIDDEN.sub(lambda m: m[0][1:], text) if "\\" in text else text


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted conversation, or None if it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        body = formatted.find("\n", at) + 1
        stop = _ANY.search(formatted, body) if body else None
        if not formatted.startswith(START, at) or not stop or stop[0] != END or formatted[stop.end() : stop.end() + 1] != "\n":
            return None
        role = formatted[at + len(START) : body - 1]
        if _ANY.search(role):
            return None
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescaped(role))
        turns.append(Turn(role, _unescaped(formatted[body : stop.start()]), body, stop.start()))
        at = stop.end() + 1
    return turns


def render(role: str, text: str) -> str:
    """A turn in its plainest form that parses back to the same role and text."""
    plain = f"{START}{role}\n{text}{END}\n"
    escaped_role = _OPEN.sub(r"\\", role.replace("\\", "\\\\").replace("\n", "\\n"))
    for formatted in (plain, f"{START}{role}\n{_OPEN.sub(chr(92) * 2, text)}{END}\n",
                      f"{START}{escaped_role}\n{_OPEN.sub(chr(92) * 2, text)}{END}\n"):
        turns = parse(formatted)
        if turns is not None and [(t.role, t.text) for t in turns] == [(role, text)]:
            return formatted
    raise ValueError("a turn can't be formatted reversibly")


def _formatter(trained_role: str) -> Callable:
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, pieces, mask, length = None, 0, [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([now[0]], kind), pa.array([part], pa.int64()), pa.array(["".join(pieces)]),
                 pa.array([mask], pa.list_(pa.int64()))], ["conv_id", "part", "text", "loss"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if now is not None and (now[0] != conv or length > PART_CHARS):
                    yield row()
                    part = part + 1 if now[0] == conv else 0
                    pieces, mask, length = [], [], 0
                now = (conv,)
                turn = render(role or "", text or "")
                if role == trained_role:
                    mask += [length + turn.index("\n") + 1, length + len(turn) - len(END) - 1]
                pieces.append(turn)
                length += len(turn)
        if now is not None:
            yield row()

    return form


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, part, text, loss) from rows of (conv_id, turn, role, text).

    ``loss`` lists the (start, end) of the texts to train on, as flat pairs. NULL roles and
    texts are empty; turns with equal numbers go by role and text; rows without a
    conversation form one of their own. Turns stream through in order, so no task holds a
    whole conversation: one beyond PART_CHARS continues in further parts, cut between turns.
    """
    ship_package(turns.sparkSession)
    schema = StructType([turns.schema["conv_id"]]).add("part", LongType()).add("text", StringType()).add(
        "loss", ArrayType(LongType()))
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_formatter(trained_role), schema)

"""Format conversations for training, with a grammar that reads them back.

A turn is an opening control string, a space, the text, a space and a
closing control string.  Control strings inside a text are escaped by one
more backslash in front than the text has there; the parser takes a control
string for real only without one.  Every formatted turn is parsed again and
escaped until the parser returns its source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Opening and closing control strings by role; other roles name themselves in the last pair.
CONTROLS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
NAMED = ("[ROLE]", "[TEXT]", "[/ROLE]")
LOSS_ROLE = "assistant"

_ANY = "|".join(re.escape(c) for c in [*(c for pair in CONTROLS.values() for c in pair), *NAMED])
_REAL = re.compile(rf"(?<!\\)(?:{_ANY})")
_INSIDE = re.compile(rf"(\\*)({_ANY})")
_ESCAPED = re.compile(rf"\\(\\*(?:{_ANY}))")


def escape(text: str) -> str:
    return _INSIDE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns as (role, text, start, end of the text in ``formatted``).

    Raises ValueError where the input is not a sequence of turns.
    """
    openings = {pair[0]: (role, pair[1]) for role, pair in CONTROLS.items()}
    marks, turns, at = list(_REAL.finditer(formatted)), [], 0
    while marks:
        first = marks.pop(0)
        if first.start() != at or not marks:
            raise ValueError(f"no turn at {at}")
        body = marks.pop(0)
        if first[0] == NAMED[0] and body[0] == NAMED[1] and marks:
            role, closing = unescape(formatted[first.end() + 1 : body.start() - 1]), NAMED[2]
            first, body = body, marks.pop(0)
        elif first[0] in openings:
            role, closing = openings[first[0]]
        else:
            raise ValueError(f"no turn at {at}")
        start, end = first.end() + 1, body.start() - 1
        if body[0] != closing or end < start:
            raise ValueError(f"turn at {at} is not closed")
        turns.append((role, unescape(formatted[start:end]), start, end))
        at = body.end()
    if at != len(formatted):
        raise ValueError(f"text outside turns at {at}")
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text starts and ends in it."""
    name = role
    for body in (text, escape(text)):
        if role in CONTROLS:
            opening, closing = CONTROLS[role]
        else:
            opening, closing = f"{NAMED[0]} {name} {NAMED[1]}", NAMED[2]
        formatted = f"{opening} {body} {closing}"
        try:
            turns = parse(formatted)
        except ValueError:
            turns = []
        if [t[:2] for t in turns] == [(role, text)]:
            return formatted, turns[0][2], turns[0][3]
        name = escape(role)
    raise AssertionError("an escaped turn reads back as its source")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows, one output row per turn.

    A conversation's training text is its ``formatted`` values in the order
    of ``turn`` (ties by ``formatted``), with nothing between them.
    ``loss_start`` and ``loss_end`` delimit what is trained on; they are null
    for turns of other roles than the assistant.  Null roles and texts count
    as empty; repeated rows stay.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [format_turn(role or "", text or "")
                   for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            spans = [(a, b) if role == LOSS_ROLE else (None, None)
                     for role, (_, a, b) in zip(batch["role"].to_pylist(), out)]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array([x[0] for x in out], pa.string()),
                 pa.array([x[0] for x in spans], pa.int64()), pa.array([x[1] for x in spans], pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return (turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
            .mapInArrow(formatted, "conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_end bigint"))


class _Digest:
    """Running figures of one conversation; its size does not grow with the turns."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        if start is not None:
            trained = unescape(formatted[start:end])
            self.loss_chars += len(trained)
            self.loss.update(trained.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and digest what comes out, per ``conv_id``.

    Returns ``n_turns``, ``turns_sha256`` (role, newline, text, newline per
    turn), ``loss_chars`` and ``loss_sha256`` (text under the loss mask) and
    ``formatted_chars``.  Turns stream through in order, so a conversation of
    any length needs constant memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for conv, text, start, end in zip(*(batch[c].to_pylist() for c in
                                                ("conv_id", "formatted", "loss_start", "loss_end"))):
                if held is None or held[0] != conv:
                    if held:
                        rows.append((held[0], *held[1].row()))
                    held = conv, _Digest()
                held[1].add(text, start, end)
            yield table(rows)
        if held:
            yield table([(held[0], *held[1].row())])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                 "loss_sha256 string, formatted_chars bigint"))

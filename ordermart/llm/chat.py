"""Render conversations as training text with a loss mask.

A template declares the markers around each role's turns, which roles are
trained on, and which role may follow which. The roles drive a finite-state
machine: its state is the last role seen, and a turn that may not follow puts
the conversation into a broken state that it never leaves.

Conversations are cut into segments (marker, text, marker), each with a loss
flag. Rows are sorted by conversation and turn and then streamed, so even a
conversation of any length is never held in memory as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BROKEN = "", "!"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.

    ``before`` and ``after`` hold each role's markers, with ``{role}`` for other
    roles. ``follows`` maps a state (the last role, or ``START``) to the roles
    that may come next. Control strings inside texts are escaped by putting
    ``escape`` after their first character; ``unescape`` takes it out again.
    """

    before: dict[str, str] = field(
        default_factory=lambda: {"system": "<s><<SYS>>", "user": "<s>[INST] ", "assistant": "<s>[ANS] "}
    )
    after: str = "</s>"
    other: str = "<s>[ROLE {role}] "
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    control: tuple[str, ...] = ("<s>", "</s>", "<<SYS>>", "[INST]", "[/INST]", "[ANS]", "[ROLE")
    escape: str = "\u2060"  # an invisible character (word joiner)

    def _control(self, escaped: str) -> re.Pattern:
        more = f"{re.escape(self.escape)}*"
        return re.compile(
            "|".join(f"(?<={re.escape(c[0])}){escaped}(?={more}{re.escape(c[1:])})" for c in self.control)
        )

    def escaped(self, text: str) -> str:
        """``text`` with no control string in it."""
        return self._control("").sub(self.escape, text)

    def unescaped(self, text: str) -> str:
        """The text that ``escaped`` was given."""
        return self._control(re.escape(self.escape)).sub("", text)

    def marker(self, role: str | None) -> str:
        """What stands before a turn of ``role``; NULL counts as an empty role."""
        return self.before.get(role) or self.other.format(role=quote(role or "", safe=""))

    def role_of(self, marker: str) -> str:
        """The role that a marker was made for."""
        for role, known in self.before.items():
            if marker == known:
                return role
        head, tail = self.other.split("{role}")
        return unquote(marker[len(head) : len(marker) - len(tail)])

    def next_state(self, state: str, role: str | None) -> str:
        """The role if it may follow, else ``BROKEN``."""
        return role if role in self.follows.get(state, ()) else BROKEN


SEGMENTS = pa.schema(
    [("conv", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("place", pa.int64())]
    + [("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())]
)
SUMMARY = pa.schema(
    [("conv", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
    + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())]
)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Segments of every conversation, three for each turn.

    Returns ``conv, turn, role, place, text, loss, in_order``. The training text is
    all ``text`` of a conversation joined in order of ``place``, from 0. Only the
    texts of trained roles have ``loss``. ``in_order`` is false from the first turn
    on that may not follow the one before. NULL texts are empty; turns with
    equal numbers (NULL first) follow in order of role and text, repeats included.
    Rows with a NULL conversation form one of their own.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, place = object(), START, 0
        for batch in batches:
            out = []
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != last:
                    last, state, place = conv, START, 0
                state = template.next_state(state, role)
                trained = role in template.trained
                for part, loss in ((template.marker(role), False), (template.escaped(text), trained), (template.after, False)):
                    out.append((conv, turn, role, place, part, loss, state != BROKEN))
                    place += 1
            yield _table(out, SEGMENTS)

    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return ordered.mapInArrow(render, _ddl(SEGMENTS))


def summarise_segments(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Read formatted conversations back and describe each in one row.

    Uses only the segments' texts and loss flags. ``turns_sha256`` covers every
    turn as role, newline, text, newline; ``loss_sha256`` all text to be learned,
    without escapes. Returns the columns of ``SUMMARY``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, row = None, None

        def done() -> tuple:
            n, said, learned, loss_chars, chars, in_order = row
            return last, n, said.hexdigest(), loss_chars, learned.hexdigest(), chars, in_order

        for batch in batches:
            out = []
            for conv, place, text, loss, in_order in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if row:
                        out.append(done())
                    last, row = conv, [0, sha256(), sha256(), 0, 0, True]
                row[4] += len(text)
                row[5] &= in_order
                if place % 3 == 0:
                    row[0] += 1
                    row[1].update(template.role_of(text).encode() + b"\n")
                elif place % 3 == 1:
                    plain = template.unescaped(text)
                    row[1].update(plain.encode() + b"\n")
                    if loss:
                        row[2].update(plain.encode())
                        row[3] += len(plain)
            yield _table(out, SUMMARY)
        if row:
            yield _table([done()], SUMMARY)

    ordered = segments.select("conv", "place", "text", "loss", "in_order")
    ordered = ordered.repartition("conv").sortWithinPartitions("conv", "place")
    return ordered.mapInArrow(read, _ddl(SUMMARY))

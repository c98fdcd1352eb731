"""Formats conversations as training text with a loss mask.

A declarative template says how a turn is marked, which roles may follow each
other, which are trained on, and which control strings a text must not
contain.  The turns of a conversation arrive in order in one task and stream
through a state machine over roles.  Each turn gives three segments: the
opening mark, the text, and the closing mark; only texts of trained roles
carry loss.

A control string inside a text or role gets a backslash after its first
character, and one more if it already has some, so ``read_turns`` can restore
every text exactly.

Defined cases: an empty table gives an empty result; a null text or role is empty; turns are ordered by number, then
role and text, and repeated rows stay as turns of their own; a conversation
whose order is not allowed is still formatted, and ``allowed`` is false from
the first wrong turn on; a null conversation id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    #: Roles that may come next; "" stands for the beginning.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Control strings of common chat formats, which no text may pass on.
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def _marked(self) -> re.Pattern:
        """A control string with any number of backslashes after its first character."""
        return re.compile("|".join(rf"(?<={re.escape(c[0])})(\\*)(?={re.escape(c[1:])})" for c in self.control))

    def escape(self, text: str) -> str:
        return self._marked().sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._marked().sub(lambda m: m[0][1:], text)


CHATML = Template()
SEGMENTS = "conv_id bigint, turn bigint, segment int, text string, loss boolean, allowed boolean"


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """The segments of all conversations, each conversation's in order within one partition.

    Joining ``text`` over a conversation's segments gives its training text.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, number, state, allowed = object(), 0, "", True
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != conversation:
                    conversation, number, state, allowed = conv, 0, "", True
                allowed = allowed and role in template.order.get(state, ())
                state = role
                opening = template.start + template.escape(role) + template.after_role
                for k, (part, loss) in enumerate(((opening, False), (template.escape(text), role in template.trained), (template.end, False))):
                    out.append((conv, number, k, part, loss, allowed))
                number += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TYPES)] if out else
                                             [pa.array([], t) for t in _TYPES], names=_NAMES)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(segments, SEGMENTS)


_NAMES = ["conv_id", "turn", "segment", "text", "loss", "allowed"]
_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()]


class Reader:
    """Digests of one conversation, restored from its segments one by one."""

    def __init__(self, conv_id, template: Template):
        self.conv_id, self.template = conv_id, template
        self.turns, self.trained = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.allowed = True

    def take(self, segment: int, text: str, loss: bool, allowed: bool) -> None:
        self.chars += len(text)
        self.allowed = allowed
        if segment == 0:
            role = text.removeprefix(self.template.start).removesuffix(self.template.after_role)
            self.turns.update(f"{self.template.unescape(role)}\n".encode())
            self.n_turns += 1
        elif segment == 1:
            plain = self.template.unescape(text)
            self.turns.update(f"{plain}\n".encode())
            if loss:
                self.trained.update(plain.encode())
                self.loss_chars += len(plain)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.trained.hexdigest(), self.chars, self.allowed)


READ = {"conv_id": ("bigint", pa.int64()), "n_turns": ("bigint", pa.int64()), "turns_sha256": ("string", pa.string()),
        "loss_chars": ("bigint", pa.int64()), "loss_sha256": ("string", pa.string()), "formatted_chars": ("bigint", pa.int64()),
        "allowed": ("boolean", pa.bool_())}


def read_back(segments: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row for each conversation: what its segments say, as counts and digests.

    ``segments`` must hold each conversation's segments in order within one
    partition, as ``format_conversations`` returns them.  A conversation of any
    length is read with the memory of one batch.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv, *segment in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "text", "loss", "allowed"))):
                if reader is None or conv != reader.conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = Reader(conv, template)
                reader.take(*segment)
            yield _batch(done)
        if reader:
            yield _batch([reader.row()])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(READ)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, READ.values())], names=[*READ])

    return segments.mapInArrow(read, ", ".join(f"{k} {t}" for k, (t, _) in READ.items()))

"""Chat conversations as training text, with each turn's place found from the output alone.

A chat template is treated as a black box that turns messages into text. The
conversation is rendered with one more turn each time; what the new output adds
to the one before is the new turn's span. A template that changes what it wrote
earlier shows in the same comparison. Inside a span, the place of the message
text follows from two renderings that differ in that text only.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import ship_package

Message = tuple[str, str]
Render = Callable[[list[Message]], str]

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Break up anything that reads like a control string; `unescape` undoes it exactly."""
    return _CONTROL.sub(r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text) if "<" in text else text


def render_turns(messages: list[Message]) -> str:
    """The default template: a start mark, the role, a newline, the text and an end mark per turn."""
    return "".join(f"<|im_start|>{escape(_flat(role))}\n{escape(text)}<|im_end|>\n" for role, text in messages)


def _flat(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def read_role(head: str) -> str:
    """The role in the text before a message, as the default template writes it."""
    role = unescape(head.removeprefix("<|im_start|>").removesuffix("\n"))
    return re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], role)


@dataclass
class Section:
    """The turns rendered together so far; with `separate_turns`, only the last one."""

    render: Render
    separate_turns: bool = False
    messages: list[Message] = field(default_factory=list)
    output: str = ""

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        """Render one more turn: what it adds, where its text lies in that, and whether earlier output changed."""
        if self.separate_turns and len(self.messages) > 1:
            self.messages = self.messages[-1:]
            self.output = self.render(self.messages)
        before, earlier = self.output, list(self.messages)
        self.messages.append((role, text))
        self.output = self.render(self.messages)
        rewrites = not self.output.startswith(before)
        start = len(os.path.commonprefix([before, self.output])) if rewrites else len(before)
        one, other = (self.render([*earlier, (role, probe)]) for probe in ("a", "b"))
        head = len(os.path.commonprefix([one, other]))
        tail = len(one) - head - 1
        return self.output[start:], max(0, head - start), len(self.output) - tail - start, rewrites


def format_conversations(conversations: DataFrame, render: Render = render_turns, separate_turns: bool | None = None) -> DataFrame:
    """Render every conversation; one row per turn, in order within each partition.

    ``formatted`` is what the turn adds to the training text, and
    ``text_start`` and ``text_end`` are the message's place in it, in
    characters. ``in_loss`` marks assistant turns, the ones a model learns to
    write. ``rewrites`` is true where the template changed earlier output: such
    a template cannot be trained on turn by turn.

    Turns are ordered by ``turn``, then role and text; repeated turns are
    rendered each. A null role or text counts as empty, and rows with a null
    ``conv_id`` form one conversation.

    A template sees the whole conversation up to each turn, so the work grows
    with the square of the number of turns. `separate_turns` declares that it
    writes every turn the same whatever the others are, as the default template
    does; each turn is then rendered after its predecessor alone, and a
    conversation of any length needs time in proportion to it.
    """
    if separate_turns is None:
        separate_turns = render is render_turns
    ship_package(conversations.sparkSession)
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, section = object(), Section(render, separate_turns)
        for batch in batches:
            found = []
            for conv, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text")), strict=True):
                if conv != current:
                    current, section = conv, Section(render, separate_turns)
                found.append((*section.add(role, text), role == "assistant"))
            formatted, starts, ends, rewrites, in_loss = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(formatted, pa.string()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(in_loss, pa.bool_()), pa.array(rewrites, pa.bool_())],
                ["conv_id", "turn", "formatted", "text_start", "text_end", "in_loss", "rewrites"],
            )

    kinds = {x: conversations.schema[x].dataType.simpleString() for x in ("conv_id", "turn")}
    return ordered.mapInArrow(
        spans,
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, text_start long, text_end long, in_loss boolean, rewrites boolean",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read each back from the formatted text, one row per conversation.

    ``turns_sha256`` covers role, newline, text, newline of every turn and
    ``loss_sha256`` the texts under the loss mask, both with escapes undone;
    equal digests prove that formatting lost nothing. A digest needs its text
    in order, so a conversation's turns pass one task, one after another.
    """
    formatted = format_conversations(conversations)
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Digest | None = None
        for batch in batches:
            done = []
            columns = (batch.column(x).to_pylist() for x in ("conv_id", "formatted", "text_start", "text_end", "in_loss", "rewrites"))
            for conv, *turn in zip(*columns, strict=True):
                if current is None or conv != current.conv:
                    done += [current.row()] if current else []
                    current = Digest(conv)
                current.add(*turn)
            yield _rows(done, batch.schema.field("conv_id").type)
        if current:
            yield _rows([current.row()], batch.schema.field("conv_id").type)

    return formatted.mapInArrow(
        read_back,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites boolean",
    )


class Digest:
    """Running digests of one conversation."""

    def __init__(self, conv):
        self.conv, self.turns, self.loss_chars, self.chars, self.rewrites = conv, 0, 0, 0, False
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int, in_loss: bool, rewrites: bool) -> None:
        text = unescape(formatted[start:end])
        self.turns += 1
        self.chars += len(formatted)
        self.rewrites |= rewrites
        self.all.update(f"{read_role(formatted[:start])}\n{text}\n".encode())
        if in_loss:
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.rewrites


def _rows(done: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    kinds = (conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    columns = zip(*done, strict=True) if done else [()] * len(kinds)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewrites"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)

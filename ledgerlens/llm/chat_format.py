"""Chat formatting that is proved by reading it back.

A prompt turn is written ``<s>[INST] role\\ntext [/INST]`` and an assistant turn ``<s>text</s>``.
Each rendered turn is parsed again. If the parser does not recover the very role and text, control
strings inside the text get an escaping backslash after their first character, which the parser
removes. A conversation is the concatenation of its turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>(?:\[INST\] (?P<role>[^\n]*)\n(?P<prompt>.*?) \[/INST\]|(?P<answer>.*?)</s>)", re.DOTALL)
ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
FORMATTED = "conv_id long, turn long, formatted string, loss_start long, loss_end long"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


class Turn(NamedTuple):
    role: str
    text: str
    loss_start: int  # where the training loss counts; an empty range for prompts
    loss_end: int


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted conversation; None if it is not one."""
    turns, at = [], 0
    while at < len(formatted):
        if not (found := TURN.match(formatted, at)):
            return None
        at = found.end()
        if found["answer"] is None:
            turns.append(Turn(unquote(found["role"]), ESCAPED.sub(r"\1\2", found["prompt"]), at, at))
        else:
            turns.append(Turn("assistant", ESCAPED.sub(r"\1\2", found["answer"]), *found.span("answer")))
    return turns


def render(role: str, text: str) -> str:
    return f"<s>{text}</s>" if role == "assistant" else f"<s>[INST] {quote(role, safe='')}\n{text} [/INST]"


def format_turn(role: str, text: str) -> tuple[str, Turn]:
    """The turn as written and as read back, escaped only where the plain form reads differently."""
    for content in (text, CONTROL.sub(r"\1\\\2\3", text)):
        formatted = render(role, content)
        turns = parse(formatted)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return formatted, turns[0]
    raise ValueError(f"a turn of role {role!r} cannot be written reversibly")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Each turn as template text, with the range of characters that the training loss covers.

    One row per input row, made without a shuffle. A null role or text is empty; null ``conv_id``
    and ``turn`` stay null.
    """
    names = [c.split()[0] for c in FORMATTED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turn(r, t) for r, t in zip(*(batch.column(i).to_pylist() for i in (2, 3)))]
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array([text for text, _ in made], pa.string()),
                pa.array([turn.loss_start for _, turn in made], pa.int64()),
                pa.array([turn.loss_end for _, turn in made], pa.int64()),
            ]
            yield pa.record_batch(columns, names=names)

    rows = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    return rows.mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of each conversation as its formatted text reads: turns and text under the loss.

    Turns are taken in order of ``turn``, then of their text; rows without ``conv_id`` are one
    conversation. They arrive sorted and are hashed as they pass, so one very long conversation needs
    no more memory than a short one.
    """

    class Digest:
        def __init__(self, conv_id):
            self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
            self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

        def add(self, text, start, end):
            self.chars += len(text)
            for turn in parse(text):
                self.n_turns += 1
                self.turns.update(f"{turn.role}\n{turn.text}\n".encode())
            under_loss = ESCAPED.sub(r"\1\2", text[start:end])
            self.loss_chars += len(under_loss)
            self.loss.update(under_loss.encode())

        def row(self):
            turns, loss = self.turns.hexdigest(), self.loss.hexdigest()
            return self.conv_id, self.n_turns, turns, self.loss_chars, loss, self.chars

    names = [c.split()[0] for c in DIGESTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, start, end in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Digest(conv_id)
                current.add(text, start, end)
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=names)
        if current is not None:
            yield pa.record_batch([pa.array([c]) for c in current.row()], names=names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    rows = ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, DIGESTS)
    return rows


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest what the formatted text says."""
    return read_back(format_conversations(conversations))

"""Chat conversations as training text.

A template declares how a turn is written, which texts are learned and which
role may follow which.  A finite-state machine walks each conversation in turn
order, checks the roles and emits text segments, each with a flag that says
whether it counts in the loss.  Control strings inside roles and texts are
escaped, so what was formatted can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.session import materialize

# A conversation is cut into pieces of whole turns once a piece has this many characters.
PIECE_CHARS = 1 << 20

_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

# Which role may follow which; None is the start of a conversation and its end.
TURN_ORDER: dict[str | None, frozenset[str | None]] = {
    None: frozenset({"system", "user"}),
    "system": frozenset({"user"}),
    "user": frozenset({"assistant"}),
    "assistant": frozenset({"user", None}),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``start role middle text end``; texts of ``learned`` roles count in the loss."""

    start: str = "### "
    middle: str = ": "
    end: str = "</turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str | None, frozenset[str | None]] = field(default_factory=lambda: TURN_ORDER)

    def __post_init__(self):
        for mark in (self.start, self.middle, self.end):
            if not mark.strip() or "\\" in mark or any(mark.endswith(mark[:n]) for n in range(1, len(mark))):
                raise ValueError(f"{mark!r} can't be told from the text before it")

    def escape(self, text: str, *marks: str) -> str:
        """``text`` with a backslash before every backslash and every place where one of ``marks`` begins."""
        starts = "|".join(re.escape(mark.strip()) for mark in marks)
        return re.sub(rf"(?=\\|{starts})", r"\\", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The three segments of a turn with their loss flags."""
        return [(self.start + self.escape(role, self.start, self.middle, self.end) + self.middle, False),
                (self.escape(text, self.start, self.end), role in self.learned), (self.end, False)]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn of a formatted text."""
        ends = [re.compile(rf"(?<!\\)(?:\\\\)*({re.escape(mark)})") for mark in (self.middle, self.end)]
        at = 0
        while at < len(formatted):
            at += len(self.start)
            found = []
            for end in ends:
                mark = end.search(formatted, at)
                found.append(unescaped(formatted[at:mark.start(1)]))
                at = mark.end()
            yield found[0], found[1]


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


class RoleMachine:
    """Walks the roles of one conversation and remembers the first one out of order."""

    def __init__(self, follows: Mapping[str | None, frozenset[str | None]]):
        self.follows, self.state, self.turn, self.problem = follows, None, 0, None

    def step(self, role: str | None) -> None:
        """Take the next role, None at the end."""
        self.turn += 1
        if self.problem is None and role not in self.follows.get(self.state, ()):
            self.problem = f"turn {self.turn}: {'end' if role is None else role} after {self.state or 'start'}"
        self.state = role


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Conversations (rows ``conv_id``, ``turn``, ``role``, ``text``) as segments of text with loss flags.

    Returns ``conv_id``, ``piece`` (from 0), ``last``, ``segments`` (``text``, ``loss``) and ``problem``, the
    first role out of order up to that piece (null if none).  Conversations out of order are
    formatted like the others.  Nearly all have one piece; long ones go on in further pieces, so no task
    holds a whole conversation.  Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own.  Null roles and texts count as empty, rows without ``conv_id`` as one
    conversation.  Other columns are ignored.
    """
    template = template or ChatTemplate()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, conv, number, segments, size = None, None, 0, [], 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if machine is None or conv_id != conv:
                    if machine:
                        machine.step(None)
                        rows.append((conv, number, True, segments, machine.problem))
                    machine, conv, number, segments, size = RoleMachine(template.follows), conv_id, 0, [], 0
                elif size >= PIECE_CHARS:
                    rows.append((conv, number, False, segments, machine.problem))
                    number, segments, size = number + 1, [], 0
                machine.step(role or "")
                segments += [{"text": part, "loss": loss} for part, loss in template.segments(role or "", text or "")]
                size += len(text or "")
            yield table(rows)
        if machine:
            machine.step(None)
            yield table([(conv, number, True, segments, machine.problem)])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int32(), pa.bool_(), _SEGMENTS, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["conv_id", "piece", "last", "segments", "problem"])

    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return ordered.mapInArrow(pieces, "conv_id long, piece int, last boolean, segments array<struct<text:string,loss:boolean>>, problem string")


def conversation_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What formatted conversations hold, read back from their text: turns, learned text, length and order.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the text that counts in the loss,
    both without escapes.  ``valid`` is whether the roles were in order.
    """
    template = template or ChatTemplate()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, learned, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
        for batch in batches:
            rows = []
            for conv_id, last, segments, problem in zip(*(column.to_pylist() for column in batch.columns)):
                text = "".join(segment["text"] for segment in segments)
                for role, said in template.turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for segment in segments:
                    if segment["loss"]:
                        said = unescaped(segment["text"])
                        learned.update(said.encode())
                        counts[1] += len(said)
                counts[2] += len(text)
                if last:
                    rows.append((conv_id, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2], problem is None))
                    turns, learned, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"])

    # only conversations of several pieces have to be brought together again
    whole = F.col("last") & (F.col("piece") == 0)
    columns = ["conv_id", "last", "segments", "problem"]
    split = formatted.where(~whole).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return formatted.where(whole).select(*columns).unionByName(split.select(*columns)).mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")


def written_conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations, write them, and describe each from the written text."""
    return conversation_digests(materialize(format_conversations(turns, template), "conversations"), template)

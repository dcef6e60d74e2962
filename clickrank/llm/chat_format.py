"""Conversations as token ids for training, with a loss mask, and back.

A turn is written as ``<|im_start|>role``, a line end, its text, ``<|im_end|>``
and a line end.  The two marks are reserved ids behind the vocabulary.  Role
and text are encoded by themselves and the marks put between their ids, so no
token reaches across a border and no text can hold a mark.  So that the ids
also stay unambiguous once they are shown as text, ``<|`` inside a role or text
gets a backslash, which reading takes away again.

Turns are sorted by conversation over all tasks and put together as they
stream by.  A conversation that is very long, or lies on the border of two
tasks, takes up several rows, numbered in order by ``part``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.byte_bpe import Vocabulary, encoder_of, tokens_by_id
from clickrank.llm.storage import text_of

SEGMENT_CHARS = 100_000  # longer texts are encoded in pieces
BATCH_TOKENS = 2_000_000


def escape(text: str) -> str:
    """``text`` without ``<|``: one more backslash between the two signs, however many there are."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda sign: "\n" if sign[1] == "n" else sign[1], unescape(role))


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, and whose texts are learned.

    With ``learn_end`` the mark behind a learned text counts as learned, too, so
    that a model finds out when to stop.
    """

    vocabulary: Vocabulary
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    @cached_property
    def reserved(self) -> dict[int, bytes]:
        """The two ids behind the vocabulary's last, and what they are shown as."""
        free = max(tokens_by_id(self.vocabulary), default=-1) + 1
        return {free: self.start.encode(), free + 1: self.end.encode()}

    @cached_property
    def shown_tokens(self) -> dict[int, bytes]:
        return tokens_by_id(self.vocabulary) | self.reserved

    def encode(self, text: str) -> list[np.ndarray]:
        encoder = encoder_of(self.vocabulary)
        return [encoder.encode_to_numpy(text[at : at + SEGMENT_CHARS]) for at in range(0, len(text), SEGMENT_CHARS)]

    def show(self, ids: np.ndarray) -> str:
        return b"".join(map(self.shown_tokens.__getitem__, ids.tolist())).decode()

    def turns(self, shown: str) -> list[tuple[str, str]]:
        """Role and text of every turn of a formatted conversation."""
        found = []
        for turn in shown.split(self.start)[1:]:
            role, _, text = turn.partition("\n")
            found.append((_unescape_role(role), unescape(text.removesuffix(f"{self.end}\n"))))
        return found


class _Rows:
    """Formatted conversations on their way into one Arrow batch."""

    def __init__(self, id_type: pa.DataType, names: list[str]):
        self.id_type, self.names = id_type, names
        self.ids, self.parts, self.turns, self.lengths = [], [], [], []
        self.pieces: list[np.ndarray] = []
        self.marks: list[tuple[int, int]] = []
        self.size = 0

    def add(self, ids: list[np.ndarray]) -> None:
        self.pieces += ids
        grown = sum(map(len, ids))
        self.size += grown
        self.lengths[-1] += grown

    def batch(self) -> pa.RecordBatch:
        tokens = np.concatenate([*self.pieces, np.zeros(0, np.int32)]).astype(np.int32)
        # +1 where a learned stretch begins and -1 behind it: their running sum is the mask.
        steps = np.zeros(self.size + 1, np.int32)
        for begin, stop in self.marks:
            steps[begin] += 1
            steps[stop] -= 1
        bounds = pa.array(np.concatenate(([0], np.cumsum(self.lengths))).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(self.ids, self.id_type), pa.array(self.parts, pa.int64()), pa.array(self.turns, pa.int64()),
                pa.ListArray.from_arrays(bounds, pa.array(tokens)),
                pa.ListArray.from_arrays(bounds, pa.array(np.cumsum(steps[:-1]) > 0)),
            ],
            self.names,
        )


def _assemble(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, part_tokens: int, names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rows of one conversation after another, as rows of one part after another."""
    start, end = (np.array([i], np.int32) for i in template.reserved)
    line_end = template.encode("\n")
    part = TaskContext.get().partitionId() << 32
    rows = None
    for batch in batches:
        rows = rows or _Rows(batch.column("id").type, names)
        for of, role, text in zip(*(batch.column(name).to_pylist() for name in ("id", "role", "text")), strict=True):
            if not rows.ids or rows.ids[-1] != of or rows.lengths[-1] >= part_tokens:
                if rows.size >= BATCH_TOKENS:
                    yield rows.batch()
                    rows = _Rows(rows.id_type, names)
                part += 1
                rows.ids.append(of)
                rows.parts.append(part)
                rows.turns.append(0)
                rows.lengths.append(0)
            rows.add([start, *template.encode(_escape_role(role)), *line_end])
            begin = rows.size
            rows.add(template.encode(escape(text)))
            if role in template.learned_roles:
                rows.marks.append((begin, rows.size + template.learn_end))
            rows.add([end, *line_end])
            rows.turns[-1] += 1
    if rows:
        yield rows.batch()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_tokens: int = 1_000_000,
) -> DataFrame:
    """Rows ``(id, part, n_turns, token_ids, loss_mask)``; parts in order make up a conversation.

    A conversation goes on in a new row after the turn that brings it to ``part_tokens``.

    Turns are sorted by ``turn_column``, null first; those that share a number
    by role, then by a hash of their text.  A null role or text counts as empty.
    Repeated rows are repeated turns.  Rows without an id form one conversation.
    Other columns aren't read.
    """
    rows = turns.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{turn_column}`").alias("turn"),
        text_of(turns, role_column).alias("role"), text_of(turns, text_column).alias("text"),
    )
    # Equal rows may go to different tasks, so that one turn repeated very often isn't all in one.
    order = ["id", "turn", "role", "text_hash", "row_no"]
    dealt = (
        rows.withColumns({"text_hash": F.xxhash64("text"), "row_no": F.monotonically_increasing_id()})
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", "role", "text")
    )
    names = ["id", "part", "n_turns", "token_ids", "loss_mask"]
    kind = rows.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(
        lambda batches: _assemble(batches, template, part_tokens, names),
        f"id {kind}, part bigint, n_turns bigint, token_ids array<int>, loss_mask array<boolean>",
    )


def _learned_texts(ids: np.ndarray, mask: np.ndarray, template: ChatTemplate) -> Iterator[str]:
    """The text of each stretch under the mask, without marks."""
    text = np.where(np.isin(ids, list(template.reserved)), False, mask).astype(np.int8)
    edges = np.flatnonzero(np.diff(text, prepend=0, append=0))
    for begin, stop in zip(edges[::2], edges[1::2], strict=True):
        yield unescape(template.show(ids[begin:stop]))


def _digest(batches: Iterator[pa.RecordBatch], template: ChatTemplate, names: list[str]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for of, ids, mask in zip(*(batch.column(name) for name in ("id", "token_ids", "loss_mask")), strict=True):
            of = of.as_py()
            if current is None or current[0] != of:
                done += [current] if current else []
                current = [of, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            shown = template.show(ids)
            for role, text in template.turns(shown):
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
            for text in _learned_texts(ids, mask, template):
                current[3] += len(text)
                current[4].update(text.encode())
            current[5] += len(shown)
        yield _digest_rows(done, batch.schema.field("id").type, names)
    if current:
        yield _digest_rows([current], batch.schema.field("id").type, names)


def _digest_rows(done: list[list], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    ids, turns, texts, chars, learned, shown = zip(*done, strict=True) if done else [()] * 6
    columns = [
        pa.array(ids, id_type), pa.array(turns, pa.int64()), pa.array([x.hexdigest() for x in texts], pa.string()),
        pa.array(chars, pa.int64()), pa.array([x.hexdigest() for x in learned], pa.string()), pa.array(shown, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names)


def conversation_digests(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """What formatted conversations hold, read back from their ids, to compare with their source.

    Rows ``(id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``:
    digests of role, line end, text and line end of every turn, and of all text
    under the loss mask.  The parts of a conversation are read one after another,
    never held together.
    """
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["id"].dataType.simpleString()
    parts = formatted.select("id", "part", "token_ids", "loss_mask").repartition("id").sortWithinPartitions("id", "part")
    return parts.mapInArrow(
        lambda batches: _digest(batches, template, names),
        f"id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )

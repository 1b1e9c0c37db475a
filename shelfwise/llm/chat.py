"""Chat transcripts as training text: turns marked by a template, read back by its grammar.

    transcript := turn*
    turn       := "### " role ": " content " </turn>" newline

A backslash makes the character after it ordinary.  Unescaped, ``#`` and
``<`` occur in markers only, so no text can close its turn or open another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import sliced

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", " </turn>\n"
TURN = re.compile(r"### ([^\\#<:]*(?:\\.[^\\#<:]*)*): ([^\\#<]*(?:\\.[^\\#<]*)*) </turn>\n", re.DOTALL)
CONFLICTING = re.compile(r"[\\#<]")
CONFLICTING_IN_ROLE = re.compile(r"[\\#<:]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def parse(transcript: str) -> list[tuple[str, str]] | None:
    """The turns (role, text) of a transcript in one deterministic pass, or None if it isn't one."""
    turns, at = [], 0
    while at < len(transcript):
        turn = TURN.match(transcript, at)
        if not turn:
            return None
        turns.append((ESCAPED.sub(r"\1", turn[1]), ESCAPED.sub(r"\1", turn[2])))
        at = turn.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as text, and where its content starts and ends there.

    The plain form is parsed again; where that doesn't give the same turn
    back, the content conflicts with the template and is escaped.
    """
    head, body = OPEN + role + AFTER_ROLE, text
    if parse(head + body + CLOSE) != [(role, text)]:
        head = OPEN + CONFLICTING_IN_ROLE.sub(r"\\\g<0>", role) + AFTER_ROLE
        body = CONFLICTING.sub(r"\\\g<0>", text)
        if parse(head + body + CLOSE) != [(role, text)]:
            raise ValueError("a turn can't be written so that it reads back unchanged")
    return head + body + CLOSE, len(head), len(head) + len(body)


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """The transcript of every conversation, a row for each turn.

    Returns ``conv_id``, ``turn``, ``formatted`` (the turn's part of the
    transcript) and ``loss_start`` and ``loss_end``, the part of ``formatted``
    that a model learns from: the texts of ``learned_role``, else nothing.
    A conversation's transcript is its rows by ``turn``, then ``formatted``,
    written one after another; so a conversation of any length is never held
    as one value.  Null roles and texts count as empty, rows with a null turn
    come first, repeated rows are repeated turns, other columns are ignored.
    """

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            roles, texts = ([x or "" for x in batch.column(c).to_pylist()] for c in ("role", "text"))
            made = [render(role, text) for role, text in zip(roles, texts)]
            spans = [(start, end) if role == learned_role else (0, 0) for role, (_, start, end) in zip(roles, made)]
            yield pa.record_batch(
                {
                    "conv_id": batch.column("conv_id"),
                    "turn": batch.column("turn"),
                    "formatted": pa.array([text for text, _, _ in made], pa.string()),
                    "loss_start": pa.array([start for start, _ in spans], pa.int64()),
                    "loss_end": pa.array([end for _, end in spans], pa.int64()),
                }
            )

    schema = "conv_id long, turn long, formatted string, loss_start long, loss_end long"
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.mapInArrow(turns, schema)


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read transcripts back with the grammar and digest what they hold, a row for each conversation.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` the learned texts alone, unescaped.  Turns stream past in
    order, so a very long conversation needs no more memory than its longest turn.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conversation, n, loss_chars, chars, whole, loss = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            for conv_id, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if n and conv_id != conversation:
                    done.append((conversation, n, whole.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    n, loss_chars, chars, whole, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                conversation = conv_id
                for role, content in parse(text):
                    n += 1
                    whole.update(f"{role}\n{content}\n".encode())
                learned = ESCAPED.sub(r"\1", text[start:end])
                loss.update(learned.encode())
                loss_chars += len(learned)
                chars += len(text)
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], DIGEST_COLUMNS)
                done = []
        if n:
            done.append((conversation, n, whole.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], DIGEST_COLUMNS)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digests, schema)


DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

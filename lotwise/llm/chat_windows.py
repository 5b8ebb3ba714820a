"""Conversations formatted for training, in windows of whole turns that fit a token budget."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.token_counts import token_count
from lotwise.llm.turns import in_order, running

#: A turn is TURN role TEXT text END. Each of the three marks is one token.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string, of this template or of another common one.
ANGLE, SQUARE = r"(?:\|[A-Za-z0-9_]+\|>|/?s>)", r"/?INST\]"
#: The role whose first turn stands in every later window, and the role whose texts are learnt.
SYSTEM, TARGET = "system", "assistant"
#: Long conversations are cut at multiples of so many budgets; separate tasks fill the pieces.
PIECE = 64
#: Windows that leave a Python worker at a time.
BATCH = 500


def escaped(text: Column) -> Column:
    """``text`` with one more backslash after the first character of every control string, however many stand there."""
    return F.regexp_replace(text, rf"(<(?=\\*+{ANGLE})|\[(?=\\*+{SQUARE}))", r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"(<(?=\\++{ANGLE})|\[(?=\\++{SQUARE}))\\", "$1")


class Turn(NamedTuple):
    """A turn on its way into a window: its number in the conversation, from 1, its escaped texts, and its tokens."""

    number: int
    role: str
    text: str
    tokens: int


def context(turn: Turn, system: Turn | None, recent: Iterable[Turn], budget: int, history: int) -> list[Turn]:
    """The turns repeated before ``turn``: the system turn, and as many of the ``recent`` ones as fit."""
    kept = [system] if system and system.number < turn.number else []
    room, latest = min(history, budget - turn.tokens - sum(t.tokens for t in kept)), []
    for earlier in reversed(recent):
        if earlier.tokens > room or earlier in kept:
            break
        latest.append(earlier)
        room -= earlier.tokens
    return kept + latest[::-1]


def filled(rows: Iterable[tuple], budget: int, history: int) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """(repeated turns, new turns) of each window, from (whether the turn is new here, its fields) in order."""
    system, recent, held = None, deque(), 0
    repeated, new, taken = [], [], 0
    for own, *fields in rows:
        turn = Turn(*fields)
        if system and turn.number == system.number:
            continue  # it came both as the system turn and as a recent one
        system = system or (turn if turn.role == SYSTEM else None)
        if own:
            if new and taken + turn.tokens > budget:
                yield repeated, new
                new = []
            if not new:
                repeated = context(turn, system, recent, budget, history)
                taken = sum(t.tokens for t in repeated)
            new.append(turn)
            taken += turn.tokens
        recent.append(turn)
        held += turn.tokens
        while held > history:
            held -= recent.popleft().tokens
    if new:
        yield repeated, new


def formatted(repeated: list[Turn], new: list[Turn]) -> tuple:
    """(first turn, turns, repeated turns, tokens, text, loss) of one window."""
    parts, loss, length = [], [], 0
    for n, turn in enumerate(repeated + new):
        start = length + len(TURN) + len(turn.role) + len(TEXT)
        if n >= len(repeated) and turn.role == TARGET:
            loss.append({"start": start, "end": start + len(turn.text)})
        parts.append(f"{TURN}{turn.role}{TEXT}{turn.text}{END}")
        length = start + len(turn.text) + len(END)
    return new[0].number, len(new), len(repeated), sum(t.tokens for t in repeated + new), "".join(parts), loss


def chat_windows(
    turns: DataFrame, conversation: str, turn: str, role: str, text: str, vocabulary_file: str, budget: int = 1024, history: int = 256
) -> DataFrame:
    """(conversation, first_turn, n_turns, n_repeated, n_tokens, text, loss): all turns, in windows of ``budget`` tokens.

    Every turn is new in exactly one window. A window first repeats the conversation's first system turn and
    up to ``history`` tokens of the turns before it, whole turns only. ``loss`` holds the stretches of ``text``
    to learn from, in characters: the new assistant texts, and never a repeated one. A turn that exceeds the
    budget, alone or with the system turn, gets a window of its own, whose ``n_tokens`` tells.

    Control strings inside roles and texts are escaped; ``turns_of`` and ``targets_of`` give the originals back.
    Turns are ordered by ``turn`` (null first), then by role and text, so repeated rows all stay. A null role or
    text is empty. Rows without a conversation are left out, and an empty table gives an empty one.

    ``vocabulary_file``: a byte-level BPE vocabulary as JSON, to which the three marks were added.
    """
    count = token_count(vocabulary_file)

    def fields(role: Column, text: Column) -> dict[str, Column]:
        return {"role": escaped(role), "text": escaped(text), "tokens": count(escaped(role)) + count(escaped(text)) + 3}

    size = PIECE * budget
    rows = running(in_order(turns, conversation, turn, role, text, fields), {"number": F.lit(1), "end": F.col("tokens")})
    rows = rows.withColumn("piece", F.floor((F.col("end") - F.col("tokens")) / size))
    facts = ["number", "role", "text", "tokens"]
    # The last turns of a piece are history for the next one, and the system turn is for all.
    near = F.col("end") - F.col("tokens") + history >= (F.col("piece") + 1) * size
    own = rows.select("conversation", "piece", F.lit(True).alias("own"), *facts)
    before = rows.where(near).select("conversation", (F.col("piece") + 1).alias("piece"), F.lit(False).alias("own"), *facts)
    system = rows.where(F.col("role") == SYSTEM).groupBy("conversation").agg(F.min(F.struct(*facts, F.col("piece").alias("home"))).alias("system"))
    later = rows.where("piece > 0").select("conversation", "piece").distinct().join(system, "conversation").where("piece > system.home")
    later = later.select("conversation", "piece", F.lit(False).alias("own"), *(F.col(f"system.{f}").alias(f) for f in facts))
    pieces = own.union(before).union(later).repartition("conversation", "piece").sortWithinPartitions("conversation", "piece", "number")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found = (
            (piece[0], *formatted(*window))
            for piece, members in groupby(rows, itemgetter(0, 1))
            for window in filled((m[2:] for m in members), budget, history)
        )
        while some := list(islice(found, BATCH)):
            yield pd.DataFrame(some, columns=["conversation", "first_turn", "n_turns", "n_repeated", "n_tokens", "text", "loss"])

    key = rows.schema["conversation"].dataType.simpleString()
    return pieces.mapInPandas(
        windows,
        f"conversation {key}, first_turn long, n_turns int, n_repeated int, n_tokens long, text string, loss array<struct<start: int, end: int>>",
    )


def turns_of() -> Column:
    """The new turns of a window as an array of (role, text), read from its formatted text."""
    new = F.slice(F.split("text", r"<\|turn\|>"), F.col("n_repeated") + 2, F.col("n_turns"))
    content = F.transform(new, lambda t: F.substring_index(t, END, 1))
    return F.transform(
        content,
        lambda t: F.struct(unescaped(F.substring_index(t, TEXT, 1)).alias("role"), unescaped(F.substring_index(t, TEXT, -1)).alias("text")),
    )


def targets_of() -> Column:
    """The texts under a window's loss mask, as they were before formatting."""
    return F.transform("loss", lambda s: unescaped(F.col("text").substr(s["start"] + 1, s["end"] - s["start"])))

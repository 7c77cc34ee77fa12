"""Conversations formatted as training windows within a token budget.

Turns are marked with control strings; where a text contains such strings itself, a backslash is
put into them, which reading back takes out again. A conversation that exceeds the budget is cut
between turns: prefix sums of turn tokens show how many turns a window holds. Each further window
repeats the system turn and some history for context, without training on them again: every
assistant text is under the loss mask exactly once.

Turns pass through each task in order, one at a time, so a conversation of any length takes no
more memory than a window.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.rank_files import encode

START, END = "<|im_start|>", "<|im_end|>"
BUDGET = 2048
HISTORY_SHARE = 0.25
HISTORY_TURNS = 8
MARK_TOKENS = 8
TARGET_ROLE = "assistant"

OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n"}
TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.S)

WINDOW = """conv_id long, window long, text string, n_turns long, n_repeated long,
    loss_starts array<int>, loss_ends array<int>"""


def escape(text: str) -> str:
    """No control string is left in the result, and ``unescape`` gives the text back."""
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(re.sub(r"[\\\n]", lambda m: ROLE_ESCAPES[m[0]], role))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class Turn:
    role: str
    text: str
    start: int
    end: int
    """Tokens of the conversation before the turn, and up to its end."""


def windows(turns: Iterator[tuple[str, str]], count: Callable[[str], int],
            budget: int = BUDGET) -> Iterator[tuple[list[Turn], int]]:
    """Turns of each window, and how many of the first ones are repeated from earlier windows.

    A turn that exceeds the budget with the system turn alone has a window of its own with it.
    """
    total, fresh, repeated = 0, [], []
    system: Turn | None = None
    recent: deque[Turn] = deque(maxlen=HISTORY_TURNS)
    room = budget
    for role, text in turns:
        turn = Turn(role, text, total, total := total + count(text) + MARK_TOKENS)
        if fresh and turn.end - fresh[0].start > room:
            yield repeated + fresh, len(repeated)
            room = budget - (system.end - system.start if system else 0)
            most = min(HISTORY_SHARE * budget, room - (turn.end - turn.start))
            history = [t for t in recent if t is not system and turn.start - t.start <= most]
            repeated = ([system] if system else []) + history
            room -= turn.start - history[0].start if history else 0
            fresh = []
        if not turn.start and role == "system":
            system = turn
        fresh.append(turn)
        recent.append(turn)
    if fresh:
        yield repeated + fresh, len(repeated)


def formatted_window(turns: list[Turn], n_repeated: int) -> tuple[str, list[int], list[int]]:
    """The window's text, and where the parts to train on begin and end in it."""
    parts, starts, ends, at = [], [], [], 0
    for k, turn in enumerate(turns):
        head, body = f"{START}{escape_role(turn.role)}\n", escape(turn.text)
        if k >= n_repeated and turn.role == TARGET_ROLE:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), starts, ends


def read_window(text: str, n_repeated: int, starts: list[int], ends: list[int]) -> tuple[list[tuple[str, str]], str]:
    """The turns that a window adds, and all text under its loss mask."""
    turns = [(unescape_role(role), unescape(body)) for role, body in TURN.findall(text)]
    return turns[n_repeated:], "".join(unescape(text[a:b]) for a, b in zip(starts, ends))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def formatted(conversations: DataFrame, budget: int = BUDGET, path: str | None = None) -> DataFrame:
    """Windows of all conversations: WINDOW, numbered from 0 in each.

    ``n_turns`` counts the turns a window adds, ``n_repeated`` those before them that earlier
    windows had; the loss mask covers text[start:end] in code points. Turns follow by ``turn``,
    null last, and rows that share one by role and text. A null text or role is empty; rows without conv_id
    form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                        ("n_turns", pa.int64()), ("n_repeated", pa.int64()),
                        ("loss_starts", pa.list_(pa.int32())), ("loss_ends", pa.list_(pa.int32()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                turns = ((role, text) for _, role, text in rows)
                for k, (held, repeated) in enumerate(windows(turns, lambda text: len(encode(text, path)), budget)):
                    text, starts, ends = formatted_window(held, repeated)
                    yield conv_id, k, text, len(held) - repeated, repeated, starts, ends

        return _batches(each(), schema)

    empty = F.lit("")
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"),
                                F.coalesce("text", empty).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
            .select("conv_id", "role", "text").mapInArrow(write, WINDOW))


def read_back(formatted_rows: DataFrame, digest: Callable[[], object]) -> DataFrame:
    """What the windows of each conversation hold, read from their text.

    ``conv_id, n_turns, turns_digest, loss_chars, loss_digest, formatted_chars``. ``digest`` makes a
    hash object (such as ``hashlib.sha256``); one takes role, line break, text, line break of every
    turn, the other all text under the loss mask.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_digest", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_digest", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                turns_hash, loss_hash, n_turns, loss_chars, chars = digest(), digest(), 0, 0, 0
                for _, text, repeated, starts, ends in rows:
                    turns, loss = read_window(text, repeated, starts, ends)
                    for role, body in turns:
                        turns_hash.update(f"{role}\n{body}\n".encode())
                    loss_hash.update(loss.encode())
                    n_turns, loss_chars, chars = n_turns + len(turns), loss_chars + len(loss), chars + len(text)
                yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars

        return _batches(each(), schema)

    return (formatted_rows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .select("conv_id", "text", "n_repeated", "loss_starts", "loss_ends")
            .mapInArrow(read, "conv_id long, n_turns long, turns_digest string, loss_chars long, "
                              "loss_digest string, formatted_chars long"))

"""Conversations written out in a chat template, with the text to learn from marked."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

LEARNED_ROLE = "assistant"

# Turns before the current one that a local template is given.
LOOKBACK = 2

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_PIECES = "conv_id bigint, place bigint, piece string, loss_start bigint, loss_end bigint, rewrites boolean"
_DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
            "formatted_chars bigint")


def escape(text: str) -> str:
    """The text with every ``<|`` opened up, so that it holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def local(template: Template) -> Template:
    """Declares that a template writes a turn from itself and at most ``LOOKBACK`` turns before it.

    What it wrote for older turns must never change.
    """
    template.lookback = LOOKBACK
    return template


@local
def chat_template(turns: Sequence[Turn]) -> str:
    """Each turn between start and end marks, its role on the first line."""
    return "".join(f"<|im_start|>{_role(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_read(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Piece(NamedTuple):
    """What one turn adds to the output, where its text lies in it, and whether older output changed."""

    text: str
    start: int
    end: int
    rewrites: bool


def _shared(a: str, b: str) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def added_piece(template: Template, before: Sequence[Turn], turn: Turn) -> Piece:
    """Locates a turn in a template's output without knowing the template.

    Renders the turns before it, then these and the turn: what the second
    output adds is the turn's piece. If the first output is not its beginning,
    the template has rewritten history. Two short trial texts in the turn's
    place show where its text begins and how much follows it.
    """
    old, new = template(before), template([*before, turn])
    rewrites = not new.startswith(old)
    begin = _shared(old, new) if rewrites else len(old)
    one, other = template([*before, (turn[0], "a")]), template([*before, (turn[0], "b")])
    start = _shared(one, other)
    end = len(new) - (len(one) - start - 1)
    return Piece(new[begin:], start - begin, end - begin, rewrites)


def format_conversations(chats: DataFrame, template: Template = chat_template, conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, place, piece, loss_start, loss_end, rewrites``: one row per turn, in order.

    The pieces of a conversation, joined by ``place``, are its output, unless
    one of them rewrites.
    ``loss_start`` and ``loss_end`` bound the text to learn from in a piece;
    both are null for other roles. ``rewrites`` marks turns at which the
    template changed earlier output.

    Each turn is rendered after all turns before it, which are held in memory,
    so time grows with the square of a conversation's length. A template
    declared :func:`local` is given only the last turns: then a conversation of
    any length takes time in proportion to it, and memory for those turns.
    Rows are read as a stream sorted by turn. Null roles and texts count as empty, null turns
    come first, and repeated turns are ordered by role and text and all stay.
    """

    lookback = getattr(template, "lookback", None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, before = object(), 0, []
        for batch in batches:
            rows = []
            for key, own_role, own_text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if key != current:
                    current, place, before = key, 0, []
                piece = added_piece(template, before, (own_role, own_text))
                learned = own_role == LEARNED_ROLE
                rows.append((key, place, piece.text, piece.start if learned else None, piece.end if learned else None, piece.rewrites))
                before.append((own_role, own_text))
                if lookback is not None:
                    del before[:-lookback]
                place += 1
            if rows:
                yield _batch(rows, _PIECES)

    ordered = (chats.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"),
                            F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, _PIECES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def read_back(pieces: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its written output says.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_sha256`` the text to learn from; both are parsed from the output and
    unescaped. ``pieces`` must come straight from :func:`format_conversations`
    with :func:`chat_template`, whose order it relies on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
                key, _, piece, start, end = row
                if state is None or state[0] != key:
                    if state:
                        rows.append(_digest(state))
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in _TURN.findall(piece):
                    state[1] += 1
                    state[2].update(f"{_role_read(role)}\n{unescape(text)}\n".encode())
                if start is not None:
                    learned = unescape(piece[start:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(piece)
            if rows:
                yield _batch(rows, _DIGESTS)
        if state:
            yield _batch([_digest(state)], _DIGESTS)

    return pieces.mapInArrow(run, _DIGESTS)


def _digest(state: list) -> tuple:
    key, turns, said, chars, learned, total = state
    return key, turns, said.hexdigest(), chars, learned.hexdigest(), total

"""Chat formatting from event logs.

A chat service logs what happens to a message: streamed pieces of text, edits and
regenerations. The log is partitioned by conversation, sorted by turn and sequence
number, and folded into final messages, which are then rendered with a template. The
template's marks are escaped inside texts, so that the output can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Marks around a turn: role, text, end.
START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: Strings that a tokenizer may read as control tokens. In texts, a backslash follows
#: their first character; where backslashes already stand there, one more is added.
_CONTROL = re.compile(r"(?:<\\*(?=(?:\|[a-z_]+\|>|/?s>))|\[\\*(?=/?INST\]))")
_ESCAPED = re.compile(r"(?:(<\\*)\\(?=(?:\|[a-z_]+\|>|/?s>))|(\[\\*)\\(?=/?INST\]))")
#: Characters of formatted text after which a conversation continues in a further row.
PART_CHARS = 4_000_000

FORMATTED = pa.schema({"conv_id": pa.int64(), "part": pa.int32(), "formatted": pa.string(), "n_turns": pa.int64(),
                       "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))})


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1] or m[2], text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of formatted turns."""
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.removesuffix(END).partition(MIDDLE)
        yield unescape_role(role), unescape(text)


def fold(events: Iterator[tuple]) -> Iterator[tuple[int | None, str, str]]:
    """Final messages ``(conversation, role, text)`` from events sorted by conversation, turn and sequence number.

    ``delta`` adds text, ``edit`` replaces it, ``regenerate`` discards it for the deltas that
    follow, ``delete`` takes the message away until more text comes.
    """
    current, role, pieces = None, "", None
    for conv, turn, event_role, kind, text in events:
        if current != (conv, turn):
            if pieces is not None:
                yield current[0], role, "".join(pieces)
            current, role, pieces = (conv, turn), "", None
        if event_role is not None:
            role = event_role
        if kind == "delete":
            pieces = None
        elif kind == "delta":
            pieces = [] if pieces is None else pieces
            pieces.append(text or "")
        else:
            pieces = [text or ""]
    if pieces is not None:
        yield current[0], role, "".join(pieces)


def format_chats(events: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Render conversations from ``events`` (``conv_id, seq, turn, role, kind, text``).

    Returns ``conv_id, part, formatted, n_turns, loss_spans``: the spans (in characters of
    ``formatted``) hold the texts of the ``learned`` roles without their marks. A conversation
    is one row, unless it is longer than :data:`PART_CHARS`; it then continues in further parts,
    each of whole turns. Null texts are empty, a null role is that of the turn's earlier events
    or empty, null turns come first, and rows with a null ``conv_id`` are one conversation.
    Events tied in turn and number go by kind and text; an empty log gives an empty result;
    other columns are not carried. One conversation passes through one task as a stream; of its
    rows, only those of the current part are held.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        out, open_part = [], None

        def batch() -> pa.RecordBatch:
            done = [(c, p, "".join(t), n, s) for c, p, t, n, s, _ in out]
            columns = zip(*done) if done else [()] * len(FORMATTED)
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, FORMATTED.types)],
                                              schema=FORMATTED)

        waiting = 0
        for conv, role, text in fold(rows):
            if open_part is None or open_part[0] != conv or open_part[5] > PART_CHARS:
                part = open_part[1] + 1 if open_part is not None and open_part[0] == conv else 0
                if waiting > PART_CHARS:
                    yield batch()
                    out, waiting = [], 0
                open_part = [conv, part, [], 0, [], 0]
                out.append(open_part)
            head, body = START + escape_role(role) + MIDDLE, escape(text)
            if role in learned:
                at = open_part[5] + len(head)
                open_part[4].append({"start": at, "end": at + len(body)})
            open_part[2].append(head + body + END)
            open_part[3] += 1
            open_part[5] += len(head) + len(body) + len(END)
            waiting += len(head) + len(body) + len(END)
        yield batch()

    sorted_log = (events.select(F.col("conv_id").cast("long"), "turn", "role", "kind", "text", "seq")
                  .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "kind", "text"))
    return sorted_log.drop("seq").mapInArrow(render, from_arrow_schema(FORMATTED))


DIGESTS = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
                     "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and summarise them, one row each.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss spans.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> list:
            return [current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        for batch in batches:
            done = []
            for conv, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if current != (conv,):
                    if current:
                        done.append(row())
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{content}\n".encode())
                for span in spans:
                    content = unescape(text[span["start"]:span["end"]])
                    state[2] += len(content)
                    state[3].update(content.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in done], t) for i, t in enumerate(DIGESTS.types)], schema=DIGESTS)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row(), DIGESTS.types)], schema=DIGESTS)

    parts = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.select("conv_id", "formatted", "loss_spans").mapInArrow(digest, from_arrow_schema(DIGESTS))

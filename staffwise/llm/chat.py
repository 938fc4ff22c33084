"""Training examples from conversations: one per assistant turn, with all turns before it.

Each example shows the conversation up to one assistant reply, and only that
reply's text is under the loss mask.  Turns after the last reply stand in one
more example without trainable text, so that the output holds every turn.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Control strings inside
roles and texts, these and the common ``<s>``, ``</s>``, ``[INST]`` and
``[/INST]``, get a backslash after their bracket (one more if there are some
already), which ``unescape`` takes back.

Null roles and texts count as empty.  Turns of equal number are ordered by role
and text, and repeated rows stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(?=\||/?s>|/?INST\])"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

BATCH_CHARS = 4_000_000

EXAMPLES = "conv_id long, example int, text string, loss_start int, loss_end int"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends in it."""
    head, body = f"<|turn|>{escape(role)}<|text|>", escape(text)
    return f"{head}{body}<|end|>", len(head), len(head) + len(body)


def parse(example: str) -> list[tuple[str, str]]:
    """The turns of a formatted example as (role, text)."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(example)]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "example", "text", "loss_start", "loss_end"]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
    rows: list[tuple] = []
    held = 0

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    begun, conv, context, example, open_turns = False, None, "", 0, False
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text")), strict=True):
            if not begun or conv_id != conv:
                if open_turns:
                    rows.append((conv, example, context, len(context), len(context)))
                    held += len(context)
                begun, conv, context, example = True, conv_id, "", 0
            turn, first, last = render(role, text)
            at, open_turns = len(context), role != "assistant"
            context += turn
            if not open_turns:
                rows.append((conv, example, context, at + first, at + last))
                example += 1
                held += len(context)
            if held > BATCH_CHARS:
                yield flush()
                rows, held = [], 0
    if open_turns:
        rows.append((conv, example, context, len(context), len(context)))
    if rows:
        yield flush()


def examples(conversations: DataFrame) -> DataFrame:
    """All training examples; those of a conversation follow each other in one partition.

    ``loss_start`` and ``loss_end`` bound the trainable text, in code points.
    """
    empty = F.lit("")
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format, EXAMPLES)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: tuple | None = None
    loss, loss_chars, formatted = hashlib.sha256(), 0, 0

    def summary() -> pa.RecordBatch:
        turns = parse(last[1])
        spoken = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        row = (last[0], len(turns), spoken.hexdigest(), loss_chars, loss.hexdigest(), formatted)
        return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in row], [c.split()[0] for c in DIGESTS.split(", ")])

    for batch in batches:
        for conv_id, text, start, end in zip(*(batch.column(n) for n in ("conv_id", "text", "loss_start", "loss_end")), strict=True):
            key, text = conv_id.as_py(), text.as_py()
            if last is not None and key != last[0]:
                yield summary()
                loss, loss_chars, formatted = hashlib.sha256(), 0, 0
            reply = unescape(text[start.as_py() : end.as_py()])
            loss.update(reply.encode())
            loss_chars += len(reply)
            formatted += len(text)
            last = (key, text)
    if last is not None:
        yield summary()


def example_digests(formatted: DataFrame) -> DataFrame:
    """Read examples back: turns, trainable text and size of each conversation.

    Takes the result of ``examples`` as it is, since it relies on its order.
    """
    return formatted.mapInArrow(_read_back, DIGESTS)

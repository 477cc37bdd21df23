"""Formatting conversations for fine-tuning on one reply at a time.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply itself is trained on.

A turn is written as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``.  So that a text can
never imitate such a mark, a backslash goes into every ``<|``, and one more into
every ``<\\|``, ``<\\\\|`` and so on; taking one away restores the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Characters of examples in one Arrow batch.
BATCH_CHARACTERS = 1 << 23

_MARK, _MARKED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _MARKED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """Roles must stay on one line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation as (role, text)."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


SCHEMA = "conv_id long, example int, text string, loss_start long, loss_end long, last boolean"


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by conversation and turn; only one conversation is held at a time."""
    out: list[tuple] = []
    conversation, written, length, number, waiting = None, [], 0, 0, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in
             enumerate((pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.bool_()))],
            names=["conv_id", "example", "text", "loss_start", "loss_end", "last"])

    def finish() -> list[tuple]:
        """The conversation's last example; turns after the last reply form one without a reply."""
        if waiting is None:
            return []
        if waiting[3] is None:
            return [(*waiting[:2], "".join(written), length, length, True)]
        return [(*waiting[:2], "".join(written), waiting[3], waiting[4], True)]

    size = 0
    for batch in batches:
        for conv, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "role", "text"))):
            if waiting is None or (conv,) != conversation:
                out += finish()
                conversation, written, length, number, waiting = (conv,), [], 0, 0, None
            elif waiting[3] is not None:
                out.append((*waiting[:2], "".join(written), waiting[3], waiting[4], False))
                size += length
                number += 1
            head, body = f"{START}{escape_role(role or '')}\n", escape(text or "")
            span = (length + len(head), length + len(head) + len(body)) if role == "assistant" else (None, None)
            written.append(head + body + END + "\n")
            length += len(written[-1])
            waiting = (conv, number, None, *span)
            if size > BATCH_CHARACTERS:
                yield batch_of(out)
                out, size = [], 0
    out += finish()
    if out:
        yield batch_of(out)


def expand_replies(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``example`` (from 0), ``text`` (the formatted turns up to
    and with the reply), ``loss_start`` and ``loss_end`` (the reply's place in
    ``text``, in code points) and ``last``.  Turns after a conversation's last
    reply form one more example, in which nothing is trained on.  Null texts and
    roles count as empty; rows with the same turn number go by role, then text;
    rows with a null conversation form one conversation.

    Rows are sorted, not collected, so a task holds one conversation's text.
    """
    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(_expand, SCHEMA))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    replies, characters = [], 0
    for batch in batches:
        out: list[tuple] = []
        for conv, text, start, end, last in zip(*(batch[n].to_pylist() for n in
                                                  ("conv_id", "text", "loss_start", "loss_end", "last"))):
            replies.append(unescape(text[start:end]))
            characters += len(text)
            if not last:
                continue
            turns, loss = parse(text), "".join(replies)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            out.append((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(), characters))
            replies, characters = [], 0
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back, as a check of the whole table.

    ``examples`` comes straight from ``expand_replies``.  One row per conversation:
    its turns as parsed from the longest example (SHA-256 of role, line break,
    text, line break for each), all that is trained on, and the characters of
    all examples.
    """
    return examples.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")

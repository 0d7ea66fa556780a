r"""Conversations as training texts, with a mask of what is learned.

A user's turn is ``[INST] text [/INST]``, an assistant's ``text</s>`` and any other
role's ``[ROLE name] text [/ROLE]``.  Where a text holds one of these control strings
itself, a backslash after its first sign marks it as plain text; one more is added to
those that are there, so every text can be read back exactly.

Texts are put together column by column: numpy computes where every header, text and
footer of a batch goes, and they are copied into one buffer that becomes the Arrow
column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = r"/s>|/?INST\]|/?ROLE"
ESCAPE = rf"([<\[])(\\*(?:{CONTROL}))"
UNESCAPE = regex.compile(rf"([<\[])\\(\\*(?:{CONTROL}))")
TURN = regex.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE (?P<role>[^\]]*)\] (?P<other>.*?) \[/ROLE\]|(?P<assistant>.*?)</s>", regex.DOTALL)


def frame(role: str) -> tuple[str, str]:
    """What stands before and after a text of this role."""
    if role == "user":
        return "[INST] ", " [/INST]"
    return ("", "</s>") if role == "assistant" else (f"[ROLE {quote(role, safe='')}] ", " [/ROLE]")


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    for turn in TURN.finditer(formatted):
        for role in ("user", "assistant", "other"):
            if turn[role] is not None:
                yield unquote(turn["role"]) if role == "other" else role, UNESCAPE.sub(r"\1\2", turn[role])


def scatter(out: np.ndarray, to: np.ndarray, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy pieces of ``source`` to their places in ``out``."""
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(to, length) + within] = source[np.repeat(start, length) + within]


def assemble(roles: list[str], texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and their loss spans; ``first`` are the numbers of their first turns."""
    kinds = {role: k for k, role in enumerate(dict.fromkeys(roles))}
    kind = np.array([kinds[r] for r in roles])
    texts = pc.replace_substring_regex(texts.cast(pa.large_string()), ESCAPE, r"\1\\\2")
    frames = [frame(role) for role in kinds]
    signs = [s.encode() for pair in frames for s in pair]
    sign_length = np.array([len(s) for s in signs])
    sign_start, sign_bytes = np.cumsum(sign_length) - sign_length, np.frombuffer(b"".join(signs), np.uint8)
    text_end = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text_length, data = np.diff(text_end), texts.buffers()[2]
    head, foot = sign_length[2 * kind], sign_length[2 * kind + 1]
    end = np.cumsum(head + text_length + foot)
    start = end - head - text_length - foot
    out = np.empty(end[-1], np.uint8)
    scatter(out, start, sign_bytes, sign_start[2 * kind], head)
    scatter(out, start + head, np.frombuffer(data, np.uint8) if data else out, text_end[:-1], text_length)
    scatter(out, end - foot, sign_bytes, sign_start[2 * kind + 1], foot)
    offsets = np.append(start[first], end[-1])
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())
    # The mask counts characters, and only texts can have more bytes than characters.
    chars = pc.utf8_length(texts).to_numpy()
    after = np.cumsum(head + chars + foot)
    conversation = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(roles))))
    begin = after - chars - foot - (after - head - chars - foot)[first][conversation]
    learned = np.array([role == "assistant" for role in kinds])[kind]
    spans = pa.StructArray.from_arrays([pa.array(begin[learned]), pa.array((begin + chars)[learned])], ["start", "end"])
    count = np.bincount(conversation[learned], minlength=len(first))
    return formatted, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), spans)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats the whole conversations of sorted batches; the last one of a batch may go on in the next."""

    def formatted(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
        texts, masks = assemble(rows["role"].to_pylist(), rows["text"].combine_chunks(), first)
        return pa.record_batch([rows["conv_id"].combine_chunks().take(pa.array(first)), texts, masks],
                               ["conv_id", "formatted", "loss"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = (rows if waiting is None else pa.concat_tables([waiting, rows])).combine_chunks()
        if len(rows):
            ids, none = rows["conv_id"].fill_null(0).to_numpy(), rows["conv_id"].is_null().to_numpy()
            first = np.append(0, np.flatnonzero((ids[1:] != ids[:-1]) | (none[1:] != none[:-1])) + 1)
            if len(first) > 1:
                yield formatted(rows.slice(0, first[-1]), first[:-1])
            waiting = rows.slice(first[-1])
    if waiting is not None:
        yield formatted(waiting, np.zeros(1, np.int64))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss)`` from ``turns (conv_id, turn, role, text)``.

    Turns are taken in the order of ``turn``, ties by role and text, and repeated rows stay repeated.  ``loss`` lists
    the assistant's texts as (start, end) in characters of ``formatted``.  A null role or text is an empty one, and
    turns without a conv_id form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _format, "conv_id bigint, formatted string, loss array<struct<start:bigint,end:bigint>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the text under the mask."""

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string>")
    def read_back(formatted: pa.Array, loss: pa.Array) -> pa.Array:
        found = []
        for text, spans in zip(formatted.to_pylist(), loss.to_pylist(), strict=True):
            turns = list(read_turns(text))
            learned = "".join(UNESCAPE.sub(r"\1\2", text[s["start"] : s["end"]]) for s in spans)
            found.append({
                "n_turns": len(turns), "loss_chars": len(learned),
                "turns_sha256": hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
        return pa.array(found, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                          ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    rows = format_conversations(turns).select(
        "conv_id", read_back("formatted", "loss").alias("read"), F.length("formatted").cast("long").alias("formatted_chars"))
    return rows.select("conv_id", "read.*", "formatted_chars")

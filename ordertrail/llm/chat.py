"""Conversations as training text, with the part that the model learns marked."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from ordertrail.llm.chat_template import compile_template, unescape

TEMPLATE = (
    "{% for message in messages %}### {{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
TURN = re.compile(r"### ((?:[^\\\n]|\\.)*)\n", re.S)
TURN_END = "</turn>\n"
#: A conversation's text is cut behind a turn once it has so many characters.
PART = 1_000_000
FORMATTED = "conv_id {}, part long, text string, loss_starts array<long>, loss_ends array<long>"


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render the conversations of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, part, text, loss_starts and loss_ends: the character spans
    (end exclusive) of the text under the template's generation mark. Turns are
    taken by number, equal numbers by role and text; NULL roles and texts are
    empty. Only very long conversations have more than one part. Parts of a
    conversation follow each other, and rows are rendered as they stream by, so
    no conversation is held in memory as a whole.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = FORMATTED.format(turns.schema["conv_id"].dataType.simpleString())

    def run(batches):
        render = compile_template(template)
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, messages in groupby(rows, itemgetter("conv_id")):
            for number, (text, starts, ends) in enumerate(_parts(render({"messages": messages}))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id], pa_id), pa.array([number], pa.int64()), pa.array([text]), pa.array([starts], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64()))],
                    names=["conv_id", "part", "text", "loss_starts", "loss_ends"])

    pa_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[turns.schema["conv_id"].dataType.simpleString()]
    return ordered.mapInArrow(run, schema)


def _parts(pieces: Iterator[tuple[str, bool]]) -> Iterator[tuple[str, list[int], list[int]]]:
    texts, starts, ends, length = [], [], [], 0
    for text, marked in pieces:
        if marked:
            starts.append(length)
            ends.append(length + len(text))
        texts.append(text)
        length += len(text)
        if length >= PART and text.endswith(TURN_END):
            yield "".join(texts), starts, ends
            texts, starts, ends, length = [], [], [], 0
    if texts:
        yield "".join(texts), starts, ends


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn in a text made with ``TEMPLATE``."""
    at = 0
    while at < len(text):
        head = TURN.match(text, at)
        end = text.index(TURN_END, head.end())
        yield unescape(head[1]), unescape(text[head.end() : end])
        at = end + len(TURN_END)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back, as proof that nothing is
    lost: per conversation the number of turns, a digest of roles and texts,
    length and digest of the text under the loss mask, and the length of the
    formatted text."""
    formatted = format_conversations(turns)

    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            n_turns = loss_chars = length = 0
            turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
            for part in parts:
                length += len(part["text"])
                for role, text in read_turns(part["text"]):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for start, end in zip(part["loss_starts"], part["loss_ends"]):
                    learned = unescape(part["text"][start:end])
                    loss_chars += len(learned)
                    loss_hash.update(learned.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), length

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def batched(batches):
        held = []
        for row in run(batches):
            held.append(dict(zip(names, row)))
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(batched, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

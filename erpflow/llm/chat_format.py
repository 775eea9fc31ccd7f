"""Chat transcripts as training text, assembled byte by byte in columns.

A turn is written as ``<|begin|>`` role ``<|text|>`` text ``<|end|>``.  Inside
roles and texts, ``<|`` can't occur: wherever ``<``, some backslashes and ``|``
follow each other, one more backslash is put in, and reading takes it out.

For all turns of a batch, numpy computes the length of every segment, the
running offsets and the place of every byte; markers and contents are then
copied into one buffer, which becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, TEXT, END = "<|begin|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
_TURN = re.compile(re.escape(BEGIN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a large_string column without nulls."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def assemble(roles: pa.Array, texts: pa.Array, first_turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted conversations, and where each turn's text begins and ends in its own.

    ``first_turns`` holds the position of each conversation's first turn.
    """
    roles, texts = (escape(c.cast(pa.large_string()).fill_null("")) for c in (roles, texts))
    role_at, role_data = _bytes(roles)
    text_at, text_data = _bytes(texts)
    turns = len(roles)
    lengths = np.empty((turns, 5), dtype=np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = len(BEGIN), len(TEXT), len(END)
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths).reshape(turns, 5)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if turns else 0, dtype=np.uint8)
    for segment, marker in ((0, BEGIN), (2, TEXT), (4, END)):
        out[starts[:, segment, None] + np.arange(len(marker))] = np.frombuffer(marker.encode(), np.uint8)
    for segment, at, data in ((1, role_at, role_data), (3, text_at, text_data)):
        source = np.arange(at[0], at[-1])
        out[source + np.repeat(starts[:, segment] - at[:-1], lengths[:, segment])] = data[at[0] : at[-1]]
    offsets = np.append(starts[first_turns, 0], len(out)).astype(np.int64)
    column = pa.LargeStringArray.from_buffers(len(first_turns), pa.py_buffer(offsets), pa.py_buffer(out))
    begin = np.repeat(offsets[:-1], np.diff(np.append(first_turns, turns)))
    return column, starts[:, 3] - begin, ends[:, 3] - begin


def _format_rows(rows: pa.Table) -> pa.RecordBatch:
    ids = rows.column("id").combine_chunks()
    values = ids.fill_null(0).to_numpy(zero_copy_only=False)
    empty = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (empty[1:] != empty[:-1])))
    text, begin, end = assemble(rows.column("role").combine_chunks(), rows.column("text").combine_chunks(), first)
    learned = pc.equal(rows.column("role").combine_chunks(), LEARNED_ROLE).fill_null(False).to_numpy(zero_copy_only=False)
    spans = np.concatenate([[0], np.cumsum(learned)])[np.append(first, len(learned))].astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(spans), pa.array(x[learned])) for x in (begin, end)]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), text.cast(pa.string()), *lists], ["id", "formatted", "loss_begin", "loss_end"])


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A conversation's turns follow each other, but may go on in the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column("id")[-1].as_py()
        ids = batch.column("id").to_pylist()
        cut = len(ids)
        while cut and ids[cut - 1] == last:
            cut -= 1
        if cut or (waiting and waiting[-1].column("id")[-1].as_py() != last):
            done = pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
            yield _format_rows(done)
        waiting.append(batch.slice(cut))
    if waiting:
        yield _format_rows(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One training text for each conversation.

    Returns the id column, ``formatted``, and ``loss_begin`` and ``loss_end``:
    for each assistant turn, the bytes of ``formatted`` (UTF-8) to learn from.

    Turns are ordered by ``turn_col``, nulls first; equal turns by role, then
    text, and repeated rows stay.  A null role or text is empty.  Turns without
    an id form one conversation.  Other columns are ignored.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")
    schema = "id long, formatted string, loss_begin array<long>, loss_end array<long>"
    return ordered.mapInArrow(_format_batches, schema).withColumnRenamed("id", id_col)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for formatted, begin, end in zip(*(batch.column(c).to_pylist() for c in ("formatted", "loss_begin", "loss_end"))):
            turns = parse_conversation(formatted)
            data = formatted.encode()
            learned = "".join(unescape(data[a:b].decode()) for a, b in zip(begin, end))
            every = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), hashlib.sha256(every.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], [batch.schema.names[0], *names])


def conversation_digests(formatted: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, read back from their texts.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts to learn from.
    """
    schema = f"{id_col} long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(_digests, schema)

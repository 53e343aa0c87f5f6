r"""Conversations as training text with a loss mask, and back.

A turn is written as ``[INST]role[/INST]text</s>``. Where a role or text itself has such
a mark, a backslash behind the mark's first character tells it apart; reading takes
it out again. Bytes are assembled column by column: the lengths of all segments give
their places in one buffer, which is filled at once.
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

OPEN, ROLE_END, CLOSE = "[INST]", "[/INST]", "</s>"
MARK = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>")

PART_SCHEMA = "conv_id long, range_no int, part_no long, formatted string, loss_start array<long>, loss_chars array<long>"
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _assembled(columns: list[pa.Array], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``columns`` joined row by row, and where each row ends."""
    sizes = np.stack([pc.binary_length(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns], axis=1)
    ends = np.cumsum(sizes.reshape(-1)).reshape(rows, -1)
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for i, column in enumerate(columns):
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + rows + 1]
        if offsets[-1] > offsets[0]:
            source = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            shift = ends[:, i] - sizes[:, i] - (offsets[:-1] - offsets[0])
            out[np.repeat(shift, sizes[:, i]) + np.arange(len(source))] = source
    return out, ends[:, -1]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each conversation in a batch as one part."""
    from pyspark import TaskContext

    range_no, part_no = TaskContext.get().partitionId(), 0
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        texts, roles = (
            pc.replace_substring_regex(batch.column(c).cast(pa.large_string()), MARK, r"\1\\\2\3") for c in ("text", "role")
        )
        fixed = [pa.array([mark] * n, pa.large_string()) for mark in (OPEN, ROLE_END, CLOSE)]
        data, row_ends = _assembled([fixed[0], roles, fixed[1], texts, fixed[2]], n)
        ids = batch.column("conv_id")
        same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
        same |= (pc.is_null(ids[1:]).to_numpy(zero_copy_only=False)) & (pc.is_null(ids[:-1]).to_numpy(zero_copy_only=False))
        starts = np.append(0, np.flatnonzero(~same) + 1)
        offsets = np.append(0, row_ends[np.append(starts[1:], n) - 1])
        formatted = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))

        text_chars, role_chars = (pc.utf8_length(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (texts, roles))
        turn_chars = text_chars + role_chars + len(OPEN) + len(ROLE_END) + len(CLOSE)
        before = np.cumsum(turn_chars) - turn_chars
        part = np.searchsorted(starts, np.arange(n), side="right") - 1
        begin = before - before[starts][part] + len(OPEN) + role_chars + len(ROLE_END)
        learned = pc.equal(batch.column("role"), "assistant").to_numpy(zero_copy_only=False)
        bounds = pa.array(np.searchsorted(part[learned], np.arange(len(starts) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array(starts)),
                pa.repeat(pa.scalar(range_no, pa.int32()), len(starts)),
                pa.array(part_no + np.arange(len(starts))),
                formatted.cast(pa.string()),
                pa.ListArray.from_arrays(bounds, pa.array(begin[learned])),
                pa.ListArray.from_arrays(bounds, pa.array(text_chars[learned])),
            ],
            ["conv_id", "range_no", "part_no", "formatted", "loss_start", "loss_chars"],
        )
        part_no += len(starts)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns rows of ``conv_id``, ``range_no``, ``part_no``, ``formatted``, ``loss_start`` and
    ``loss_chars``. The parts of a conversation, in the order of ``range_no`` and
    ``part_no``, make up its text; most have one part, and a very long one is spread over
    tasks. The loss mask lists, in characters of the part, where the texts of
    the role ``assistant`` begin and how long they are. Turns with the same number follow
    each other by role and text. A missing role or text counts as empty, and rows
    without ``conv_id`` are one conversation. Other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = [F.coalesce(turns[c], F.lit("")).alias(c) for c in ("role", "text")]
    return (
        turns.select(turns["conv_id"], turns["turn"], *filled)
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions(*order)
        .mapInArrow(_format, PART_SCHEMA)
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; of the open one only counts and running digests are kept."""
    schema = pa.schema([(f.split()[0], pa.string() if "string" in f else pa.int64()) for f in DIGEST_SCHEMA.split(", ")])
    open_: tuple | None = None

    def closed() -> dict:
        conv_id, counts, turns, loss = open_
        n_turns, loss_chars, chars = counts
        return dict(zip(schema.names, (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars), strict=True))

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if open_ is None or open_[0] != row["conv_id"]:
                if open_ is not None:
                    done.append(closed())
                open_ = (row["conv_id"], [0, 0, 0], hashlib.sha256(), hashlib.sha256())
            _, counts, turns, loss = open_
            text = row["formatted"]
            counts[2] += len(text)
            for role, said in TURN.findall(text):
                counts[0] += 1
                turns.update(f"{unescaped(role)}\n{unescaped(said)}\n".encode())
            for start, length in zip(row["loss_start"], row["loss_chars"], strict=True):
                learned = unescaped(text[start : start + length])
                counts[1] += len(learned)
                loss.update(learned.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if open_ is not None:
        yield pa.RecordBatch.from_pylist([closed()], schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` says, read back from it.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed
    of every turn), ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask, with
    escapes undone) and ``formatted_chars``. A digest needs a conversation's parts one after the
    other, so one task streams through them.
    """
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "range_no", "part_no")
        .mapInArrow(_digest, DIGEST_SCHEMA)
    )

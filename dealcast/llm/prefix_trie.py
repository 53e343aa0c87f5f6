"""Prefix trie of conversations: which openings they share, and what storing each once saves.

Every prefix of a conversation gets a digest. A count-min sketch of all digests never
counts too few, so where it says one, the prefix belongs to one conversation and so do
all longer ones: that tail is written where it lies. Only prefixes that may be shared
are shuffled and grouped exactly. Sums over subtrees need no walk through the tree: each
node counts once, at its smallest member, and a node's subtree lies on its members' paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.common import staged

NODE = ("depth", "x1", "x2")
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
CHUNK = 1 << 16
SKETCH_TASKS = 512
IDS_A_ROW_BITS = 12


def _digests() -> tuple[Column, Column]:
    """Two numbers of 60 bits for a turn at its place; by xor they add up to those of a prefix."""
    turn = F.concat_ws(":", F.col("depth").cast("string"), F.length("role").cast("string"), F.concat("role", "text"))
    digest = F.sha2(turn, 256)
    return tuple(F.conv(F.substring(digest, at, 15), 16, 10).cast("long") for at in (1, 16))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each prefix of each conversation, the empty one included.

    ``x1`` and ``x2`` identify the prefix, ``before`` the one without its last turn.
    ``chars`` is the length of the last text, ``ends`` says that no turn follows.
    """
    text = [F.coalesce(turns[c].cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    own = turns.select("conv_id", F.lit(True).alias("said"), "turn", *text).where("conv_id is not null")
    ids = own.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    empty = ids.distinct().select("conv_id", F.lit(False).alias("said"), F.lit(None).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("said", "turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h1, h2 = _digests()
    return (
        own.unionByName(empty)
        .withColumn("depth", (F.row_number().over(in_order) - 1).cast("long"))
        .withColumn("h1", F.when(F.col("said"), h1).otherwise(0))
        .withColumn("h2", F.when(F.col("said"), h2).otherwise(0))
        .select(
            "conv_id",
            "depth",
            F.bit_xor("h1").over(so_far).alias("x1"),
            F.bit_xor("h2").over(so_far).alias("x2"),
            "h1",
            F.length("text").cast("long").alias("chars"),
            F.lead("depth").over(in_order).isNull().alias("ends"),
        )
        .withColumn("before", F.col("x1").bitwiseXOR(F.col("h1")))
        .drop("h1")
    )


def _cells(digests: np.ndarray, width: int) -> np.ndarray:
    """The cell of every digest in each row of a sketch of ``width`` (a power of two) cells a row."""
    shift = np.uint64(64 - (width.bit_length() - 1))
    return (digests.astype(np.uint64)[None, :] * MULTIPLIERS[:, None]) >> shift


def count_min(digests: DataFrame, width: int) -> np.ndarray:
    """Count-min sketch of the only column of ``digests``; cells stop counting at two.

    Each task sends its sketch in chunks, which are merged one by one, so that neither
    a task nor the driver holds more than one sketch of 4 x ``width`` bytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(MULTIPLIERS), width), np.uint8)
        for batch in batches:
            for row, cells in zip(table, _cells(batch.column(0).to_numpy(zero_copy_only=False), width), strict=True):
                hit, times = np.unique(cells, return_counts=True)
                row[hit] = np.minimum(row[hit] + np.minimum(times, 2), 2)
        yield from _chunks({i: part for i, part in enumerate(table.reshape(-1, min(CHUNK, width))) if part.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = np.frombuffer(part.as_buffer(), np.uint8)
                merged[i] = np.minimum(merged[i] + counts, 2) if i in merged else counts.copy()
        yield from _chunks(merged)

    schema = "chunk long, counts binary"
    parts = digests.coalesce(SKETCH_TASKS).mapInArrow(count, schema).repartition("chunk").mapInArrow(merge, schema).toArrow()
    table = np.zeros((len(MULTIPLIERS) * width // min(CHUNK, width), min(CHUNK, width)), np.uint8)
    for i, part in zip(parts["chunk"].to_pylist(), parts["counts"], strict=True):
        table[i] = np.frombuffer(part.as_buffer(), np.uint8)
    return table.reshape(len(MULTIPLIERS), width)


def _chunks(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for i, part in parts.items():
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([part.tobytes()], pa.binary())], ["chunk", "counts"])


def _hash_of_ids(ends: DataFrame) -> DataFrame:
    """``NODE`` and the digest of the joined ``conv_id`` of each node's rows in ``ends``.

    Ids are packed into rows of a narrow range each. A node's rows pass through one task in
    order, as the digest demands, but only one of them is in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done() -> pa.RecordBatch:
            columns = [pa.array([v], pa.int64()) for v in node]
            return pa.RecordBatch.from_arrays([*columns, pa.array([state.hexdigest()])], [*NODE, "ends_sha256"])

        for batch in batches:
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if own == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield done()
                node, state = own, hashlib.sha256(ids.encode())
        if node:
            yield done()

    packed = (
        ends.groupBy(*NODE, F.shiftright("conv_id", IDS_A_ROW_BITS).alias("range"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition(*NODE)
        .sortWithinPartitions(*NODE, "range")
    )
    return packed.mapInArrow(digest, "depth long, x1 long, x2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = 1 << 22) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``
    (null first), then role and text, a missing role or text is the empty one, and repeated
    rows are turns of their own. Rows without ``conv_id`` are ignored. ``conversations``
    (``conv_id``) may add conversations without turns. Without any there are no rows.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth``,
    ``parent_conv_id``, ``n_convs`` (how many start so), ``n_children``, ``n_leaves`` (nodes
    without children from here on), ``saved_tokens`` (characters that need no second copy
    from here on, if each node's last text is stored once) and ``ends_sha256`` (of the ids of
    the conversations that end here). ``most_cells`` bounds each of four rows of the sketch;
    a full sketch sends more rows to the exact grouping and changes no result.
    """
    rows = staged(prefixes(turns, conversations), "trie-prefixes")
    width = min(most_cells, 1 << max(10, (8 * rows.count()).bit_length()))
    sketch = rows.sparkSession.sparkContext.broadcast(count_min(rows.select("x1"), width))

    @F.pandas_udf("boolean")
    def maybe_shared(digests: pd.Series) -> pd.Series:
        cells = _cells(digests.to_numpy(), width)
        return pd.Series(np.min([row[own] for row, own in zip(sketch.value, cells, strict=True)], axis=0) > 1)

    marked = staged(rows.withColumn("open", (F.col("depth") == 0) | maybe_shared("before")), "trie-marked")
    no_ids = F.sha2(F.lit(""), 256)
    only_id = F.sha2(F.col("conv_id").cast("string"), 256)

    def alone(df: DataFrame, parent: Column) -> DataFrame:
        """Nodes of one conversation, known from its own row."""
        return df.select(
            "conv_id",
            "depth",
            parent.alias("parent_conv_id"),
            F.lit(1).cast("long").alias("n_convs"),
            (~F.col("ends")).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"),
            F.when(F.col("ends"), only_id).otherwise(no_ids).alias("ends_sha256"),
        )

    tails = alone(marked.where("not open"), F.col("conv_id"))
    shared = marked.where("open").drop("open", "before")
    nodes = staged(
        shared.groupBy(*NODE).agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("first_id"),
            F.count_if("ends").alias("n_ends"),
            F.min(F.when(F.col("ends"), F.col("conv_id"))).alias("end_id"),
        ),
        "trie-nodes",
    )

    # A node counts at its smallest member. Prefixes of one conversation below a shared one may be missing here.
    path = Window.partitionBy("conv_id").orderBy("depth")
    whole = Window.partitionBy("conv_id")
    follows = F.lag("depth").over(path) == F.col("depth") - 1
    owned = F.col("conv_id") == F.col("first_id")
    members = (
        shared.join(nodes, [*NODE])
        .withColumn("owned", owned)
        .withColumn("saved", F.when(owned, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0))
        .withColumn("parent", F.when(follows, F.lag("first_id").over(path)).when(F.col("depth") > 0, F.col("conv_id")))
        .withColumn("child", F.coalesce(F.lead("owned").over(path), F.lit(False)).cast("long"))
        .withColumn("leaf", F.max((F.col("n_convs") == 1) | owned & (F.col("n_ends") == F.col("n_convs"))).over(whole).cast("long"))
        .withColumn("saved_below", F.sum("saved").over(whole) - F.sum("saved").over(path) + F.col("saved"))
    )
    members = staged(members, "trie-members")
    several = members.where("n_convs > 1").groupBy(*NODE).agg(
        F.min("first_id").alias("conv_id"),
        F.min("parent").alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved_below").alias("saved_tokens"),
        F.min("end_id").alias("end_id"),
    )
    ids = _hash_of_ids(members.where("ends and n_ends > 1").select(*NODE, "conv_id"))
    one_end = F.when(F.col("end_id").isNull(), no_ids).otherwise(F.sha2(F.col("end_id").cast("string"), 256))
    several = several.join(ids, [*NODE], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", one_end))
    single = alone(members.where("n_convs = 1"), F.col("parent"))
    return several.select(*tails.columns).unionByName(single).unionByName(tails)

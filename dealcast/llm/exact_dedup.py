"""Exact duplicates by a distributed sort of the texts.

Spark samples splitters, deals the rows out by ranges of content and id and sorts each
range externally. Equal texts then lie side by side, also when a group of copies
is so large that it covers several ranges, and comparing neighbours finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.common import staged

RUNS_SCHEMA = (
    "doc_id long, text_sha256 string, keep_id long, group_size long, first_in_run boolean,"
    " range_no int, at_start boolean, at_end boolean, edge_text string"
)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of equal neighbouring texts in one sorted range.

    Of an open run only ids and digests are kept, and its text once. Only a run
    at the start or end of the range carries its text on, for the comparison
    with the neighbouring range.
    """
    range_no = TaskContext.get().partitionId()
    ids: list[pa.Array] = []
    text: pa.Scalar | None = None
    digest: pa.Scalar | None = None
    at_start = True

    def closed(ids: list[pa.Array], at_end: bool) -> pa.RecordBatch:
        run = pa.concat_arrays(ids)
        n = len(run)
        edge = at_start or at_end
        first = np.zeros(n, bool)
        first[0] = True
        return pa.RecordBatch.from_arrays(
            [
                run,
                pa.repeat(digest, n),
                pa.repeat(run[0], n),
                pa.repeat(pa.scalar(n, pa.int64()), n),
                pa.array(first),
                pa.repeat(pa.scalar(range_no, pa.int32()), n),
                pa.repeat(pa.scalar(at_start), n),
                pa.repeat(pa.scalar(at_end), n),
                pa.array([text.as_py() if edge else None] + [None] * (n - 1), pa.string()),
            ],
            RUN_NAMES,
        )

    for batch in batches:
        texts, n = batch.column("text"), len(batch)
        if not n:
            continue
        changes = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        starts = np.concatenate([[0], changes])
        ends = np.append(changes, n)
        if text is not None and not text.equals(texts[0]):
            yield closed(ids, False)
            ids, at_start = [], False
        ids.append(batch.column("doc_id")[: ends[0]])
        text, digest = texts[0], batch.column("text_sha256")[0]
        if len(starts) == 1:
            continue
        yield closed(ids, False)
        at_start = False
        # Every run between the first and the last of a batch is complete: all of them at once.
        inner = slice(int(starts[1]), int(starts[-1]))
        if inner.stop > inner.start:
            sizes = (ends - starts)[1:-1]
            heads = np.repeat(starts[1:-1], sizes)
            rows = inner.stop - inner.start
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[inner.start : inner.stop],
                    batch.column("text_sha256")[inner.start : inner.stop],
                    batch.column("doc_id").take(pa.array(heads)),
                    pa.array(np.repeat(sizes, sizes), pa.int64()),
                    pa.array(heads == np.arange(inner.start, inner.stop)),
                    pa.repeat(pa.scalar(range_no, pa.int32()), rows),
                    pa.repeat(pa.scalar(False), rows),
                    pa.repeat(pa.scalar(False), rows),
                    pa.nulls(rows, pa.string()),
                ],
                RUN_NAMES,
            )
        last = int(starts[-1])
        ids, text, digest = [batch.column("doc_id")[last:]], texts[last], batch.column("text_sha256")[last]
    if text is not None:
        yield closed(ids, True)


RUN_NAMES = [column.split()[0] for column in RUNS_SCHEMA.split(", ")]


def _joined_edges(runs: DataFrame) -> DataFrame:
    """Keeper and size of the groups that cover several ranges: at most two rows a range."""
    edges = runs.where("first_in_run and (at_start or at_end)").select(
        "range_no", "at_start", "at_end", "keep_id", "group_size", "edge_text"
    )
    in_order = Window.orderBy("range_no", F.desc("at_start"))
    before = F.lag("edge_text").over(in_order)
    groups = edges.withColumn("is_new", F.coalesce(F.col("edge_text") != before, F.lit(True)).cast("int")).drop("edge_text")
    whole = Window.partitionBy("group_no")
    return (
        groups.withColumn("group_no", F.sum("is_new").over(in_order))
        .select(
            "range_no",
            "at_start",
            "at_end",
            F.min(F.struct("range_no", F.expr("not at_start"), "keep_id")).over(whole)["keep_id"].alias("joined_keep_id"),
            F.sum("group_size").over(whole).alias("joined_size"),
            (F.col("is_new") == 1).alias("leads"),
        )
    )


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For every row of ``docs`` its group of equal texts and whether it stays.

    Returns ``doc_id``, ``keep_id`` (the smallest or, with ``keep="largest"``, the
    largest id of the group), ``group_size``, ``kept`` and ``text_sha256``. Texts are
    equal when all their characters are; a missing text counts as the empty one.
    One row of each group stays, also when the same id comes several times with the
    same text. Rows without an id stay only when their whole group has none. Other
    columns are ignored, whatever their names.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    by_id = F.col("doc_id").desc_nulls_last() if keep == "largest" else F.col("doc_id").asc_nulls_last()
    texts = docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))
    # The start of a text and its digest order texts as their whole bytes would group them,
    # and keep the sampled splitters short.
    content = (F.left("text", F.lit(32)), F.col("text_sha256"), by_id)
    runs = staged(
        texts.withColumn("text_sha256", F.sha2("text", 256))
        .repartitionByRange(*content)
        .sortWithinPartitions(*content)
        .mapInArrow(_runs, RUNS_SCHEMA),
        "exact-runs",
    )
    joined = F.broadcast(_joined_edges(runs))
    return (
        runs.drop("edge_text")
        .join(joined, ["range_no", "at_start", "at_end"], "left")
        .select(
            "doc_id",
            F.when(F.col("joined_size").isNull(), F.col("keep_id")).otherwise(F.col("joined_keep_id")).alias("keep_id"),
            F.coalesce("joined_size", "group_size").alias("group_size"),
            (F.col("first_in_run") & F.coalesce("leads", F.lit(True))).alias("kept"),
            "text_sha256",
        )
    )


def keep_one_of_each(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay when one of each group of equal texts does, with all their columns."""
    staying = exact_groups(docs, keep).where("kept").select(F.col("doc_id").alias("staying_id"), F.col("text_sha256").alias("staying_text"))
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("text_sha256"))
    rows = rows.select("row", "text_sha256", F.col("row.doc_id").alias("doc_id"))
    same = rows["doc_id"].eqNullSafe(F.col("staying_id")) & (rows["text_sha256"] == F.col("staying_text"))
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id")
    return rows.join(staying, same, "left_semi").withColumn("n", F.row_number().over(repeats)).where("n = 1").select("row.*")

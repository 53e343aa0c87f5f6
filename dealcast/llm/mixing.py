"""Mix documents of several sources to target weights, spread evenly over output shards.

Every source is put into a seeded random order and cut into blocks. Its target says
how many times all blocks are taken and where in that order the last, partial round
ends. A splitting tree then shares the taken blocks out: each node halves its shards
and draws, source by source and without replacement, which part of its blocks goes
to the first half. So every shard gets the same number of blocks, and which sources
they come from is as random as if all blocks had been shuffled together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.common import WORD, staged

# Tables of at most this many rows, each of a few numbers, are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 100_000

# One node of the tree: how many of each source's blocks go to the first half of its shards.
# Each block in turn goes there with probability (places left) / (blocks left).
FIRST_HALF = """
aggregate(
  quotas,
  named_struct('went', cast(array() as array<bigint>), 'blocks', total, 'places', div(total + 1, 2)),
  (node, quota) -> aggregate(
    if(quota = 0, cast(array() as array<bigint>), sequence(1L, quota)),
    named_struct('hits', 0L, 'blocks', node.blocks, 'places', node.places),
    (left, i) -> if(
      shiftrightunsigned(xxhash64({seed}L, node_no, size(node.went), i), 11) / 9007199254740992D * left.blocks < left.places,
      named_struct('hits', left.hits + 1L, 'blocks', left.blocks - 1L, 'places', left.places - 1L),
      named_struct('hits', left.hits, 'blocks', left.blocks - 1L, 'places', left.places)
    ),
    left -> named_struct('went', concat(node.went, array(left.hits)), 'blocks', left.blocks, 'places', left.places)
  ),
  node -> node.went
)
"""


def _small(df: DataFrame) -> DataFrame:
    """``df``, already written, to be broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Number, rows, size and target of every ``source`` in ``sizes`` (``source``, ``size``).

    Sources in code point order, null last, get ``weights`` in turn. Targets add up
    to ``share`` of all sizes. None is above ``max_repeats`` times its source's size;
    what a source can't take goes to the others by weight. Sorted by the level at
    which they fill up, the sources that do are a prefix, so running sums find them.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("room") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.groupBy("source")
        .agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights) + 1))
        .withColumn("room", F.col("source_size") * max_repeats)
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("fills", F.col("room") <= F.col("level") * F.col("weight"))
        .withColumn("common", F.min_by("level", F.when(~F.col("fills"), F.struct(F.col("room") / F.col("weight"), "source_no"))).over(everything))
        .withColumn("target", F.when(F.col("fills"), F.col("room")).otherwise(F.col("common") * F.col("weight")).cast("double"))
        .select("source_no", "source", "source_rows", "source_size", "target")
    )


def _shares(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``source_no``, ``unit`` and ``shard``: the shard of each of a source's taken blocks.

    ``quotas`` has ``source_no`` and ``units``, the number of blocks that the source gives.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "units"))).alias("sources")).select(
        F.lit(0).cast("long").alias("node_no"), F.col("sources.units").alias("quotas"), F.col("sources.source_no").alias("names")
    )
    for level in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        nodes = (
            nodes.withColumn("total", total)
            .withColumn("went", F.expr(FIRST_HALF.format(seed=seed + level)))
            .withColumn("stayed", F.zip_with("quotas", "went", lambda a, b: a - b))
            .select(
                "names",
                F.inline(
                    F.array(
                        F.struct((F.col("node_no") * 2).alias("node_no"), F.col("went").alias("quotas")),
                        F.struct((F.col("node_no") * 2 + 1).alias("node_no"), F.col("stayed").alias("quotas")),
                    )
                ),
            )
        )
    given = Window.partitionBy("source_no").orderBy("shard")
    return (
        nodes.select(F.col("node_no").alias("shard"), F.inline(F.arrays_zip("names", "quotas")))
        .select("shard", F.col("names").alias("source_no"), F.col("quotas").alias("n"))
        .withColumn("end", F.sum("n").over(given))
        .where("n > 0")
        .select("source_no", "shard", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("unit"))
    )


def _place(seed: int) -> Column:
    """A row's place between 0 and 1 in the seeded random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) / F.lit(float(1 << 53))


def _block() -> Column:
    return F.floor(F.col("place") * F.col("n_blocks"))


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    block_rows: int = 1024,
    shard_rows: int = 16_384,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns ``row`` (a struct of all columns of ``docs``), ``size`` (its words; 0 for a
    missing text), ``source_size`` and ``target`` (of its source) and ``shards``: one
    output shard for each time that the row is taken, at most ``max_repeats``. A row
    without a source belongs to the source null. Repeated rows are taken alike. Only
    ``doc_id``, ``text`` and ``source`` matter, and the same rows always give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(docs.select("doc_id", "source", size.alias("size")).withColumn("place", _place(seed)), "mix-sizes")
    levels = max(0, math.ceil(math.log2(max(1, sizes.count()) / shard_rows)))

    targets = staged(
        source_targets(sizes, weights, share, max_repeats)
        .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("n_blocks", F.greatest(F.ceil(F.col("source_rows") / F.lit(block_rows)), F.least("source_rows", F.lit(16)))),
        "mix-targets",
    )
    placed = sizes.join(_small(targets), sizes["source"].eqNullSafe(targets["source"])).withColumn("block", _block())

    # Where the partial round ends: first the block, then the row in it; no row if the block's first is too long.
    in_blocks = Window.partitionBy("source_no").orderBy("block")
    last_block = (
        placed.groupBy("source_no", "block")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.sum("words").over(in_blocks) - F.col("words"))
        .where("before < rest and before + words >= rest")
        .select("source_no", "block", "before")
    )
    in_rows = Window.partitionBy("source_no").orderBy("place")
    ends = staged(
        placed.join(F.broadcast(last_block), ["source_no", "block"])
        .withColumn("middle", F.col("before") + F.sum("size").over(in_rows) - F.col("size") / 2)
        .groupBy("source_no")
        .agg(F.first("block").alias("end_block"), F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("end_place")),
        "mix-ends",
    )
    sources = staged(
        targets.join(ends, "source_no", "left")
        .withColumn("units", F.col("rounds") * F.col("n_blocks") + F.coalesce(F.col("end_block") + 1, F.lit(0)))
        .withColumn("end_place", F.coalesce("end_place", F.lit(-1.0))),
        "mix-sources",
    )
    shards = staged(
        _shares(sources.select("source_no", "units"), levels, seed)
        .join(_small(sources), "source_no")
        .select("source_no", (F.col("unit") % F.col("n_blocks")).alias("block"), F.struct("unit", "shard").alias("given"))
        .groupBy("source_no", "block")
        .agg(F.array_sort(F.collect_list("given"))["shard"].alias("shards")),
        "mix-shards",
    )

    of_source = sources.select(F.struct(*sources.columns).alias("of_source"))
    of_block = shards.select(F.struct(*shards.columns).alias("of_block"))
    rows = (
        docs.select(F.struct("*").alias("row"), size.alias("size"), "doc_id")
        .withColumn("place", _place(seed))
        .join(_small(of_source), F.col("row.source").eqNullSafe(F.col("of_source.source")))
        .withColumn("block", F.floor(F.col("place") * F.col("of_source.n_blocks")))
        .join(
            _small(of_block),
            (F.col("of_source.source_no") == F.col("of_block.source_no")) & (F.col("block") == F.col("of_block.block")),
            "left",
        )
    )
    in_end_block = (F.col("block") == F.col("of_source.end_block")) & (F.col("place") <= F.col("of_source.end_place"))
    in_partial_round = F.coalesce((F.col("block") < F.col("of_source.end_block")) | in_end_block, F.lit(False))
    times = F.col("of_source.rounds") + in_partial_round.cast("long")
    taken = F.coalesce(F.slice("of_block.shards", F.lit(1), times.cast("int")), F.array().cast("array<bigint>"))
    return rows.select("row", "size", "of_source.source_size", "of_source.target", taken.alias("shards"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as ``plan_mixture`` takes it.

    Same columns as ``docs``. Each shard's rows lie together in random order.
    ``options`` are those of ``plan_mixture``.
    """
    drawn = plan_mixture(docs, **options).select("row", F.posexplode("shards").alias("round_no", "shard_no"))
    in_shard = F.xxhash64("shard_no", "round_no", "row.doc_id")
    return drawn.repartition("shard_no").sortWithinPartitions("shard_no", in_shard).select("row.*")

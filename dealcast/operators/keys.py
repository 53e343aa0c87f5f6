"""Surrogate keys for the rows of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stored tables whose rows have a key of their own: its name, and the columns that tell rows apart.
ROW_KEYS = {
    "monthly": ("PipelineResultKey", ("PeriodMonth",)),
    "training_summary": ("TrainingSummaryKey", ("SegmentKey",)),
    "test_results": ("TestResultKey", ("OpportunityID", "OutcomeName")),
}
BUCKETS = 4096


def surrogate_keys(rows: DataFrame, name: str, identity: tuple[str, ...], buckets: int = BUCKETS) -> DataFrame:
    """``rows`` with their numbers from 1 to the number of rows in a first column ``name``.

    Rows are dealt out to ``buckets`` by a hash of ``identity`` and numbered within each, after
    all rows of the buckets before it. So no task sorts the whole table, and the same rows get
    the same keys however they are partitioned. Rows that ``identity`` doesn't tell apart get
    different keys in no fixed order. ``rows`` are read twice and should be stored.
    """
    bucket = F.pmod(F.xxhash64(*identity), F.lit(buckets)).alias("_bucket")
    placed = rows.select(bucket, "*")
    sizes = placed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*identity))
    return placed.join(F.broadcast(before), "_bucket").select((F.col("_before") + number).alias(name), *rows.columns)

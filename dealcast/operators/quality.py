"""Integrity checks on built outputs and the build log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcast.config import HIERARCHY, KEY_COLUMNS
from dealcast.operators.dimensions import dims_bounded


def orphan_keys(fact: DataFrame, dims: DataFrame, jobs: DataFrame, segments: DataFrame) -> DataFrame:
    """Non-NULL foreign keys with no parent row; a correct build returns none.

    Fact category and status keys are checked against their dimension's
    members, job-result segment keys against the segments table.
    """
    pairs = list(zip(KEY_COLUMNS + ("StatusKey",), HIERARCHY + ("Status",)))
    keys = fact.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(col).alias("ColumnName"), F.lit(dim).alias("Dimension"), F.col(col).alias("KeyValue"))
                    for col, dim in pairs
                ]
            )
        )
    ).filter(F.col("KeyValue").isNotNull())
    per_key = keys.groupBy("ColumnName", "Dimension", "KeyValue").agg(F.count(F.lit(1)).alias("OrphanRows"))
    members = dims_bounded(dims.select("Dimension", F.col("MemberKey").alias("KeyValue")).distinct(), dims)
    fact_orphans = per_key.join(members, ["Dimension", "KeyValue"], "left_anti").select(
        F.lit("fact").alias("ChildTable"), "ColumnName", "KeyValue", "OrphanRows"
    )
    seg_keys = jobs.filter(F.col("SegmentKey").isNotNull()).groupBy(F.col("SegmentKey").alias("KeyValue")).agg(
        F.count(F.lit(1)).alias("OrphanRows")
    )
    parents = segments.select(F.col("SegmentKey").alias("KeyValue")).distinct()
    job_orphans = seg_keys.join(parents, "KeyValue", "left_anti").select(
        F.lit("job_results").alias("ChildTable"), F.lit("SegmentKey").alias("ColumnName"), "KeyValue", "OrphanRows"
    )
    return fact_orphans.unionByName(job_orphans).withColumn("OrphanRows", F.col("OrphanRows").cast("bigint"))


def latest_successful_run(log: DataFrame) -> DataFrame:
    """The log row with the highest RunKey whose Status is exactly Success (none if no such run)."""
    cols = ["RunKey", "RunTimestamp", "TrainingStart", "TrainingEnd", "TestStart", "TestEnd", "Status"]
    best = log.filter(F.col("Status") == "Success").agg(F.max_by(F.struct(*cols), "RunKey").alias("r"))
    return best.filter(F.col("r").isNotNull()).select("r.*")


def run_history(log: DataFrame) -> DataFrame:
    """One row per run with the first later Success run and whether it is the latest success.

    The log holds one row per build run, so its windows run over few rows.
    """
    later = Window.orderBy(F.col("RunKey").desc()).rowsBetween(Window.unboundedPreceding, -1)
    success_key = F.when(F.col("Status") == "Success", F.col("RunKey"))
    latest = F.max(success_key).over(Window.partitionBy(F.lit(1)))
    return log.select(
        "RunKey",
        "RunTimestamp",
        "Status",
        "RowsProcessed",
        F.min(success_key).over(later).alias("SupersededBy"),
        F.coalesce(F.col("RunKey") == latest, F.lit(False)).alias("IsLatestSuccess"),
    )


def table_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts of a build's outputs, one aggregate per table."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("RowCount")).select(F.lit(name).alias("TableName"), "RowCount")
        for name, df in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements stating what the build-log queries return over ``build_log``.

LATEST_SUCCESSFUL_RUN_SQL = """
SELECT RunKey, RunTimestamp, TrainingStart, TrainingEnd, TestStart, TestEnd, Status
FROM build_log
WHERE Status = 'Success' AND RunKey = (SELECT MAX(RunKey) FROM build_log WHERE Status = 'Success')
"""

RUN_HISTORY_SQL = """
SELECT b.RunKey, b.RunTimestamp, b.Status, b.RowsProcessed,
       (SELECT MIN(s.RunKey) FROM build_log s WHERE s.Status = 'Success' AND s.RunKey > b.RunKey) AS SupersededBy,
       COALESCE(b.Status = 'Success'
                AND b.RunKey = (SELECT MAX(RunKey) FROM build_log WHERE Status = 'Success'), FALSE) AS IsLatestSuccess
FROM build_log b
"""

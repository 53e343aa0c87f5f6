"""Extract-level checks: which CRM extracts the load accepts, and why not.

A typed staging table with a primary key would reject bad rows on insert;
Parquet does not, so each constraint is a query over the extracts table that
returns its violations. All of them group by ``LoadBatch`` (and the id), so
they shuffle only partially aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.config import REQUIRED_COLUMNS, TEXT_WIDTHS
from dealcast.schemas import RAW_COLUMNS

ROW_COLUMNS = RAW_COLUMNS + ("LoadTimestamp", "LoadBatch")


def distinct_rows(extracts: DataFrame) -> DataFrame:
    """Identical rows of one extract count once.

    Rows are dealt out by deal first. Removing repeats, counting ids per extract and
    taking each deal's latest version all work on that layout, so whole rows move once.
    """
    return extracts.select(*ROW_COLUMNS).repartition("OpportunityID").dropDuplicates()


def repeated_ids(extracts: DataFrame) -> DataFrame:
    """(LoadBatch, OpportunityID) still occurring twice after exact repeats collapse."""
    return (
        distinct_rows(extracts)
        .groupBy("LoadBatch", "OpportunityID")
        .agg(F.count(F.lit(1)).alias("DistinctRows"))
        .filter(F.col("DistinctRows") > 1)
    )


def _hashed_rows(extracts: DataFrame) -> DataFrame:
    """Each row's extract, deal and 64-bit hash, dealt out by deal, so that no whole rows are shuffled.

    The hash also covers which fields are NULL, since a NULL alone leaves it unchanged.
    """
    content = F.xxhash64(*ROW_COLUMNS, *[F.col(c).isNull() for c in ROW_COLUMNS])
    return extracts.select("LoadBatch", "OpportunityID", content.alias("_content")).repartition("OpportunityID")


def extract_counts(extracts: DataFrame) -> DataFrame:
    """Rows, deals, and deals whose rows differ (``RepeatedIds``) of each extract.

    The least and the greatest hash of a deal's rows tell whether they differ, so one
    aggregate per deal is enough.
    """
    deals = _hashed_rows(extracts).groupBy("LoadBatch", "OpportunityID").agg(
        F.count(F.lit(1)).alias("n"), F.min("_content").alias("least"), F.max("_content").alias("greatest")
    )
    return deals.groupBy("LoadBatch").agg(
        F.sum("n").alias("Rows"),
        F.count(F.lit(1)).alias("Deals"),
        F.count_if(F.col("least") != F.col("greatest")).alias("RepeatedIds"),
    )


def rows_per_deal(extracts: DataFrame) -> DataFrame:
    """Rows and distinct rows per extract and deal."""
    versions = _hashed_rows(extracts).groupBy("LoadBatch", "OpportunityID", "_content").agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("LoadBatch", "OpportunityID").agg(F.sum("n").alias("Rows"), F.count(F.lit(1)).alias("DistinctRows"))


def quarantine_extracts(extracts: DataFrame, batches: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Accept or reject every extract of the calendar.

    An extract is rejected when an OpportunityID occurs twice after identical
    rows count once. An accepted extract has one distinct row for each deal; only those of
    rejected extracts are counted. With the ``extract_counts`` at hand, ``extracts`` need
    hold no others.
    """
    counts = extract_counts(extracts) if counts is None else counts
    rejected = F.broadcast(counts.where("RepeatedIds > 0").select("LoadBatch"))
    deals = rows_per_deal(extracts.join(rejected, "LoadBatch", "left_semi"))
    distinct = deals.groupBy("LoadBatch").agg(F.sum("DistinctRows").alias("_distinct"))
    counts = counts.join(F.broadcast(distinct), "LoadBatch", "left").withColumn("DistinctRows", F.coalesce("_distinct", "Deals"))
    return (
        batches.select("LoadBatch")
        .join(counts, "LoadBatch", "left")
        .select(
            "LoadBatch",
            (F.coalesce("RepeatedIds", F.lit(0)) == 0).alias("Accepted"),
            F.when(F.coalesce("RepeatedIds", F.lit(0)) > 0, F.lit("duplicate key")).alias("Reason"),
            F.coalesce("Rows", F.lit(0)).cast("bigint").alias("Rows"),
            F.coalesce("DistinctRows", F.lit(0)).cast("bigint").alias("DistinctRows"),
            F.coalesce("RepeatedIds", F.lit(0)).cast("bigint").alias("RepeatedIds"),
        )
    )


def accepted_batches(extracts: DataFrame) -> DataFrame:
    """LoadBatch values whose extract has no repeated id (one column, one row each)."""
    return extract_counts(extracts).where("RepeatedIds = 0").select("LoadBatch")


def rows_of_accepted(extracts: DataFrame, through_batch: int | None = None) -> DataFrame:
    """Rows of accepted extracts, repeats included, optionally only up to ``through_batch``.

    The accepted-extract list is one row per extract, so it is broadcast.
    """
    if through_batch is not None:
        extracts = extracts.filter(F.col("LoadBatch") <= F.lit(through_batch))
    return extracts.join(F.broadcast(accepted_batches(extracts)), "LoadBatch").select(*ROW_COLUMNS)


def accepted_rows(extracts: DataFrame, through_batch: int | None = None) -> DataFrame:
    """Distinct rows of accepted extracts, optionally only up to ``through_batch``."""
    return distinct_rows(rows_of_accepted(extracts, through_batch))


def rejected_rows(extracts: DataFrame) -> DataFrame:
    """Rows of rejected extracts, set aside with the rejection reason."""
    return extracts.join(F.broadcast(accepted_batches(extracts)), "LoadBatch", "left_anti").withColumn(
        "Reason", F.lit("duplicate key")
    )


def duplicate_keys(extracts: DataFrame) -> DataFrame:
    """(LoadBatch, OpportunityID) carried by two or more rows of one extract."""
    all_rows = extracts.groupBy("LoadBatch", "OpportunityID").agg(F.count(F.lit(1)).alias("Rows"))
    distinct = (
        distinct_rows(extracts)
        .groupBy("LoadBatch", "OpportunityID")
        .agg(F.count(F.lit(1)).alias("DistinctRows"))
    )
    return (
        all_rows.filter(F.col("Rows") > 1)
        .join(distinct, ["LoadBatch", "OpportunityID"])
        .select("LoadBatch", "OpportunityID", F.col("Rows").cast("bigint"), F.col("DistinctRows").cast("bigint"))
    )


def column_violations(extracts: DataFrame, widths: dict[str, int] = TEXT_WIDTHS) -> DataFrame:
    """Required-column NULLs and over-width text per extract and column, zeros included."""
    aggs = []
    for col, width in widths.items():
        required = col in REQUIRED_COLUMNS
        aggs.append(
            F.struct(
                F.lit(col).alias("ColumnName"),
                (F.count_if(F.col(col).isNull()) if required else F.lit(0)).cast("bigint").alias("NullCount"),
                F.count_if(F.char_length(col) > width).cast("bigint").alias("TooLong"),
            )
        )
    wide = extracts.groupBy("LoadBatch").agg(F.array(*aggs).alias("v"))
    return wide.select("LoadBatch", F.inline("v"))


def late_arrivals(extracts: DataFrame) -> DataFrame:
    """Rows that arrived after the first row of the next extract, per extract.

    The first arrival per extract is a tiny aggregate (one row per extract);
    it is matched to the previous extract number and broadcast back to the rows.
    """
    per_batch = extracts.groupBy("LoadBatch").agg(
        F.count(F.lit(1)).alias("Rows"), F.min("LoadTimestamp").alias("first_ts")
    )
    nxt = per_batch.select(
        (F.col("LoadBatch") - 1).alias("LoadBatch"), F.col("first_ts").alias("next_first")
    )
    late = (
        extracts.join(F.broadcast(nxt), "LoadBatch")
        .filter(F.col("LoadTimestamp") > F.col("next_first"))
        .groupBy("LoadBatch")
        .agg(
            F.count(F.lit(1)).alias("LateRows"),
            F.max(F.unix_micros("LoadTimestamp") - F.unix_micros("next_first")).alias("max_delay_us"),
        )
    )
    return per_batch.join(late, "LoadBatch", "left").select(
        "LoadBatch",
        F.col("Rows").cast("bigint"),
        F.coalesce("LateRows", F.lit(0)).cast("bigint").alias("LateRows"),
        F.expr("max_delay_us div 3600000000").cast("bigint").alias("MaxDelayHours"),
    )


# DuckDB statements stating what the checks above return, over the raw
# ``opp_staging`` and ``load_batches`` tables; the tests compare each job with them.

DUPLICATE_KEYS_SQL = """
WITH per_id AS (
    SELECT LoadBatch, OpportunityID, COUNT(*) AS n_rows
    FROM opp_staging GROUP BY LoadBatch, OpportunityID HAVING COUNT(*) > 1
), distinct_per_id AS (
    SELECT LoadBatch, OpportunityID, COUNT(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM opp_staging) GROUP BY LoadBatch, OpportunityID
)
SELECT p.LoadBatch, p.OpportunityID, CAST(p.n_rows AS BIGINT) AS "Rows",
       CAST(d.n_distinct AS BIGINT) AS DistinctRows
FROM per_id p JOIN distinct_per_id d USING (LoadBatch, OpportunityID)
"""

COLUMN_VIOLATIONS_SQL = """
WITH cells AS (
    SELECT LoadBatch, 'OpportunityID' AS ColumnName, OpportunityID AS v, 20 AS width, TRUE AS required FROM opp_staging
    UNION ALL SELECT LoadBatch, 'ServiceLine', ServiceLine, 50, FALSE FROM opp_staging
    UNION ALL SELECT LoadBatch, 'ClientType', ClientType, 50, FALSE FROM opp_staging
    UNION ALL SELECT LoadBatch, 'Industry', Industry, 100, FALSE FROM opp_staging
    UNION ALL SELECT LoadBatch, 'NewVsExisting', NewVsExisting, 50, FALSE FROM opp_staging
    UNION ALL SELECT LoadBatch, 'LeadSource', LeadSource, 100, FALSE FROM opp_staging
)
SELECT LoadBatch, ColumnName,
       CAST(SUM(CASE WHEN required AND v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS NullCount,
       CAST(SUM(CASE WHEN length(v) > width THEN 1 ELSE 0 END) AS BIGINT) AS TooLong
FROM cells GROUP BY LoadBatch, ColumnName
"""

QUARANTINE_EXTRACTS_SQL = """
WITH all_rows AS (
    SELECT LoadBatch, COUNT(*) AS n FROM opp_staging GROUP BY LoadBatch
), per_id AS (
    SELECT LoadBatch, OpportunityID, COUNT(*) AS n
    FROM (SELECT DISTINCT * FROM opp_staging) GROUP BY LoadBatch, OpportunityID
), per_batch AS (
    SELECT LoadBatch, SUM(n) AS distinct_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated
    FROM per_id GROUP BY LoadBatch
)
SELECT b.LoadBatch,
       COALESCE(p.repeated, 0) = 0 AS Accepted,
       CASE WHEN COALESCE(p.repeated, 0) > 0 THEN 'duplicate key' END AS Reason,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS "Rows",
       CAST(COALESCE(p.distinct_rows, 0) AS BIGINT) AS DistinctRows,
       CAST(COALESCE(p.repeated, 0) AS BIGINT) AS RepeatedIds
FROM load_batches b
LEFT JOIN all_rows a USING (LoadBatch)
LEFT JOIN per_batch p USING (LoadBatch)
"""

LATE_ARRIVALS_SQL = """
WITH per_batch AS (
    SELECT LoadBatch, COUNT(*) AS n, MIN(LoadTimestamp) AS first_ts FROM opp_staging GROUP BY LoadBatch
), late AS (
    SELECT s.LoadBatch, COUNT(*) AS late_rows,
           MAX(epoch_us(s.LoadTimestamp) - epoch_us(nxt.first_ts)) AS delay_us
    FROM opp_staging s JOIN per_batch nxt ON nxt.LoadBatch = s.LoadBatch + 1
    WHERE s.LoadTimestamp > nxt.first_ts
    GROUP BY s.LoadBatch
)
SELECT p.LoadBatch, CAST(p.n AS BIGINT) AS "Rows", CAST(COALESCE(l.late_rows, 0) AS BIGINT) AS LateRows,
       CAST(l.delay_us // 3600000000 AS BIGINT) AS MaxDelayHours
FROM per_batch p LEFT JOIN late l USING (LoadBatch)
"""

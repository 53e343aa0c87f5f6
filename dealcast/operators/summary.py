"""Training summary: segment rows with readable names and labels for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.config import HIERARCHY, NAME_COLUMNS
from dealcast.operators.dimensions import decode_names
from dealcast.operators.fact import FACT_CTES
from dealcast.operators.segments import SEGMENT_CTES, WINDOW_CTES
from dealcast.schemas import FLAG_COLUMNS, TRAINING_SUMMARY


def segment_label() -> Column:
    """Status name then the five category names (``All`` where dropped), joined by ' | '."""
    return F.concat_ws(" | ", F.col("StatusName"), *[F.col(n) for n in NAME_COLUMNS])


def dropped_label() -> Column:
    """Dropped dimension names in hierarchy order joined by ', ', or ``None`` at level 0."""
    parts = [F.when(F.col(flag), F.lit(dim)) for flag, dim in zip(FLAG_COLUMNS, HIERARCHY)]
    return F.when(F.col("GranularityLevel") == 0, F.lit("None")).otherwise(F.concat_ws(", ", *parts))


def training_summary(segments: DataFrame, dims: DataFrame) -> DataFrame:
    """One labelled row per segment row."""
    named = decode_names(segments, dims)
    return named.select(
        "SegmentKey",
        "OutcomeName",
        "StatusName",
        "GranularityLevel",
        *NAME_COLUMNS,
        "OutcomeEstimate",
        "ObservationCount",
        F.col("GranularityLevel").cast("int").alias("CategoriesDropped"),
        *FLAG_COLUMNS,
        segment_label().alias("SegmentLabel"),
        dropped_label().alias("DroppedCategoriesLabel"),
    ).select(*[f.name for f in TRAINING_SUMMARY.fields])


# DuckDB statement of the training summary at the default parameters.
SUMMARY_CTES = """
named_segments AS (
  SELECT s.*, st.MemberName AS StatusName,
    CASE WHEN s.ServiceLineKey IS NULL THEN 'All' ELSE d1.MemberName END AS ServiceLineName,
    CASE WHEN s.ClientTypeKey IS NULL THEN 'All' ELSE d2.MemberName END AS ClientTypeName,
    CASE WHEN s.IndustryKey IS NULL THEN 'All' ELSE d3.MemberName END AS IndustryName,
    CASE WHEN s.NewVsExistingKey IS NULL THEN 'All' ELSE d4.MemberName END AS NewVsExistingName,
    CASE WHEN s.LeadSourceKey IS NULL THEN 'All' ELSE d5.MemberName END AS LeadSourceName
  FROM segments s
  LEFT JOIN dim_members st ON st.Dimension = 'Status' AND st.MemberKey = s.StatusKey
  LEFT JOIN dim_members d1 ON d1.Dimension = 'ServiceLine' AND d1.MemberKey = s.ServiceLineKey
  LEFT JOIN dim_members d2 ON d2.Dimension = 'ClientType' AND d2.MemberKey = s.ClientTypeKey
  LEFT JOIN dim_members d3 ON d3.Dimension = 'Industry' AND d3.MemberKey = s.IndustryKey
  LEFT JOIN dim_members d4 ON d4.Dimension = 'NewVsExisting' AND d4.MemberKey = s.NewVsExistingKey
  LEFT JOIN dim_members d5 ON d5.Dimension = 'LeadSource' AND d5.MemberKey = s.LeadSourceKey
),
summary AS (
  SELECT OutcomeName, StatusName, GranularityLevel, ServiceLineName, ClientTypeName, IndustryName,
    NewVsExistingName, LeadSourceName, OutcomeEstimate, ObservationCount,
    GranularityLevel AS CategoriesDropped,
    concat_ws(' | ', StatusName, ServiceLineName, ClientTypeName, IndustryName, NewVsExistingName, LeadSourceName)
      AS SegmentLabel,
    CASE WHEN GranularityLevel = 0 THEN 'None' ELSE concat_ws(', ',
      CASE WHEN Cat1Dropped THEN 'ServiceLine' END, CASE WHEN Cat2Dropped THEN 'ClientType' END,
      CASE WHEN Cat3Dropped THEN 'Industry' END, CASE WHEN Cat4Dropped THEN 'NewVsExisting' END,
      CASE WHEN Cat5Dropped THEN 'LeadSource' END) END AS DroppedCategoriesLabel
  FROM named_segments
)
"""

SEGMENTS_PREFIX = "WITH " + FACT_CTES.rstrip() + "," + WINDOW_CTES.rstrip() + "," + SEGMENT_CTES.rstrip() + ","

TRAINING_SUMMARY_SQL = SEGMENTS_PREFIX + SUMMARY_CTES + "SELECT * FROM summary"

TRAINING_COVERAGE_SQL = (
    SEGMENTS_PREFIX + SUMMARY_CTES
    + "SELECT CAST(count(*) AS BIGINT) AS SegmentRows, CAST(count(*) FILTER (CategoriesDropped > 0) AS BIGINT) "
    + "AS DroppedRows, avg(ObservationCount) AS MeanObservations, CAST(count(DISTINCT SegmentLabel) AS BIGINT) "
    + "AS DistinctLabels, CAST(count(DISTINCT SegmentLabel) FILTER (CategoriesDropped > 0) AS BIGINT) "
    + "AS DroppedLabels FROM summary"
)

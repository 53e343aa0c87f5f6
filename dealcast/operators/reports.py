"""Datasets behind the report pages: segments, backtest, jobs, monthly and actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.operators.fact import FACT_CTES
from dealcast.operators.measures import Filters, apply_filters, calibration_columns, slice_by
from dealcast.operators.summary import SEGMENTS_PREFIX, SUMMARY_CTES

SEGMENT_FILTERS = ("OutcomeName", "StatusName", "ServiceLineName")
JOB_FILTERS = ("StatusName", "ServiceLineName", "DatasetType")


def _only(filters: Filters | None, allowed: tuple[str, ...]) -> dict:
    filters = dict(filters or {})
    unknown = [k for k in filters if k not in allowed]
    if unknown:
        raise ValueError(f"unsupported filters {unknown}; allowed {allowed}")
    return filters


def report_segments(summary: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Segment explorer rows, sliced by outcome, status and service line (All is a value)."""
    rows = apply_filters(summary, _only(filters, SEGMENT_FILTERS))
    return rows.select(
        "SegmentLabel", "OutcomeName", "OutcomeEstimate", "ObservationCount", "GranularityLevel", "DroppedCategoriesLabel"
    )


def report_observations(summary: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Observation count per segment label; a label counts once per outcome row."""
    rows = apply_filters(summary, _only(filters, SEGMENT_FILTERS))
    return rows.groupBy("SegmentLabel").agg(F.sum("ObservationCount").cast("bigint").alias("Observations"))


def report_predicted_vs_actual(test_results: DataFrame, outcome: str = "WinPct") -> DataFrame:
    """Predicted and actual pairs of one backtested outcome."""
    return test_results.filter(F.col("OutcomeName") == outcome).select(
        "OpportunityID", "PredictedValue", "ActualValue", "SegmentLabel"
    )


def report_errors_by_segment(test_results: DataFrame) -> DataFrame:
    """RMSE, MAE and MAPE per segment label and outcome."""
    return test_results.groupBy("SegmentLabel", "OutcomeName").agg(
        F.sqrt(F.avg(F.col("SquaredError").cast("double"))).alias("RMSE"),
        F.avg(F.col("AbsoluteError").cast("double")).alias("MAE"),
        F.avg(F.abs(F.col("PercentageError")).cast("double")).alias("MAPE"),
        F.count(F.lit(1)).cast("bigint").alias("N"),
    )


def report_calibration(test_results: DataFrame, by: str = "ServiceLineName") -> DataFrame:
    """Expected against actual wins per service line or segment label of the backtest row."""
    if by not in ("ServiceLineName", "SegmentLabel"):
        raise ValueError("by must be ServiceLineName or SegmentLabel")
    rows = test_results.filter(F.col("OutcomeName") == "WinPct")
    return rows.groupBy(F.col(by).alias("GroupValue")).agg(*calibration_columns())


def calibration_by_level(backtest_rows: DataFrame) -> DataFrame:
    """Win calibration per level of the WinPct segment actually used."""
    rows = backtest_rows.filter(F.col("OutcomeName") == "WinPct")
    return rows.groupBy(F.col("OutcomeLevel").alias("GranularityLevel")).agg(*calibration_columns())


def job_names(jobs: DataFrame, named_fact: DataFrame) -> DataFrame:
    """Job results with the deal's status and service-line names from the fact."""
    names = named_fact.select("OpportunityID", "StatusName", "ServiceLineName")
    return jobs.join(names, "OpportunityID", "left")


def report_jobs(jobs: DataFrame, named_fact: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Per-job estimates with status and service-line names, sliced by those and dataset type."""
    rows = apply_filters(job_names(jobs, named_fact), _only(filters, JOB_FILTERS))
    return rows.select(
        "OpportunityID",
        "StatusName",
        "ServiceLineName",
        "DatasetType",
        "EstimatedWinPct",
        "EstimatedNetFees",
        "EstimatedMarginDollars",
        "EstimatedStartDate",
    )


def report_fees_by_service_line(jobs: DataFrame, named_fact: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Estimated fees and job count per service line of the scored jobs."""
    rows = apply_filters(job_names(jobs, named_fact), _only(filters, JOB_FILTERS))
    return rows.groupBy("ServiceLineName").agg(
        F.sum("EstimatedNetFees").cast("decimal(38,2)").alias("EstimatedNetFees"),
        F.count(F.lit(1)).cast("bigint").alias("Jobs"),
    )


def report_monthly(monthly: DataFrame, from_month: dt.date | None = None, to_month: dt.date | None = None) -> DataFrame:
    """Monthly rows with PeriodMonth between two month starts, inclusive."""
    rows = monthly
    if from_month is not None:
        rows = rows.filter(F.col("PeriodMonth") >= F.lit(from_month))
    if to_month is not None:
        rows = rows.filter(F.col("PeriodMonth") <= F.lit(to_month))
    return rows


ACTUALS_BY = ("StatusName", "ServiceLineName", "ClientTypeName", "IndustryName", "NewVsExistingName", "LeadSourceName")


def report_actuals(named_fact: DataFrame, by: str = "ServiceLineName") -> DataFrame:
    """Fact actuals by one name: fee and margin sums, mean margin % and mean durations."""
    if by not in ACTUALS_BY:
        raise ValueError(f"by must be one of {ACTUALS_BY}")
    return named_fact.groupBy(F.col(by).alias("GroupValue")).agg(
        F.count(F.lit(1)).cast("bigint").alias("Deals"),
        F.sum("NetFees").cast("decimal(38,2)").alias("Fees"),
        F.sum("MarginDollars").cast("decimal(38,2)").alias("MarginDollars"),
        F.avg(F.col("MarginPct").cast("double")).alias("MeanMarginPct"),
        F.avg(F.col("DaysSellToStart").cast("double")).alias("MeanDaysSellToStart"),
        F.avg(F.col("DaysStartTo50Pct").cast("double")).alias("MeanDaysStartTo50Pct"),
        F.avg(F.col("DaysStartTo100Pct").cast("double")).alias("MeanDaysStartTo100Pct"),
    )


def value_by_segment(jobs: DataFrame, summary: DataFrame) -> DataFrame:
    """Current pipeline value per label of the job's fee segment (NULL label when none)."""
    labels = summary.select("SegmentKey", "SegmentLabel").dropDuplicates(["SegmentKey"])
    current = jobs.filter(F.col("DatasetType") == "Current")
    rows = current.join(F.broadcast(labels), "SegmentKey", "left")
    return rows.groupBy("SegmentLabel").agg(
        F.count(F.lit(1)).cast("bigint").alias("Jobs"),
        F.sum("EstimatedNetFees").cast("decimal(38,2)").alias("Fees"),
        F.sum("EstimatedMarginDollars").cast("decimal(38,2)").alias("Margin"),
        F.sum(F.col("EstimatedNetFees") * F.col("EstimatedWinPct")).cast("decimal(38,6)").alias("WeightedFees"),
    )


def slice_rows(table: DataFrame, named_fact: DataFrame | None, filters: Filters | None, keyed: bool) -> DataFrame:
    """Row count per OpportunityID of a sliced output (one NULL-id row for unkeyed tables)."""
    if not keyed:
        return table.agg(F.count(F.lit(1)).cast("bigint").alias("RowCount")).select(
            F.lit(None).cast("string").alias("OpportunityID"), "RowCount"
        )
    rows = slice_by(table, named_fact, filters)
    return rows.groupBy("OpportunityID").agg(F.count(F.lit(1)).cast("bigint").alias("RowCount"))


# DuckDB statements of the report datasets at their default parameters, over
# the raw input tables, composed from the fact, model, scoring, summary and
# backtest statements; the tests compare each report with them.

_SUMMARY_PREFIX = SEGMENTS_PREFIX + SUMMARY_CTES

REPORT_SEGMENTS_SQL = _SUMMARY_PREFIX + """
SELECT SegmentLabel, OutcomeName, OutcomeEstimate, ObservationCount, GranularityLevel, DroppedCategoriesLabel
FROM summary
"""

REPORT_OBSERVATIONS_SQL = _SUMMARY_PREFIX + """
SELECT SegmentLabel, CAST(sum(ObservationCount) AS BIGINT) AS Observations FROM summary GROUP BY SegmentLabel
"""


REPORT_ACTUALS_SQL = "WITH " + FACT_CTES + """
SELECT d.MemberName AS GroupValue, CAST(count(*) AS BIGINT) AS Deals,
       CAST(sum(f.NetFees) AS DECIMAL(38,2)) AS Fees, CAST(sum(f.MarginDollars) AS DECIMAL(38,2)) AS MarginDollars,
       avg(CAST(f.MarginPct AS DOUBLE)) AS MeanMarginPct, avg(CAST(f.DaysSellToStart AS DOUBLE)) AS MeanDaysSellToStart,
       avg(CAST(f.DaysStartTo50Pct AS DOUBLE)) AS MeanDaysStartTo50Pct,
       avg(CAST(f.DaysStartTo100Pct AS DOUBLE)) AS MeanDaysStartTo100Pct
FROM fact f
LEFT JOIN (SELECT DISTINCT MemberKey, MemberName FROM dim_members WHERE Dimension = 'ServiceLine') d
  ON d.MemberKey = f.ServiceLineKey
GROUP BY d.MemberName
"""

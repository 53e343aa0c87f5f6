"""Report measures: named aggregates evaluated under slicers.

``filters`` maps a column to its allowed values. Dimension slicers (status
and category names) reach job and test results only through the fact: the
rows kept are those whose deal's fact row has an allowed name. A measure that
fixes a column itself replaces the caller's filter on that column, so that
filter is dropped before slicing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.config import NAME_COLUMNS
from dealcast.operators.dimensions import decode_names

Filters = Mapping[str, Sequence]
DIMENSION_FILTERS = ("StatusName",) + NAME_COLUMNS


def fact_names(fact: DataFrame, dims: DataFrame) -> DataFrame:
    """Fact rows with their status and category names (Unknown where unmatched)."""
    return decode_names(fact, dims)


def without(filters: Filters | None, *columns: str) -> dict:
    return {k: v for k, v in (filters or {}).items() if k not in columns}


def apply_filters(df: DataFrame, filters: Filters | None) -> DataFrame:
    """Keep rows whose columns take allowed values; names compare exactly."""
    for col, allowed in (filters or {}).items():
        df = df.filter(F.col(col).isin(list(allowed)))
    return df


def slice_by(df: DataFrame, named_fact: DataFrame | None, filters: Filters | None) -> DataFrame:
    """Apply slicers to a table keyed by OpportunityID.

    Dimension filters select fact rows, which then semi-join the table; other
    filters apply to the table's own columns.
    """
    filters = dict(filters or {})
    dim_filters = {k: v for k, v in filters.items() if k in DIMENSION_FILTERS}
    own = {k: v for k, v in filters.items() if k not in DIMENSION_FILTERS}
    if dim_filters and named_fact is not None:
        keep = apply_filters(named_fact, dim_filters).select("OpportunityID")
        df = df.join(keep, "OpportunityID", "left_semi")
    return apply_filters(df, own)


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def error_metrics(test_results: DataFrame, named_fact: DataFrame | None = None, filters: Filters | None = None) -> DataFrame:
    """SSE, MSE, RMSE, MAE, MAPE and bias of the backtest per outcome."""
    rows = slice_by(test_results, named_fact, filters)
    return rows.groupBy("OutcomeName").agg(
        F.sum("SquaredError").cast("decimal(38,6)").alias("SSE"),
        F.avg(F.col("SquaredError").cast("double")).alias("MSE"),
        F.sqrt(F.avg(F.col("SquaredError").cast("double"))).alias("RMSE"),
        F.avg(F.col("AbsoluteError").cast("double")).alias("MAE"),
        F.avg(F.abs(F.col("PercentageError")).cast("double")).alias("MAPE"),
        F.avg(F.col("Error").cast("double")).alias("Bias"),
        F.count(F.lit(1)).cast("bigint").alias("N"),
    )


def calibration_columns() -> list[Column]:
    n = F.count(F.lit(1))
    expected = F.sum("PredictedValue")
    actual = F.sum("ActualValue")
    return [
        expected.cast("decimal(38,6)").alias("ExpectedWins"),
        actual.cast("decimal(38,6)").alias("ActualWins"),
        _rate(expected, n).alias("PredictedRate"),
        _rate(actual, n).alias("ActualRate"),
        (_rate(expected, n) - _rate(actual, n)).alias("Gap"),
    ]


def win_rows(test_results: DataFrame, named_fact: DataFrame | None, filters: Filters | None) -> DataFrame:
    rows = slice_by(test_results, named_fact, without(filters, "OutcomeName"))
    return rows.filter(F.col("OutcomeName") == "WinPct")


def win_calibration(test_results: DataFrame, named_fact: DataFrame | None = None, filters: Filters | None = None) -> DataFrame:
    """Expected against actual wins: sums, rates and the gap between the rates."""
    return win_rows(test_results, named_fact, filters).agg(*calibration_columns())


def forecast_totals(monthly: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Totals of the monthly pipeline; only PeriodMonth filters reach this table."""
    rows = apply_filters(monthly, {k: v for k, v in (filters or {}).items() if k == "PeriodMonth"})
    fees = F.sum("EstimatedNetFees")
    margin = F.sum("EstimatedMarginDollars")
    return rows.agg(
        fees.cast("decimal(38,2)").alias("TotalFees"),
        margin.cast("decimal(38,2)").alias("TotalMargin"),
        F.sum("EstimatedJobCount").cast("bigint").alias("TotalJobs"),
        F.when(fees != 0, _rate(margin, fees)).alias("BlendedMarginPct"),
    )


def scored_job_value(jobs: DataFrame, named_fact: DataFrame | None = None, filters: Filters | None = None) -> DataFrame:
    """Current job count, fees and margin, probability-weighted fees and all jobs.

    A DatasetType filter is replaced for the three Current measures and
    intersected for the weighted fees, so a Test-only filter leaves it NULL.
    """
    sliced = slice_by(jobs, named_fact, filters)
    current_base = slice_by(jobs, named_fact, without(filters, "DatasetType"))
    is_current = F.col("DatasetType") == "Current"
    current = current_base.agg(
        F.count_if(is_current).cast("bigint").alias("CurrentJobs"),
        F.sum(F.when(is_current, F.col("EstimatedNetFees"))).cast("decimal(38,2)").alias("CurrentFees"),
        F.sum(F.when(is_current, F.col("EstimatedMarginDollars"))).cast("decimal(38,2)").alias("CurrentMargin"),
        F.lit(1).alias("_k"),
    )
    weighted = sliced.agg(
        F.sum(F.when(is_current, F.col("EstimatedNetFees") * F.col("EstimatedWinPct")))
        .cast("decimal(38,6)")
        .alias("WeightedFees"),
        F.count(F.lit(1)).cast("bigint").alias("AllJobs"),
        F.lit(1).alias("_k"),
    )
    return current.join(weighted, "_k").drop("_k")


def training_coverage(summary: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Segment rows, rows and labels with dropped categories, and mean observations."""
    rows = apply_filters(summary, filters)
    dropped_rows = apply_filters(summary, without(filters, "CategoriesDropped"))
    dropped = F.col("CategoriesDropped") > 0
    a = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("SegmentRows"),
        F.avg(F.col("ObservationCount").cast("double")).alias("MeanObservations"),
        F.count_distinct("SegmentLabel").cast("bigint").alias("DistinctLabels"),
        F.lit(1).alias("_k"),
    )
    b = dropped_rows.agg(
        F.count_if(dropped).cast("bigint").alias("DroppedRows"),
        F.count_distinct(F.when(dropped, F.col("SegmentLabel"))).cast("bigint").alias("DroppedLabels"),
        F.lit(1).alias("_k"),
    )
    return a.join(b, "_k").select("SegmentRows", "DroppedRows", "MeanObservations", "DistinctLabels", "DroppedLabels")


def _by_name(page: int, measured: DataFrame) -> DataFrame:
    """One row per measure column of ``measured``, with its name and value; null values keep their row."""
    outcome = F.col("OutcomeName") if "OutcomeName" in measured.columns else F.lit(None).cast("string")
    names = [c for c in measured.columns if c != "OutcomeName"]
    each = F.array(*[F.struct(F.lit(c).alias("Measure"), F.col(c).cast("double").alias("Value")) for c in names])
    return measured.select(F.lit(page).alias("Page"), outcome.alias("OutcomeName"), F.inline(each))


def page_measures(summary: DataFrame, test_results: DataFrame, jobs: DataFrame, monthly: DataFrame) -> DataFrame:
    """The measures of the training, backtest, jobs and monthly pages as names and values."""
    pages = [
        (1, training_coverage(summary)),
        (2, error_metrics(test_results)),
        (2, win_calibration(test_results)),
        (3, scored_job_value(jobs)),
        (4, forecast_totals(monthly)),
    ]
    return reduce(DataFrame.unionByName, [_by_name(page, measured) for page, measured in pages])

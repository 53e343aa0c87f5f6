"""Monthly pipeline: Current jobs rolled up by estimated start month.

The exact median uses Spark's ``percentile`` aggregate, which keeps a count
per distinct value and merges partial aggregates, so a large month costs
memory in proportion to its distinct day offsets, not to its jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.dimensions import dims_bounded


def _offset(date_col: str) -> Column:
    return F.datediff(F.col(date_col), F.col("PeriodMonth"))


def _median_date(offsets: Column) -> Column:
    # Interpolated median of day offsets, truncated toward zero, added to the 1st.
    return F.date_add(F.col("PeriodMonth"), offsets.cast("int"))


def current_starts(jobs: DataFrame) -> DataFrame:
    """Current jobs with an estimated start, tagged with their start month."""
    return jobs.filter((F.col("DatasetType") == "Current") & F.col("EstimatedStartDate").isNotNull()).withColumn(
        "PeriodMonth", F.trunc("EstimatedStartDate", "month")
    )


def monthly_forecast(jobs: DataFrame) -> DataFrame:
    """Job count, fee and margin sums, and median milestone dates per start month."""
    agg = current_starts(jobs).groupBy("PeriodMonth").agg(
        F.count(F.lit(1)).cast("bigint").alias("EstimatedJobCount"),
        F.sum("EstimatedNetFees").cast("decimal(18,2)").alias("EstimatedNetFees"),
        F.sum("EstimatedMarginDollars").cast("decimal(18,2)").alias("EstimatedMarginDollars"),
        F.percentile(_offset("EstimatedPct50Date"), F.lit(0.5)).alias("_m50"),
        F.percentile(_offset("EstimatedPct100Date"), F.lit(0.5)).alias("_m100"),
    )
    return agg.select(
        "PeriodMonth",
        "EstimatedJobCount",
        "EstimatedNetFees",
        "EstimatedMarginDollars",
        _median_date(F.col("_m50")).alias("MedianPct50Date"),
        _median_date(F.col("_m100")).alias("MedianPct100Date"),
    )


def approx_monthly_medians(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``monthly_forecast`` with approximate medians (bounded-memory sketches).

    ``percentile_approx`` returns a value whose rank is within 1/accuracy of
    the exact median's rank; counts and sums stay exact.
    """
    agg = current_starts(jobs).groupBy("PeriodMonth").agg(
        F.count(F.lit(1)).cast("bigint").alias("EstimatedJobCount"),
        F.sum("EstimatedNetFees").cast("decimal(18,2)").alias("EstimatedNetFees"),
        F.percentile_approx(_offset("EstimatedPct50Date"), 0.5, accuracy).alias("_m50"),
        F.percentile_approx(_offset("EstimatedPct100Date"), 0.5, accuracy).alias("_m100"),
    )
    return agg.select(
        "PeriodMonth",
        "EstimatedJobCount",
        "EstimatedNetFees",
        _median_date(F.col("_m50")).alias("MedianPct50Date"),
        _median_date(F.col("_m100")).alias("MedianPct100Date"),
    )


def pipeline_by_status_month(jobs: DataFrame, dims: DataFrame) -> DataFrame:
    """Current jobs (with ``StatusKey``) by status and start month: count, fees, margin and fees weighted by win chance.

    Deals without an estimated start, such as all open ones, form their status's row without a month.
    """
    names = dims.where("Dimension = 'Status'").select(F.col("MemberKey").alias("StatusKey"), F.col("MemberName").alias("StatusName"))
    totals = (
        jobs.where("DatasetType = 'Current'")
        .groupBy("StatusKey", F.trunc("EstimatedStartDate", "month").alias("PeriodMonth"))
        .agg(
            F.count("*").alias("Jobs"),
            F.sum("EstimatedNetFees").cast("decimal(38,2)").alias("Fees"),
            F.sum("EstimatedMarginDollars").cast("decimal(38,2)").alias("Margin"),
            F.sum(F.col("EstimatedNetFees") * F.col("EstimatedWinPct")).cast("decimal(38,8)").alias("WeightedFees"),
        )
    )
    return totals.join(dims_bounded(names, dims), "StatusKey").select("StatusName", "PeriodMonth", "Jobs", "Fees", "Margin", "WeightedFees")

"""Model evaluation across builds: rolling origins, threshold sweeps, drift, forecast checks.

Several builds are evaluated in one Spark job by giving every row a scenario
column (an origin extract, a threshold) and keeping it in every grouping and
join key. The fact rows are expanded once per origin they belong to, which is a
fixed factor (the number of extracts), never a cross join of data with data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.config import BACKTEST_OUTCOMES, DEFAULT_MIN_OBS, KEY_COLUMNS, BuildConfig
from dealcast.operators.backtest import backtest_from_matched, outcome_errors
from dealcast.operators.extracts import rows_of_accepted
from dealcast.operators.fact import build_fact, conformed_rows, derive_columns
from dealcast.operators.monthly import monthly_forecast
from dealcast.operators.scoring import (
    combination,
    drop_levels,
    eligibility,
    finest_matches,
    job_estimates,
    match_column,
    match_levels,
    matched_candidates,
    model_outcomes,
    with_matches,
)
from dealcast.operators.segments import FIT_SEGMENTS_SQL, fit_segments, scoring_candidates, training_set
from dealcast.schemas import FACT_COLUMNS

DEFAULT_THRESHOLDS = (5, 10, 20, 30, 50, 100)


def window_columns(as_of: Column) -> list[Column]:
    """The four window bounds for a per-row ``as_of`` date, as Spark expressions.

    E is the last day of the month before ``as_of``; ``add_months`` keeps the
    day number, capped at the month end.
    """
    e = F.last_day(F.add_months(as_of, -1))
    return [
        F.add_months(e, -24).alias("TrainingStart"),
        F.add_months(e, -7).alias("TrainingEnd"),
        F.add_months(e, -6).alias("TestStart"),
        F.add_months(e, -1).alias("TestEnd"),
    ]


def origin_calendar(batches: DataFrame) -> DataFrame:
    """One row per extract: its number as ``Origin`` and the windows of a build as of the day after it."""
    return batches.select(
        F.col("LoadBatch").alias("Origin"), *window_columns(F.date_add("ExtractDate", 1))
    )


def facts_per_origin(extracts: DataFrame, dims: DataFrame, batches: DataFrame) -> DataFrame:
    """The deals each origin trains on or tests, as they stood after its extract, one row per (Origin, deal).

    An accepted version of a deal from extract b is the deal's latest row for
    every origin from b up to (not including) its next accepted version. A version
    is repeated only for those of them whose windows hold its resolution date. The
    extract calendar has one row per extract and travels as one broadcast row.
    """
    nxt = F.lead("LoadBatch").over(Window.partitionBy("OpportunityID").orderBy("LoadBatch"))
    rows = conformed_rows(rows_of_accepted(extracts), dims).dropDuplicates(["OpportunityID", "LoadBatch"])
    versions = derive_columns(rows.withColumn("_next", nxt), keep=("LoadBatch", "_next"))
    calendar = origin_calendar(batches).agg(F.collect_list(F.struct("*")).alias("_origins"))

    def uses(origin: Column) -> Column:
        latest = (origin["Origin"] >= F.col("LoadBatch")) & (F.col("_next").isNull() | (origin["Origin"] < F.col("_next")))
        return latest & F.col("ResolutionDate").between(origin["TrainingStart"], origin["TestEnd"])

    return versions.join(F.broadcast(calendar)).select(F.inline(F.filter("_origins", uses)), *FACT_COLUMNS)


def _error_summary(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("N"),
        F.avg(F.col("AbsoluteError").cast("double")).alias("MAE"),
        F.sqrt(F.avg(F.col("SquaredError").cast("double"))).alias("RMSE"),
        F.avg(F.col("Error").cast("double")).alias("Bias"),
    )


def written(df: DataFrame, path: str | None) -> DataFrame:
    """``df`` written once as Parquet at ``path`` and read back, or ``df`` itself without a path.

    Used for intermediate tables that later joins read several times: the
    plans downstream scan the written table instead of recomputing it.
    """
    if path is None:
        return df
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rolling_origin_backtest(
    extracts: DataFrame,
    dims: DataFrame,
    batches: DataFrame,
    min_obs: int = DEFAULT_MIN_OBS,
    stage_root: str | None = None,
) -> DataFrame:
    """Backtest error per origin extract and outcome, every origin built independently.

    All origins are trained with one grouping-sets aggregate keyed by origin
    and scored with the same per-level equi-joins, the origin being part of
    every join key. With ``stage_root`` (a folder under the shared checkpoint
    folder) the per-origin fact and model are written there once and read back.
    """
    fact = facts_per_origin(extracts, dims, batches)
    fact = written(fact, None if stage_root is None else f"{stage_root.rstrip('/')}/fact")
    train = training_set(fact, None)
    origins = batches.select(F.col("LoadBatch").alias("Origin"))
    segments = fit_segments(train, dims, by=("Origin",), scenarios=origins)
    segments = written(segments, None if stage_root is None else f"{stage_root.rstrip('/')}/segments")
    count = batches.count()
    cfg = BuildConfig(min_obs=min_obs)
    matched = matched_candidates(fact, segments, dims, cfg, by=("Origin",), scenario_count=count)
    rows = backtest_from_matched(matched, dims, by=("Origin",))
    out = _error_summary(rows, ["Origin", "OutcomeName"])
    return out.select(F.col("Origin").alias("LoadBatch"), "OutcomeName", "N", "MAE", "RMSE", "Bias")


def min_obs_sweep(
    fact: DataFrame,
    dims: DataFrame,
    cfg: BuildConfig,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
    stage_root: str | None = None,
) -> DataFrame:
    """Backtest error, mean segment level and coverage for each threshold.

    The model is trained once. Only the combinations of status and keys, of which the
    dimension sizes allow few, are matched per threshold; each Test deal meets its
    combination's matches of all thresholds in one broadcast join. Coverage needs no
    deal of its own: it adds up how many deals of a combination need each estimate.
    """
    segments = written(fit_segments(training_set(fact, cfg.windows), dims), None if stage_root is None else f"{stage_root.rstrip('/')}/sweep")
    values = F.array(*[F.lit(int(t)) for t in thresholds])
    deals = scoring_candidates(fact, cfg.windows)
    outcomes = model_outcomes(cfg)
    levels = match_levels(
        deals.select("StatusKey", *KEY_COLUMNS).distinct().withColumn("MinObs", F.explode(values)),
        segments.withColumn("MinObs", F.explode(values)),
        dims, outcomes, F.col("MinObs"), cfg.global_fallback, ("MinObs",), len(thresholds),
    )
    matches = drop_levels(finest_matches(levels, outcomes), outcomes)
    described = matches.withColumn("GranularityLevel", F.col(match_column("NetFees")).getField("level"))
    test = with_matches(deals.where("DatasetType = 'Test'"), described, dims, scenario_count=len(thresholds))
    errors = outcome_errors(test, ["MinObs", "GranularityLevel"]).groupBy("MinObs", "OutcomeName").agg(
        F.count(F.lit(1)).cast("bigint").alias("N"),
        F.avg(F.col("AbsoluteError").cast("double")).alias("MAE"),
        F.sqrt(F.avg(F.col("SquaredError").cast("double"))).alias("RMSE"),
        F.avg(F.col("GranularityLevel").cast("double")).alias("MeanLevel"),
    )
    uncovered = _uncovered(deals, matches, dims, cfg)
    return errors.join(uncovered, ["MinObs", "OutcomeName"], "left").select(
        F.col("MinObs").cast("int").alias("MinObs"),
        "OutcomeName",
        "N",
        "MAE",
        "RMSE",
        "MeanLevel",
        F.coalesce("Uncovered", F.lit(0)).cast("bigint").alias("Uncovered"),
    )


def _uncovered(deals: DataFrame, matches: DataFrame, dims: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Per threshold and backtested outcome, eligible deals left without an estimate."""
    gates = eligibility(cfg)
    needed = deals.groupBy(combination(dims).alias("_combination")).agg(*[F.count_if(gates[o]).alias(f"_need_{o}") for o in BACKTEST_OUTCOMES])
    return needed.join(matches, "_combination").groupBy("MinObs").agg(
        F.array(
            *[
                F.struct(
                    F.lit(o).alias("OutcomeName"),
                    F.sum(F.when(F.col(match_column(o)).isNull(), F.col(f"_need_{o}"))).alias("Uncovered"),
                )
                for o in BACKTEST_OUTCOMES
            ]
        ).alias("u")
    ).select("MinObs", F.inline("u"))


def segment_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer match of two segment models on their segment identity.

    ``SegmentKey`` packs outcome, status and the five keys (NULL as 0), so it
    matches NULL keys to NULL keys; both models are bounded by the dimension
    sizes, so the join is small.
    """
    ident = ["OutcomeName", "StatusKey", "GranularityLevel", "ServiceLineKey", "ClientTypeKey",
             "IndustryKey", "NewVsExistingKey", "LeadSourceKey"]
    o = old.select("SegmentKey", *[F.col(c).alias(f"o_{c}") for c in ident],
                   F.col("OutcomeEstimate").alias("OldEstimate"), F.col("ObservationCount").alias("OldCount"))
    n = new.select("SegmentKey", *[F.col(c).alias(f"n_{c}") for c in ident],
                   F.col("OutcomeEstimate").alias("NewEstimate"), F.col("ObservationCount").alias("NewCount"))
    both = o.join(n, "SegmentKey", "full_outer")
    return both.select(
        *[F.coalesce(F.col(f"n_{c}"), F.col(f"o_{c}")).alias(c) for c in ident],
        "OldEstimate",
        "NewEstimate",
        "OldCount",
        "NewCount",
        (F.col("NewEstimate") - F.col("OldEstimate")).cast("decimal(18,6)").alias("Change"),
    )


def actual_starts(fact: DataFrame) -> DataFrame:
    """Deals that started, by start month: count and fee sum."""
    return (
        fact.filter(F.col("StartDate").isNotNull())
        .groupBy(F.trunc("StartDate", "month").alias("PeriodMonth"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("ActualJobs"),
            F.sum("NetFees").cast("decimal(38,2)").alias("ActualFees"),
        )
    )


def forecast_vs_actual(
    extracts: DataFrame,
    dims: DataFrame,
    extract_date: dt.date,
    origin: int,
    min_obs: int = DEFAULT_MIN_OBS,
    stage_root: str | None = None,
) -> DataFrame:
    """The monthly forecast made after extract ``origin`` against the starts seen by the latest extract.

    Only months after the origin extract's month are compared. With
    ``stage_root`` the fact as of the origin, which training and scoring both
    read, is written there once and read back.
    """
    cfg = BuildConfig(as_of=extract_date + dt.timedelta(days=1), min_obs=min_obs)
    past = written(build_fact(extracts, dims, origin), None if stage_root is None else f"{stage_root.rstrip('/')}/fact")
    segs = fit_segments(training_set(past, cfg.windows), dims)
    forecast = monthly_forecast(job_estimates(matched_candidates(past, segs, dims, cfg), cfg)).select(
        "PeriodMonth",
        F.col("EstimatedJobCount").alias("ForecastJobs"),
        F.col("EstimatedNetFees").cast("decimal(38,2)").alias("ForecastFees"),
    )
    actual = actual_starts(build_fact(extracts, dims))
    cutoff = F.trunc(F.lit(extract_date), "month")
    both = forecast.join(actual, "PeriodMonth", "full_outer").filter(F.col("PeriodMonth") > cutoff)
    return both.select(
        "PeriodMonth",
        "ForecastJobs",
        "ActualJobs",
        "ForecastFees",
        "ActualFees",
        (F.col("ForecastFees") - F.col("ActualFees")).cast("decimal(38,2)").alias("FeeError"),
    )


def approx_error_quantiles(test_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of absolute error per outcome, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group, so a large
    outcome never gathers its rows in one task; rank error is 1/accuracy.
    """
    q = F.percentile_approx(F.col("AbsoluteError").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = test_rows.groupBy("OutcomeName").agg(F.count(F.lit(1)).cast("bigint").alias("N"), q.alias("q"))
    return agg.select(
        "OutcomeName",
        "N",
        *[F.col("q").getItem(i).alias(name) for i, name in enumerate(("Q25", "Q50", "Q75", "Q90"))],
    )


# DuckDB statement of the segment drift between the default model (as of
# 2026-11-15: training 2024-10-31 to 2026-03-31) and the model as of 2026-05-15
# (training 2024-04-30 to 2025-09-30), both over the fact of all extracts.
_OLDER_FIT_SEGMENTS_SQL = FIT_SEGMENTS_SQL.replace(
    "DATE '2024-10-31' AND DATE '2026-03-31'", "DATE '2024-04-30' AND DATE '2025-09-30'"
)
SEGMENT_DRIFT_SQL = f"""
WITH old AS ({_OLDER_FIT_SEGMENTS_SQL}),
new AS ({FIT_SEGMENTS_SQL})
SELECT coalesce(n.OutcomeName, o.OutcomeName) AS OutcomeName, coalesce(n.StatusKey, o.StatusKey) AS StatusKey,
       coalesce(n.GranularityLevel, o.GranularityLevel) AS GranularityLevel,
       coalesce(n.ServiceLineKey, o.ServiceLineKey) AS ServiceLineKey,
       coalesce(n.ClientTypeKey, o.ClientTypeKey) AS ClientTypeKey,
       coalesce(n.IndustryKey, o.IndustryKey) AS IndustryKey,
       coalesce(n.NewVsExistingKey, o.NewVsExistingKey) AS NewVsExistingKey,
       coalesce(n.LeadSourceKey, o.LeadSourceKey) AS LeadSourceKey,
       o.OutcomeEstimate AS OldEstimate, n.OutcomeEstimate AS NewEstimate,
       o.ObservationCount AS OldCount, n.ObservationCount AS NewCount,
       CAST(n.OutcomeEstimate - o.OutcomeEstimate AS DECIMAL(18,6)) AS Change
FROM old o FULL OUTER JOIN new n
  ON o.OutcomeName = n.OutcomeName AND o.StatusKey = n.StatusKey AND o.GranularityLevel = n.GranularityLevel
 AND o.ServiceLineKey IS NOT DISTINCT FROM n.ServiceLineKey AND o.ClientTypeKey IS NOT DISTINCT FROM n.ClientTypeKey
 AND o.IndustryKey IS NOT DISTINCT FROM n.IndustryKey AND o.NewVsExistingKey IS NOT DISTINCT FROM n.NewVsExistingKey
 AND o.LeadSourceKey IS NOT DISTINCT FROM n.LeadSourceKey
"""

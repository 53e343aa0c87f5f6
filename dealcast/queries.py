"""Named jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the input tables as ``{root}/{name}.parquet``. Every job reads
the raw extracts (and the small reference tables) and derives everything
else with Spark, so its work grows with the extracts. Parameters default to
the standard build: as of 2026-11-15 with at least 30 observations per
segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.config import BuildConfig, DEFAULT_AS_OF, DEFAULT_MIN_OBS, NAME_COLUMNS
from dealcast.operators import analysis, bridge, drop_orders, lifecycle, measures, monthly, quality, reports, tables, trends
from dealcast.operators import extracts as ex
from dealcast.operators import backtest as bt
from dealcast.operators import dimensions as dimops
from dealcast.operators import fact as factops
from dealcast.operators import scoring
from dealcast.operators import segments as seg
from dealcast.operators.keys import ROW_KEYS, surrogate_keys
from dealcast.plans.stages import BuildStages, Inputs
from dealcast.schemas import FACT_COLUMNS, FLAG_COLUMNS
from dealcast.plans import build as buildplan
from dealcast.session import configure, ensure_shared_dir, scratch_path
from dealcast.sources import inputs as src

SEGMENT_COLUMNS = (
    "OutcomeName", "StatusKey", "GranularityLevel", "ServiceLineKey", "ClientTypeKey", "IndustryKey",
    "NewVsExistingKey", "LeadSourceKey", "OutcomeEstimate", "ObservationCount", *FLAG_COLUMNS,
)
SUMMARY_COLUMNS = (
    "OutcomeName", "StatusName", "GranularityLevel", *NAME_COLUMNS, "OutcomeEstimate", "ObservationCount",
    "CategoriesDropped", "SegmentLabel", "DroppedCategoriesLabel",
)
BACKTEST_COLUMNS = (
    "OpportunityID", "OutcomeName", "PredictedValue", "ActualValue", "Error", "AbsoluteError",
    "SquaredError", "PercentageError", "GranularityLevel", "StatusName", "SegmentLabel",
)


def stages(spark: SparkSession, root: str, materialize: bool = True, **cfg) -> BuildStages:
    """The stages of one build over the tables in ``root``.

    With ``materialize`` the fact and the segment model are written once to a
    fresh folder under the shared checkpoint folder when first used, for jobs
    that read them several times; everything else stays lazy.
    """
    configure(spark)
    stage_root = _build_root(spark, "stages") if materialize else None
    return BuildStages(Inputs.read(spark, root), BuildConfig(**cfg), stage_root)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as table ``name`` to a fresh folder under the shared folder, and its rows read back."""
    spark = df.sparkSession
    path = src.replace_table(df, f"{_build_root(spark, 'tables')}/{name}")
    return spark.read.schema(df.schema).parquet(path)


# Loading and the fact ------------------------------------------------------


def _stored_with_keys(df: DataFrame, name: str) -> DataFrame:
    """As ``_stored``, with each row's own key in the stored table only."""
    return _stored(surrogate_keys(_stored(df, f"{name}_unnumbered"), *ROW_KEYS[name]), name).select(*df.columns)


def load_staging(spark: SparkSession, root: str, batch: int = 1) -> DataFrame:
    """One CRM extract, typed as declared, text untouched.

    A session has one staging table: loading another extract replaces it.
    """
    configure(spark)
    rows = src.load_staging(spark, f"{root.rstrip('/')}/opp_staging.parquet", batch=batch)
    own = f"{ensure_shared_dir(spark)}/dealcast/tables-{spark.sparkContext.applicationId}"
    return spark.read.schema(rows.schema).parquet(src.replace_table(rows, f"{own}/opp_staging"))


def build_fact(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """The opportunity fact after replaying every accepted extract."""
    return _stored(stages(spark, root, materialize=False, **cfg).fact, "fact")


def conform_dimensions(spark: SparkSession, root: str, collation: str = "exact") -> DataFrame:
    """Every distinct raw category text with the key it conforms to.

    With the collation ``lenient``, case and trailing spaces don't matter.
    """
    if collation not in ("exact", "lenient"):
        raise ValueError("collation must be exact or lenient")
    s = stages(spark, root)
    return dimops.conform_report(s.inputs.extracts, s.dims, collation == "lenient")


def seed_dimensions(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """The stored dimensions after filling those without a row in ``existing``."""
    configure(spark)
    return _stored(dimops.seed_dimensions(src.dim_members(spark, root), existing), "dim_members")


def upsert_extract(spark: SparkSession, root: str, batch: int = 10, fact_root: str | None = None) -> DataFrame:
    """Outcome of merging extract ``batch`` into the fact of all earlier extracts.

    The fact before and after the merge is stored as ``through-{extract}`` under
    ``fact_root`` (default: a fresh folder); after a refused merge only the first exists.
    """
    s = stages(spark, root, through_batch=batch - 1)
    folder = fact_root or _build_root(spark, "facts")
    target = analysis.written(factops.build_fact(s.inputs.extracts, s.dims, batch - 1), f"{folder}/through-{batch - 1}")
    source = factops.extract_rows(s.inputs.extracts, batch)
    return factops.merge_extract(target, source, s.dims, f"{folder}/through-{batch}")


def deal_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned states of each deal across accepted extracts."""
    return factops.deal_change_history(stages(spark, root).inputs.extracts)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Deals moving between statuses from each accepted extract to the next."""
    s = stages(spark, root)
    return factops.status_transitions(s.inputs.extracts, s.dims)


# Extract checks ----------------------------------------------------------------


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ex.duplicate_keys(src.extracts(spark, root))


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ex.column_violations(src.extracts(spark, root))


def quarantine_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The decision on each extract; the rows of rejected ones are stored as ``rejected_rows``."""
    configure(spark)
    extracts = src.extracts(spark, root)
    counts = _stored(ex.extract_counts(extracts), "extract_counts")
    rejected = _stored(ex.rejected_rows(extracts), "rejected_rows")
    return _stored(ex.quarantine_extracts(rejected, src.load_batches(spark, root), counts), "quarantined_extracts")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ex.late_arrivals(src.extracts(spark, root))


# Training and scoring ------------------------------------------------------------


def training_set(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return stages(spark, root, materialize=False, **cfg).training.select(*FACT_COLUMNS)


def scoring_candidates(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return stages(spark, root, materialize=False, **cfg).candidates.select("OpportunityID", "StatusKey", "ResolutionDate", "DatasetType")


def fit_segments(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """The segment model; the stored table also has each segment's unique key."""
    return _stored(stages(spark, root, materialize=False, **cfg).segments, "segments").select(*SEGMENT_COLUMNS)


def score_jobs(spark: SparkSession, root: str, existing: DataFrame | None = None, **cfg) -> DataFrame:
    """The stored job results: new scores replace those of the same deals in ``existing``."""
    jobs = stages(spark, root, **cfg).jobs
    return _stored(jobs if existing is None else factops.upsert(existing, jobs), "job_results")


def rank_matches(spark: SparkSession, root: str, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return scoring.rank_matches(s.fact, s.segments, s.dims, s.cfg)


def monthly_forecast(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return _stored_with_keys(stages(spark, root, **cfg).monthly, "monthly")


def training_summary(spark: SparkSession, root: str, **cfg) -> DataFrame:
    summary = stages(spark, root, materialize=False, **cfg).summary
    return _stored_with_keys(summary.select("SegmentKey", *SUMMARY_COLUMNS), "training_summary").select(*SUMMARY_COLUMNS)


def backtest(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return _stored_with_keys(stages(spark, root, **cfg).test_results.select(*BACKTEST_COLUMNS), "test_results")


def segment_support(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Training observations behind each estimate of each scored deal."""
    s = stages(spark, root, **cfg)
    return scoring.segment_support(s.matched, s.cfg)


def pipeline_by_status_month(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Value of the current pipeline by status and start month."""
    s = stages(spark, root, **cfg)
    return monthly.pipeline_by_status_month(scoring.job_estimates(s.matched, s.cfg, keep=("StatusKey",)), s.dims)


def lifecycle_violations(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Deals whose dates or financials contradict each other."""
    s = stages(spark, root, materialize=False, **cfg)
    return lifecycle.lifecycle_violations(s.fact, s.cfg.windows)


# Options -----------------------------------------------------------------------


def contiguous_windows(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Job estimates with training and test windows of whole months and no gap between them."""
    return stages(spark, root, contiguous_windows=True, **cfg).jobs.select(
        "OpportunityID", "EstimatedWinPct", "EstimatedNetFees", "EstimatedMarginPct", "EstimatedStartDate", "DatasetType"
    )


def backtest_timing(spark: SparkSession, root: str, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return bt.backtest_timing(s.fact, s.segments, s.dims, s.cfg)


def global_fallback(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return stages(spark, root, global_fallback=True, **cfg).jobs.select(
        "OpportunityID", "EstimatedWinPct", "EstimatedNetFees", "EstimatedMarginPct", "EstimatedStartDate", "DatasetType"
    )


def estimate_sell_date(spark: SparkSession, root: str, **cfg) -> DataFrame:
    s = stages(spark, root, estimate_sell_date=True, **cfg)
    return scoring.sell_dates(s.matched, s.cfg)


def live_jobs_only(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return stages(spark, root, live_pipeline=True, **cfg).jobs.select(
        "OpportunityID", "DatasetType", "EstimatedNetFees", "EstimatedStartDate"
    )


def coverage_warnings(spark: SparkSession, root: str, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return scoring.coverage_from_matched(s.matched, s.cfg)


# Measures and report datasets --------------------------------------------------


def _named_fact(s: BuildStages) -> DataFrame:
    return measures.fact_names(s.fact, s.dims)


def error_metrics(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return measures.error_metrics(s.test_results, _named_fact(s), filters)


def win_calibration(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return measures.win_calibration(s.test_results, _named_fact(s), filters)


def forecast_totals(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    return measures.forecast_totals(stages(spark, root, **cfg).monthly, filters)


def scored_job_value(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return measures.scored_job_value(s.jobs, _named_fact(s), filters)


def training_coverage(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    return measures.training_coverage(stages(spark, root, materialize=False, **cfg).summary, filters)


def slice_by(spark: SparkSession, root: str, table: str = "job_results", filters=None, **cfg) -> DataFrame:
    """Rows per deal of one output kept by dimension slicers (default: Tax jobs)."""
    s = stages(spark, root, **cfg)
    filters = {"ServiceLineName": ["Tax"]} if filters is None else filters
    tables = {
        "fact": (s.fact, True),
        "job_results": (s.jobs, True),
        "test_results": (s.test_results, True),
        "summary": (s.summary, False),
        "monthly": (s.monthly, False),
    }
    df, keyed = tables[table]
    return reports.slice_rows(df, _named_fact(s), filters, keyed)


def report_segments(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    return reports.report_segments(stages(spark, root, materialize=False, **cfg).summary, filters)


def report_observations(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    return reports.report_observations(stages(spark, root, materialize=False, **cfg).summary, filters)


def report_predicted_vs_actual(spark: SparkSession, root: str, outcome: str = "NetFees", **cfg) -> DataFrame:
    return reports.report_predicted_vs_actual(stages(spark, root, **cfg).test_results, outcome)


def report_errors_by_segment(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return reports.report_errors_by_segment(stages(spark, root, **cfg).test_results)


def report_calibration(spark: SparkSession, root: str, by: str = "ServiceLineName", **cfg) -> DataFrame:
    return reports.report_calibration(stages(spark, root, **cfg).test_results, by)


def report_jobs(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return reports.report_jobs(s.jobs, _named_fact(s), filters)


def report_fees_by_service_line(spark: SparkSession, root: str, filters=None, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return reports.report_fees_by_service_line(s.jobs, _named_fact(s), filters)


def report_monthly(
    spark: SparkSession, root: str, from_month: dt.date | None = None, to_month: dt.date | None = None, **cfg
) -> DataFrame:
    return reports.report_monthly(stages(spark, root, **cfg).monthly, from_month, to_month)


def report_actuals(spark: SparkSession, root: str, by: str = "ServiceLineName", **cfg) -> DataFrame:
    return reports.report_actuals(_named_fact(stages(spark, root, materialize=False, **cfg)), by)


def calibration_by_level(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return reports.calibration_by_level(stages(spark, root, **cfg).backtest_rows)


def value_by_segment(spark: SparkSession, root: str, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return reports.value_by_segment(s.jobs, s.summary)


def approx_monthly_medians(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return monthly.approx_monthly_medians(stages(spark, root, **cfg).jobs)


def approx_error_quantiles(spark: SparkSession, root: str, **cfg) -> DataFrame:
    return analysis.approx_error_quantiles(stages(spark, root, **cfg).test_results)


# Integrity and the build log ------------------------------------------------------


def orphan_keys(spark: SparkSession, root: str, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return quality.orphan_keys(s.fact, s.dims, s.jobs, s.segments)


def latest_successful_run(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.latest_successful_run(src.build_log(spark, root))


def run_history(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.run_history(src.build_log(spark, root))


def table_counts(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Row counts of the six outputs of the default build."""
    s = stages(spark, root, **cfg)
    return quality.table_counts(
        {
            "fact": s.fact,
            "segments": s.segments,
            "job_results": s.jobs,
            "monthly": s.monthly,
            "training_summary": s.summary,
            "test_results": s.test_results,
        }
    )


# Evaluation across builds -----------------------------------------------------------


def rolling_origin_backtest(spark: SparkSession, root: str, min_obs: int = DEFAULT_MIN_OBS) -> DataFrame:
    s = stages(spark, root)
    return analysis.rolling_origin_backtest(
        s.inputs.extracts, s.dims, s.inputs.batches, min_obs, _build_root(spark, "rolling")
    )


def min_obs_sweep(spark: SparkSession, root: str, thresholds=analysis.DEFAULT_THRESHOLDS, **cfg) -> DataFrame:
    s = stages(spark, root, **cfg)
    return analysis.min_obs_sweep(s.fact, s.dims, s.cfg, thresholds, _build_root(spark, "sweep"))


def drop_order_search(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Backtest error for every order of dropping categories."""
    s = stages(spark, root, **cfg)
    return drop_orders.drop_order_search(s.fact, s.dims, s.cfg)


def win_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Win rate of every segment at each extract."""
    s = stages(spark, root)
    return trends.win_rate_trend(s.inputs.extracts, s.dims, s.inputs.batches)


def forecast_bridge(
    spark: SparkSession, root: str, from_batch: int = 16, to_batch: int = 17, min_obs: int = DEFAULT_MIN_OBS
) -> DataFrame:
    """Why the current pipeline's value changed from one extract to another."""
    configure(spark)
    dates = {r.LoadBatch: r.ExtractDate for r in src.load_batches(spark, root).where(F.col("LoadBatch").isin(from_batch, to_batch)).collect()}
    if missing := {from_batch, to_batch} - set(dates):
        raise ValueError(f"no extracts {sorted(missing)} in the calendar")
    inputs, folder = Inputs.read(spark, root), _build_root(spark, "snapshots")
    snapshots = factops.fact_snapshots(inputs.extracts, inputs.dims, (from_batch, to_batch))
    snapshots.write.partitionBy("ThroughBatch").parquet(f"{folder}/facts")
    stored = spark.read.schema(snapshots.schema).parquet(f"{folder}/facts")
    sides = []
    for b in (from_batch, to_batch):
        side = BuildStages(
            inputs, BuildConfig(through_batch=b, as_of=dates[b] + dt.timedelta(days=1), min_obs=min_obs), f"{folder}/side-{len(sides)}"
        )
        side.fact = stored.where(F.col("ThroughBatch") == b).select(*FACT_COLUMNS)
        sides.append(side)
    return bridge.forecast_bridge(*((s.fact, s.matched) for s in sides))


def segment_drift(
    spark: SparkSession, root: str, as_of_old: dt.date = dt.date(2026, 5, 15), as_of_new: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    s = stages(spark, root)
    old = seg.fit_segments(seg.training_set(s.fact, BuildConfig(as_of=as_of_old).windows), s.dims)
    new = seg.fit_segments(seg.training_set(s.fact, BuildConfig(as_of=as_of_new).windows), s.dims)
    return analysis.segment_drift(old, new)


def forecast_vs_actual(spark: SparkSession, root: str, origin: int = 12, min_obs: int = DEFAULT_MIN_OBS) -> DataFrame:
    s = stages(spark, root)
    row = s.inputs.batches.filter(F.col("LoadBatch") == F.lit(origin)).select("ExtractDate").first()
    if row is None:
        raise ValueError(f"no extract {origin} in the calendar")
    return analysis.forecast_vs_actual(
        s.inputs.extracts, s.dims, row["ExtractDate"], origin, min_obs, _build_root(spark, "forecast")
    )



# Builds, publishing and table upkeep --------------------------------------------------


def _build_root(spark: SparkSession, purpose: str) -> str:
    ensure_shared_dir(spark)
    return scratch_path(spark, purpose)


def run_build(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Run the whole build into a fresh build root; one row with its outcome."""
    s = stages(spark, root, **cfg)
    return buildplan.run_build(spark, s.inputs.extracts, s.dims, _build_root(spark, "build"), s.cfg, s.inputs.batches)


def refresh_report(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Build, publish, and report every headline measure from the published tables."""
    s = stages(spark, root, **cfg)
    build_root = _build_root(spark, "refresh")
    buildplan.run_build(spark, s.inputs.extracts, s.dims, build_root, s.cfg, s.inputs.batches, warn_uncovered=True)
    return buildplan.refresh_report(spark, build_root)


def restart_build(spark: SparkSession, root: str, stop_at: str = "jobs", **cfg) -> DataFrame:
    """Stop a build at ``stop_at``, start it again, and return the restarted run's row."""
    s = stages(spark, root, **cfg)
    build_root = _build_root(spark, "restart")
    try:
        buildplan.run_build(spark, s.inputs.extracts, s.dims, build_root, s.cfg, s.inputs.batches, stop_at=stop_at)
    except buildplan.StopBuild:
        pass
    out = buildplan.restart_build(spark, s.inputs.extracts, s.dims, build_root, s.cfg, s.inputs.batches)
    return out.drop("StatusMessage")


def publish_run(spark: SparkSession, root: str, **cfg) -> DataFrame:
    """Build, publish, and list the published outputs with their run key and row counts."""
    s = stages(spark, root, **cfg)
    build_root = _build_root(spark, "publish")
    buildplan.run_build(spark, s.inputs.extracts, s.dims, build_root, s.cfg, s.inputs.batches)
    return buildplan.published_tables(spark, build_root)


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the output tables twice in a fresh root: the second call creates nothing."""
    configure(spark)
    target = _build_root(spark, "tables")
    first = buildplan.create_output_tables(spark, target).withColumn("Call", F.lit(1))
    second = buildplan.create_output_tables(spark, target).withColumn("Call", F.lit(2))
    return first.unionByName(second)


def cluster_table(spark: SparkSession, root: str) -> DataFrame:
    """Job results laid out for readers: range-partitioned and sorted by dataset type and start date."""
    return tables.cluster_table(stages(spark, root).jobs, tables.CLUSTER_COLUMNS["job_results"])


# Streams -------------------------------------------------------------------------------

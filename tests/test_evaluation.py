"""Searches, trends and comparisons over several builds, against single builds with other means."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dealcast import queries as q
from dealcast.config import HIERARCHY, KEY_COLUMNS, BuildConfig
from dealcast.operators import analysis, drop_orders, lifecycle, scoring
from dealcast.plans import build
from dealcast.plans.stages import BuildStages, Inputs
from dealcast.schemas import FACT


@pytest.fixture(scope="module")
def default(spark, sf001) -> BuildStages:
    return q.stages(spark, sf001)


def test_every_drop_order_backtests_the_same_deals(spark, sf001):
    rows = q.drop_order_search(spark, sf001).collect()
    assert len({r.DropOrder for r in rows}) == 120
    for outcome in ("WinPct", "NetFees", "MarginPct"):
        own = [r for r in rows if r.OutcomeName == outcome]
        assert len(own) == 120 and len({r.N for r in own}) == 1
    assert len({r.MAE for r in rows if r.OutcomeName == "NetFees"}) > 1
    usual = {r.OutcomeName: r for r in rows if r.DropOrder == " > ".join(HIERARCHY)}
    for want in q.error_metrics(spark, sf001).collect():
        got = usual[want.OutcomeName]
        assert (got.N, got.MAE, got.RMSE, got.Bias) == (want.N, *(pytest.approx(v, rel=1e-9) for v in (want.MAE, want.RMSE, want.Bias)))


def test_a_swapped_order_equals_a_build_with_swapped_categories(spark, default):
    """Exchanging two categories' keys and taking the usual order is the same as taking the swapped order."""
    first, last = KEY_COLUMNS[0], KEY_COLUMNS[-1]
    keys = {"ServiceLine": "LeadSource", "LeadSource": "ServiceLine"}
    fact = default.fact.withColumns({first: F.col(last), last: F.col(first)})
    dims = default.dims.replace(keys, subset=["Dimension"])
    usual, swapped = " > ".join(HIERARCHY), " > ".join(keys.get(c, c) for c in HIERARCHY)
    want = drop_orders.drop_order_search(fact, dims, default.cfg).where(F.col("DropOrder") == usual).drop("DropOrder")
    got = drop_orders.drop_order_search(default.fact, default.dims, default.cfg).where(F.col("DropOrder") == swapped).drop("DropOrder")
    for a, b in zip(sorted(map(tuple, got.collect())), sorted(map(tuple, want.collect())), strict=True):
        assert a == (b[0], b[1], *(pytest.approx(v, rel=1e-9) for v in b[2:]))


@pytest.mark.parametrize("batch", [1, 9, 14])  # extract 9 repeats ids and is rejected
def test_the_trend_equals_single_builds(spark, sf001, default, batch):
    trend = q.win_rate_trend(spark, sf001).where(F.col("LoadBatch") == batch)
    day = default.inputs.batches.where(F.col("LoadBatch") == batch).first().ExtractDate
    single = BuildStages(default.inputs, BuildConfig(as_of=day + dt.timedelta(days=1), through_batch=batch))
    columns = ["GranularityLevel", *KEY_COLUMNS]
    want = single.segments.where("OutcomeName = 'WinPct'").select(*columns, "OutcomeEstimate", "ObservationCount").collect()
    got = trend.select(*columns, "WinRate", "ObservationCount").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == set(map(tuple, want))
    assert trend.where(F.col("ExtractDate") != day).count() == 0


def test_the_bridge_adds_up(spark, sf001, default):
    rows = q.forecast_bridge(spark, sf001).collect()
    assert {r.Cause for r in rows} <= {"New deal", "Entered", "Left", "Estimated", "Fees now known", "Actual fees"}
    totals = []
    for batch in (16, 17):
        day = default.inputs.batches.where(F.col("LoadBatch") == batch).first().ExtractDate
        jobs = q.stages(spark, sf001, through_batch=batch, as_of=day + dt.timedelta(days=1)).jobs
        totals.append(jobs.where("DatasetType = 'Current'").agg(F.sum("EstimatedNetFees")).first()[0])
    assert sum(r.OldFees for r in rows) == totals[0] and sum(r.NewFees for r in rows) == totals[1]
    assert sum(r.FeeChange for r in rows) == totals[1] - totals[0]


def test_lifecycle_rules(spark, default):
    """Made-up deals: each rule has one that breaks it, and the last ones break none."""
    day = dt.date
    deals = {
        "both": dict(SoldDate=day(2025, 5, 1), ClosedLostDate=day(2025, 5, 2), NetFees=D(1)),
        "skipped": dict(SoldDate=day(2025, 5, 1), Pct50CompleteDate=day(2025, 6, 1), NetFees=D(1)),
        "disorder": dict(CreatedDate=day(2025, 5, 3), SoldDate=day(2025, 5, 3), StartDate=day(2025, 5, 2), NetFees=D(1)),
        "far disorder": dict(CreatedDate=day(2025, 5, 3), StartDate=day(2025, 5, 2)),
        "no fees": dict(SoldDate=day(2025, 5, 1)),
        "margin early": dict(MarginPct=D("0.4")),
        "percent": dict(SoldDate=day(2025, 5, 1), StartDate=day(2025, 5, 1), Pct50CompleteDate=day(2025, 5, 1), Pct100CompleteDate=day(2025, 5, 1), NetFees=D(1), MarginPct=D(40)),
        "fine": dict(CreatedDate=day(2025, 5, 1), SoldDate=day(2025, 5, 1), NetFees=D(1)),
        "empty": {},
    }
    rows = [tuple((dict(OpportunityID=name) | own).get(f.name) for f in FACT.fields) for name, own in deals.items()]
    fact = spark.createDataFrame(rows, FACT).withColumn("ResolutionDate", F.col("SoldDate"))
    got = {(r.OpportunityID, r.Rule, r.InTraining) for r in lifecycle.lifecycle_violations(fact, default.cfg.windows).collect()}
    assert got == {
        ("both", "sold and lost", True),
        ("skipped", "milestone skipped", True),
        ("disorder", "dates out of order", True),
        ("far disorder", "dates out of order", False),
        ("far disorder", "milestone skipped", False),
        ("no fees", "fees", True),
        ("margin early", "margin", False),
        ("percent", "margin scale", True),
    }


def test_support_agrees_with_the_warnings(spark, sf001):
    support = q.segment_support(spark, sf001, min_obs=5)
    assert support.where("ObservationCount < 5").count() == 0
    thin = {r.OutcomeName: r.n for r in support.where("ObservationCount is null").groupBy("OutcomeName").agg(F.count("*").alias("n")).collect()}
    assert all(thin.get(r.OutcomeName, 0) == r.Uncovered for r in q.coverage_warnings(spark, sf001).collect() if r.Uncovered == 0)


def test_the_pipeline_by_status_adds_up(spark, sf001, default):
    rows = q.pipeline_by_status_month(spark, sf001).collect()
    value = q.scored_job_value(spark, sf001).first()
    total = lambda name, own=rows: sum(getattr(r, name) or 0 for r in own)
    assert (total("Jobs"), total("Fees"), total("Margin")) == (value.CurrentJobs, value.CurrentFees, value.CurrentMargin)
    for month in default.monthly.collect():
        own = [r for r in rows if r.PeriodMonth == month.PeriodMonth]
        assert total("Jobs", own) == month.EstimatedJobCount and total("Fees", own) == month.EstimatedNetFees
    assert {r.StatusName for r in rows if r.WeightedFees is not None} <= {"Open Opportunity"}


def test_contiguous_windows_leave_no_gap(spark, sf001, default):
    w = BuildConfig(as_of=dt.date(2026, 6, 15), contiguous_windows=True).windows
    assert (w.training_start, w.training_end, w.test_start, w.test_end) == (
        dt.date(2024, 6, 1), dt.date(2025, 10, 31), dt.date(2025, 11, 1), dt.date(2026, 4, 30),
    )
    w = BuildConfig(contiguous_windows=True).windows
    resolved = default.fact.where(F.col("ResolutionDate").between(w.training_start, w.test_end))
    current = q.contiguous_windows(spark, sf001).where("DatasetType = 'Current'")
    assert current.join(resolved, "OpportunityID", "left_semi").count() == 0


def test_the_report_comes_from_the_last_finished_run(spark, sf001, default, tmp_path):
    root, inputs = str(tmp_path), default.inputs
    run = lambda **options: build.run_build(spark, inputs.extracts, inputs.dims, root, BuildConfig(min_obs=5000), inputs.batches, **options).first()
    assert build.refresh_report(spark, root).count() == 0
    assert run(warn_uncovered=True).Status == "Warning"
    first = build.refresh_report(spark, root).collect()
    assert {r.RunStatus for r in first} == {"Warning"} and {r.Page for r in first} == {1, 2, 3, 4}
    jobs = {r.Measure: r.Value for r in first if r.Page == 3}
    assert jobs["AllJobs"] == build.read_published(spark, build.BuildStore(root), "job_results").count()

    broken = Inputs(inputs.extracts.drop("NetFees"), inputs.dims, inputs.batches)
    failed = build.run_build(spark, broken.extracts, broken.dims, root, BuildConfig(), broken.batches).first()
    assert failed.Status == "Error"
    key = lambda r: (r.Page, r.OutcomeName or "", r.Measure)
    assert sorted(build.refresh_report(spark, root).collect(), key=key) == sorted(first, key=key)

    with pytest.raises(build.StopBuild):
        run(stop_at="jobs")
    assert (tmp_path / "runs" / "run=1").exists() and (tmp_path / "runs" / "run=3").exists()
    assert run().Status == "Success"
    assert [p.name for p in (tmp_path / "runs").iterdir()] == ["run=4"]


def test_matches_are_found_once_per_combination_of_status_and_keys(default):
    outcomes = scoring.model_outcomes(default.cfg)
    deals = default.candidates.unionByName(default.candidates)
    matches = scoring.match_levels(deals, default.segments, default.dims, outcomes, default.cfg.min_obs)
    combinations = deals.select("StatusKey", *KEY_COLUMNS).distinct().count()
    assert matches.count() == combinations < default.candidates.count()
    assert scoring.with_matches(deals, matches, default.dims).count() == deals.count()


def test_the_sweep_keeps_no_copy_of_the_deals_in_memory(spark, default):
    default.dims.count()
    kept = len(spark.sparkContext._jsc.getPersistentRDDs())
    assert analysis.min_obs_sweep(default.fact, default.dims, default.cfg, (5, 30)).count() == 6
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == kept

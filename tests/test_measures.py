"""Measures and report data over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from dealcast import queries as q
from dealcast.operators import measures, reports

MAY, JUNE = dt.date(2026, 5, 1), dt.date(2026, 6, 1)


@pytest.fixture(scope="module")
def results(spark):
    """Three fee rows that miss by 10, -20 and 30, and two wins expected at 0.5 and 0.7, one of them lost."""
    rows = [("a", "NetFees", 110, 100, "X"), ("b", "NetFees", 80, 100, "X"), ("c", "NetFees", 30, 0, "Y"),
            ("a", "WinPct", D("0.5"), 1, "X"), ("b", "WinPct", D("0.7"), 0, "Y")]
    full = []
    for deal, outcome, predicted, actual, line in rows:
        miss = D(predicted) - D(actual)
        full.append((deal, outcome, D(predicted), D(actual), miss, abs(miss), miss * miss, miss / actual if actual else None, line, line))
    number = "decimal(18,6)"
    return spark.createDataFrame(
        full,
        f"OpportunityID string, OutcomeName string, PredictedValue {number}, ActualValue {number}, Error {number}, AbsoluteError {number}, "
        f"SquaredError decimal(38,6), PercentageError {number}, ServiceLineName string, SegmentLabel string",
    )


@pytest.fixture(scope="module")
def named_fact(spark):
    return spark.createDataFrame([("a", "Tax"), ("b", "Audit"), ("c", "Tax")], "OpportunityID string, ServiceLineName string")


def test_error_metrics(results, named_fact):
    got = {r.OutcomeName: r for r in measures.error_metrics(results).collect()}["NetFees"]
    assert (got.SSE, got.N) == (1400, 3)
    assert (got.MSE, got.RMSE, got.MAE, got.MAPE, got.Bias) == pytest.approx((1400 / 3, (1400 / 3) ** 0.5, 20, 0.15, 20 / 3))
    tax = measures.error_metrics(results, named_fact, {"ServiceLineName": ["Tax"], "OutcomeName": ["NetFees"]}).collect()
    assert [(r.OutcomeName, r.SSE, r.N, r.Bias) for r in tax] == [("NetFees", 1000, 2, 20)]


def test_win_calibration(results, named_fact):
    got = measures.win_calibration(results).first()
    assert (got.ExpectedWins, got.ActualWins) == (D("1.2"), 1)
    assert (got.PredictedRate, got.ActualRate, got.Gap) == pytest.approx((0.6, 0.5, 0.1))
    audit = measures.win_calibration(results, named_fact, {"ServiceLineName": ["Audit"]}).first()
    assert (audit.ExpectedWins, audit.ActualWins) == (D("0.7"), 0)


def test_errors_and_wins_by_segment(results):
    got = {(r.SegmentLabel, r.OutcomeName): r.asDict() for r in reports.report_errors_by_segment(results).collect()}
    assert got["X", "NetFees"]["RMSE"] == pytest.approx(250**0.5) and got["X", "NetFees"]["MAE"] == 15
    assert got["Y", "NetFees"]["MAPE"] is None
    wins = {r[0]: r for r in reports.report_calibration(results, "ServiceLineName").collect()}
    assert (wins["X"].ExpectedWins, wins["X"].ActualWins) == (D("0.5"), 1)


def test_forecast_totals(spark):
    monthly = spark.createDataFrame(
        [(MAY, 2, D(100), D(20)), (JUNE, 3, D(300), D(60))],
        "PeriodMonth date, EstimatedJobCount long, EstimatedNetFees decimal(18,2), EstimatedMarginDollars decimal(18,2)",
    )
    assert tuple(measures.forecast_totals(monthly).first()) == (400, 80, 5, 0.2)
    assert tuple(measures.forecast_totals(monthly, {"PeriodMonth": [JUNE]}).first()) == (300, 60, 3, 0.2)


def test_scored_job_value(spark, named_fact):
    jobs = spark.createDataFrame(
        [("a", "Current", D(100), D(40), D("0.5")), ("b", "Current", D(200), None, None), ("c", "Test", D(1000), D(1), D(1))],
        "OpportunityID string, DatasetType string, EstimatedNetFees decimal(18,2), EstimatedMarginDollars decimal(18,2), EstimatedWinPct decimal(10,6)",
    )
    names = ("CurrentJobs", "CurrentFees", "CurrentMargin", "WeightedFees", "AllJobs")
    value = lambda filters=None: tuple(measures.scored_job_value(jobs, named_fact, filters).select(*names).first())
    assert value() == (2, 300, 40, 50, 3)
    assert value({"ServiceLineName": ["Tax"]}) == (1, 100, 40, 50, 2)
    assert value({"DatasetType": ["Test"]}) == (2, 300, 40, None, 1)


def test_build_parameters_reach_the_jobs(spark, sf001):
    strict, loose = (q.training_coverage(spark, sf001, as_of=day).first() for day in (dt.date(2026, 11, 15), dt.date(2026, 2, 15)))
    assert strict != loose
    uncovered = [sum(r.Uncovered for r in q.coverage_warnings(spark, sf001, min_obs=n).collect()) for n in (5, 5000)]
    assert uncovered[0] < uncovered[1]


def test_a_second_load_replaces_the_staging_table(spark, sf001):
    q.load_staging(spark, sf001, batch=1)
    rows = q.load_staging(spark, sf001, batch=3)
    extracts = spark.read.parquet(f"{sf001}/opp_staging.parquet").where("LoadBatch = 3")
    assert rows.count() == extracts.count()
    assert {path.split("/opp_staging/")[0] for path in rows.inputFiles()} == {rows.inputFiles()[0].split("/opp_staging/")[0]}


def test_lenient_names_ignore_case_and_trailing_spaces(spark, sf001):
    exact, lenient = (q.conform_dimensions(spark, sf001, collation=c).where("IsUnknown").count() for c in ("exact", "lenient"))
    assert lenient < exact

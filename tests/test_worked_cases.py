"""A small pipeline of made-up deals whose results are worked out by hand.

Built as of 2026-11-15: deals resolved from 2024-10-31 to 2026-03-31 train the model, those from
2026-04-30 to 2026-09-30 test it. A segment needs two observations. The deals of "Web" average
150.005 in fees, 50 % margin, 10.5, 30.5 and 60 days; with the lost one of "Referral" all
three average 300.003333 and 40 %.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from dealcast import queries as q
from dealcast.config import BuildConfig
from dealcast.operators import analysis, quality, scoring
from dealcast.operators import backtest as bt
from dealcast.operators import extracts as ex
from dealcast.operators import fact as factops
from dealcast.plans.build import BuildStore, read_published, run_build
from dealcast.plans.stages import BuildStages, Inputs
from dealcast.schemas import DIM_MEMBERS, EXTRACTS, LOAD_BATCHES

MEMBERS = {
    "ServiceLine": ["Tax", "Unknown"],
    "ClientType": ["Public", "Unknown"],
    "Industry": ["Tech", "Unknown"],
    "NewVsExisting": ["New", "Unknown"],
    "LeadSource": ["Web", "Referral", "Unknown"],
    "Status": ["Open Opportunity", "Lost", "Sold/Not Started", "Started"],
}


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def deal(name, source, created=None, sold=None, lost=None, start=None, half=None, full=None, fees=None, margin=None,
         line="Tax", batch=1):
    numbers = (D(fees) if fees else None, D(margin) if margin else None)
    dates = map(day, (created, sold, lost, start, half, full))
    return (name, line, "Public", "Tech", "New", source, *dates, *numbers, dt.datetime(2026, 11, batch), batch)


WON = deal("won-1", "Web", "2024-12-31", "2025-01-10", None, "2025-01-20", "2025-02-19", "2025-03-21", "100.00", "0.4")
DEALS = [
    WON,
    WON,  # the same row twice counts once
    deal("won-2", "Web", "2025-01-17", "2025-02-01", None, "2025-02-12", "2025-03-15", "2025-04-13", "200.01", "0.6"),
    deal("lost", "Referral", lost="2025-03-01", fees="600.00", margin="0.200001"),
    deal("open", "Web", "2026-11-01"),
    deal("open-elsewhere", "Web", "2026-11-02", line="Moon travel"),
    deal("sold", "Referral", sold="2026-10-20", fees="50.00"),
    deal("started", "Web", sold="2026-10-01", lost="2026-10-02", start="2026-10-05"),
    deal("test-lost", "Web", lost="2026-05-10", fees="100.00", margin="0.4"),
    deal("test-won", "Web", sold="2026-05-01", start="2026-05-12", half="2026-06-11"),
    # An extract with two versions of one deal is rejected as a whole.
    deal("open", "Web", "2026-11-01", fees="1.00", batch=2),
    deal("open", "Web", "2026-11-01", fees="2.00", batch=2),
    deal("lost", "Referral", fees="3.00", batch=2),
]


@pytest.fixture(scope="module")
def inputs(spark) -> Inputs:
    members = [(d, key, name, None) for d, names in MEMBERS.items() for key, name in enumerate(names, 1)]
    calendar = [(b, dt.date(2026, 11, b), None, None) for b in (1, 2)]
    return Inputs(
        spark.createDataFrame(DEALS, EXTRACTS),
        spark.createDataFrame(members, DIM_MEMBERS),
        spark.createDataFrame(calendar, LOAD_BATCHES),
    )


def build(inputs: Inputs, **options) -> BuildStages:
    return BuildStages(inputs, BuildConfig(**({"min_obs": 2} | options)))


def by_name(df, *columns) -> dict:
    return {row[0]: tuple(row)[1:] for row in df.select(*columns).collect()}


def test_statuses(inputs):
    """A start decides before a sale, a sale before a loss."""
    assert by_name(build(inputs).fact, "OpportunityID", "StatusKey") == {
        "won-1": (4,), "won-2": (4,), "lost": (2,), "open": (1,), "open-elsewhere": (1,), "sold": (3,),
        "started": (4,), "test-lost": (2,), "test-won": (4,),
    }


def test_scores(inputs):
    """The finest segment with two observations decides; dollars come from unrounded fees and margin."""
    columns = ["WinPct", "NetFees", "MarginPct", "MarginDollars", "SellDate", "StartDate", "Pct50Date", "Pct100Date"]
    scores = by_name(build(inputs).jobs, "OpportunityID", *(f"Estimated{c}" for c in columns), "DatasetType")
    web = (D("150.01"), D("0.5"), D("75.00"), None)
    assert scores == {
        "open": (D(1), *web, None, None, None, "Current"),
        "open-elsewhere": (D("0.666667"), D("300.00"), D("0.4"), D("120.00"), None, None, None, None, "Current"),
        "sold": (None, D("50.00"), D("0.4"), D("20.00"), None, day("2026-10-30"), None, None, "Current"),
        "started": (None, *web, day("2026-10-05"), day("2026-11-04"), day("2026-12-04"), "Current"),
        "test-lost": (D(1), D("100.00"), D("0.4"), D("40.00"), None, None, None, None, "Test"),
        "test-won": (D(1), *web, day("2026-05-12"), day("2026-06-11"), day("2026-07-11"), "Test"),
    }


def test_monthly_pipeline(inputs):
    assert [tuple(r) for r in build(inputs).monthly.collect()] == [
        (day("2026-10-01"), 2, D("200.01"), D("95.00"), day("2026-11-04"), day("2026-12-04"))
    ]


def test_median_between_two_days(spark, inputs):
    """Offsets 34 and 37 days from the first of the month have their median at 35.5, cut to 35."""
    later = deal("started-later", "Web", sold="2026-10-01", start="2026-10-08")
    more = Inputs(inputs.extracts.unionByName(spark.createDataFrame([later], EXTRACTS)), inputs.dims, inputs.batches)
    assert by_name(build(more).monthly, "PeriodMonth", "MedianPct50Date") == {day("2026-10-01"): (day("2026-11-05"),)}


def test_backtest(inputs):
    columns = ["PredictedValue", "ActualValue", "Error", "SquaredError", "PercentageError", "GranularityLevel", "StatusName"]
    rows = build(inputs).test_results.select("OpportunityID", "OutcomeName", *columns).collect()
    assert {tuple(r) for r in rows} == {
        ("test-lost", "WinPct", D(1), D(0), D(1), D(1), None, 0, "Lost"),
        ("test-lost", "NetFees", D("150.005"), D(100), D("50.005"), D("2500.500025"), D("0.50005"), 0, "Lost"),
        ("test-lost", "MarginPct", D("0.5"), D("0.4"), D("0.1"), D("0.01"), D("0.25"), 0, "Lost"),
        ("test-won", "WinPct", D(1), D(1), D(0), D(0), D(0), 0, "Started"),
    }


def test_backtest_of_durations(inputs):
    s = build(inputs)
    rows = bt.backtest_timing(s.fact, s.segments, s.dims, s.cfg).collect()
    assert {tuple(r) for r in rows} == {
        ("test-won", "DaysSellToStart", D("10.5"), D(11), D("-0.5"), D("0.25"), D("-0.045455"), 0),
        ("test-won", "DaysStartTo50Pct", D("30.5"), D(30), D("0.5"), D("0.25"), D("0.016667"), 0),
    }


def test_sell_dates(inputs):
    """Won deals took 10 and 15 days from creation to sale; half days are cut."""
    s = build(inputs, estimate_sell_date=True)
    assert by_name(scoring.sell_dates(s.matched, s.cfg), "OpportunityID", "EstimatedSellDate", "GranularityLevel") == {
        "open": (day("2026-11-13"), 0), "open-elsewhere": (day("2026-11-14"), 5),
    }


def test_coverage(inputs):
    def coverage(min_obs):
        s = build(inputs, min_obs=min_obs)
        return by_name(scoring.coverage_from_matched(s.matched, s.cfg), "OutcomeName", "Eligible", "Uncovered", "RunStatus")

    eligible = {"WinPct": 4, "NetFees": 6, "MarginPct": 6, "DaysSellToStart": 1, "DaysStartTo50Pct": 2, "DaysStartTo100Pct": 2}
    lacking = eligible | {"NetFees": 4, "MarginPct": 5}
    assert coverage(2) == {name: (n, 0, "Success") for name, n in eligible.items()}
    assert coverage(4) == {name: (n, lacking[name], "Warning") for name, n in eligible.items()}


def test_orphans(inputs):
    s = build(inputs)
    assert quality.orphan_keys(s.fact, s.dims, s.jobs, s.segments).count() == 0
    fewer = s.dims.where("Dimension != 'Industry' or MemberKey != 1")
    orphans = quality.orphan_keys(s.fact, fewer, s.jobs, s.segments)
    assert [tuple(r)[1:] for r in orphans.collect()] == [("IndustryKey", 1, 9)]


def test_merge_into_the_stored_fact(spark, inputs, tmp_path):
    """A merge stores the fact a replay gives; a refused one stores nothing."""
    newer = [deal("open", "Web", "2026-11-01", lost="2026-11-02", batch=3), deal("new", "Web", batch=3)]
    rows = inputs.extracts.unionByName(spark.createDataFrame(newer, EXTRACTS))
    target = factops.build_fact(rows, inputs.dims, 2)
    merged = factops.merge_extract(target, factops.extract_rows(rows, 3), inputs.dims, f"{tmp_path}/merged")
    assert [tuple(r) for r in merged.collect()] == [("Success", 2, 1, 1, 10)]
    stored, replayed = spark.read.parquet(f"{tmp_path}/merged"), factops.build_fact(rows, inputs.dims)
    assert stored.count() == 10 and stored.exceptAll(replayed).count() == 0

    refused = factops.merge_extract(target, factops.extract_rows(rows, 2), inputs.dims, f"{tmp_path}/refused")
    assert [tuple(r) for r in refused.collect()] == [("Error", 0, 0, 0, 9)]
    assert not (tmp_path / "refused").exists()


def test_published_tables_stay_readable(spark, inputs, tmp_path):
    """After a failed run readers still get the tables of the last successful one."""
    cfg, store = BuildConfig(min_obs=2), BuildStore(str(tmp_path))
    assert run_build(spark, inputs.extracts, inputs.dims, store.root, cfg, inputs.batches).first()["Status"] == "Success"
    broken = inputs.extracts.withColumnRenamed("NetFees", "Fees")
    assert run_build(spark, broken, inputs.dims, store.root, cfg, inputs.batches).first()["Status"] == "Error"
    jobs = read_published(spark, store, "job_results")
    assert jobs.count() == 6 and {r["RunKey"] for r in jobs.select("RunKey").distinct().collect()} == {1}


def test_scores_replace_earlier_ones(spark, sf001):
    """Deals scored again get one row; deals scored only before keep theirs."""
    jobs = q.score_jobs(spark, sf001)
    before = jobs.limit(1).unionByName(jobs.limit(1).selectExpr("'gone' OpportunityID", "* except (OpportunityID)"))
    merged = q.score_jobs(spark, sf001, before)
    assert merged.count() == jobs.count() + 1
    assert merged.exceptAll(jobs).select("OpportunityID").collect() == [("gone",)]


def test_filled_dimensions_stay(spark, sf001, inputs):
    """A dimension with a stored row gets nothing added."""
    stored = inputs.dims.where("Dimension = 'Industry' and MemberKey = 1")
    rows = q.seed_dimensions(spark, sf001, stored)
    assert [r["MemberName"] for r in rows.where("Dimension = 'Industry'").collect()] == ["Tech"]
    assert rows.select("Dimension").distinct().count() == 6


def errors(s: BuildStages) -> dict:
    return {r[0]: tuple(r)[1:] for r in analysis._error_summary(s.test_results, ["OutcomeName"]).collect()}


def test_rolling_origins_equal_single_builds(spark, sf001):
    rolling = q.rolling_origin_backtest(spark, sf001, min_obs=5).collect()
    accepted = {r["LoadBatch"] for r in ex.accepted_batches(q.stages(spark, sf001).inputs.extracts).collect()}
    calendar = {r["LoadBatch"]: r["ExtractDate"] for r in q.stages(spark, sf001).inputs.batches.collect()}
    for origin in (max(calendar), min(set(calendar) - accepted, default=min(calendar))):
        single = q.stages(spark, sf001, min_obs=5, through_batch=origin, as_of=calendar[origin] + dt.timedelta(days=1))
        got = {r["OutcomeName"]: tuple(r)[2:] for r in rolling if r["LoadBatch"] == origin}
        want = errors(single)
        assert got.keys() == want.keys()
        for name in want:
            assert got[name] == pytest.approx(want[name])


def test_threshold_sweep_equals_single_builds(spark, sf001):
    sweep = q.min_obs_sweep(spark, sf001, thresholds=(5, 30)).collect()
    for threshold in (5, 30):
        want = errors(q.stages(spark, sf001, min_obs=threshold))
        got = {r["OutcomeName"]: (r["N"], r["MAE"], r["RMSE"]) for r in sweep if r["MinObs"] == threshold and r["N"]}
        assert got.keys() == want.keys()
        for name in want:
            assert got[name] == pytest.approx(want[name][:3])

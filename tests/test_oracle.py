"""Each job against an independent DuckDB statement over the same input tables.

The statements compute means on integer millionths, so they check the decimal
rounding independently.
"""

from __future__ import annotations

import pytest

from dealcast_compare import assert_same, sf_dir
from dealcast import queries as q
from dealcast.operators import (
    analysis,
    dimensions,
    extracts,
    fact,
    quality,
    reports,
    segments,
    summary,
)
from dealcast.sources import inputs

STATEMENTS = {
    "build_fact": fact.BUILD_FACT_SQL,
    "training_set": segments.TRAINING_SET_SQL,
    "scoring_candidates": segments.SCORING_CANDIDATES_SQL,
    "fit_segments": segments.FIT_SEGMENTS_SQL,
    "training_summary": summary.TRAINING_SUMMARY_SQL,
    "training_coverage": summary.TRAINING_COVERAGE_SQL,
    "conform_dimensions": dimensions.CONFORM_DIMENSIONS_SQL,
    "duplicate_keys": extracts.DUPLICATE_KEYS_SQL,
    "column_violations": extracts.COLUMN_VIOLATIONS_SQL,
    "quarantine_extracts": extracts.QUARANTINE_EXTRACTS_SQL,
    "late_arrivals": extracts.LATE_ARRIVALS_SQL,
    "latest_successful_run": quality.LATEST_SUCCESSFUL_RUN_SQL,
    "run_history": quality.RUN_HISTORY_SQL,
    "report_segments": reports.REPORT_SEGMENTS_SQL,
    "report_observations": reports.REPORT_OBSERVATIONS_SQL,
    "report_actuals": reports.REPORT_ACTUALS_SQL,
    "deal_change_history": fact.DEAL_CHANGE_HISTORY_SQL,
    "upsert_extract": fact.UPSERT_EXTRACT_SQL,
    "status_transitions": fact.STATUS_TRANSITIONS_SQL,
    "segment_drift": analysis.SEGMENT_DRIFT_SQL,
    "seed_dimensions": dimensions.SEED_DIMENSIONS_SQL,
    "load_staging": inputs.LOAD_STAGING_SQL,
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, name, folder):
    root = sf_dir(folder)
    assert_same(getattr(q, name)(spark, root), root, STATEMENTS[name])

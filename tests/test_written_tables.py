"""Jobs that keep their result as a table return the rows of that table."""

from __future__ import annotations

import pytest

from dealcast import queries as q

JOBS = [q.load_staging, q.build_fact, q.fit_segments, q.monthly_forecast, q.quarantine_extracts, q.seed_dimensions]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_rows_come_from_the_stored_table(spark, sf001, job):
    result = job(spark, sf001)
    files = result.inputFiles()
    assert files and all("/dealcast/tables-" in file for file in files)

"""Check that every job handles empty input tables."""

from __future__ import annotations

import pytest

from streetbook.jobs import JOBS
from tests.support import run_ahead, write_tables

EMPTY_INPUT_ROW_COUNTS = {"profile_raw_columns": 25, "approx_distinct_coverage": 1}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    with run_ahead(
        request, lambda name: JOBS[name](spark, data_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", JOBS)
def test_job_runs_on_empty_tables(outcomes, case):
    assert len(outcomes[case].result()) == EMPTY_INPUT_ROW_COUNTS.get(case, 0)

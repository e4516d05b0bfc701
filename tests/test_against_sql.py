"""Check that each job with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

from itertools import product

import pytest

from streetbook.jobs import JOBS
from streetbook.sql import load_sql_statements
from tests.support import MANY_PARTITIONS_CONF, assert_same_rows, run_ahead, run_sql

STATEMENTS = {name: sql for name, sql in load_sql_statements().items() if name in JOBS}
# Overrides for jobs that return no rows at sf0.01, where the comparison would be meaningless.
SCALE_FACTORS = {"overlapping_stretches": "sf0.1"}
# Floating-point columns whose last digits depend on summation order.
FLOAT_SUM_COLUMNS = {"publish_sector_crosswalk": "share"}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, odd_data):
    many_partitions_session = spark.newSession()
    for key, value in MANY_PARTITIONS_CONF.items():
        many_partitions_session.conf.set(key, value)

    def run_job_and_sql(case: tuple[str, str]):
        name, dataset = case
        sample_dir = str(data_root / SCALE_FACTORS.get(name, "sf0.01"))
        session, data_dir = (
            (spark, sample_dir)
            if dataset == "sample"
            else (many_partitions_session, odd_data)
        )
        return JOBS[name](session, data_dir).toArrow(), run_sql(
            STATEMENTS[name], data_dir
        )

    with run_ahead(request, run_job_and_sql) as futures:
        yield futures


@pytest.mark.parametrize(
    "case", list(product(STATEMENTS, ["sample", "odd"])), ids="-".join
)
def test_job_matches_reference_sql(outcomes, case):
    result, expected = outcomes[case].result()
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    if float_col := FLOAT_SUM_COLUMNS.get(case[0]):
        sort_keys = [(name, "ascending") for name in result.column_names]
        result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
        assert result[float_col].to_numpy() == pytest.approx(
            expected[float_col].to_numpy(), rel=1e-12
        )
        result, expected = result.drop_columns(float_col), expected.drop_columns(
            float_col
        )
    assert_same_rows(result, expected)

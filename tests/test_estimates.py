"""Check that approximate aggregations and sampling jobs stay within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean

import pytest

from streetbook.plans.addresses.requests import frequent_requested_codes
from streetbook.plans.coverage.estimates import (
    approx_distinct_coverage,
    approx_neighbourhood_sizes,
)
from streetbook.plans.quality.sample import sample_streets_for_audit, stratified_sample
from streetbook.sql import load_sql_statements
from tests.support import assert_same_rows, to_multiset, create_df, run_sql

SQL = load_sql_statements()


@pytest.fixture(params=["sf0.1", "odd rows"])
def data(request, data_root, odd_data) -> str:
    return odd_data if request.param == "odd rows" else str(data_root / request.param)


def test_distinct_counts_are_within_five_percent(spark, data):
    exact_sql = f"""
        SELECT if(grouping(uf) = 1, 'total', 'state'), uf, count(*), count(DISTINCT nullif(cep, 0)),
               count(DISTINCT logradouro), count(DISTINCT cod_bairro)
        FROM ({SQL["typed_streets"]}) GROUP BY ROLLUP (uf)
    """
    exact_counts = {row[:3]: row[3:] for row in to_multiset(run_sql(exact_sql, data))}
    estimates = approx_distinct_coverage(spark, data).collect()
    assert_same_rows([row[:3] for row in estimates], list(exact_counts))
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_percentile_rank_error_is_within_one_percent(spark, data):
    exact_sql = f"""
        SELECT uf, count(*) FROM ({SQL["clean_streets"]})
        WHERE uf IS NOT NULL AND cod_bairro IS NOT NULL GROUP BY uf, cod_bairro
    """
    sizes_by_state = defaultdict(list)
    for uf, size in sorted(to_multiset(run_sql(exact_sql, data)).elements()):
        sizes_by_state[uf].append(size)

    estimates = approx_neighbourhood_sizes(spark, data).collect()
    assert sorted(row.uf for row in estimates) == list(sizes_by_state)
    for row in estimates:
        sizes, n = sizes_by_state[row.uf], len(sizes_by_state[row.uf])
        assert (row.n_neighbourhoods, row.max_size) == (n, sizes[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in [
                value
                for rank, value in enumerate(sizes, 1)
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]


def test_finds_all_frequent_codes_with_exact_counts(spark, data):
    counts = Counter(
        run_sql(SQL["normalize_addresses"], data)["cep"].drop_null().to_pylist()
    )
    frequent_codes = dict(frequent_requested_codes(spark, data).collect())
    assert frequent_codes
    assert frequent_codes == {
        cep: n for cep, n in counts.items() if n >= 0.0015 * counts.total()
    }


def test_sample_has_expected_size_and_is_unbiased_per_stratum(spark, data):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in to_multiset(run_sql(SQL["build_postal_table"], data)):
        strata[row[-1]].append(row)
    for row in sample_streets_for_audit(spark, data).collect():
        assert row.stratum_rows == len(strata[row.uf])
        samples[row.uf].append(row[:-1])

    for uf, rows in strata.items():
        assert (
            len(set(samples[uf]) & set(rows)) == len(samples[uf]) == min(100, len(rows))
        )
        sorted_rows = sorted(
            rows, key=lambda row: [(value is None, value) for value in row]
        )
        rank_by_row = {row: rank for rank, row in enumerate(sorted_rows, 1)}
        if len(rows) > 100:
            assert (
                0.35
                <= mean(rank_by_row[row] for row in samples[uf]) / len(rows)
                <= 0.65
            )


def test_sample_depends_on_seed_not_row_order(spark, many_partitions):
    rows = [(n % 2, n) for n in range(200)]

    def draw_sample(rows: list[tuple], seed: int) -> Counter:
        return to_multiset(
            stratified_sample(create_df(spark, "g int, n int", rows), "g", 10, seed)
        )

    assert (
        draw_sample(rows, seed=1)
        == draw_sample(rows[::-1] + rows[:50], seed=1)
        != draw_sample(rows, seed=2)
    )

"""Test that the autocomplete index is ranked without shuffling a row per word prefix."""

from __future__ import annotations

import pytest

from streetbook.plans.addresses.requests import (
    build_normalized_postal_rows,
    normalize_addresses,
)
from streetbook.plans.addresses.suggestions import build_street_suggestions
from streetbook.sources.tables import read_release
from streetbook.sql import load_sql_statements
from tests.support import assert_same_rows, create_df, run_sql, measure_shuffle

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_word_prefixes_are_not_shuffled(spark):
    schema = "uf string, locality string, street string"
    rows = [("sp", f"vila {n % 7}", f"{n}abcdefghijklmnopqrs") for n in range(100, 400)]
    addresses_df = create_df(spark, f"{schema}, request_id bigint", [(*rows[0], 1)])
    index_df, n_shuffled = measure_shuffle(
        lambda: build_street_suggestions(
            addresses_df, create_df(spark, schema, rows), 5
        )
    )
    assert index_df.count() == 20 * len(rows)
    assert n_shuffled < 3 * len(rows)


def test_large_locality_suggestions_match_reference_sql(spark, odd_data):
    normalized_df = build_normalized_postal_rows(*read_release(spark, odd_data))
    index_df = build_street_suggestions(
        normalize_addresses(spark, odd_data), normalized_df, 5, local_limit=3
    )
    assert_same_rows(
        index_df, run_sql(load_sql_statements()["publish_street_suggestions"], odd_data)
    )

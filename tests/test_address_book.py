"""Test that address cleansing does not shuffle locality names at every step."""

from __future__ import annotations

from streetbook.plans.addresses.address_book import cleansed_addresses
from streetbook.sources.tables import read_release, read_table
from tests.support import assert_same_rows, measure_shuffle, write_tables


def test_locality_name_shuffle_size_is_bounded_per_street(
    spark, tmp_path, many_partitions
):
    # Use a synthetic name long enough to dominate the row size.
    locality_name = "x" * 2000
    codes = [str(n) for n in range(1_001_000, 1_001_300)]
    street_fields = {"ufe_sg": "SP", "loc_nu": "1", "bai_nu_ini": "10", "tlo_tx": "Rua"}
    request_fields = {
        "typed_uf": "SP",
        "typed_locality": locality_name,
        "typed_street": "Rua 1001007",
    }
    data_dir = write_tables(
        tmp_path,
        streets=[
            {"log_nu": code, "log_no": code, "cep": code, **street_fields}
            for code in codes
        ],
        localities=[{"loc_nu": "1", "loc_no": locality_name}],
        neighbourhoods=[{"bai_nu": "10", "bai_no": "Centro"}],
        address_requests=[{"request_id": 1, **request_fields}],
    )
    tables = read_table(spark, data_dir, "address_requests"), *read_release(
        spark, data_dir
    )
    cleansed_df, shuffle_bytes = measure_shuffle(
        lambda: cleansed_addresses(*tables), "dataSize"
    )
    assert_same_rows(cleansed_df, [(1, "found", 1_001_007, "rua 1001007", None, 1)])
    assert shuffle_bytes < 4 * len(locality_name) * len(codes)

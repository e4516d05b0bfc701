"""Tests for address line parsing and address verification with skewed postal codes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streetbook.plans.addresses.by_code import address_agreement
from streetbook.plans.addresses.lines import parse_address_lines, split_lines
from streetbook.plans.addresses.requests import (
    build_normalized_postal_rows,
    normalize_requests,
)
from streetbook.sources.tables import read_release, read_table
from streetbook.sql import load_sql_statements
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    run_sql,
    read_table_rows,
)

NAMES = [
    ("rua das flores", "centro", "sao teste", "sp"),
    ("rodovia br 101", "jardim 2", "vila alta", "rj"),
    ("avenida vila alta", None, "alta", "al"),
]
FLORES_ADDRESS = ("rua das flores", 12, "centro", "sao teste", "sp", None)
EMPTY_ADDRESS = (None,) * 7

# Synthetic lines mapped to the expected (code, street, number, neighbourhood, locality, state, remark).
ADDRESS_LINE_CASES = {
    "Rua das Flores, 12 - Centro, São Teste/SP 01.001-000": (1001000, *FLORES_ADDRESS),
    "RUA DAS FLORES nº 12 CENTRO SAO TESTE SP CEP: 0１001000": (
        1001000,
        *FLORES_ADDRESS,
    ),
    "01001-000 São Teste-SP, Rua das Flores 12 Centro": (1001000, *FLORES_ADDRESS),
    "Rodovia BR-101, 7 Jardim 2 Vila Alta": (
        (None, "rodovia br 101", 7, "jardim 2", "vila alta", None, None)
    ),
    "Rodovia BR-101 s/n\nVila Alta - RJ": (
        (None, "rodovia br 101", None, None, "vila alta", "rj", None)
    ),
    "Avenida Vila Alta Centro São Teste SP": (
        (None, "avenida vila alta", None, "centro", "sao teste", "sp", None)
    ),
    "Al. Nova, 3 - Centro, São Tetse/SP": (
        None,
        "al nova",
        3,
        "centro",
        "sao tetse",
        "sp",
        None,
    ),
    "Beco Sem Nome 4 Fora Alta XX": (
        None,
        "beco sem nome",
        4,
        "fora",
        "alta",
        "xx",
        None,
    ),
    "Rua das Flores 12 Centro São Teste SP"
    + " e depois" * 2000: ((None, *FLORES_ADDRESS[:-1], " ".join(["e depois"] * 2000))),
    "10907247 manitrí-, Rua das Flores 1278": (
        (10907247, "rua das flores", 1278, None, "manitri", None, None)
    ),
    "Vila Nova-XX, Beco Sem Nome 4": (
        None,
        "beco sem nome",
        4,
        None,
        "vila nova",
        "xx",
        None,
    ),
    "Beco Sem Nome - Fora do Mapa, Vila Nova/SP": (
        (None, "beco sem nome", None, "fora do mapa", "vila nova", "sp", None)
    ),
    "Rua Qualquer": (None, "rua qualquer", *EMPTY_ADDRESS[2:]),
    "01001000": (1001000, *EMPTY_ADDRESS[1:]),
    " 🏠 ": EMPTY_ADDRESS,
}


def test_splits_lines_by_known_names_and_position(spark):
    rows = [
        {"request_id": i, "typed_line": line}
        for i, line in enumerate([*ADDRESS_LINE_CASES, None])
    ]
    names = create_df(
        spark, "street string, neighbourhood string, locality string, uf string", NAMES
    )
    parsed = split_lines(
        create_df(spark, "address_requests", rows * 2), names
    ).collect()

    assert_same_rows(
        [row[:-2] for row in parsed],
        [(i, *fields) for i, fields in enumerate(ADDRESS_LINE_CASES.values())],
    )
    assert all(
        row.street_listed == (row.street in [entry[0] for entry in NAMES])
        for row in parsed
    )
    assert all(
        row.locality_listed == (row.locality in [entry[2] for entry in NAMES])
        for row in parsed
    )


def test_recovers_normalized_fields_from_concatenated_lines(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    requests = read_table(spark, data_dir, "address_requests").filter(
        "typed_line IS NULL"
    )
    normalized = normalize_requests(requests)
    postal_code = F.lpad(F.col("cep").cast("string"), 8, "0")
    line = F.concat_ws(
        " ", "street", "house_number", "neighbourhood", "locality", "uf", postal_code
    )

    names = build_normalized_postal_rows(*read_release(spark, data_dir))
    parsed = split_lines(normalized.withColumn("typed_line", line), names).select(
        *normalized.columns
    )
    expected = to_multiset(normalized)
    assert (to_multiset(parsed) & expected).total() >= 0.95 * expected.total()


@pytest.mark.parametrize(
    "form", ["%1$s, %2$s - %3$s, %4$s/%5$s %6$s", "%6$s %4$s-%5$s, %1$s %2$s, %3$s"]
)
def test_recovers_fields_from_punctuated_raw_lines(spark, data_root, form):
    data_dir = str(data_root / "sf0.01")
    requests = (
        read_table(spark, data_dir, "address_requests")
        .filter("typed_line IS NULL")
        .distinct()
    )
    normalized = normalize_requests(requests)
    house_number = F.col("house_number").cast("string")
    postal_code = F.lpad(F.col("cep").cast("string"), 8, "0")
    fields = (
        "typed_street",
        house_number,
        "typed_neighbourhood",
        "typed_locality",
        "typed_uf",
        postal_code,
    )
    line = F.format_string(form, *(F.coalesce(field, F.lit("")) for field in fields))

    lines = requests.join(normalized, "request_id").withColumn("typed_line", line)
    parsed = split_lines(
        lines, build_normalized_postal_rows(*read_release(spark, data_dir))
    )
    expected = to_multiset(normalized)
    assert (
        to_multiset(parsed.select(*normalized.columns)) & expected
    ).total() >= 0.97 * expected.total()


def test_returns_one_row_per_request_with_address_line(spark, odd_data):
    requests = read_table_rows(odd_data, "address_requests")
    expected_ids = {
        (row["request_id"],) for row in requests if row["typed_line"] is not None
    }
    assert_same_rows(
        parse_address_lines(spark, odd_data).select("request_id"), expected_ids
    )


def test_verification_matches_sql_for_skewed_postal_codes(
    spark, odd_data, many_partitions
):
    requests = read_table(spark, odd_data, "address_requests")
    postal_rows = build_normalized_postal_rows(*read_release(spark, odd_data))
    flags = address_agreement(requests, postal_rows, direct_limit=8)
    assert_same_rows(
        flags, run_sql(load_sql_statements()["verify_addresses"], odd_data)
    )

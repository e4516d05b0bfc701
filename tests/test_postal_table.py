"""Test the postal table's business rules on hand-written rows."""

from __future__ import annotations

import logging

import pytest
from pyspark.errors import SparkRuntimeException

from streetbook.plans.postal import cleaning, table
from tests.sample_release import parse_csv_records
from tests.support import assert_same_rows, write_tables

LOCALITIES = [
    {"loc_nu": "1", "loc_no": "Um", "loc_in_tipo_loc": "M", "mun_nu": "3500001.0"},
    {
        "loc_nu": " 01",
        "loc_no": "Um",
        "loc_in_tipo_loc": "M",
        "mun_nu": "3500001",
        "cep": "5",
    },
    {"loc_nu": "0", "loc_no": "Zero", "loc_in_tipo_loc": "m", "mun_nu": "0"},
    {"loc_nu": "x", "loc_no": "Sem Chave", "mun_nu": "n/d"},
    {"loc_nu": "9", "loc_no": "Sem Ruas", "cep": "69999000"},
]
NEIGHBOURHOODS = [
    {"bai_nu": "90000000000000001", "loc_nu": "7", "bai_no": "Longe"},
    {"bai_nu": "2", "bai_no": "Centro"},
    {"bai_nu": "2", "bai_no": "CENTRO"},
    {"bai_no": "Sem Chave"},
]
STREETS = [
    {"log_nu": "1", "log_no": "A", "cep": "01001000", "loc_nu": "1e0", "ufe_sg": "SP"},
    {"log_nu": "1", "log_no": "A", "cep": "1001000", "loc_nu": "1", "ufe_sg": "SP"},
    {
        "log_nu": "2",
        "log_no": "0",
        "cep": "0",
        "loc_nu": "0",
        "bai_nu_ini": "90000000000000001",
    },
    {"log_nu": "3", "tlo_tx": "Rua", "cep": "s/cep", "bai_nu_ini": "90000000000000002"},
    {"log_nu": "4", "log_complemento": "\n", "loc_nu": "x", "bai_nu_ini": "2"},
    {"log_nu": "5", "cep": "00000000"},
]
DUPLICATE_ROW_VALUES = ("A", None, None, "Um", "MUNICIPIO", 3500001, "SP")
OTHER_EXPECTED_ROWS = [
    (None, "0", None, "Longe", "Zero", None, None, None),
    (None, "Rua", None, None, None, None, None, None),
    (None, None, "", "Centro", None, None, None, None),
    (None, None, "", "CENTRO", None, None, None, None),
]


@pytest.fixture
def data(tmp_path) -> str:
    tables = {
        "streets": STREETS,
        "neighbourhoods": NEIGHBOURHOODS,
        "localities": LOCALITIES,
    }
    return write_tables(tmp_path / "data", **tables)


def test_builds_table_and_logs_non_numeric_codes(spark, data, caplog):
    with caplog.at_level(logging.WARNING, "streetbook"):
        postal_df = table.build_postal_table(spark, data)
    assert dict(postal_df.dtypes) == table.POSTAL_TYPES
    assert_same_rows(
        postal_df, [(1001000, *DUPLICATE_ROW_VALUES), *OTHER_EXPECTED_ROWS]
    )
    assert "1 street cep and 1 mun_nu values are not numeric" in caplog.messages


def test_keeping_duplicates_causes_join_fan_out(spark, data):
    postal_df = table.build_postal_table_keep_repeats(spark, data)
    assert_same_rows(
        postal_df, [("01001000", *DUPLICATE_ROW_VALUES)] * 4 + OTHER_EXPECTED_ROWS
    )


def test_strict_mode_raises_on_non_numeric_codes(spark, data, tmp_path):
    with pytest.raises(ValueError, match="1 street cep and 1 mun_nu"):
        table.build_postal_table(spark, data, strict=True)
    with pytest.raises(
        SparkRuntimeException, match="postal code is not numeric: s/cep"
    ):
        cleaning.clean_streets(spark, data, strict=True).collect()
    with pytest.raises(
        SparkRuntimeException, match="municipality code is not numeric: n/d"
    ):
        cleaning.clean_localities(spark, data, strict=True).collect()
    valid_dir = write_tables(
        tmp_path / "sound", streets=STREETS[:1], localities=LOCALITIES[:1]
    )
    assert_same_rows(
        table.build_postal_table(spark, valid_dir, strict=True),
        [(1001000, *DUPLICATE_ROW_VALUES)],
    )


def test_export_creates_and_overwrites_output_directory(
    spark, data, tmp_path, many_partitions
):
    output_dir = tmp_path / "not" / "there"
    for single_file in (False, True):
        result_df = table.export_postal_csv(spark, data, str(output_dir), single_file)
        parts = [part.read_bytes() for part in output_dir.glob("postal/part-*")]
        assert (len(parts) == 1) == single_file
        assert parse_csv_records(parts) == [
            "1001000;A;;;Um;MUNICIPIO;3500001;SP",
            ";0;;Longe;Zero;;;",
            ";;;CENTRO;;;;",
            ";;;Centro;;;;",
            ";Rua;;;;;;",
        ]
        assert_same_rows(result_df, [(record,) for record in parse_csv_records(parts)])

"""Small synthetic input tables in which nearly every row is an edge case.

Values are sampled from short lists so that nulls, duplicates, ties, conflicts and cycles are common.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from typing import Any

from tests.sample_release import make_archive_row, make_file_rows, release_files
from tests.support import timestamp_at_hour

KEYS = [
    *map(str, range(14)),
    " 1",
    "01",
    "+2",
    "3.0",
    "4e0",
    "1.5",
    "x",
    "",
    None,
    "99",
]
CODES = [f"0100{n:04}" for n in (*range(0, 60, 4), 1000, 1999)]
RAW_CODES = [*CODES, None, "0", "-5", "123456789", "1000004.9", " 1000008", "s/cep"]
STATES = ["SP", "SP", "SP", "sp", "SP ", "RJ", "\n", None]
LOCALITY_NAMES = ["São Teste", "SAO  TESTE", "Vila\nAlta", "", None]
NEIGHBOURHOOD_NAMES = ["Centro", "centro", 'Jardim "Velho"; 2', "\n", None]
STREET_NAMES = [
    "das Flores",
    "das Flôres",
    "das Floresta",
    "da Flores",
    "Doutor Um",
    "\xa0",
    "0",
    None,
]
NUMBER_RANGES = ["- até 10", "- de 5 a 20 - lado par", "- LADO ÍMPAR", "- de 9 a 2"]
COMPLEMENTS = [None] * 4 + [*NUMBER_RANGES, "a\rb", ""]

STREET_COLUMN_VALUES = {
    "log_nu": [*map(str, range(1, 60)), "01", "\n", None],
    "ufe_sg": STATES,
    "loc_nu": KEYS + ["1"] * 12,
    "bai_nu_ini": KEYS + ["2"] * 12,
    "bai_nu_fim": KEYS + [None] * 600,
    "log_no": STREET_NAMES,
    "log_complemento": COMPLEMENTS,
    "cep": RAW_CODES,
    "tlo_tx": ["Rua", "Rua", " RUA", "Praça", "", None],
    "log_sta_tlo": ["S", "N", None],
    "log_no_abrev": ["R das Flores", "R Dr Um", "Pç d Fl", "Ar Um", None],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(
        n: int, column_values: Mapping[str, Sequence[Any]], id_column: str | None = None
    ) -> list:
        rows = [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(n)
        ]
        if id_column:
            rows = [row | {id_column: row_id} for row_id, row in enumerate(rows)]
        return rows + rng.choices(rows, k=n // 5)

    timestamps = [None, *(timestamp_at_hour(n / 2) for n in range(0, 200, 13))]
    change_values = STREET_COLUMN_VALUES | {
        "log_nu": [*map(str, range(40, 70)), None],
        "cep": RAW_CODES + [str(n) for n in range(2_000_000, 2_000_060)],
        "changed_at": timestamps,
        "received_at": [
            timestamp + (timestamp_at_hour(1) - timestamp_at_hour(0))
            for timestamp in timestamps[1:]
        ],
        "change_kind": ["INS", "UPD", "UPD", "UPD", "DEL", "upd", None],
    }
    request_values = {
        "requested_at": timestamps,
        "typed_cep": [
            *CODES,
            None,
            "",
            "01000-002",
            "1000061",
            "01.001-500",
            "2000007",
            "99999999",
        ],
        "typed_street": [
            "Rua das Flores",
            "rua das florez",
            "R. das Flores",
            "PRACA",
            "🏠",
            None,
        ],
        "house_no": [
            1.0,
            6.0,
            10.0,
            11.0,
            20.0,
            21.0,
            0.0,
            2.5,
            float("nan"),
            float("inf"),
            None,
        ],
        "typed_neighbourhood": NEIGHBOURHOOD_NAMES,
        "typed_locality": LOCALITY_NAMES,
        "typed_uf": STATES,
        "typed_line": [None] * 5
        + ["", "12", "sp", "Rua das Flores, 6 - Centro, São Teste/SP"],
    }
    locality_values = {
        "loc_nu": [*KEYS, "20", "21", "22"],
        "ufe_sg": STATES,
        "loc_no": LOCALITY_NAMES,
        "cep": [None, "01000002", "01000004", "0", "x"],
        "loc_in_tipo_loc": ["M", "D", "P", "m", None],
        "loc_nu_sub": KEYS,
        "mun_nu": [None] * 9 + ["3500001", "3500002.5", "0", "-1", "n/d", "35000010"],
    }
    neighbourhood_values = {
        "bai_nu": [*KEYS, "20", "21"],
        "ufe_sg": STATES,
        "loc_nu": KEYS,
        "bai_no": NEIGHBOURHOOD_NAMES,
    }
    blank_when_joined = [{}, {"cep": "0", "loc_nu": "30", "bai_nu_ini": "30"}]
    streets = generate_rows(250, STREET_COLUMN_VALUES) + blank_when_joined
    return {
        "streets": streets,
        "prior_streets": streets[:200]
        + generate_rows(20, STREET_COLUMN_VALUES | {"log_nu": ["1", "2", "70", None]}),
        "neighbourhoods": generate_rows(25, neighbourhood_values)
        + [{"bai_nu": "30"}, {"bai_nu": "30", "bai_no": "Sé"}],
        "localities": generate_rows(25, locality_values)
        + [{"loc_nu": "30", "mun_nu": "0", "loc_nu_sub": "30"}],
        "street_changes": generate_rows(300, change_values, "change_id"),
        "address_requests": generate_rows(400, request_values, "request_id"),
        "address_reviews": [
            {"request_id": n, "log_nu": rng.choice(STREET_COLUMN_VALUES["log_nu"])}
            for n in range(0, 500, 3)
        ],
        "release_archives": [
            make_archive_row(str(n), rng.choice([b"", b"a"]), n % 3, n % 4)
            for n in range(30)
        ],
        "release_files": [
            *make_file_rows("localidade", release_files()),
            *make_file_rows(
                "nested", release_files() | {"A_Delimitado/sub/LOG_BAIRRO.TXT": b""}
            ),
            {
                "file_path": "LOG_BAIRRO.TXT",
                "modified_at": timestamp_at_hour(0),
                "file_bytes": b"",
            },
        ],
    }

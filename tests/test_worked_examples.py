"""Test report jobs on small synthetic inputs against hand-computed results."""

from __future__ import annotations

import hashlib

import pytest

from streetbook.jobs import JOBS
from tests.sample_release import make_archive_row
from tests.support import assert_same_rows, run_ahead, write_tables


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


KEY_TABLES = {
    "streets": rows(
        "log_nu ufe_sg loc_nu bai_nu_ini",
        ("a", "SP", "1", "10"),
        ("a", "SP", "01", "10"),
        ("b", "SP", "2", "11"),
        ("c", "RJ", "1", "x"),
        ("d", "RJ", "9", None),
        ("e", None, "9", None),
    ),
    "localities": rows(
        "loc_nu ufe_sg loc_no",
        ("1", "SP", "Um"),
        ("1.0", "SP", "Um"),
        ("2", "SP", "Dois"),
        ("2", "SP", "DOIS"),
        ("3", "SP", "Três"),
    ),
    "neighbourhoods": rows(
        "bai_nu ufe_sg loc_nu bai_no",
        ("10", "SP", "1", "Centro"),
        ("11", "MG", "1", "Porto"),
        ("12", "SP", "1", "Vazio"),
        ("12", "SP", "1", "Ermo"),
    ),
}
LOCALITY_TABLES = {
    "streets": rows(
        "log_nu ufe_sg loc_nu tlo_tx log_no log_complemento cep",
        ("a", "SP", "1", "Rua", "Sol", "- até 100", "1001010"),
        ("b", "SP", "1", "Rua", "Sol", "- de 100 ao fim - lado par", "1001020"),
        ("c", "SP", "1", None, "Só Ruas", None, "1002000"),
    ),
    "localities": rows(
        "loc_nu ufe_sg loc_no cep",
        ("1", "SP", "Um", None),
        ("2", "SP", "Dois", "1003000"),
    ),
    "address_requests": rows(
        "request_id typed_uf typed_locality typed_street house_no typed_cep",
        (1, "SP", "Um", "Rua Sol", 100.0, "01001-020"),
        (2, "sp", "UM", "Rua Sool", 7.0, "01001-015"),
        (3, "SP", "Um", "rua sol", 7.0, "01001-010"),
        (4, "SP", "Dois", "Rua Lua", 1.0, "01001-019"),
        (5, "SP", "Um", "Beco Longe", None, "01002-000"),
        (6, "SP", "Um", "Rua Sol", 100.0, "09000-000"),
    ),
}
NAME_PAIRS = [("Doutor", "Dr")] * 6 + [("Dourado", "Dr")] * 2 + [("Doutor", "Rd")] * 5
ABBREVIATION_ROWS = [(str(log_nu), *names) for log_nu, names in enumerate(NAME_PAIRS)]
DIGEST_A, DIGEST_B = (hashlib.sha256(content).hexdigest() for content in (b"a", b"b"))

# Maps each job name to its input tables and full expected output.
EXAMPLES = {
    "orphan_street_keys": (
        KEY_TABLES,
        [
            ("localities", "9", "unmatched", 2),
            ("neighbourhoods", "x", "unparsable", 1),
            ("neighbourhoods", None, "missing", 2),
        ],
    ),
    "conflicting_dimension_keys": (
        KEY_TABLES,
        [("localities", 2, 2, 1), ("neighbourhoods", 12, 2, 0)],
    ),
    "unused_dimension_keys": (
        KEY_TABLES,
        [("localities", 3, "Três"), ("neighbourhoods", 12, "Ermo")],
    ),
    "street_reference_mismatches": (
        KEY_TABLES,
        [
            ("b", "neighbourhood_state", "SP", "MG"),
            ("b", "neighbourhood_locality", "2", "1"),
            ("c", "locality_state", "RJ", "SP"),
        ],
    ),
    "reconcile_row_counts": (
        KEY_TABLES,
        [
            ("SP", 3, 2, 0, 0, 1, 0, 3),
            ("RJ", 2, 2, 1, 2, 0, 0, 2),
            (None, 1, 1, 1, 1, 0, 1, 0),
        ],
    ),
    "overlapping_stretches": (
        LOCALITY_TABLES,
        [("sp", "um", "rua sol", 100, 2, 1001010)],
    ),
    "nearest_postal_code": (
        LOCALITY_TABLES,
        [
            (2, 1001015, 1001010, "Um", "SP"),
            (4, 1001019, 1001020, "Um", "SP"),
            (6, 9000000, None, None, None),
        ],
    ),
    "cleanse_address_book": (
        LOCALITY_TABLES,
        [
            (1, "confirmed", 1001020, "rua sol", 100, 1),
            (2, "found", 1001010, "rua sol", 7, 2),
            (3, "confirmed", 1001010, "rua sol", 7, 2),
            (4, "town", 1003000, "rua lua", 1, 4),
            (5, "plausible", 1002000, "beco longe", None, 5),
            (6, "unresolved", None, "rua sol", 100, 6),
        ],
    ),
    "publish_street_suggestions": (
        LOCALITY_TABLES,
        [
            ("sp", "um", "rua", 1, "rua sol", 3),
            ("sp", "um", "rua", 2, "so ruas", 0),
            ("sp", "um", "ruas", 1, "so ruas", 0),
            ("sp", "um", "so", 1, "so ruas", 0),
            ("sp", "um", "sol", 1, "rua sol", 3),
        ],
    ),
    "locality_code_ranges": (
        {
            "streets": rows(
                "cep loc_nu", *zip("1 5 5 6 7 8 0".split(), "1 1 2 x 2 1 2".split())
            )
        },
        [(1, 5, 1, 2), (7, 7, 2, 1), (8, 8, 1, 1)],
    ),
    "complete_postal_table": (
        {
            "streets": rows(
                "ufe_sg cep loc_nu", *zip("AAAAAAAB", "12345562", "1x1x2xxx")
            ),
            "localities": rows("loc_nu loc_no", ("1", "Um"), ("2", "Dois")),
        },
        [
            (cep, None, None, None, locality, None, None, uf, inferred, False)
            for uf, cep, locality, inferred in [
                ("A", 1, "Um", False),
                ("A", 2, "Um", True),
                ("A", 3, "Um", False),
                ("A", 4, None, False),
                ("A", 5, "Dois", False),
                ("A", 5, "Dois", True),
                ("A", 6, None, False),
                ("B", 2, None, False),
            ]
        ],
    ),
    "publish_sector_crosswalk": (
        {
            "streets": rows(
                "cep loc_nu", ("1001001", "1"), ("1001001", "2"), ("1001002", "3")
            ),
            "localities": rows(
                "loc_nu mun_nu loc_nu_sub cep",
                ("1", "71", None, "2000000"),
                ("2", "72", None, "2000001"),
                ("3", None, "2", None),
            ),
        },
        [
            ("01001", 71, 1, 0.25, False),
            ("01001", 72, 2, 0.75, True),
            ("02000", 71, 1, 0.5, True),
            ("02000", 72, 1, 0.5, False),
        ],
    ),
    "mine_abbreviations": (
        {"streets": rows("log_nu log_no log_no_abrev", *ABBREVIATION_ROWS)},
        [("dr", "doutor", 6, 0.75)],
    ),
    "detect_unchanged_releases": (
        {
            "release_archives": [
                make_archive_row("z", b"a", feed=1, at=1),
                make_archive_row("m", b"a", feed=1, at=2),
                make_archive_row("n", b"b", feed=1, at=2),
                make_archive_row("a", b"a", feed=1, at=3),
                make_archive_row("other", b"a", feed=2, at=4),
            ]
        },
        [
            ("z", 1, DIGEST_A, None, False),
            ("m", 1, DIGEST_A, "z", True),
            ("n", 1, DIGEST_B, "m", False),
            ("a", 1, DIGEST_A, "n", False),
            ("other", 2, DIGEST_A, None, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(name: str):
        return JOBS[name](
            spark, write_tables(base_dir / name, **EXAMPLES[name][0])
        ).toArrow()

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("case", EXAMPLES)
def test_job_returns_expected_rows(outcomes, case):
    assert_same_rows(outcomes[case].result(), EXAMPLES[case][1])

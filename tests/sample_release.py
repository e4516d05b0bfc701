"""A small synthetic release that covers every parsing and cleaning rule."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import timestamp_at_hour, make_zip

RECORDS = {
    "LOG_LOCALIDADE.TXT": [
        "1@SP@São Teste@@1@M@@S Teste@3500001",
        "2@SP@Vila Alta@@1@D@1@V Alta@",
        "3@AC@Rio Claro@@1@X@@R Claro@1200002",
        "4@AC@Sem Ruas@69999000@0@P@3@S Ruas@",
    ],
    "LOG_BAIRRO.TXT": [
        "10@SP@1@Centro@Ctr",
        "11@SP@2@Jardim@Jd",
        "11@SP@2@Jardim@Jard",
        "12@AC@1@Porto@Pto",
    ],
    "LOG_LOGRADOURO_AC.TXT": [
        "200@AC@3@12@@do Cais@@69900001@Rua@N@R Cais",
        "201@AC@99@@@Perdida@NA@69900002@@S@Perdida",
    ],
    "LOG_LOGRADOURO_SP.TXT": [
        "100@SP@1@10@@da Fé@- lado ímpar@01001000@Praça@S@Pç Fé",
        "101@SP@2@11@@Um@km 1; fundos@13000001@Rua@S@R Um",
        "102@SP@1@10@@Curta@@01002000@Rua",
        "103@SP@1@10@@Longa@@01003000@Rua@S@R Longa@extra",
        '104@SP@1@10@@Sem Código@"a@b"@@Rua@S@R S Cód',
    ],
}
HEADER = (
    "CEP;LOGRADOURO;COMPLEMENTO_LOGRADOURO;NOME_BAIRRO;NOME_LOCALIDADE;DESC_LOCALIDADE;"
    "MUNICIPIO_IBGE;UF"
)
EXPECTED_CSV = [
    "69900001;Rua do Cais;;Porto;Rio Claro;;1200002;AC",
    "69900002;Perdida;;;;;;AC",
    "1001000;Praça da Fé;- lado ímpar;Centro;São Teste;MUNICIPIO;3500001;SP",
    '13000001;Rua Um;"km 1; fundos";Jardim;Vila Alta;DISTRITO;;SP',
    "1002000;Rua Curta;;Centro;São Teste;MUNICIPIO;3500001;SP",
    ";Rua Sem Código;a@b;Centro;São Teste;MUNICIPIO;3500001;SP",
]
IGNORED_FILES = (
    "Delimitado/LOG_LOGRADOURO_rj.TXT",
    "Delimitado/LOG_LOGRADOURO_RJ.TXT.bak",
    "Delimitado/LOG_OUTRO_BAIRRO.TXT",
    "Delimitado/VELHO_LOG_LOCALIDADE.TXT",
    "Delimitado/POR_BAIRRO_LOG_LOGRADOURO_SP.TXT",
    "Delimitado/antigo/LOG_LOGRADOURO_RJ.TXT",
    "Outro/LOG_BAIRRO.TXT",
    "Velho_Delimitado/LOG_LOGRADOURO_RJ.TXT",
    "LOG_LOGRADOURO_RJ.TXT",
)


def release_files(line_terminator: str = "\r", decoys: bool = True) -> dict[str, bytes]:
    """Build the extracted release, including ``IGNORED_FILES`` if ``decoys`` is set.

    Those files contain non-numeric codes, so reading any of them would fail the release.
    """
    files = {path: b"9@RJ@1@10@@Falsa@@x@x\r" for path in IGNORED_FILES if decoys}
    for name, records in RECORDS.items():
        files[f"Delimitado/{name}"] = "".join(
            r + line_terminator for r in records
        ).encode("latin-1")
    return files


def make_download(files: dict[str, bytes]) -> bytes:
    """Build a nested ZIP archive with an extra, higher-numbered inner archive that must be ignored."""
    return make_zip(
        {"eDNE_Basico_0002.zip": make_zip({}), "eDNE_Basico_0001.zip": make_zip(files)}
    )


def make_archive_row(path: str, content: bytes, feed: int = 1, at: int = 0) -> dict:
    return {
        "archive_path": path,
        "feed_id": feed,
        "fetched_at": timestamp_at_hour(at),
        "archive_bytes": content,
    }


def make_file_rows(release: str, files: dict[str, bytes]) -> list[dict]:
    return [
        {
            "file_path": f"{release}/{path}",
            "modified_at": timestamp_at_hour(0),
            "file_bytes": content,
        }
        for path, content in files.items()
    ]


def read_output_files(output_dir: Path) -> dict[str, list[bytes]]:
    """Return the contents of the output part files, keyed by release name from the ingest report."""
    report = pq.read_table(output_dir / "report").drop_columns("detail").to_pylist()
    release_by_dir = {
        output_dir / row["folder"]: row["release"] for row in report if row["folder"]
    }
    assert set(release_by_dir) == set(output_dir.glob("postal/*/"))
    return {
        release: [part.read_bytes() for part in sorted(release_dir.glob("part-*"))]
        for release_dir, release in release_by_dir.items()
    }


def parse_csv_records(parts: list[bytes]) -> list[str]:
    """Return the sorted records from CSV part files, each of which must start with the header."""
    records = []
    for part in parts:
        header, *lines, trailing_text = part.decode("utf-8").split("\n")
        assert (header, trailing_text) == (HEADER, "")
        records += lines
    return sorted(records)

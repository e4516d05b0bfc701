"""Pure Python reference implementation of the release jobs, processing one release at a time."""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from decimal import Decimal
from itertools import product

from streetbook.layout import NULL_TOKENS

FIELD_COUNTS = {"LOCALIDADE": 9, "BAIRRO": 5, "LOGRADOURO": 11}
Files = Mapping[str, bytes]


def number(text: str | None) -> Decimal | None:
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    value = Decimal(text.strip())
    return value if -(2**63) - 1 < value < 2**63 else None


def parse_code(text: str | None) -> int | None:
    return None if number(text) is None else int(number(text))


def key(text: str | None) -> int | None:
    return parse_code(text) if parse_code(text) == number(text) else None


def one_line(text: str | None) -> str | None:
    return "" if text == "\n" else text and text.replace("\n", " ")


def records(content: bytes) -> list[str]:
    lines = (line.removeprefix("\n") for line in content.decode("latin-1").split("\r"))
    return [line for line in lines if line]


def fields(record: str) -> list[str]:
    # csv.reader would end the record at a line feed, so temporarily substitute a placeholder.
    parsed = next(csv.reader([record.replace("\n", "␤")], delimiter="@"))
    return [field.replace("␤", "\n") for field in parsed]


def rows(content: bytes, role: str) -> list[tuple[str | None, ...]]:
    n_fields = FIELD_COUNTS[role]
    padded = (
        f + [""] * (n_fields - len(f))
        for f in map(fields, records(content))
        if len(f) <= n_fields
    )
    return [
        tuple(None if value in NULL_TOKENS else value for value in row)
        for row in padded
    ]


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {entry.filename: archive.read(entry) for entry in archive.infolist()}
    except (zipfile.BadZipFile, zlib.error):
        return None


def group_by_release(file_rows: Iterable[Mapping]) -> dict[str, dict[str, bytes]]:
    releases = defaultdict(dict)
    for row in file_rows:
        release, _, path = row["file_path"].partition("/")
        releases[release][path] = row["file_bytes"]
    return releases


def classify_files(files: Files) -> dict[str, str] | None:
    """Map each file to be read to its role, or return None if there is no data directory."""
    data_dirs = [
        path.split("/")[0] for path in files if re.match("[^/]*Delimitado/", path)
    ]
    if not data_dirs:
        return None
    file_pattern = r"/([^/]*LOG_(LOCALIDADE|BAIRRO|LOGRADOURO_[A-Z][A-Z])\.TXT)"
    file_roles = {}
    for path in sorted(files):
        if match := re.fullmatch(re.escape(min(data_dirs)) + file_pattern, path):
            role = next(role for role in FIELD_COUNTS if role in match[1].upper())
            if role == "LOGRADOURO" or role not in file_roles.values():
                file_roles[path] = role
    return file_roles


def build_postal_table(
    streets: list[tuple], neighbourhoods: list[tuple], localities: list[tuple]
) -> list[tuple]:
    locality_types = {"M": "MUNICIPIO", "D": "DISTRITO", "P": "POVOADO"}
    localities_by_key = defaultdict(set)
    neighbourhoods_by_key = defaultdict(set)
    for locality in localities:
        localities_by_key[key(locality[0])].add(
            (
                one_line(locality[2]),
                locality_types.get(locality[5]),
                parse_code(locality[8]),
            )
        )
    for neighbourhood in neighbourhoods:
        neighbourhoods_by_key[key(neighbourhood[0])].add(
            (one_line(neighbourhood[3]), one_line(neighbourhood[2]))
        )
    localities_by_key[None] = neighbourhoods_by_key[None] = set()

    distinct_streets = set()
    for (
        log_nu,
        uf,
        locality,
        neighbourhood,
        _,
        name,
        complement,
        cep,
        street_type,
        _,
        _,
    ) in streets:
        full_name = (
            " ".join(part for part in (street_type, name) if part is not None).strip()
            or None
        )
        text_fields = tuple(map(one_line, (full_name, complement, uf, log_nu)))
        distinct_streets.add(
            (parse_code(cep), *text_fields, key(locality), key(neighbourhood))
        )
    joined_rows = [
        (
            cep or None,
            full_name,
            complement,
            neighbourhood[0],
            locality[0],
            locality[1],
            locality[2] or None,
            uf,
        )
        for cep, full_name, complement, uf, _, locality_key, neighbourhood_key in distinct_streets
        for locality, neighbourhood in product(
            localities_by_key[locality_key] or [(None,) * 3],
            neighbourhoods_by_key[neighbourhood_key] or [(None,)],
        )
    ]
    return [row for row in joined_rows if row != (None,) * 8]


def ingest_files(files: Files) -> tuple[str, list[tuple]]:
    """Return the status and postal rows for one extracted release."""
    file_roles = classify_files(files)
    if file_roles is None:
        return "no_data_folder", []
    tables = {}
    for role, name in zip(FIELD_COUNTS, ("localities", "neighbourhoods", "streets")):
        if role not in file_roles.values():
            return f"no_{name}", []
        tables[name] = [
            row
            for p in file_roles
            if file_roles[p] == role
            for row in rows(files[p], role)
        ]
    codes = [row[7] for row in tables["streets"]] + [
        row[8] for row in tables["localities"]
    ]
    if any(text is not None and parse_code(text) is None for text in codes):
        return "bad_code", []
    return "ok", build_postal_table(
        tables["streets"], tables["neighbourhoods"], tables["localities"]
    )


def ingest_archive(content: bytes) -> tuple[str | None, str, list[tuple]]:
    """Return the inner archive name, status and postal rows for one downloaded archive."""
    outer_files = unzip(content)
    if outer_files is None:
        return None, "corrupt", []
    inner_names = [
        name
        for name in outer_files
        if re.fullmatch(r"[^/]*eDNE_Basico_[0-9]+\.zip", name)
    ]
    if not inner_names:
        return None, "no_inner_archive", []
    files = unzip(outer_files[min(inner_names)])
    return (
        (min(inner_names), "corrupt", [])
        if files is None
        else (min(inner_names), *ingest_files(files))
    )

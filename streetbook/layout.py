"""Postal release layout: file name patterns, schemas and text dialects."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from typing import Any

# Columns of the three release file types, in file order.
NEIGHBOURHOOD_COLUMNS = ("bai_nu", "ufe_sg", "loc_nu", "bai_no", "bai_no_abrev")
LOCALITY_COLUMNS = (
    "loc_nu",
    "ufe_sg",
    "loc_no",
    "cep",
    "loc_in_sit",
    "loc_in_tipo_loc",
    "loc_nu_sub",
    "loc_no_abrev",
    "mun_nu",
)
STREET_COLUMNS = (
    "log_nu",
    "ufe_sg",
    "loc_nu",
    "bai_nu_ini",
    "bai_nu_fim",
    "log_no",
    "log_complemento",
    "cep",
    "tlo_tx",
    "log_sta_tlo",
    "log_no_abrev",
)

# Release file roles. A file is assigned the first role that appears in its name.
LOCALITIES = "LOCALIDADE"
NEIGHBOURHOODS = "BAIRRO"
STREETS = "LOGRADOURO"
ROLES = (LOCALITIES, NEIGHBOURHOODS, STREETS)

# Values parsed as null in release files; matches the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class InputDialect:
    """Read options for headerless delimited text. Defaults match the release files."""

    separator: str = "@"
    encoding: str = "ISO-8859-1"
    record_end: str = "\r"
    quote: str = '"'
    null_tokens: tuple[str, ...] = NULL_TOKENS

    def __post_init__(self) -> None:
        object.__setattr__(self, "null_tokens", tuple(self.null_tokens))
        delimiters = (self.separator, self.record_end, self.quote)
        if any(len(char) != 1 for char in delimiters) or len(set(delimiters)) != len(
            delimiters
        ):
            raise ValueError(
                "separator, record_end and quote must be three different characters"
            )


@dataclass(frozen=True)
class OutputDialect:
    """Write options for delimited text. Defaults match the postal table's CSV export."""

    separator: str = ";"
    encoding: str = "UTF-8"
    record_end: str = "\n"
    quote: str = '"'
    header: bool = True


@dataclass(frozen=True)
class Layout:
    """Configuration describing a release's file structure and format.

    The three patterns are case-sensitive regular expressions that must match the full file or
    directory name, so that leftover files such as ``LOG_BAIRRO.TXT.bak`` are not read.
    """

    inner_archive: str = r".*eDNE_Basico_[0-9]+\.zip"
    data_folder: str = r".*Delimitado"
    data_file: str = r".*LOG_(LOCALIDADE|LOGRADOURO_[A-Z]{2}|BAIRRO)\.TXT"
    street_columns: tuple[str, ...] = STREET_COLUMNS
    neighbourhood_columns: tuple[str, ...] = NEIGHBOURHOOD_COLUMNS
    locality_columns: tuple[str, ...] = LOCALITY_COLUMNS
    input_dialect: InputDialect = InputDialect()
    output_dialect: OutputDialect = OutputDialect()

    def columns(self, role: str) -> tuple[str, ...]:
        """Return the column names for files with the given ``role``."""
        return {
            LOCALITIES: self.locality_columns,
            NEIGHBOURHOODS: self.neighbourhood_columns,
            STREETS: self.street_columns,
        }[role]

    @property
    def field_names(self) -> list[str]:
        """Positional column names that let records of all roles share one schema."""
        return [
            f"field_{i}" for i in range(max(len(self.columns(role)) for role in ROLES))
        ]

    def field_of(self, role: str, column: str) -> str:
        """Map ``column`` of the given ``role`` to its positional name in :attr:`field_names`."""
        return self.field_names[self.columns(role).index(column)]

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Layout:
        """Build a layout by overriding defaults with ``settings``; dialects are nested mappings."""
        return _apply_settings(cls(), settings)


def _apply_settings(default: Any, override: Any) -> Any:
    if not is_dataclass(default):
        return tuple(override) if isinstance(override, list) else override
    if unknown_keys := sorted(set(override) - set(vars(default))):
        raise ValueError(
            f"unknown settings of {type(default).__name__}: {', '.join(unknown_keys)}"
        )
    return replace(
        default,
        **{k: _apply_settings(getattr(default, k), v) for k, v in override.items()},
    )

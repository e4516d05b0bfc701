"""Parse numeric keys and codes from strings.

A numeric string is a decimal number in ASCII digits, with an optional sign, fraction, exponent and
surrounding ASCII whitespace. It is parsed by shifting the decimal point within the string, because
casts are unsafe: ``double`` loses precision on long IDs and accepts ``12d``, and ``decimal`` can
round a long fraction up into the integer part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetbook.functions.building import column_function

POSTAL_CODE_DIGITS = 8
MAX_POSTAL_CODE = 99_999_999
MAX_MUNICIPALITY_CODE = 9_999_999

_PLAIN_DIGITS = r"\A[0-9]++\z"
NUMERIC_TEXT = (
    r"\A\s*+[+-]?(?=\.?[0-9])[0-9]*+(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_OVERFLOW_ZEROS = "0" * 20
_MAX_DIGIT_POSITION = 1 << 30


@column_function
def coerce_key(text: Column) -> Column:
    """Parse ``text`` as a bigint, returning null unless it is an integer that fits in 64 bits.

    ``12``, ``012``, ``+12``, ``12.0`` and ``1.2e1`` parse to the same key; ``12.5`` and ``12d``
    return null.
    """
    return _parse_integer(text, droppable_fraction=r"\.0*+\z")


@column_function
def coerce_code(text: Column) -> Column:
    """Parse ``text`` as a bigint, truncating toward zero; null if non-numeric or out of range."""
    return _parse_integer(text, droppable_fraction=r"\.[0-9]*")


@column_function
def is_not_numeric(text: Column) -> Column:
    """Return true where ``text`` is non-null but cannot be parsed as a code."""
    return text.isNotNull() & coerce_code(text).isNull()


@column_function
def postal_code(text: Column, strict: bool = False) -> Column:
    """Parse a postal code as an integer. Unparseable text returns null, or raises if ``strict``."""
    return _parse_code_or_raise(text, "postal code") if strict else coerce_code(text)


@column_function
def municipality_code(text: Column, strict: bool = False) -> Column:
    """Parse an IBGE code as an integer. Unparseable text returns null, or raises if ``strict``."""
    return (
        _parse_code_or_raise(text, "municipality code") if strict else coerce_code(text)
    )


@column_function
def postal_code_text(code: Column) -> Column:
    """Zero-pad an integer postal code to eight digits. Format longer and negative codes as is."""
    digits = code.cast("string")
    padded = F.lpad(digits, POSTAL_CODE_DIGITS, "0")
    return F.when(code.between(0, MAX_POSTAL_CODE), padded).otherwise(digits)


def _parse_code_or_raise(text: Column, field_name: str) -> Column:
    parse_error = F.raise_error(F.concat(F.lit(f"{field_name} is not numeric: "), text))
    return F.coalesce(coerce_code(text), F.when(text.isNotNull(), parse_error))


def _parse_integer(text: Column, droppable_fraction: str) -> Column:
    truncated = F.regexp_replace(
        _expand_scientific_notation(text), droppable_fraction, ""
    )
    normalized = F.when(text.rlike(_PLAIN_DIGITS), text).when(
        text.rlike(NUMERIC_TEXT), truncated
    )
    return normalized.try_cast("bigint")


def _expand_scientific_notation(text: Column) -> Column:
    """Convert a numeric string to plain decimal notation, exact within the 64-bit range."""
    prefix = F.when(text.rlike(r"\A\s*-"), "-0").otherwise("0")
    digits = F.concat(
        F.regexp_replace(text, r"(?s)[eE].*|[^0-9]", ""), F.lit(_OVERFLOW_ZEROS)
    )
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1).try_cast("double")
    point_offset = F.length(F.regexp_extract(text, r"\A[\s+-]*([0-9]*)", 1)) + F.nvl(
        exponent, F.lit(0)
    )
    insert_pos = (
        F.least(F.greatest(point_offset, F.lit(0)), F.lit(_MAX_DIGIT_POSITION)).cast(
            "int"
        )
        + 1
    )
    return F.concat(prefix, F.overlay(digits, F.lit("."), insert_pos, 0))

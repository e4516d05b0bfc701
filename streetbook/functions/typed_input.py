"""Parse and validate user-entered postal codes and house numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetbook.functions.building import column_function

MAX_HOUSE_NUMBER = 999_999_999


@column_function
def typed_postal_code(text: Column) -> Column:
    """Parse a user-entered postal code such as ``01.001-000`` or ``1001000``.

    Returns null unless the code has seven or eight digits and is nonzero.
    """
    digits = F.regexp_extract(
        F.regexp_replace(text, "[ .-]", ""), r"\A(?!0+\z)[0-9]{7,8}\z", 0
    )
    return digits.try_cast("bigint")


@column_function
def house_number(number: Column) -> Column:
    """Cast ``number`` to bigint if it is an integer from 1 to 999999999; otherwise return null."""
    is_valid = number.between(1, MAX_HOUSE_NUMBER) & (number % 1 == 0)
    return F.when(is_valid, number.try_cast("bigint"))

"""Parse complements that limit a postal code to a house number range, e.g. ``- de 101 a 200``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetbook.functions.building import column_function

_NUMBER = "[0-9]{1,9}"
_NUMBER_RANGE = f"- (?:at[éÉ] {_NUMBER}|de {_NUMBER} a {_NUMBER}|de {_NUMBER} ao fim)"
_SIDE = "- lado (?:par|[íÍ]mpar)"
_STREET_RANGE = rf"(?i)\A *(?:{_NUMBER_RANGE}(?: {_SIDE})?|{_SIDE}) *\z"


@column_function
def parse_stretch(complement: Column) -> Column:
    """Parse a street range into a struct of ``first_no``, ``last_no`` and ``side``.

    Bounds are inclusive, and ``last_no`` is null for an open-ended range. ``side`` is ``even``,
    ``odd`` or ``both``. Returns null if ``complement`` does not describe a range.
    """

    def extract_number_after(prefix: str) -> Column:
        return F.regexp_extract(
            complement, f"(?i) (?:{prefix}) ({_NUMBER})", 1
        ).try_cast("bigint")

    side = F.when(complement.rlike("(?i)mpar"), "odd").when(
        complement.rlike("(?i)par"), "even"
    )
    street_range = F.struct(
        F.coalesce(extract_number_after("de"), F.lit(1)).alias("first_no"),
        extract_number_after("a|at[éÉ]").alias("last_no"),
        side.otherwise("both").alias("side"),
    )
    return F.when(complement.rlike(_STREET_RANGE), street_range)


def street_range_contains(street_range: Column, number: Column) -> Column:
    """Check whether a house ``number`` is in a parsed street range; null if either is null."""
    in_bounds = number.between(
        street_range["first_no"], F.coalesce(street_range["last_no"], number)
    )
    opposite_side = F.when(number % 2 == 0, "odd").otherwise("even")
    is_match = in_bounds & (street_range["side"] != opposite_side)
    return F.when(street_range.isNotNull() & number.isNotNull(), is_match)

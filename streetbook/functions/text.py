"""Clean names and normalize them for matching."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetbook.functions.building import column_function

# Unicode whitespace plus the separators U+001C to U+001F.
_WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Accented letters and their corresponding base letters.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"
# Case and accent folding covers the letters above, every uppercase letter that lowercases to one of
# them or to a-z, and combining marks, which have no replacement and are therefore dropped.
_CAPITALS = _ACCENTED.upper() + ascii_uppercase + "İ\N{KELVIN SIGN}"
_FOLD_FROM = _ACCENTED + _CAPITALS + "".join(map(chr, range(0x300, 0x370)))
_FOLD_TO = _UNACCENTED + _UNACCENTED + ascii_lowercase + "ik"


@column_function
def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return F.regexp_extract(text, rf"(?s)\A[{_WHITE_SPACE}]*+(.*[^{_WHITE_SPACE}])", 1)


@column_function
def street_label(kind: Column, name: Column) -> Column:
    """Combine street type and name into a single-line label (``Rua Um``), skipping null parts."""
    label = F.replace(strip(F.concat_ws(" ", kind, name)), F.lit("\n"), F.lit(" "))
    return F.nullif(label, F.lit(""))


@column_function
def blank_lone_line_feed(text: Column) -> Column:
    """Replace a value that is exactly one line feed (a CRLF artifact) with an empty string."""
    return F.when(text == "\n", "").otherwise(text)


@column_function
def one_line(text: Column) -> Column:
    """Replace line feeds with spaces. A value that is exactly one line feed becomes empty."""
    return F.replace(blank_lone_line_feed(text), F.lit("\n"), F.lit(" "))


def decode_codes(code: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``code`` in ``mapping`` by exact match, returning null for unknown codes."""
    lookup = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup, code)


@column_function
def fold(text: Column) -> Column:
    """Normalize a name for matching: tokens of a-z and 0-9, separated by single spaces.

    Lowercases the text and removes accents (precomposed or combining) and punctuation. Returns
    null if no tokens remain.
    """
    tokens = F.regexp_extract_all(
        F.translate(text, _FOLD_FROM, _FOLD_TO), F.lit("[a-z0-9]+"), 0
    )
    return F.nullif(F.array_join(tokens, " "), F.lit(""))

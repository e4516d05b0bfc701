"""Split delimited text into blocks, records and fields.

Spark's CSV reader has no mode that skips records with too many fields but pads short ones, and
which records it drops depends on the selected columns. These expressions return the same rows
under any projection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetbook.functions.building import column_function
from streetbook.layout import InputDialect

BLOCK_SIZE = 1 << 20


def split_blocks(
    text: Column, dialect: InputDialect, block_size: int = BLOCK_SIZE
) -> Column:
    """Split ``text`` at record boundaries into blocks of about ``block_size`` characters."""
    terminator = re.escape(dialect.record_end)
    return F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{block_size}}}+[^{terminator}]*+{terminator}?"), 0
    )


def split_records(text: Column, dialect: InputDialect) -> Column:
    """Split ``text`` into non-empty records.

    One leading line feed is stripped from each record, so CR and CRLF files parse identically. The
    record terminator always ends a record, even inside quotes, which keeps files splittable.
    """
    terminator = F.lit(dialect.record_end)
    normalized = F.replace(
        F.concat(terminator, text), F.lit(dialect.record_end + "\n"), terminator
    )
    return F.array_remove(F.split(normalized, re.escape(dialect.record_end)), "")


def split_fields(record: Column, dialect: InputDialect) -> Column:
    """Split ``record`` into fields, keeping quotes. Separators inside quoted fields are literal."""
    separator = re.escape(dialect.separator)
    quote = re.escape(dialect.quote)
    quoted_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
    field_pattern = f"((?:{quoted_pattern})?[^{separator}]*+){separator}"
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(dialect.separator)), F.lit(field_pattern), 1
    )
    return F.when(record.contains(dialect.quote), fields).otherwise(
        F.split(record, separator)
    )


@column_function
def field_value(fields: Column, position: int, dialect: InputDialect) -> Column:
    """Extract and unquote a field from :func:`split_fields`; null if missing or a null token."""
    field = F.get(fields, position)
    quote = dialect.quote
    null_tokens = [
        *dialect.null_tokens,
        *(quote + token + quote for token in dialect.null_tokens),
    ]
    is_quoted = field.startswith(quote) & field.endswith(quote) & (field != quote)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit(quote * 2), F.lit(quote)
    )
    return (
        F.when(field.isin(null_tokens), None).when(is_quoted, unquoted).otherwise(field)
    )

"""Cleaning transformations applied to all columns of a given data type."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampType,
)

from streetbook.functions.text import blank_lone_line_feed, one_line
from streetbook.functions.times import utc_clock


def fill_missing(
    df: DataFrame, value: int = 0, exclude: Collection[str] = ()
) -> DataFrame:
    """Fill null and NaN with ``value`` in numeric columns and ``str(value)`` in string columns."""
    columns = [name for name in df.columns if name not in exclude]
    return df.fillna(value, columns).fillna(str(value), columns)


def infinity_to_null(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace positive infinity with null in floating-point columns. Negative infinity is kept."""
    float_types = (FloatType, DoubleType)
    return _transform_columns(
        df, float_types, exclude, lambda c: F.when(c != float("inf"), c)
    )


def sentinel_to_null(
    df: DataFrame, value: int = 0, exclude: Collection[str] = ()
) -> DataFrame:
    """Replace ``value`` with null in numeric columns. String columns are unchanged."""
    return _transform_columns(df, NumericType, exclude, lambda c: F.when(c != value, c))


def flatten_newlines(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Collapse each string value to a single line."""
    return _transform_columns(df, StringType, exclude, one_line)


def stringify(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast columns to strings, formatting timestamps in UTC.

    A value consisting of a single line feed becomes an empty string. Nulls are preserved.
    """
    utc_df = _transform_columns(df, TimestampType, exclude, utc_clock)
    return _transform_columns(
        utc_df, DataType, exclude, lambda c: blank_lone_line_feed(c.cast("string"))
    )


def _transform_columns(
    df: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...],
    exclude: Collection[str],
    transform: Callable[[Column], Column],
) -> DataFrame:
    columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]
    return df.withColumns({name: transform(F.col(name)) for name in columns})

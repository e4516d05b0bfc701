"""Run vectorized functions over text columns in size-limited Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text.
MAX_SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5_000_000

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def sanitize_text(text: Column | str) -> Column:
    """Convert null ``text`` to an empty string and replace invalid UTF-8. Used by all operators."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    At the default of 64 MiB, several copies of each batch are held outside the executor heap. The
    setting is not restored because Spark reads it only when an action runs.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_slices(batch: Rows, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[Rows]:
    """Yield consecutive slices of ``batch``, each either at most ``max_bytes`` or a single row."""
    if batch.nbytes > max_bytes and len(batch) > 1:
        yield from iter_slices(batch[: len(batch) // 2], max_bytes)
        yield from iter_slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def apply_arrow_udf(
    func: Callable[..., Mapping[str, Any]], schema: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column with the given ``schema``.

    For each batch slice, ``func`` receives one Arrow array per input and returns one value per row
    for each field. It must be deterministic; the UDF is marked nondeterministic only to prevent the
    optimizer from re-evaluating it for every reference.
    """
    limit_arrow_batch_size(SparkSession.active())
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                values = func(*batch_slice.flatten())
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    aliased_inputs = (column.alias(f"input_{i}") for i, column in enumerate(inputs))
    return F.arrow_udf(compute_fields, schema).asNondeterministic()(
        F.struct(*aliased_inputs)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, overwriting any column with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array by splitting the flat ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

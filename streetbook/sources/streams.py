"""Flat-map a row into a stream of rows within a task, using bounded memory."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import IO, Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000


def expand_rows(
    df: DataFrame, column: str, expand_fn: Callable[[Any], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``column`` to rows of ``schema`` with ``expand_fn``, preserving other columns."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def build_batch(input_batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = zip(*buffer)
        passthrough = input_batch.drop_columns(column)
        arrays = [values.take(list(row_indices)) for values in passthrough.columns]
        arrays += [
            pa.array(values, field.type) for field, values in zip(arrow_schema, columns)
        ]
        return pa.record_batch(arrays, [*passthrough.schema.names, *arrow_schema.names])

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_bytes = [], 0
            for row_index, value in enumerate(batch[column]):
                for row in expand_fn(value.as_py()):
                    buffer.append((row_index, *row))
                    buffer_bytes += sum(
                        len(cell) for cell in row if isinstance(cell, bytes)
                    )
                    if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                        yield build_batch(batch, buffer)
                        buffer, buffer_bytes = [], 0
            if buffer:
                yield build_batch(batch, buffer)

    return df.mapInArrow(
        expand_batches, StructType([*df.drop(column).schema, *added_schema])
    )


def read_blocks(
    stream: IO[bytes], record_end: bytes | None, block_size: int
) -> Iterator[bytes]:
    """Yield blocks of about ``block_size`` bytes, split after a ``record_end`` delimiter if given.

    An empty stream yields one empty block.
    """
    buffer = stream.read(block_size)
    while next_chunk := stream.read(block_size):
        partial_record = buffer.rpartition(record_end)[2] if record_end else b""
        if len(partial_record) < len(buffer):
            yield buffer[: len(buffer) - len(partial_record)]
        buffer = partial_record + next_chunk
    yield buffer

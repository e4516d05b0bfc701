"""Read and write delimited text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.records import (
    BLOCK_SIZE,
    field_value,
    split_blocks,
    split_fields,
    split_records,
)
from streetbook.layout import InputDialect, OutputDialect
from streetbook.operators.partitioning import repartition_for_write


def read_text(
    spark: SparkSession, source: str | list[str], dialect: InputDialect
) -> DataFrame:
    """Read the decoded lines of the files at or under ``source`` as ``file_path`` and ``text``.

    Spark splits large files across tasks. The text source preserves the raw bytes, so they can
    still be decoded with an encoding other than UTF-8.
    """
    lines = spark.read.text(
        source, lineSep=dialect.record_end, recursiveFileLookup=True
    )
    text = F.decode(F.col("value").cast("binary"), dialect.encoding)
    return lines.select("_metadata.file_path", text.alias("text"))


def split_into_text_blocks(
    files: DataFrame, dialect: InputDialect, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Replace binary ``content`` with ``block_no`` and ``text``, split on record boundaries.

    A file with no content produces one row with null text.
    """
    blocks = split_blocks(F.decode("content", dialect.encoding), dialect, block_size)
    return files.select("*", F.posexplode_outer(blocks).alias("block_no", "text")).drop(
        "content"
    )


def split_into_fields(blocks: DataFrame, dialect: InputDialect) -> DataFrame:
    """Explode ``text`` into one row of ``fields`` per record, or null if it has no records."""
    records = blocks.withColumn(
        "record", F.explode_outer(split_records(F.col("text"), dialect))
    )
    return records.withColumn("fields", split_fields(F.col("record"), dialect)).drop(
        "text", "record"
    )


def skip_bad_records(records: DataFrame, max_fields: int) -> DataFrame:
    """Keep records with at most ``max_fields`` fields, counting empty trailing fields."""
    return records.filter(F.array_size("fields") <= max_fields)


def field_columns(names: Sequence[str], dialect: InputDialect) -> list[Column]:
    """Map ``fields`` to the columns in ``names`` by position, with null for missing fields."""
    return [
        field_value("fields", i, dialect).alias(name) for i, name in enumerate(names)
    ]


def parse_text(
    blocks: DataFrame, columns: Sequence[str], dialect: InputDialect
) -> DataFrame:
    """Parse ``text`` into one row per record.

    Records with too many fields are skipped, and those with too few are padded with nulls. Values
    remain untrimmed strings. The other columns of ``blocks`` are preserved.
    """
    records = skip_bad_records(split_into_fields(blocks, dialect), len(columns))
    return records.select("*", *field_columns(columns, dialect)).drop("fields")


def read_delimited(
    spark: SparkSession,
    source: str | list[str],
    columns: Sequence[str],
    dialect: InputDialect = InputDialect(),
) -> DataFrame:
    """Read headerless files into ``file_path`` and string ``columns`` in one splittable scan."""
    return parse_text(read_text(spark, source, dialect), columns, dialect)


def write_delimited(
    df: DataFrame,
    path: str,
    dialect: OutputDialect = OutputDialect(),
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as delimited files, overwriting the directory ``path``.

    A field is quoted only if it contains a separator, quote or line break. Nulls and empty strings
    are both written as empty fields, and values are not trimmed. Output is partitioned by the
    ``partition_by`` columns. ``single_file`` writes one file per directory, so each directory is
    written by a single task.
    """
    if single_file:
        df = df.repartition(*partition_by) if partition_by else df.repartition(1)
    elif partition_by:
        df = repartition_for_write(df, partition_by)
    _csv_writer(df, dialect, partition_by).mode("overwrite").csv(path)


def add_header_only_files(
    partitions: DataFrame,
    path: str,
    header: Sequence[str],
    dialect: OutputDialect = OutputDialect(),
) -> None:
    """Write a partition with a header-only file under ``path`` for each row of ``partitions``."""
    if dialect.header and not partitions.isEmpty():
        header_df = partitions.withColumns({name: F.lit(name) for name in header})
        _csv_writer(header_df, replace(dialect, header=False), partitions.columns).mode(
            "append"
        ).csv(path)


def _csv_writer(
    df: DataFrame, dialect: OutputDialect, partition_by: Sequence[str]
) -> DataFrameWriter:
    return df.write.partitionBy(*partition_by).options(
        partitionOverwriteMode="static",
        sep=dialect.separator,
        encoding=dialect.encoding,
        lineSep=dialect.record_end,
        quote=dialect.quote,
        escape=dialect.quote,
        header=dialect.header,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

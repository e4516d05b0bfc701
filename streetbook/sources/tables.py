"""Input table schemas and readers.

Each table is a Parquet file or directory named ``<name>.parquet`` in the data directory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from streetbook.layout import LOCALITY_COLUMNS, NEIGHBOURHOOD_COLUMNS, STREET_COLUMNS


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares all ``columns`` as strings."""
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "streets": build_string_schema(STREET_COLUMNS),
    "prior_streets": build_string_schema(STREET_COLUMNS),
    "neighbourhoods": build_string_schema(NEIGHBOURHOOD_COLUMNS),
    "localities": build_string_schema(LOCALITY_COLUMNS),
    "release_archives": (
        "archive_path string, feed_id bigint, fetched_at timestamp, archive_bytes binary"
    ),
    "release_files": "file_path string, modified_at timestamp, file_bytes binary",
    "street_changes": (
        "change_id bigint, changed_at timestamp, received_at timestamp, change_kind string, "
        + build_string_schema(STREET_COLUMNS)
    ),
    "address_requests": (
        "request_id bigint, requested_at timestamp, typed_cep string, typed_street string, "
        "house_no double, typed_neighbourhood string, typed_locality string, typed_uf string, "
        "typed_line string"
    ),
    "address_reviews": "request_id bigint, log_nu string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_release(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the raw streets, neighbourhoods and localities of the current release."""
    return (
        read_table(spark, data_dir, "streets"),
        read_table(spark, data_dir, "neighbourhoods"),
        read_table(spark, data_dir, "localities"),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input table ``name`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")

"""Extract zip archives on the executors."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.records import BLOCK_SIZE
from streetbook.sources import zip_members
from streetbook.sources.files import path_below
from streetbook.sources.filesystem import StoragePath
from streetbook.sources.listing import list_files, read_file_contents
from streetbook.sources.streams import expand_rows

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(zip_members)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.zip`` files under ``folder``, one row each, identified by relative path.

    Includes the empty and hidden files that Spark's readers skip.
    """
    reader = spark.read.format("binaryFile").options(pathGlobFilter="*.zip")
    visible_df = reader.load(folder, recursiveFileLookup=True).select(
        path_below(F.col("_metadata.file_path"), StoragePath(spark, folder)).alias(
            "archive_path"
        ),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("archive_bytes"),
    )
    is_skipped_zip = F.col("file_path").endswith(".zip") & F.col("uri").isNull()
    skipped_df = read_file_contents(
        list_files(spark, folder).filter(is_skipped_zip), folder
    )
    return visible_df.union(skipped_df.select("file_path", "modified_at", "content"))


def expand_archives(
    archives: DataFrame,
    member_pattern: str = ".*",
    inner_pattern: str | None = None,
    first_inner_only: bool = False,
    record_end: bytes | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Extract each zip archive in the ``content`` column into member blocks, in a single pass.

    Other columns are preserved. Every entry, including directories, produces a row with its
    ``member_path``; for duplicate paths, the last entry is used. Files whose full path matches
    ``member_pattern`` are returned as ``content`` blocks numbered by ``block_no``, split after a
    ``record_end`` delimiter if one is given. The last block has the file's ``size_bytes`` and
    ``sha256``.

    Members that match ``inner_pattern`` (only the first by name, with ``first_inner_only``) are
    extracted as nested archives in the same task. Their rows have that path in ``inner_archive``.

    Each outer or nested archive ends with a trailer row with a null path, so no input row is
    dropped. If the archive cannot be fully read or fails a checksum, the trailer has an ``error``
    and the archive's preceding rows must be discarded.
    """
    unzipper = zip_members.Unzipper(
        member_pattern, inner_pattern, first_inner_only, record_end, block_size
    )
    return expand_rows(archives, "content", unzipper.members, zip_members.MEMBER_SCHEMA)

"""List and read files on the executors, including files that Spark's readers skip.

Spark ignores files and directories whose names start with ``_`` or ``.``, and returns no row for
an empty file. In a release, both must be treated as data or reported as errors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.records import BLOCK_SIZE
from streetbook.operators.partitioning import hash_repartition
from streetbook.sources.files import path_below
from streetbook.sources.filesystem import StoragePath
from streetbook.sources.streams import expand_rows, read_blocks

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files under ``root`` with relative ``file_path``, ``size_bytes`` and ``modified_at``.

    ``uri`` is the path reported by Spark's readers, or null if they skip the file. One task lists
    ``root`` itself, and its subdirectories are listed in parallel.
    """
    root_path = StoragePath(spark, root)
    list_entries = partial(_entries, root_path.arrow_uri())
    root_df = spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
    top_level = expand_rows(
        root_df, "folder", partial(list_entries, recursive=False), _LISTING_SCHEMA
    )
    subdirs = top_level.filter(F.col("size_bytes").isNull()).select(
        F.col("file_path").alias("folder")
    )
    list_recursive = partial(list_entries, recursive=True)
    nested = expand_rows(
        hash_repartition(subdirs, ["folder"]), "folder", list_recursive, _LISTING_SCHEMA
    )
    files = top_level.union(nested).filter(F.col("size_bytes").isNotNull())

    visible_df = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    uri = F.col("_metadata.file_path")
    uris = visible_df.select(
        path_below(uri, root_path).alias("file_path"), uri.alias("uri")
    )
    return files.join(uris, "file_path", "left")


def read_file_contents(
    files: DataFrame, root: str, record_end: bytes | None = None
) -> DataFrame:
    """Read each ``file_path`` into ``content``, in numbered blocks if ``record_end`` is given."""
    read_file = partial(
        _read_file_blocks, StoragePath(files.sparkSession, root).arrow_uri(), record_end
    )
    source_df = hash_repartition(files, ["file_path"]).withColumn(
        "source", F.col("file_path")
    )
    return expand_rows(source_df, "source", read_file, "block_no int, content binary")


def _entries(root: str, folder: str, recursive: bool) -> Iterator[tuple]:
    fs, base_path = FileSystem.from_uri(root)
    for entry in fs.get_file_info(
        FileSelector(f"{base_path}/{folder}", recursive=recursive)
    ):
        size = entry.size if entry.is_file else None
        yield entry.path.removeprefix(base_path).lstrip("/"), size, entry.mtime


def _read_file_blocks(
    root: str, record_end: bytes | None, file_path: str
) -> Iterator[tuple[int, bytes]]:
    fs, base_path = FileSystem.from_uri(root)
    with fs.open_input_stream(f"{base_path}/{file_path}", compression=None) as stream:
        blocks = (
            read_blocks(stream, record_end, BLOCK_SIZE)
            if record_end
            else [stream.read()]
        )
        yield from enumerate(blocks)

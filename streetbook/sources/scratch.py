"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of any
executor, and gives the planner their true size when it chooses between broadcast and shuffle.
"""

from __future__ import annotations

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from streetbook.sources.filesystem import ManagedFolder

logger = logging.getLogger(__name__)

# Overwrite the whole table and write a _SUCCESS marker, regardless of the session config.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_application_folders: dict[tuple[str, str], str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="streetbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output``, defaulting to a unique path for ``job`` in the shared directory."""
    if output is not None:
        return str(output).rstrip("/")
    folder = f"{get_shared_folder(spark)}/{job}-{uuid4().hex}"
    logger.info("%s writes to %s", job, folder)
    return folder


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.options(**_WRITE_OPTIONS).parquet(path, "overwrite", partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back, so that it is computed only once.

    The table is deleted when the enclosing :func:`temporary_tables` block exits, or when the
    application exits if there is no such block.
    """
    return _materialize_in(_temporary_folder.get(), rows, *partition_by)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    folder = _create_working_folder(spark)
    materialize_result = partial(_materialize_in, _temporary_folder.get())
    token = _temporary_folder.set(folder.path)
    try:
        yield materialize_result
    finally:
        _temporary_folder.reset(token)
        folder.remove()


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with temporary_tables(rows.sparkSession) as materialize_result:
            return materialize_result(compute(rows, *args, **kwargs))

    return wrapper


def _materialize_in(
    folder: str | None, rows: DataFrame, *partition_by: str
) -> DataFrame:
    folder = folder or _get_application_folder(rows.sparkSession)
    return write_table(rows, f"{folder}/{uuid4().hex}", *partition_by)


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _application_folders:
        folder = _create_working_folder(spark)
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def _create_working_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_shared_folder(spark)}/intermediates-{uuid4().hex}"
    )

"""Corpus tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streetbook.session import settings_changed
from streetbook.sources.scratch import temporary_tables

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` using the schema stored in its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`temporary_tables` context that also cleans up shuffle files after each step.

    Spark would otherwise retain them until garbage collection, so consecutive corpus-sized
    shuffles would accumulate on executor disks.
    """
    with settings_changed(spark, _SHUFFLE_CLEANUP_CONF), temporary_tables(
        spark
    ) as materialize:
        yield materialize

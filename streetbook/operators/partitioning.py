"""Repartitioning helpers for work whose cost is not proportional to its size in bytes.

Adaptive query execution (AQE) sizes tasks by compressed bytes. Short, repetitive text is therefore
coalesced into few tasks, even though parsing it, or writing it to hundreds of directories, needs
high parallelism. These shuffles keep all of ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One task can sort this many rows of a few hundred bytes each in memory.
ROWS_PER_SORT_PARTITION = 1_000_000


def hash_repartition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions."""
    return df.repartition(_get_shuffle_partitions(df), *columns)


def repartition_for_sort(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Like :func:`hash_repartition`, but use more partitions if sorting ``n_rows`` would spill."""
    return df.repartition(
        max(_get_shuffle_partitions(df), n_rows // ROWS_PER_SORT_PARTITION), *columns
    )


def repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition ``df`` to limit files per output partition while writing large ones in parallel.

    The range bounds come from a sample, so ``df`` should be cheap to read twice.
    """
    return df.repartitionByRange(
        _get_shuffle_partitions(df), *partition_cols, F.xxhash64(*df.columns)
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

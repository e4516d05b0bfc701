"""Skew-tolerant projections, unions, joins and top-k."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_and_rename(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``aliases``, in mapping order."""
    return df.select(*(F.col(old).alias(new) for old, new in aliases.items()))


def drop_all_null_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop the rows that are null in all of ``columns``, by default in every column."""
    return df.dropna(how="all", subset=columns)


def union_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *conditions: Column,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup table with few rows per key.

    The join is null-safe; filter null keys from ``lookup_df`` if they should not match. Any extra
    ``conditions`` are added to the join condition.

    AQE broadcasts ``lookup_df`` if it turns out to be small, and otherwise splits the skewed
    partitions of ``df``. It can split them only if both sides come directly from a shuffle, which
    a plain join skips for a table that was just grouped by the join key. Null-safe keys are hashed
    differently from the grouping keys, which forces that shuffle.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*key_aliases.values())


def with_group_size(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the row count of each row's group, without shuffling a whole group into one task."""
    return join_lookup_table(
        df, df.groupBy(*group_cols).agg(F.count("*").alias(output_col)), group_cols
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole large
    group. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_in_order(*columns: str) -> Column:
    """Aggregate to a struct of the first row ordered by ``columns``, ascending with nulls last."""
    sort_key = []
    for name in columns:
        sort_key += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.min(F.struct(*sort_key))

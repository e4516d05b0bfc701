"""Merge the change data capture (CDC) feed of inserts, updates and deletes into the street table.

Changes can arrive late or duplicated. A street's changes are ordered by event time, then by change
id; arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.layout import STREET_COLUMNS
from streetbook.operators.relational import top_k_per_group
from streetbook.sources.scratch import resolve_output_folder
from streetbook.sources.stored_table import COMPACT_AFTER, StoredTable
from streetbook.sources.tables import SCHEMAS, read_table

INSERT, UPDATE, DELETE = "INS", "UPD", "DEL"


def usable_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have a street id, a timestamp and a known change kind."""
    return changes.filter(_rejection_reason().isNull())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per street, with ``live`` set to false for deletes."""
    latest_first = [F.desc("changed_at"), F.desc("change_id")]
    latest = top_k_per_group(usable_changes(changes), ["log_nu"], latest_first, 1).drop(
        "rank"
    )
    return latest.withColumn("live", F.col("change_kind") != DELETE)


def quarantine_invalid_changes(changes: DataFrame, output: str) -> None:
    """Append invalid changes and their rejection ``reason`` to ``output/quarantine``."""
    invalid = changes.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    invalid.distinct().write.parquet(f"{output}/quarantine", "append")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined changes, deduplicated across all runs."""
    return spark.read.parquet(f"{output}/quarantine").distinct()


def get_street_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the stored table of raw streets, versioned by their latest change's time and id."""
    schema = f"{SCHEMAS['streets']}, last_change_id bigint, last_changed_at timestamp"
    version_columns = ["last_changed_at", "last_change_id"]
    return StoredTable(spark, f"{output}/streets", schema, ["log_nu"], version_columns)


def merge_changes(
    streets: DataFrame,
    changes: DataFrame,
    output: str,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Merge ``changes`` into the table under ``output``, seeded with ``streets``, and return it.

    An insert or update is an upsert that replaces all rows of its street; a delete removes them.
    Deletes leave tombstones, so an older, late-arriving change cannot restore a deleted street.
    Each run writes only a delta, and the table is compacted after ``compact_after`` runs.
    """
    table = get_street_table(streets.sparkSession, output)
    if not table.exists():
        table.create(streets.withColumn("live", F.lit(True)))
    quarantine_invalid_changes(changes, output)
    updates = get_latest_changes(changes).select(
        *STREET_COLUMNS,
        F.col("change_id").alias("last_change_id"),
        F.col("changed_at").alias("last_changed_at"),
        "live",
    )
    table.append(updates)
    table.compact(compact_after)
    return table.read().drop("last_changed_at")


def merge_street_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Merge the change feed into ``output/streets`` and quarantine invalid changes."""
    return merge_changes(
        read_table(spark, data_dir, "streets"),
        read_table(spark, data_dir, "street_changes"),
        resolve_output_folder(spark, output, "merge_street_changes"),
        compact_after,
    )


def _rejection_reason() -> Column:
    return (
        F.when(F.col("log_nu").isNull(), "no_street_id")
        .when(F.col("changed_at").isNull(), "no_time")
        .when(F.col("change_kind").isin(INSERT, UPDATE, DELETE), None)
        .otherwise("unknown_kind")
    )

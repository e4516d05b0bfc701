"""Streaming upserts of the postal rows for changed streets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.operators.relational import union_parts
from streetbook.plans.changes.feed import get_latest_changes, quarantine_invalid_changes
from streetbook.plans.postal.table import POSTAL_SCHEMA, postal_rows
from streetbook.sources.scratch import materialize, resolve_output_folder
from streetbook.sources.stored_table import COMPACT_AFTER, StoredTable
from streetbook.sources.tables import read_table, stream_table
from streetbook.streaming.runner import run_available_now

_CHANGE_COLUMNS = ("log_nu", "change_id", "changed_at")
_SCHEMA = f"log_nu string, change_id bigint, changed_at timestamp, {POSTAL_SCHEMA}"


def upsert_change_stream(
    changes: DataFrame,
    neighbourhoods: DataFrame,
    localities: DataFrame,
    output: str,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Upsert a change stream into ``output/postal`` and return the table's rows.

    The table retains each street's latest change, including deletes, and only a newer change can
    supersede it. The stream therefore needs no state or watermark, and tolerates arbitrarily late
    or duplicate changes.
    """
    version_cols = ["changed_at", "change_id"]
    table = StoredTable(
        changes.sparkSession, f"{output}/postal", _SCHEMA, ["log_nu"], version_cols
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        quarantine_invalid_changes(batch_df, output)
        latest_df = materialize(get_latest_changes(batch_df))
        postal_df = postal_rows(
            latest_df.filter("live"),
            neighbourhoods,
            localities,
            carry=[*_CHANGE_COLUMNS, "live"],
        )
        # A tombstone records the change even if it leaves the street with no postal rows.
        tombstones = latest_df.select(*_CHANGE_COLUMNS, F.lit(False).alias("live"))
        table.append(union_parts([postal_df, tombstones]))
        table.compact(compact_after)

    run_available_now(changes, upsert_batch, output)
    return table.read().drop("changed_at")


def stream_postal_upserts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compact_after: int = COMPACT_AFTER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the postal rows of changed streets from the street change stream."""
    return upsert_change_stream(
        stream_table(spark, data_dir, "street_changes", files_per_batch),
        read_table(spark, data_dir, "neighbourhoods"),
        read_table(spark, data_dir, "localities"),
        resolve_output_folder(spark, output, "stream_postal_upserts"),
        compact_after,
    )

"""Diff the previous and current releases, and incrementally refresh the postal table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.operators.relational import join_lookup_table
from streetbook.plans.postal.cleaning import typed_streets
from streetbook.plans.postal.table import POSTAL_COLUMNS, POSTAL_SCHEMA, postal_rows
from streetbook.sources.scratch import resolve_output_folder
from streetbook.sources.stored_table import COMPACT_AFTER, StoredTable
from streetbook.sources.tables import read_release, read_table


def compare_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both tables as ``n_before`` and ``n_after``."""
    old = before.withColumn("is_old", F.lit(True))
    new = after.withColumn("is_old", F.lit(False))
    combined = old.unionByName(new)
    return combined.groupBy(*before.columns).agg(
        F.count_if("is_old").alias("n_before"),
        F.count_if(~F.col("is_old")).alias("n_after"),
    )


def diff_streets(prior_streets: DataFrame, streets: DataFrame) -> DataFrame:
    """Return one row per street id whose set of cleaned rows differs between two raw tables."""
    street_id = "cod_logradouro"
    row_counts = compare_row_counts(
        typed_streets(prior_streets), typed_streets(streets)
    )
    rows = (
        row_counts.filter(F.col(street_id).isNotNull())
        .withColumns({"in_old": F.col("n_before") > 0, "in_new": F.col("n_after") > 0})
        .drop("n_before", "n_after")
    )
    # Most streets are unchanged, so limit the column-level comparison to those that differ.
    changed_ids = (
        rows.filter(F.col("in_old") != F.col("in_new")).select(street_id).distinct()
    )
    rows = join_lookup_table(rows, changed_ids, street_id, "inner")

    id_columns = [street_id, "in_old", "in_new"]
    string_columns = [
        F.col(name).cast("string") for name in rows.columns if name not in id_columns
    ]
    column_values = (
        rows.select(*id_columns, *string_columns)
        .unpivot(id_columns, None, "column_name", "value")
        .groupBy(street_id, "column_name", "value")
        .agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))
    )
    in_old = F.bool_or("in_old")
    in_new = F.bool_or("in_new")
    changed_columns = F.collect_set(
        F.when(F.col("in_old") != F.col("in_new"), F.col("column_name"))
    )
    cep = F.when(F.col("column_name") == "cep", F.col("value").try_cast("bigint"))
    return column_values.groupBy(street_id).agg(
        F.when(~in_old, "added")
        .when(~in_new, "removed")
        .otherwise("changed")
        .alias("difference"),
        F.when(in_old & in_new, F.array_join(F.sort_array(changed_columns), ",")).alias(
            "changed_columns"
        ),
        F.min(F.when(F.col("in_old"), cep)).alias("old_cep"),
        F.min(F.when(F.col("in_new"), cep)).alias("new_cep"),
    )


def read_stored_postal_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the postal table maintained by :func:`refresh_stored_table`, including duplicates."""
    copy_index = F.explode(F.sequence(F.lit(1), "n_after"))
    return (
        _get_row_count_table(spark, output)
        .read()
        .withColumn("copy", copy_index)
        .select(*POSTAL_COLUMNS)
    )


def refresh_stored_table(
    initial_rows: DataFrame,
    current_rows: DataFrame,
    output: str,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Sync ``output/postal_table`` to ``current_rows``, seeding a new table with ``initial_rows``.

    Returns each changed row with its counts before and after, so applying the changes is
    idempotent. They serve as both the table's next delta and the change file for consumers, so each
    refresh has its own file, and an interrupted run cannot update the table but lose its changes.
    """
    table = _get_row_count_table(current_rows.sparkSession, output)
    is_live = F.col("n_after") > 0
    if not table.exists():
        table.create(
            compare_row_counts(initial_rows.limit(0), initial_rows).withColumn(
                "live", is_live
            )
        )
    row_counts = compare_row_counts(
        read_stored_postal_table(current_rows.sparkSession, output), current_rows
    )
    changes = table.append(
        row_counts.filter("n_before != n_after").withColumn("live", is_live)
    )
    table.compact(compact_after)
    return changes.drop("live")


def diff_street_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streets added, removed or changed since the previous release."""
    prior_streets = read_table(spark, data_dir, "prior_streets")
    return diff_streets(prior_streets, read_table(spark, data_dir, "streets"))


def refresh_postal_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Update the stored postal table to the current release and return the rows to add and remove.

    The table is initialised from the previous release if it does not exist yet.
    """
    streets, *place_tables = read_release(spark, data_dir)
    return refresh_stored_table(
        postal_rows(read_table(spark, data_dir, "prior_streets"), *place_tables),
        postal_rows(streets, *place_tables),
        resolve_output_folder(spark, output, "refresh_postal_table"),
        compact_after,
    )


def _get_row_count_table(spark: SparkSession, output: str) -> StoredTable:
    schema = f"{POSTAL_SCHEMA}, n_before bigint, n_after bigint"
    return StoredTable(spark, f"{output}/postal_table", schema, POSTAL_COLUMNS)

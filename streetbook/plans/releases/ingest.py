"""End-to-end ingestion of releases into postal rows and CSV files.

All releases are processed in a single pass. Their files are extracted and parsed once into a
columnar table, which is used both to validate each release and to build its rows. A failed release
is reported and produces no rows; it does not block the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import is_not_numeric
from streetbook.layout import LOCALITIES, NEIGHBOURHOODS, STREETS, Layout
from streetbook.operators.relational import select_and_rename
from streetbook.plans.postal.cleaning import USED_COLUMNS
from streetbook.plans.postal.table import POSTAL_HEADER, postal_rows, write_postal_csv
from streetbook.plans.releases.contents import (
    OK,
    archive_blocks,
    archive_inventory,
    chosen_entries,
    classify,
    expected_fields,
    folder_blocks,
    table_blocks,
    take_inventory,
    write_report,
)
from streetbook.sources.delimited import (
    add_header_only_files,
    field_columns,
    split_into_fields,
)
from streetbook.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_tables,
    write_table,
)
from streetbook.sources.tables import read_table


@dataclass(frozen=True)
class ParsedReleases:
    """Materialized ``records`` for a set of releases, and an ``inventory`` of their statuses."""

    records: DataFrame
    inventory: DataFrame
    layout: Layout

    @classmethod
    def from_archives(
        cls, archives: DataFrame, layout: Layout, carry: Sequence[str] = ()
    ) -> ParsedReleases:
        """Parse downloaded archives, passing their ``carry`` columns through to the inventory."""
        downloads_df = archives.select("archive_path", *carry, "archive_bytes")
        blocks = classify(archive_blocks(downloads_df, layout), layout)
        records_df = materialize(_parse_records(blocks, layout), "file_role")
        inventory = archive_inventory(_entries(records_df, layout), layout, carry)
        return cls(records_df, materialize(inventory), layout)

    @classmethod
    def from_blocks(cls, blocks: DataFrame, layout: Layout) -> ParsedReleases:
        """Parse the classified blocks of releases that are already extracted."""
        records_df = materialize(_parse_records(blocks, layout), "file_role")
        return cls(
            records_df,
            materialize(take_inventory(_entries(records_df, layout), layout)),
            layout,
        )

    def union(self, other: ParsedReleases) -> ParsedReleases:
        """Return the union with ``other``, which must contain a disjoint set of releases."""
        records_df = self.records.unionByName(other.records)
        return ParsedReleases(
            records_df, self.inventory.unionByName(other.inventory), self.layout
        )

    def postal_rows(self, inventory: DataFrame) -> DataFrame:
        """Return ``release`` and the postal columns for the valid releases in ``inventory``."""
        selected_df = chosen_entries(self.records.filter("kept"), inventory)

        def build_raw_table(role: str) -> DataFrame:
            column_mapping = {
                self.layout.field_of(role, column): column
                for column in USED_COLUMNS[role]
            }
            role_df = selected_df.filter(F.col("file_role") == role)
            return select_and_rename(role_df, {"release": "release", **column_mapping})

        raw_tables = map(build_raw_table, (STREETS, NEIGHBOURHOODS, LOCALITIES))
        return postal_rows(*raw_tables, scope=["release"])


def check_archives(archives: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Build the inventory of each download in a single pass, without materializing anything."""
    blocks = archive_blocks(archives.select("archive_path", "archive_bytes"), layout)
    return archive_inventory(
        _entries(_parse_records(classify(blocks, layout), layout), layout), layout
    )


def ingest_archives(
    archives: DataFrame,
    output: str,
    layout: Layout = Layout(),
    single_file: bool = False,
) -> DataFrame:
    """Ingest downloads (``archive_path``, ``archive_bytes``) and return their postal rows.

    Each valid release is written to its own CSV folder under ``output/postal``. The same rows are
    written to ``output/postal_rows`` as one Parquet table, which unlike CSV distinguishes nulls
    from empty strings. ``output/report`` lists each release's ``folder`` or failure reason, and
    stays empty until all files are written. Each run overwrites all three outputs and cleans up
    the extracted data.
    """
    with temporary_tables(archives.sparkSession):
        postal_df = _publish_releases(
            ParsedReleases.from_archives(archives, layout), output, single_file
        )
    return postal_df.withColumnRenamed("release", "archive_path")


def ingest_files(
    files_df: DataFrame,
    output: str,
    layout: Layout = Layout(),
    single_file: bool = False,
) -> DataFrame:
    """Ingest extracted files (``file_path``, ``file_bytes``). See :func:`ingest_archives`."""
    return _ingest_unpacked(table_blocks(files_df, layout), output, layout, single_file)


def ingest_folders(
    spark: SparkSession,
    root: str,
    output: str,
    layout: Layout = Layout(),
    single_file: bool = False,
) -> DataFrame:
    """Ingest the extracted releases in the subfolders of ``root``. Supports files of any size."""
    return _ingest_unpacked(
        folder_blocks(spark, root, layout), output, layout, single_file
    )


def validate_releases(
    spark: SparkSession, data_dir: str, layout: Layout = Layout()
) -> DataFrame:
    """Report whether each download can be ingested, with the failure reason if it cannot."""
    inventory = check_archives(read_table(spark, data_dir, "release_archives"), layout)
    return inventory.select(
        F.col("release").alias("archive_path"), "inner_archive", "status"
    )


def ingest_releases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Layout = Layout(),
    single_file: bool = False,
) -> DataFrame:
    """Build the postal table from each downloaded nested zip archive, and write it as CSV."""
    output_dir = resolve_output_folder(spark, output, "ingest_releases")
    archives = read_table(spark, data_dir, "release_archives")
    return ingest_archives(archives, output_dir, layout, single_file)


def ingest_extracted_releases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Layout = Layout(),
    single_file: bool = False,
) -> DataFrame:
    """Build the postal table from each already extracted release, and write it as CSV."""
    output_dir = resolve_output_folder(spark, output, "ingest_extracted_releases")
    return ingest_files(
        read_table(spark, data_dir, "release_files"), output_dir, layout, single_file
    )


def _parse_records(blocks: DataFrame, layout: Layout) -> DataFrame:
    """Parse classified blocks into one row per record, with the used fields and a ``kept`` flag.

    Entries with no records also produce a row so that they appear in the inventory.
    """
    text_df = blocks.withColumn(
        "text", F.when(F.col("file_role").isNotNull(), F.col("text"))
    )
    has_valid_field_count = F.coalesce(
        F.array_size("fields") <= expected_fields(layout), F.lit(False)
    )
    used_fields = {
        layout.field_of(role, name)
        for role, names in USED_COLUMNS.items()
        for name in names
    }
    named_cols = zip(
        layout.field_names, field_columns(layout.field_names, layout.input_dialect)
    )
    selected_cols = [column for name, column in named_cols if name in used_fields]
    records_df = split_into_fields(text_df.drop("block_no"), layout.input_dialect)
    return records_df.select(
        "*", has_valid_field_count.alias("kept"), *selected_cols
    ).drop("fields")


def _entries(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the distinct source entries of ``records_df`` with any ``bad_code`` values in each."""
    role = F.when(F.col("kept"), F.col("file_role"))
    code = F.when(role == STREETS, F.col(layout.field_of(STREETS, "cep"))).when(
        role == LOCALITIES, F.col(layout.field_of(LOCALITIES, "mun_nu"))
    )
    bad_code = F.when(is_not_numeric("code"), F.col("code"))
    checked_df = records_df.withColumn("code", code).withColumn("bad_code", bad_code)
    return checked_df.drop("kept", "code", *layout.field_names).distinct()


def _ingest_unpacked(
    blocks: DataFrame, output: str, layout: Layout, single_file: bool
) -> DataFrame:
    with temporary_tables(blocks.sparkSession):
        postal_df = _publish_releases(
            ParsedReleases.from_blocks(blocks, layout), output, single_file
        )
    return postal_df.withColumnRenamed("release", "release_name")


def _publish_releases(
    releases: ParsedReleases, output: str, single_file: bool
) -> DataFrame:
    is_valid = F.col("status") == OK
    release_id = _release_id(F.col("release"))
    partition_path = F.when(is_valid, F.concat(F.lit("postal/release_id="), release_id))
    report_df = releases.inventory.withColumn("folder", partition_path)
    write_table(report_df.limit(0), f"{output}/report")

    postal_df = write_table(releases.postal_rows(report_df), f"{output}/postal_rows")
    dialect = releases.layout.output_dialect
    export_df = postal_df.withColumn("release_id", release_id)
    write_postal_csv(
        export_df, f"{output}/postal", dialect, single_file, folder_by=["release_id"]
    )
    empty_releases_df = report_df.filter(is_valid).join(
        postal_df.select("release").distinct(), "release", "anti"
    )
    empty_partitions_df = empty_releases_df.select(release_id.alias("release_id"))
    add_header_only_files(
        empty_partitions_df, f"{output}/postal", POSTAL_HEADER, dialect
    )
    write_report(report_df, f"{output}/report")
    return postal_df


def _release_id(release: Column) -> Column:
    """Build a filesystem-safe id from the release name's sanitized suffix and its hash."""
    sanitized_suffix = F.regexp_replace(
        F.right(release, F.lit(48)), "[^0-9A-Za-z.]+", "_"
    )
    return F.concat(
        sanitized_suffix, F.lit("-"), F.left(F.sha2(release, 256), F.lit(32))
    )

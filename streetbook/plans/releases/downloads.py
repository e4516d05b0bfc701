"""Landing zone jobs: extract downloads, detect duplicates and publish the latest releases."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.layout import Layout
from streetbook.operators.ordered import RangePartitionedRows
from streetbook.operators.relational import (
    join_lookup_table,
    top_k_per_group,
    union_parts,
)
from streetbook.plans.postal.table import POSTAL_COLUMNS, POSTAL_SCHEMA
from streetbook.plans.releases.contents import OK
from streetbook.plans.releases.ingest import ParsedReleases
from streetbook.sources.archives import expand_archives
from streetbook.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_tables,
    write_table,
)
from streetbook.sources.stored_table import StoredTable
from streetbook.sources.tables import read_table
from streetbook.sources.zip_members import MEMBER_SCHEMA

logger = logging.getLogger(__name__)


def unpack_archives(archives: DataFrame, output: str) -> DataFrame:
    """Extract downloads and their nested archives to ``output``, and return :func:`read_members`.

    Each download is read and decompressed once. All extracted blocks are written to
    ``output/member_blocks``, and corrupt archives are listed in ``output/corrupt_archives``.
    """
    downloads_df = archives.select(
        "archive_path", F.col("archive_bytes").alias("content")
    )
    entries_df = expand_archives(downloads_df, inner_pattern=r".*\.zip")
    extracted_df = entries_df.dropna("all", subset=["content", "error"])
    blocks = write_table(extracted_df, f"{output}/member_blocks")
    corrupt_df = blocks.dropna(subset="error").select(
        "archive_path", "inner_archive", "error"
    )
    if n_corrupt := write_table(corrupt_df, f"{output}/corrupt_archives").count():
        logger.warning(
            "%d archive(s) are corrupt; see %s/corrupt_archives", n_corrupt, output
        )
    return read_members(archives.sparkSession, output)


def read_members(spark: SparkSession, output: str) -> DataFrame:
    """Read the extracted files as numbered ``content`` blocks, excluding corrupt archives.

    ``inner_archive`` is null for members of the top-level archive. The last block of each file
    contains its ``size_bytes`` and ``sha256``.
    """
    reader = spark.read.schema(f"archive_path string, {MEMBER_SCHEMA}")
    corrupt_df = reader.parquet(f"{output}/corrupt_archives")
    corrupt_df = corrupt_df.select(
        "archive_path", F.col("inner_archive").alias("damaged")
    )
    in_corrupt_archive = F.col("damaged").isNull() | (
        F.col("damaged") == F.col("inner_archive")
    )
    blocks = reader.parquet(f"{output}/member_blocks")
    return join_lookup_table(
        blocks, corrupt_df, "archive_path", "left_anti", in_corrupt_archive
    ).drop("error")


def detect_duplicate_downloads(archives: DataFrame) -> DataFrame:
    """Return each download's checksum, its feed's previous download, and whether the two match."""
    checksums_df = archives.select(
        "archive_path",
        "feed_id",
        "fetched_at",
        F.sha2("archive_bytes", 256).alias("sha256"),
    )
    # Materialize first, or range partition sampling would read and hash every archive again.
    sorted_rows = RangePartitionedRows(
        materialize(checksums_df), ["feed_id", "fetched_at", "archive_path"]
    )
    lag_cols = {"archive_path": "previous_path", "sha256": "previous_sha256"}
    is_unchanged = (
        F.col("sha256").eqNullSafe(F.col("previous_sha256")).alias("unchanged")
    )
    with_previous_df = sorted_rows.add_previous(lag_cols, within=["feed_id"]).rows
    return with_previous_df.select(
        "archive_path", "feed_id", "sha256", "previous_path", is_unchanged
    )


def get_feed_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table that stores the current snapshot of every feed."""
    schema = (
        f"feed_id bigint, archive_path string, fetched_at timestamp, {POSTAL_SCHEMA}"
    )
    version_cols = ["fetched_at", "archive_path"]
    return StoredTable(spark, f"{output}/feeds", schema, ["feed_id"], version_cols)


def publish_feeds(
    archives: DataFrame, output: str, layout: Layout = Layout()
) -> DataFrame:
    """Replace each feed's snapshot with its latest valid download, and return all snapshots.

    A snapshot is left unchanged if ``archives`` has no newer valid download for its feed.
    ``output/failed_feeds`` lists the feeds whose latest download failed, with the reason.
    """
    feed_table = get_feed_table(archives.sparkSession, output)
    with temporary_tables(archives.sparkSession):
        releases = _parse_latest_with_fallback(
            archives, layout, f"{output}/failed_feeds"
        )
        latest_valid_df = _newest(releases.inventory.filter(F.col("status") == OK))
        updates_df = feed_table.newer(
            latest_valid_df.withColumn("archive_path", F.col("release"))
        )
        feed_table.append(_build_snapshots(releases, materialize(updates_df)))
    feed_table.compact()
    return feed_table.read().select("feed_id", "archive_path", *POSTAL_COLUMNS)


def unpack_release_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract every download and its nested archives into a stored table of member files."""
    output_dir = resolve_output_folder(spark, output, "unpack_release_archives")
    blocks = unpack_archives(
        read_table(spark, data_dir, "release_archives"), output_dir
    )
    return blocks.filter(F.col("sha256").isNotNull()).drop("block_no", "content")


def detect_unchanged_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag downloads identical to their feed's previous one, so that a rebuild can be skipped."""
    return detect_duplicate_downloads(read_table(spark, data_dir, "release_archives"))


def publish_latest_releases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Publish one postal snapshot per feed from its latest valid download."""
    output_dir = resolve_output_folder(spark, output, "publish_latest_releases")
    return publish_feeds(
        read_table(spark, data_dir, "release_archives"), output_dir, layout
    )


def _parse_latest_with_fallback(
    archives: DataFrame, layout: Layout, report_path: str
) -> ParsedReleases:
    """Parse each feed's latest download; if it fails, report it and parse the older ones too."""
    metadata_cols = ["feed_id", "fetched_at"]
    metadata_df = archives.select(
        F.col("archive_path").alias("release"), *metadata_cols
    )
    latest_paths_df = materialize(
        _newest(metadata_df).select("release").toDF("archive_path")
    )
    latest_archives_df = archives.join(latest_paths_df, "archive_path", "left_semi")
    releases = ParsedReleases.from_archives(
        latest_archives_df, layout, carry=metadata_cols
    )

    failed_df = write_table(
        releases.inventory.filter(F.col("status") != OK), report_path
    )
    if not (n_failed := failed_df.count()):
        return releases
    logger.warning(
        "the newest download of %d feed(s) failed; see %s", n_failed, report_path
    )
    failed_feed_archives_df = archives.join(failed_df, "feed_id", "left_semi")
    fallback_df = failed_feed_archives_df.join(
        latest_paths_df, "archive_path", "left_anti"
    )
    return releases.union(
        ParsedReleases.from_archives(fallback_df, layout, carry=metadata_cols)
    )


def _build_snapshots(releases: ParsedReleases, inventory: DataFrame) -> DataFrame:
    versions_df = inventory.select("release", "feed_id", "fetched_at")
    postal_df = releases.postal_rows(inventory).withColumn("live", F.lit(True))
    # A marker row with live=False records the version even when the snapshot has no streets.
    snapshot_dfs = [
        join_lookup_table(postal_df, versions_df, "release"),
        versions_df.withColumn("live", F.lit(False)),
    ]
    return union_parts(snapshot_dfs).withColumnRenamed("release", "archive_path")


def _newest(inventory: DataFrame) -> DataFrame:
    latest_first = [F.desc("fetched_at"), F.desc("release")]
    return top_k_per_group(inventory, ["feed_id"], latest_first, 1).drop("rank")

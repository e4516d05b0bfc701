"""Incremental ingestion of release archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.layout import Layout
from streetbook.plans.postal.table import POSTAL_SCHEMA
from streetbook.plans.releases.ingest import ParsedReleases
from streetbook.sources.scratch import materialize, resolve_output_folder
from streetbook.sources.stored_table import StoredTable
from streetbook.sources.tables import stream_table
from streetbook.streaming.runner import read_batches, run_available_now, write_batch

_LEDGER_SCHEMA = (
    "archive_path string, status string, detail string, "
    "n_rows bigint, n_codes bigint, n_complete bigint, batch_id bigint"
)
_REQUIRED_ADDRESS_COLUMNS = ("cep", "logradouro", "nome_bairro", "nome_localidade")


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the ingestion ledger: one row per processed archive, with its status and counts."""
    return _get_ledger_table(spark, output).read()


def read_ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the postal rows of all successfully ingested archives."""
    return read_batches(
        spark, f"{output}/postal", f"archive_path string, {POSTAL_SCHEMA}"
    )


def ingest_archive_stream(
    archives: DataFrame, output: str, layout: Layout = Layout()
) -> DataFrame:
    """Append the rows of each new archive to ``output/postal`` exactly once; return the ledger."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = _get_ledger_table(batch_df.sparkSession, output)
        if batch_id > 0:
            # Identify the few duplicate deliveries by path to avoid shuffling archive contents.
            processed = (
                ledger.read()
                .filter(F.col("batch_id") < batch_id)
                .select("archive_path")
            )
            duplicates = processed.join(
                batch_df.select("archive_path"), "archive_path", "left_semi"
            )
            batch_df = batch_df.join(
                materialize(duplicates), "archive_path", "left_anti"
            )
        releases = ParsedReleases.from_archives(batch_df, layout)
        inventory = releases.inventory
        postal_df = releases.postal_rows(inventory).withColumnRenamed(
            "release", "archive_path"
        )
        written_df = write_batch(postal_df, f"{output}/postal", batch_id)
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "live": F.lit(True),
        }
        ledger.append(
            _build_ledger_entries(inventory, written_df).withColumns(metadata_columns)
        )
        ledger.compact()

    run_available_now(archives, ingest_batch, output)
    return read_ledger(archives.sparkSession, output)


def stream_release_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Layout = Layout(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each incoming release archive exactly once and record it in the ledger."""
    archives = stream_table(spark, data_dir, "release_archives", files_per_batch)
    output_dir = resolve_output_folder(spark, output, "stream_release_ingest")
    return ingest_archive_stream(archives, output_dir, layout).drop(
        "detail", "batch_id"
    )


def _get_ledger_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/ledger", _LEDGER_SCHEMA, ["archive_path"])


def _build_ledger_entries(inventory: DataFrame, postal_df: DataFrame) -> DataFrame:
    counts = postal_df.groupBy("archive_path").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("cep").alias("n_codes"),
        F.call_function("count", *_REQUIRED_ADDRESS_COLUMNS).alias("n_complete"),
    )
    statuses = inventory.select(
        F.col("release").alias("archive_path"), "status", "detail"
    )
    return statuses.join(counts, "archive_path", "left").fillna(0)

"""Run streaming queries with a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streetbook.session import settings_changed
from streetbook.sources.filesystem import StoragePath
from streetbook.sources.scratch import temporary_tables, write_table

# Unbounded deduplication state outgrows the default on-heap state store, so use RocksDB.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def run_available_now(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output: str,
    output_mode: str = "append",
) -> None:
    """Process all available data with ``handle_batch``, blocking until the query finishes.

    Offsets and state are stored in ``output/checkpoint``, so the next run processes only new data.
    An interrupted batch is replayed with the same ID, so ``handle_batch`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream.sparkSession):
            handle_batch(batch_df, batch_id)

    with settings_changed(stream.sparkSession, _ROCKSDB_STATE_CONF):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(run_batch)
            .option("checkpointLocation", f"{output}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Write ``df`` to the table's ``batch_id`` partition, overwriting any previous attempt."""
    return write_table(df, f"{table_path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all batches written by :func:`write_batch`, including the ``batch_id`` column.

    Returns an empty DataFrame if the table does not exist yet.
    """
    schema = f"{schema}, batch_id bigint"
    if not StoragePath(spark, table_path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path)

"""Running counts over the street change and address request streams.

Neither stream has a watermark. A late row must be counted in its event-time window however late it
is, and a duplicate delivery has the same timestamps as the original, so deduplication state can
never be evicted. The IDs are kept in the state store, partitioned by ID across the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.times import MICROS_PER_HOUR, utc_clock, utc_hour_start
from streetbook.functions.typed_input import typed_postal_code
from streetbook.plans.changes.feed import DELETE, INSERT, UPDATE, usable_changes
from streetbook.plans.postal.code_lookup import get_known_codes
from streetbook.sources.scratch import materialize, resolve_output_folder
from streetbook.sources.stored_table import StoredTable
from streetbook.sources.tables import read_table, stream_table
from streetbook.streaming.runner import run_available_now


def count_daily_changes(changes: DataFrame) -> DataFrame:
    """Count valid changes of each kind, and those over an hour late, per UTC day and state."""
    kind = F.col("change_kind")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    valid_changes = usable_changes(changes).select(
        "change_id",
        utc_clock("changed_at").cast("date").alias("change_day"),
        "ufe_sg",
        kind,
        (delay_micros > MICROS_PER_HOUR).alias("is_late"),
    )
    return (
        valid_changes.dropDuplicates(["change_id"])
        .groupBy("change_day", "ufe_sg")
        .agg(
            F.count_if(kind == INSERT).alias("n_inserts"),
            F.count_if(kind == UPDATE).alias("n_updates"),
            F.count_if(kind == DELETE).alias("n_deletes"),
            F.count_if("is_late").alias("n_late"),
        )
    )


def count_hourly_requests(requests: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Count requests per UTC hour: in total, without a postal code, and with an unknown code.

    Stateful streams run without adaptive query execution, so a shuffle join would be skewed, with
    all requests for a hot key in one task. ``known_codes`` is broadcast as a bitmap instead. Codes
    have eight digits, so the bitmap never exceeds 1,562,500 64-bit words, regardless of the size
    of the postal table.
    """
    word_no = F.shiftright("cep", 6).alias("word_no")
    bit_no = (F.col("cep") % 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_no)
    bitmap = materialize(
        known_codes.groupBy(word_no).agg(F.bit_or(bit_mask).alias("word"))
    )

    parsed_requests = requests.filter(F.col("requested_at").isNotNull()).select(
        "request_id",
        utc_hour_start("requested_at").alias("hour_start"),
        typed_postal_code("typed_cep").alias("cep"),
    )
    n_unknown = F.count_if(F.bit_get(F.zeroifnull("word"), bit_no) == 0)
    return (
        parsed_requests.dropDuplicates(["request_id"])
        .select("*", word_no)
        .join(F.broadcast(bitmap), "word_no", "left")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("cep").isNull()).alias("n_no_code"),
            n_unknown.alias("n_unknown"),
            F.try_divide(n_unknown, F.count("cep")).alias("unknown_share"),
        )
    )


def run_streaming_aggregation(
    totals: DataFrame, group_by: Sequence[str], output: str
) -> DataFrame:
    """Run a streaming aggregation and return the latest totals for each group.

    Each micro-batch appends only the updated groups to ``output/totals``.
    """
    table = StoredTable(
        totals.sparkSession, f"{output}/totals", totals.schema.toDDL(), group_by
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.append(batch_df.withColumn("live", F.lit(True)))
        table.compact()

    run_available_now(totals, upsert_batch, output, "update")
    return table.read()


def stream_change_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count daily inserts, updates, deletes and late arrivals in the street change stream."""
    changes = stream_table(spark, data_dir, "street_changes", files_per_batch)
    output_dir = resolve_output_folder(spark, output, "stream_change_counts")
    return run_streaming_aggregation(
        count_daily_changes(changes), ["change_day", "ufe_sg"], output_dir
    )


def stream_unknown_code_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the hourly share of unknown codes in requests to detect a stale postal table."""
    requests = stream_table(spark, data_dir, "address_requests", files_per_batch)
    known_codes = get_known_codes(
        read_table(spark, data_dir, "streets"),
        read_table(spark, data_dir, "localities"),
    )
    output_dir = resolve_output_folder(spark, output, "stream_unknown_code_counts")
    return run_streaming_aggregation(
        count_hourly_requests(requests, known_codes), ["hour_start"], output_dir
    )

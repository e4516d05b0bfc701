"""Street version history (SCD Type 2), point-in-time lookups and postal code redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import postal_code
from streetbook.functions.text import street_label
from streetbook.functions.typed_input import typed_postal_code
from streetbook.operators.graphs import follow_pointers
from streetbook.operators.intervals import (
    NO_LOWER_BOUND,
    NO_UPPER_BOUND,
    with_covering_values,
)
from streetbook.operators.ordered import RangePartitionedRows
from streetbook.operators.relational import join_lookup_table, union_parts
from streetbook.plans.changes.feed import DELETE, usable_changes
from streetbook.sources.scratch import materialize, resolve_output_folder, write_table
from streetbook.sources.tables import read_table

HISTORY_COLUMNS = ("log_nu", "change_id", "cep", "logradouro", "valid_from", "valid_to")

# Maps columns of the next change to their names on the version that it closes.
_LEAD_COLUMN_NAMES = {
    "valid_from": "valid_to",
    "change_id": "ended_by",
    "cep": "next_cep",
}


def build_street_versions(streets: DataFrame, changes: DataFrame) -> DataFrame:
    """Build every version of each street's code and label, valid from one change until the next.

    ``streets`` provides the initial versions. In addition to the history columns, the result has
    ``ended_by``, the id of the next change, and ``next_cep``, the postal code that change sets.
    """
    code = F.nullifzero(postal_code("cep"))
    label = street_label("tlo_tx", "log_no").alias("logradouro")
    opens_version = F.col("change_kind") != DELETE
    events = usable_changes(changes).select(
        "log_nu",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        opens_version.alias("opens"),
        F.when(opens_version, code).alias("cep"),
        label,
    )
    ordered_events = RangePartitionedRows(
        events.distinct(), ["log_nu", "valid_from", "change_id"]
    )
    first_change = F.min(
        F.struct(
            *(F.col(name).alias(alias) for name, alias in _LEAD_COLUMN_NAMES.items())
        )
    )
    first_changes = ordered_events.rows.groupBy("log_nu").agg(
        first_change.alias("first")
    )

    snapshot = streets.dropna(subset="log_nu").select(
        "log_nu", code.alias("cep"), label
    )
    change_versions = ordered_events.add_next(
        _LEAD_COLUMN_NAMES, within=["log_nu"]
    ).rows.filter("opens")
    initial_versions = join_lookup_table(
        snapshot.distinct(), first_changes.select("log_nu", "first.*"), "log_nu"
    )
    return union_parts([change_versions, initial_versions]).select(
        *HISTORY_COLUMNS, "ended_by", "next_cep"
    )


def lookup_streets_at_request_time(
    requests: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count the streets with each request's code at request time and return the lowest-id one.

    Requests without a timestamp or postal code are dropped.
    """
    request_points = requests.select(
        "request_id",
        typed_postal_code("typed_cep").alias("cep"),
        F.unix_micros("requested_at").alias("at"),
    )
    start = F.coalesce(F.unix_micros("valid_from"), F.lit(NO_LOWER_BOUND)).alias(
        "start"
    )
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(NO_UPPER_BOUND)).alias("end")
    # Only a street's initial versions can overlap, so this leaves one label at any point in time.
    street = F.struct("log_nu", F.min("logradouro").alias("logradouro")).alias("value")
    intervals = versions.groupBy("cep", "log_nu", start, end).agg(street)
    return with_covering_values(
        request_points.dropna().distinct(), intervals, ["cep"]
    ).select("request_id", "cep", F.col("n_values").alias("n_streets"), "min_value.*")


def resolve_code_redirects(versions: DataFrame) -> DataFrame:
    """Follow each retired postal code's redirects to an active code, or nulls if there is none."""
    code_change = F.when(
        F.col("next_cep") != F.col("cep"), F.struct("valid_to", "ended_by", "next_cep")
    )
    successor = F.max(code_change)["next_cep"].alias("successor")
    is_live = F.bool_or(F.col("valid_to").isNull() & F.col("cep").isNotNull()).alias(
        "is_live"
    )
    codes = materialize(versions.groupBy("cep").agg(successor, is_live))
    retired_codes = codes.filter(~F.col("is_live") & F.col("successor").isNotNull())
    paths = follow_pointers(
        retired_codes.select("cep", "successor").toDF("node", "next")
    )
    redirects = join_lookup_table(
        paths, codes.select(F.col("cep").alias("end"), "is_live"), "end"
    )
    return redirects.select(
        F.col("node").alias("old_cep"),
        F.when(F.col("is_live"), F.col("end")).alias("current_cep"),
        F.when(F.col("is_live"), F.col("hops").cast("int")).alias("hops"),
    )


def street_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each street's codes, labels and validity intervals to ``output/street_history``."""
    path = f"{resolve_output_folder(spark, output, 'street_history')}/street_history"
    return write_table(_read_versions(spark, data_dir).select(*HISTORY_COLUMNS), path)


def addresses_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the street for each user-entered postal code as of the request time."""
    requests = read_table(spark, data_dir, "address_requests")
    return lookup_streets_at_request_time(requests, _read_versions(spark, data_dir))


def postal_code_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired postal code to its current replacement."""
    return resolve_code_redirects(_read_versions(spark, data_dir))


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    streets = read_table(spark, data_dir, "streets")
    return build_street_versions(streets, read_table(spark, data_dir, "street_changes"))

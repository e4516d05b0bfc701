"""Address lookups by postal code."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetbook.operators.crowds import find_skewed_keys
from streetbook.operators.relational import join_lookup_table, union_parts
from streetbook.plans.addresses.requests import (
    build_normalized_postal_rows,
    normalize_requests,
    extract_request_codes,
)
from streetbook.plans.postal.code_lookup import build_code_lookup
from streetbook.plans.postal.table import POSTAL_COLUMNS
from streetbook.sources.scratch import keeps_only_result, materialize
from streetbook.sources.tables import read_release, read_table

CODES_PER_SECTOR = 1000
DIRECT_COMPARISON_LIMIT = 64

# The address fields to verify, highest priority first.
_ADDRESS_FIELDS = ("uf", "locality", "street", "neighbourhood")


def lookup_official_addresses(requests: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Join each request to its official address in ``code_lookup`` by postal code."""
    status = F.when(F.col("cep").isNull(), "no_code").otherwise(
        F.coalesce("code_level", F.lit("unknown"))
    )
    joined = join_lookup_table(extract_request_codes(requests), code_lookup, "cep")
    return joined.select("request_id", status.alias("lookup_status"), *POSTAL_COLUMNS)


def find_nearest_codes(requests: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """For each request whose code is not in ``code_lookup``, find the nearest code in its sector.

    The search runs on distinct codes, so a window holds at most one sector's 1000 codes.
    """
    request_codes = extract_request_codes(requests).filter(F.col("cep").isNotNull())
    address = F.struct(F.col("cep").alias("nearest_cep"), "nome_localidade", "uf")
    all_codes = union_parts(
        [
            code_lookup.select("cep", address.alias("address")),
            request_codes.select("cep"),
        ]
    )
    all_codes = all_codes.groupBy("cep").agg(F.max("address").alias("address"))

    sector_window = Window.partitionBy(F.floor(F.col("cep") / CODES_PER_SECTOR))
    neighbours = all_codes.withColumns(
        {
            "below": F.last("address", ignorenulls=True).over(
                sector_window.orderBy("cep")
            ),
            "above": F.last("address", ignorenulls=True).over(
                sector_window.orderBy(F.desc("cep"))
            ),
        }
    )
    above_is_closer = F.expr("above.nearest_cep - cep < cep - below.nearest_cep")
    nearest = F.when(above_is_closer, F.col("above")).otherwise(
        F.coalesce("below", "above")
    )
    unknown_codes = neighbours.filter(F.col("address").isNull()).select(
        "cep", nearest.alias("nearest")
    )
    return join_lookup_table(request_codes, unknown_codes, "cep", "inner").select(
        "request_id", "cep", "nearest.*"
    )


@keeps_only_result
def address_agreement(
    requests: DataFrame, folded: DataFrame, direct_limit: int = DIRECT_COMPARISON_LIMIT
) -> DataFrame:
    """For each request whose code is in ``folded``, flag the fields matching that code's best row.

    Codes with up to ``direct_limit`` rows are compared row by row. For skewed codes with more, one
    row is kept per distinct value of each field subset, and a request joins only to the rows for
    its own sixteen subsets. The best row's matching fields form one such subset, so the result is
    the same.
    """
    fields = F.struct(*_ADDRESS_FIELDS)
    input_df = normalize_requests(requests).select(
        "request_id", "cep", fields.alias("typed")
    )
    reference_df = materialize(folded.select("cep", fields.alias("listed"))).dropna(
        subset="cep"
    )
    skewed_keys = find_skewed_keys(reference_df, ["cep"], direct_limit)
    if skewed_keys is None:
        pairs = join_lookup_table(input_df, reference_df, "cep", "inner")
    else:
        input_df = materialize(input_df)
        direct_pairs = join_lookup_table(
            input_df,
            join_lookup_table(reference_df, skewed_keys, "cep", "left_anti"),
            "cep",
            "inner",
        )
        skewed_sides = (
            join_lookup_table(df, skewed_keys, "cep", "left_semi")
            for df in (input_df, reference_df)
        )
        pairs = direct_pairs.unionByName(_join_on_field_subsets(*skewed_sides))

    flags = F.struct(
        *(_field_matches(field).alias(f"{field}_ok") for field in _ADDRESS_FIELDS)
    )
    best_matches = pairs.groupBy("request_id", "cep").agg(F.max(flags).alias("flags"))
    return best_matches.select("request_id", "cep", "flags.*")


def enrich_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the official address to every input address by its postal code."""
    requests = read_table(spark, data_dir, "address_requests")
    return lookup_official_addresses(
        requests, build_code_lookup(*read_release(spark, data_dir))
    )


def nearest_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """For input codes that do not exist, suggest the closest one in the same five-digit sector."""
    requests = read_table(spark, data_dir, "address_requests")
    return find_nearest_codes(
        requests, build_code_lookup(*read_release(spark, data_dir))
    )


def verify_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request's state, locality, street and neighbourhood against its postal code."""
    requests = read_table(spark, data_dir, "address_requests")
    return address_agreement(
        requests, build_normalized_postal_rows(*read_release(spark, data_dir))
    )


def _field_matches(field: str) -> Column:
    return F.coalesce(F.col("typed")[field] == F.col("listed")[field], F.lit(False))


def _join_on_field_subsets(input_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    join_keys = ["cep", "subset"]
    deduplicated = (
        _explode_field_subsets(reference_df, "listed")
        .groupBy(*join_keys)
        .agg(F.min("listed").alias("listed"))
    )
    # The planner does not know that both sides have grown sixteenfold, and might broadcast one.
    pairs = join_lookup_table(
        _explode_field_subsets(input_df, "typed"),
        deduplicated.hint("merge"),
        join_keys,
        "inner",
    )
    return pairs.drop("subset")


def _explode_field_subsets(df: DataFrame, address_col: str) -> DataFrame:
    """Explode to one row per ``subset`` of the address fields, with excluded fields set to null."""
    combinations = product(
        *((F.col(address_col)[field], F.lit(None)) for field in _ADDRESS_FIELDS)
    )
    subsets = F.array(*(F.array(*values) for values in combinations))
    return df.withColumn("subset", F.explode(F.array_distinct(subsets)))

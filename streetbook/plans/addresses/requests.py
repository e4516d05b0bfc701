"""Normalise user-entered addresses for matching against the postal table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.stretches import parse_stretch
from streetbook.functions.text import fold
from streetbook.functions.typed_input import house_number, typed_postal_code
from streetbook.plans.postal.table import postal_rows
from streetbook.sources.tables import read_table


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Parse postal codes and house numbers as integers, normalise names and deduplicate."""
    return requests.select(
        "request_id",
        typed_postal_code("typed_cep").alias("cep"),
        fold("typed_street").alias("street"),
        house_number("house_no").alias("house_number"),
        fold("typed_neighbourhood").alias("neighbourhood"),
        fold("typed_locality").alias("locality"),
        fold("typed_uf").alias("uf"),
    ).distinct()


def extract_request_codes(requests: DataFrame) -> DataFrame:
    """Like :func:`normalize_requests`, but read and return only the request id and postal code."""
    code = typed_postal_code("typed_cep").alias("cep")
    return requests.select("request_id", code).distinct()


def build_normalized_postal_rows(
    streets: DataFrame,
    neighbourhoods: DataFrame,
    localities: DataFrame,
    extra_columns: Sequence[str] = (),
    keep_street_repeats: bool = False,
) -> DataFrame:
    """Build the postal table with normalised names, using the column names of normalised requests.

    Place names are normalised before the joins, once per place rather than once per street.
    """
    neighbourhoods = neighbourhoods.withColumn("bai_no", fold("bai_no"))
    localities = localities.withColumn("loc_no", fold("loc_no"))
    joined = postal_rows(
        streets,
        neighbourhoods,
        localities,
        carry=extra_columns,
        keep_street_repeats=keep_street_repeats,
    )
    return normalize_joined_rows(joined, extra_columns)


def normalize_joined_rows(
    joined: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`build_normalized_postal_rows`, for joined rows with normalised place names."""
    return joined.select(
        *extra_columns,
        "cep",
        fold("logradouro").alias("street"),
        F.col("nome_bairro").alias("neighbourhood"),
        F.col("nome_localidade").alias("locality"),
        fold("uf").alias("uf"),
        parse_stretch("complemento_logradouro").alias("stretch"),
    )


def find_frequent_codes(requests: DataFrame, min_share: float) -> DataFrame:
    """Return counts for postal codes used by at least ``min_share`` of the requests with a code.

    The counts are exact. Deduplicating requests requires a shuffle anyway, and after it the
    cardinality of postal codes is too low for a sketch to save anything.
    """
    counts = (
        extract_request_codes(requests)
        .groupBy("cep")
        .agg(F.count("cep").alias("approx_requests"))
    )
    total = counts.select(F.sum("approx_requests")).scalar()
    return counts.filter(
        F.col("approx_requests") >= F.greatest(total * min_share, F.lit(1))
    )


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user-entered addresses and normalise them for matching against the postal table."""
    return normalize_requests(read_table(spark, data_dir, "address_requests"))


def frequent_requested_codes(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the postal codes that occur frequently in address requests."""
    return find_frequent_codes(
        read_table(spark, data_dir, "address_requests"), min_share
    )

"""Address lookups by state, locality, street and house number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.stretches import parse_stretch
from streetbook.functions.typed_input import MAX_HOUSE_NUMBER
from streetbook.operators.intervals import (
    NO_LOWER_BOUND,
    NO_UPPER_BOUND,
    with_covering_values,
)
from streetbook.operators.relational import join_lookup_table
from streetbook.operators.similarity import join_closest_matches
from streetbook.plans.addresses.requests import (
    build_normalized_postal_rows,
    normalize_addresses,
)
from streetbook.sources.scratch import keeps_only_result, materialize
from streetbook.sources.tables import read_release, read_table

MAX_EDITS = 2

_LOCALITY_KEY = ["uf", "locality"]
_STREET_KEY = [*_LOCALITY_KEY, "street"]

# House numbers are encoded on one axis: 0 for a missing number, then the even side, then the odd.
_NO_NUMBER = 0
_SIDE_OFFSETS = {"even": 0, "odd": MAX_HOUSE_NUMBER + 1}


def extract_number_ranges(streets: DataFrame) -> DataFrame:
    """Parse the bounds and side of each distinct street id and number-range complement."""
    complement = F.col("log_complemento")
    pairs = (
        streets.select("log_nu", complement)
        .filter(complement.contains("- "))
        .distinct()
    )
    parsed = pairs.withColumn("stretch", parse_stretch(complement))
    return parsed.dropna(subset="stretch").select(
        "log_nu", "log_complemento", "stretch.*"
    )


def hash_locality_key() -> Column:
    """Hash ``uf`` and ``locality`` into a 64-bit ``place`` key to keep shuffled rows narrow."""
    return F.when(
        F.concat(*_LOCALITY_KEY).isNotNull(), F.xxhash64(*_LOCALITY_KEY)
    ).alias("place")


def encode_house_number(number: Column) -> Column:
    """Map a nullable house number to a position on the axis of :func:`explode_number_intervals`."""
    offset = F.when(number % 2 == 0, _SIDE_OFFSETS["even"]).otherwise(
        _SIDE_OFFSETS["odd"]
    )
    return F.coalesce(number + offset, F.lit(_NO_NUMBER))


def explode_number_intervals(df: DataFrame) -> DataFrame:
    """Explode each number range (``stretch``) into one row per (``start``, ``end``) interval.

    A row without a range covers the whole street, and every row matches a missing house number.
    """

    def make_interval(start: Column | int, end: Column | int) -> Column:
        return F.struct(
            F.lit(start).cast("bigint").alias("start"),
            F.lit(end).cast("bigint").alias("end"),
        )

    first = F.col("stretch.first_no")
    last = F.coalesce("stretch.last_no", F.lit(MAX_HOUSE_NUMBER))
    side_intervals = (
        F.when(
            F.col("stretch.side").isin(side, "both"),
            make_interval(first + offset, last + offset + 1),
        )
        for side, offset in _SIDE_OFFSETS.items()
    )
    whole_street = F.array(make_interval(NO_LOWER_BOUND, NO_UPPER_BOUND))
    range_intervals = F.array(
        make_interval(_NO_NUMBER, _NO_NUMBER + 1), *side_intervals
    )
    intervals = F.when(F.col("stretch").isNull(), whole_street).otherwise(
        range_intervals
    )
    return df.select("*", F.inline(intervals)).dropna(subset="start")


@keeps_only_result
def codes_by_address(addresses: DataFrame, folded: DataFrame) -> DataFrame:
    """Count the codes in ``folded`` matching each normalized request; return the code if unique."""
    reference_df = folded.select(*_STREET_KEY, F.col("cep").alias("value"), "stretch")
    position = encode_house_number(F.col("house_number")).alias("at")
    input_df = addresses.select("request_id", *_STREET_KEY, position)
    matches = with_covering_values(
        input_df, explode_number_intervals(reference_df), _STREET_KEY
    )
    return matches.select(
        "request_id",
        F.col("n_values").alias("n_codes"),
        F.when(F.col("n_values") == 1, F.col("min_value")).alias("found_cep"),
    )


@keeps_only_result
def closest_streets(
    addresses: DataFrame, folded: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each normalized request to the closest street of its locality in ``folded``.

    The search is exact: no match within ``max_edits`` is missed.
    """
    join_keys = ["place", "street"]
    reference_df = materialize(
        folded.select(hash_locality_key(), "street").distinct()
    ).dropna()
    exact_lookup = reference_df.withColumn("edit_distance", F.lit(0))
    input_df = addresses.select("request_id", hash_locality_key(), "street")
    input_df = materialize(join_lookup_table(input_df, exact_lookup, join_keys)).dropna(
        subset=join_keys
    )

    # Only streets without an exact match go through the similarity join.
    unmatched = input_df.filter(F.col("edit_distance").isNull())
    fuzzy_matches = join_closest_matches(
        unmatched, reference_df, ["place"], "street", max_edits, keep_ties=False
    )
    exact_matches = (
        input_df.withColumnRenamed("street", "matched_street").drop("place").dropna()
    )
    return exact_matches.union(fuzzy_matches.select("request_id", "target", "distance"))


def street_number_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse complements that describe a house number range into bounds and a street side."""
    return extract_number_ranges(read_table(spark, data_dir, "streets"))


def find_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal code of each input address from its state, locality, street and number."""
    addresses = normalize_addresses(spark, data_dir)
    return codes_by_address(
        addresses, build_normalized_postal_rows(*read_release(spark, data_dir))
    )


def fuzzy_match_streets(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match misspelt input streets to the closest official street in their locality."""
    addresses = normalize_addresses(spark, data_dir)
    return closest_streets(
        addresses,
        build_normalized_postal_rows(*read_release(spark, data_dir)),
        max_edits,
    )

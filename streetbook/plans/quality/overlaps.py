"""Detect house numbers covered by more than one postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.stretches import street_range_contains
from streetbook.functions.typed_input import MAX_HOUSE_NUMBER
from streetbook.operators.intervals import with_covering_values
from streetbook.plans.addresses.by_street import (
    encode_house_number,
    explode_number_intervals,
)
from streetbook.plans.addresses.requests import build_normalized_postal_rows
from streetbook.sources.scratch import keeps_only_result, materialize
from streetbook.sources.tables import read_release

_STREET_KEY = ["uf", "locality", "street"]


@keeps_only_result
def contested_numbers(folded: DataFrame) -> DataFrame:
    """Return house numbers where a range starts inside another code's range on the same street.

    When two ranges overlap, one always starts inside the other. Checking only the first even and
    first odd number of each range therefore finds every overlap without a pairwise comparison.
    """
    ranges_df = folded.select(*_STREET_KEY, "stretch", F.col("cep").alias("value"))
    ranges_df = materialize(ranges_df.dropna(subset="stretch")).dropna()
    range_start = F.greatest("stretch.first_no", F.lit(1))
    house_number = F.col("house_number")
    start_points_df = (
        ranges_df.withColumn(
            "house_number", F.explode(F.array(range_start, range_start + 1))
        )
        .filter(
            street_range_contains(F.col("stretch"), house_number)
            & (house_number <= MAX_HOUSE_NUMBER)
        )
        .select(
            *_STREET_KEY, house_number, encode_house_number(house_number).alias("at")
        )
    )
    coverage_df = with_covering_values(
        start_points_df, explode_number_intervals(ranges_df), _STREET_KEY
    )
    overlaps_df = coverage_df.filter(F.col("n_values") > 1).drop("at")
    return overlaps_df.withColumnsRenamed(
        {"n_values": "n_codes", "min_value": "first_cep"}
    )


def overlapping_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the house numbers where ranges with different postal codes overlap on a street."""
    return contested_numbers(
        build_normalized_postal_rows(*read_release(spark, data_dir))
    )

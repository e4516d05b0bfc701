"""Conversions for consumers that require no nulls, no infinities, only strings or a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import postal_code
from streetbook.operators import columns
from streetbook.operators.relational import union_parts
from streetbook.sources.tables import read_table

STREET_SOURCES = ("streets", "prior_streets", "street_changes")


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw streets with an integer postal code and missing values filled with zero."""
    streets = read_table(spark, data_dir, "streets")
    return columns.fill_missing(streets.withColumn("cep", postal_code("cep")))


def infinity_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing input house numbers with zero, then replace positive infinity with null."""
    requests = read_table(spark, data_dir, "address_requests")
    house_numbers = requests.select("request_id", "typed_street", "house_no")
    filled = columns.fill_missing(house_numbers, exclude=["request_id", "typed_street"])
    return columns.infinity_to_null(filled)


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed with an integer postal code and all other columns cast to string."""
    changes = read_table(spark, data_dir, "street_changes")
    return columns.stringify(
        changes.withColumn("cep", postal_code("cep")), exclude=["cep"]
    )


def union_street_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current, prior and changed streets by column name."""
    return union_parts(
        read_table(spark, data_dir, name).select(F.lit(name).alias("source_table"), "*")
        for name in STREET_SOURCES
    )

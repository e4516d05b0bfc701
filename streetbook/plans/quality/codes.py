"""Data quality checks for postal and municipality codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import (
    MAX_MUNICIPALITY_CODE,
    MAX_POSTAL_CODE,
    coerce_code,
    coerce_key,
)
from streetbook.operators.relational import join_lookup_table, union_parts
from streetbook.plans.postal.table import POSTAL_COLUMNS, postal_rows
from streetbook.sources.scratch import keeps_only_result, materialize
from streetbook.sources.tables import read_release


def find_invalid_codes(streets: DataFrame, localities: DataFrame) -> DataFrame:
    """Return each invalid raw ``cep`` and ``mun_nu`` value with its failure reason and row count."""
    raw_codes_df = union_parts(
        df.select(
            F.lit(col_name).alias("column_name"), F.col(col_name).alias("raw_value")
        ).dropna()
        for df, col_name in ((streets, "cep"), (localities, "mun_nu"))
    )
    key = F.col("key")
    is_postal = F.col("column_name") == "cep"
    max_code = F.when(is_postal, MAX_POSTAL_CODE).otherwise(MAX_MUNICIPALITY_CODE)
    invalid_df = raw_codes_df.filter(
        ~F.coalesce(coerce_key("raw_value").between(1, max_code), F.lit(False))
    )
    reason = (
        F.when(coerce_code("raw_value").isNull(), "not_numeric")
        .when(key.isNull(), "fraction")
        .when(key == 0, "zero")
        .otherwise("out_of_range")
    )
    counts_df = invalid_df.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.withColumn("key", coerce_key("raw_value")).select(
        "column_name", "raw_value", reason.alias("problem"), "n_rows"
    )


@keeps_only_result
def shared_codes(postal: DataFrame) -> DataFrame:
    """Return postal codes shared by distinct addresses, with street label and locality counts."""
    # Duplicate codes are rare, so filter to their rows before shuffling and counting.
    postal = materialize(postal)
    duplicate_codes_df = (
        postal.groupBy("cep")
        .agg(F.count("cep").alias("n"))
        .filter("n > 1")
        .select("cep")
    )
    addresses_df = (
        join_lookup_table(postal, duplicate_codes_df, "cep", "inner")
        .groupBy(*POSTAL_COLUMNS)
        .count()
    )
    # Wrap values in a struct so that count_distinct includes nulls.
    counts_df = addresses_df.groupBy("cep").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_addresses"),
        F.count_distinct(F.struct("logradouro")).alias("n_labels"),
        F.count_distinct(F.struct("uf", "nome_localidade")).alias("n_places"),
    )
    return counts_df.filter(F.col("n_addresses") > 1)


def invalid_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid codes that would fail a strict run or be silently truncated, nulled or kept."""
    streets, _, localities = read_release(spark, data_dir)
    return find_invalid_codes(streets, localities)


def shared_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes that map to multiple addresses and so cannot be used as a lookup key."""
    return shared_codes(postal_rows(*read_release(spark, data_dir)))

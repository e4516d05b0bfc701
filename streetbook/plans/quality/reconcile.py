"""Row count reconciliation between the raw streets and the postal table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.operators.relational import join_lookup_table
from streetbook.plans.postal.cleaning import (
    typed_localities,
    typed_neighbourhoods,
    typed_streets,
)
from streetbook.sources.tables import read_release


def row_balance(
    streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame
) -> DataFrame:
    """Break down each state's row count by duplicates, unmatched keys, fan-out and all-null rows.

    A street's output row count is derived from the number of distinct dimension rows matching its
    two join keys, so the postal table itself is never built.
    """
    typed_streets_df = typed_streets(streets)
    counts_df = typed_streets_df.groupBy(*typed_streets_df.columns).agg(
        F.count("*").alias("n_raw")
    )
    is_blank_locality = _all_blank(
        "nome_localidade", "desc_localidade", F.nullifzero("municipio_ibge")
    )
    locality_counts_df = _count_versions_per_key(
        typed_localities(localities), "cod_localidade", is_blank_locality, "town"
    )
    neighbourhood_counts_df = _count_versions_per_key(
        typed_neighbourhoods(neighbourhoods),
        "cod_bairro",
        _all_blank("nome_bairro"),
        "quarter",
    )
    counts_df = join_lookup_table(
        join_lookup_table(counts_df, locality_counts_df, "cod_localidade"),
        neighbourhood_counts_df,
        "cod_bairro",
    )

    def compute_fan_out(count_field: str) -> Column:
        """Multiply both dimensions' counts, treating an unmatched key as one all-null row."""
        return F.coalesce(f"town.{count_field}", F.lit(1)) * F.coalesce(
            f"quarter.{count_field}", F.lit(1)
        )

    is_blank_street = _all_blank(
        F.nullifzero("cep"), "logradouro", "complemento_logradouro", "uf"
    )
    n_joined = F.sum(compute_fan_out("n_versions"))
    n_dropped = F.sum(F.when(is_blank_street, compute_fan_out("n_blank")).otherwise(0))
    return counts_df.groupBy("uf").agg(
        F.sum("n_raw").alias("n_raw"),
        F.count("*").alias("n_distinct"),
        F.count_if(F.col("town").isNull()).alias("n_no_locality"),
        F.count_if(F.col("quarter").isNull()).alias("n_no_neighbourhood"),
        (n_joined - F.count("*")).alias("n_multiplied"),
        n_dropped.alias("n_dropped"),
        (n_joined - n_dropped).alias("n_output"),
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per state between the raw streets and the postal table."""
    return row_balance(*read_release(spark, data_dir))


def _all_blank(*columns: Column | str) -> Column:
    all_null = F.lit(True)
    for column in columns:
        all_null &= F.isnull(column)
    return all_null


def _count_versions_per_key(
    dimension_df: DataFrame, key_col: str, is_blank: Column, output_col: str
) -> DataFrame:
    counts = F.struct(
        F.count("*").alias("n_versions"), F.count_if(is_blank).alias("n_blank")
    )
    return (
        dimension_df.filter(F.col(key_col).isNotNull())
        .distinct()
        .groupBy(key_col)
        .agg(counts.alias(output_col))
    )

"""Stratified sampling of the postal table for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.operators.relational import join_lookup_table, top_k_per_group
from streetbook.plans.postal.table import postal_rows
from streetbook.sources.tables import read_release


def stratified_sample(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per stratum, adding its size as ``stratum_rows``.

    Selects the rows with the smallest seeded hash, so the sample is deterministic for a given
    input and seed, regardless of row order or task retries.
    """
    df = df.distinct()
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)))
    sampled_df = top_k_per_group(
        df.withColumn("lot", row_hash), [stratum_col], ["lot", *df.columns], sample_size
    )
    stratum_sizes_df = df.groupBy(stratum_col).agg(F.count("*").alias("stratum_rows"))
    return join_lookup_table(
        sampled_df.select(*df.columns), stratum_sizes_df, stratum_col
    )


def sample_streets_for_audit(
    spark: SparkSession, data_dir: str, rows_per_state: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of postal rows from each state for manual review."""
    return stratified_sample(
        postal_rows(*read_release(spark, data_dir)), "uf", rows_per_state, seed
    )

"""Approximate statistics from mergeable sketches, for quickly profiling a new release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.plans.postal.cleaning import typed_streets
from streetbook.sources.tables import read_table

# 2^15 registers: 16 kB per sketch, and a standard error of 0.6 percent.
_SKETCH_BITS = 15
# Bounds the relative rank error of a percentile at 1/10,000.
_PERCENTILE_ACCURACY = 10_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(streets: DataFrame) -> DataFrame:
    """Estimate distinct counts of postal codes, labels and neighbourhoods per state and in total.

    Only HyperLogLog sketches are shuffled, and the total is the union of the per-state sketches.
    """
    sketch_inputs = {
        "approx_codes": F.nullifzero("cep"),
        "approx_labels": F.col("logradouro"),
        "approx_neighbourhoods": F.col("cod_bairro"),
    }
    sketches = (
        F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
        for name, column in sketch_inputs.items()
    )
    state_sketches = (
        typed_streets(streets)
        .groupBy("uf")
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    merged_sketches = state_sketches.agg(
        F.lit(None).cast("string").alias("uf"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(
            F.hll_union_agg(name, allowDifferentLgConfigK=True).alias(name)
            for name in sketch_inputs
        ),
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in sketch_inputs]
    per_state, overall = (
        df.select(F.lit(grain).alias("grain"), "uf", "n_rows", *estimates)
        for grain, df in (("state", state_sketches), ("total", merged_sketches))
    )
    return per_state.unionByName(overall)


def estimate_neighbourhood_size_percentiles(streets: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of streets per neighbourhood, by state."""
    sizes = (
        typed_streets(streets).distinct().groupBy("uf", "cod_bairro").count().dropna()
    )
    percentiles = F.percentile_approx(
        "count", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return sizes.groupBy("uf").agg(
        F.count("*").alias("n_neighbourhoods"),
        *(percentiles[i].alias(name) for i, name in enumerate(_PERCENTILES)),
        F.max("count").alias("max_size"),
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postal codes, street labels and neighbourhoods per state and overall."""
    return estimate_distinct_counts(read_table(spark, data_dir, "streets"))


def approx_neighbourhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of streets per neighbourhood in each state."""
    return estimate_neighbourhood_size_percentiles(
        read_table(spark, data_dir, "streets")
    )

"""Referential integrity checks on the join keys from streets to localities and neighbourhoods.

The postal table hides these issues: an orphan street just gets null columns, a conflicting key
silently fans out its streets, and a dimension row with no streets is omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import coerce_key
from streetbook.operators.relational import join_lookup_table, union_parts
from streetbook.plans.postal.cleaning import (
    typed_localities,
    typed_neighbourhoods,
    typed_streets,
)
from streetbook.sources.tables import read_release

_DIMENSION_KEY = ["dimension", "key_value"]


def find_orphan_keys(
    streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return each unmatched raw foreign key in ``streets`` with the reason and its row count."""
    dimension_keys_df = (
        _places(neighbourhoods, localities).select(*_DIMENSION_KEY).distinct()
    )
    reason = (
        F.when(F.col("raw_key").isNull(), "missing")
        .when(F.col("key_value").isNull(), "unparsable")
        .otherwise("unmatched")
    )
    orphans_df = join_lookup_table(
        _count_key_references(streets), dimension_keys_df, _DIMENSION_KEY, "left_anti"
    )
    return orphans_df.select("dimension", "raw_key", reason.alias("reason"), "n_rows")


def find_conflicting_keys(
    streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return dimension keys with multiple distinct cleaned rows, and their affected street counts."""
    grouped_versions = (
        _places(neighbourhoods, localities).distinct().groupBy(*_DIMENSION_KEY)
    )
    conflicts_df = grouped_versions.agg(F.count("*").alias("n_versions")).filter(
        "n_versions > 1"
    )
    cleaned_df = typed_streets(streets).distinct()
    foreign_keys_df = _unpivot_dimension_keys(
        cleaned_df, "cod_localidade", "cod_bairro", "key_value"
    )
    street_counts_df = foreign_keys_df.groupBy(*_DIMENSION_KEY).agg(
        F.count("*").alias("n_streets")
    )
    return conflicts_df.join(street_counts_df, _DIMENSION_KEY, "left").fillna(
        {"n_streets": 0}
    )


def find_unused_keys(
    streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return each dimension key that no street references, with the name that sorts first."""
    dimensions_df = _places(neighbourhoods, localities)
    names_df = dimensions_df.groupBy(*_DIMENSION_KEY).agg(
        F.min("name").alias("place_name")
    )
    return names_df.join(_count_key_references(streets), _DIMENSION_KEY, "left_anti")


def find_street_mismatches(
    streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return each attribute mismatch between a street and its locality or neighbourhood."""
    state = F.col("ufe_sg")
    locality = F.col("locality")
    neighbourhood = F.col("neighbourhood")
    locality_key = coerce_key("loc_nu").alias("locality")
    locality_checks = [_build_check_struct("locality_state", locality, state)]
    neighbourhood_checks = [
        _build_check_struct("neighbourhood_state", neighbourhood, state),
        _build_check_struct(
            "neighbourhood_locality", neighbourhood, locality.cast("string")
        ),
    ]

    def explode_checks(
        df: DataFrame, checks: list[Column], *passthrough_cols: str
    ) -> DataFrame:
        exploded_df = df.select(*passthrough_cols, F.inline(F.array(*checks)))
        return exploded_df.dropna(subset=["key_value", "value"])

    def add_join_keys(df: DataFrame, neighbourhood_col: str) -> DataFrame:
        neighbourhood_key = coerce_key(neighbourhood_col).alias("neighbourhood")
        return df.select("*", locality_key, neighbourhood_key)

    street_values_df = explode_checks(
        add_join_keys(streets, "bai_nu_ini"),
        locality_checks + neighbourhood_checks,
        "log_nu",
    )
    dimension_values_df = union_parts(
        [
            explode_checks(localities.select(state, locality_key), locality_checks),
            explode_checks(
                add_join_keys(neighbourhoods, "bai_nu"), neighbourhood_checks
            ),
        ]
    )
    joined_df = join_lookup_table(
        street_values_df.withColumnRenamed("value", "street_value"),
        dimension_values_df.withColumnRenamed("value", "other_value").distinct(),
        ["check_name", "key_value"],
        "inner",
    )
    return (
        joined_df.filter(F.col("street_value") != F.col("other_value"))
        .drop("key_value")
        .distinct()
    )


def orphan_street_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List street foreign keys with no matching locality or neighbourhood, and the reason."""
    return find_orphan_keys(*read_release(spark, data_dir))


def conflicting_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locality and neighbourhood keys with conflicting rows, which cause join fan-out."""
    return find_conflicting_keys(*read_release(spark, data_dir))


def unused_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the localities and neighbourhoods without streets, which the postal table omits."""
    return find_unused_keys(*read_release(spark, data_dir))


def street_reference_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets whose state or locality differs from the dimension rows they reference."""
    return find_street_mismatches(*read_release(spark, data_dir))


def _places(neighbourhoods: DataFrame, localities: DataFrame) -> DataFrame:
    """Union both typed dimensions with ``dimension`` and ``name`` columns, dropping null keys."""
    locality_dim_df = typed_localities(localities).withColumnsRenamed(
        {"cod_localidade": "key_value", "nome_localidade": "name"}
    )
    neighbourhood_dim_df = typed_neighbourhoods(neighbourhoods).withColumnsRenamed(
        {"cod_bairro": "key_value", "nome_bairro": "name"}
    )
    dimensions_df = union_parts(
        [
            locality_dim_df.withColumn("dimension", F.lit("localities")),
            neighbourhood_dim_df.withColumn("dimension", F.lit("neighbourhoods")),
        ]
    )
    return dimensions_df.filter(F.col("key_value").isNotNull())


def _count_key_references(streets: DataFrame) -> DataFrame:
    """Count streets per raw foreign key, aggregating first so each distinct value is parsed once."""
    raw_keys_df = _unpivot_dimension_keys(streets, "loc_nu", "bai_nu_ini", "raw_key")
    counts_df = raw_keys_df.groupBy("dimension", "raw_key").agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.withColumn("key_value", coerce_key("raw_key"))


def _unpivot_dimension_keys(
    streets: DataFrame, locality_col: str, neighbourhood_col: str, value_col: str
) -> DataFrame:
    keys_df = streets.select(locality_col, neighbourhood_col).toDF(
        "localities", "neighbourhoods"
    )
    return keys_df.unpivot([], None, "dimension", value_col)


def _build_check_struct(check_name: str, key: Column, value: Column) -> Column:
    """Build a struct of the check name, the dimension key and the attribute value to compare."""
    return F.struct(
        F.lit(check_name).alias("check_name"),
        key.alias("key_value"),
        value.alias("value"),
    )

"""Column profiling to detect shifted fields and format changes in a new release."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import coerce_key
from streetbook.operators.relational import union_parts
from streetbook.sources.tables import read_table


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact column statistics for the given all-string tables, scanning each once."""
    unpivoted_df = union_parts(
        _unpivot_columns(name, df) for name, df in tables.items()
    )
    value_counts_df = unpivoted_df.groupBy("table_name", "column_name", "value").agg(
        F.sum("n").alias("n")
    )

    value, count = F.col("value"), F.col("n")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value, count))
    )
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("n_null"),
        F.count(value).alias("n_distinct"),
        F.sum(F.when(coerce_key(value).isNotNull(), count).otherwise(0)).alias(
            "n_whole"
        ),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        most_frequent["n"].alias("top_count"),
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three raw tables: nulls, distinct values, integers and lengths."""
    table_names = ("streets", "neighbourhoods", "localities")
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    # Add a zero-weight placeholder row so an empty table's columns still appear in the profile.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("n")
    )
    weighted_df = union_parts([df.withColumn("n", F.lit(1)), placeholder_df])
    unpivoted_df = weighted_df.unpivot("n", df.columns, "column_name", "value")
    return unpivoted_df.withColumn("table_name", F.lit(table_name))

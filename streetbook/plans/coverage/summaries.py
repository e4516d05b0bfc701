"""Exact summaries of a release: coverage, code ranges and the most ambiguous street names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import coerce_key
from streetbook.functions.text import fold
from streetbook.operators.ordered import RangePartitionedRows
from streetbook.operators.relational import top_k_per_group
from streetbook.plans.postal.cleaning import typed_streets
from streetbook.plans.postal.table import postal_rows
from streetbook.sources.tables import read_release, read_table


def build_coverage_rollup(postal: DataFrame) -> DataFrame:
    """Roll up row counts, code statistics and completeness by locality, by state and in total."""
    grain = (
        F.when(F.grouping("uf") == 1, "total")
        .when(F.grouping("nome_localidade") == 1, "state")
        .otherwise("locality")
    )
    measures = {
        "n_rows": F.count("*"),
        "n_codes": F.count_distinct("cep"),
        "n_without_code": F.count_if(F.col("cep").isNull()),
        "min_cep": F.min("cep"),
        "max_cep": F.max("cep"),
        "neighbourhood_share": F.count("nome_bairro") / F.count("*"),
    }
    groups = postal.rollup("uf", "nome_localidade")
    totals = groups.agg(
        grain.alias("grain"), *(m.alias(name) for name, m in measures.items())
    )
    return totals.select("grain", "uf", "nome_localidade", *measures)


def find_code_ranges(streets: DataFrame) -> DataFrame:
    """Find maximal ranges of postal codes that belong to one locality, ignoring unused codes.

    A code shared by several localities is assigned to the one with the smallest key.
    """
    code_localities = (
        typed_streets(streets)
        .groupBy("cep")
        .agg(
            F.min(F.when(F.col("cep") > 0, F.col("cod_localidade"))).alias(
                "cod_localidade"
            )
        )
        .dropna(subset="cod_localidade")
    )
    starts_range = ~F.col("cod_localidade").eqNullSafe(F.col("previous_owner"))
    with_range_ids = (
        RangePartitionedRows(code_localities, ["cep"])
        .add_previous({"cod_localidade": "previous_owner"})
        .add_running_totals({"range_no": starts_range.cast("bigint")})
    )
    ranges = with_range_ids.rows.groupBy("range_no", "cod_localidade").agg(
        F.min("cep").alias("first_cep"),
        F.max("cep").alias("last_cep"),
        F.count("*").alias("n_codes"),
    )
    return ranges.select("first_cep", "last_cep", "cod_localidade", "n_codes")


def find_most_widespread_names(streets: DataFrame, per_state: int) -> DataFrame:
    """Return each state's top ``per_state`` normalised street names by number of localities."""
    names = streets.select(
        fold("ufe_sg").alias("uf"),
        fold("log_no").alias("street_name"),
        coerce_key("loc_nu").alias("locality"),
    )
    # Use a conditional count rather than a filter so that each name is normalised only once.
    is_complete = F.col("uf").isNotNull() & F.col("street_name").isNotNull()
    counts = (
        names.distinct()
        .groupBy("uf", "street_name")
        .agg(F.count(F.when(is_complete, F.col("locality"))).alias("n_localities"))
        .filter(F.col("n_localities") > 0)
    )
    top = top_k_per_group(
        counts, ["uf"], [F.desc("n_localities"), "street_name"], per_state
    )
    return top.select(
        "uf", F.col("rank").alias("name_rank"), "street_name", "n_localities"
    )


def postal_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the postal table by locality, by state and in total."""
    return build_coverage_rollup(postal_rows(*read_release(spark, data_dir)))


def locality_code_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all postal codes into ranges that each map to one locality, for routing tables."""
    return find_code_ranges(read_table(spark, data_dir, "streets"))


def top_street_names(
    spark: SparkSession, data_dir: str, per_state: int = 10
) -> DataFrame:
    """Rank each state's street names by the number of localities that have them."""
    return find_most_widespread_names(read_table(spark, data_dir, "streets"), per_state)

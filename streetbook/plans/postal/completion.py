"""Impute missing localities and neighbourhoods from the streets with the nearest postal codes.

Codes are allocated in contiguous ranges by locality and neighbourhood. If a street's foreign key is
unmatched and the nearest codes on both sides share a key, that key very likely applies to it too.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import MAX_POSTAL_CODE
from streetbook.operators.ordered import RangePartitionedRows
from streetbook.operators.relational import join_lookup_table
from streetbook.plans.postal.cleaning import (
    typed_localities,
    typed_neighbourhoods,
    typed_streets,
)
from streetbook.plans.postal.table import POSTAL_COLUMNS, join_cleaned_tables
from streetbook.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_tables,
    write_table,
)
from streetbook.sources.tables import read_release

logger = logging.getLogger(__name__)

_KEY_COLUMNS = {"locality": "cod_localidade", "neighbourhood": "cod_bairro"}


def with_inferred_keys(
    streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame
) -> DataFrame:
    """Replace unmatched foreign keys in typed ``streets`` where the state's nearest codes agree.

    The nearest codes at or below, and at or above, are taken from streets with a valid key. The
    ``_listed`` and ``_inferred`` columns flag matched and imputed locality and neighbourhood keys.
    """
    for dimension, table in zip(_KEY_COLUMNS, (localities, neighbourhoods)):
        valid_keys = table.select(
            _KEY_COLUMNS[dimension], F.lit(True).alias(f"{dimension}_listed")
        ).dropna()
        streets = join_lookup_table(
            streets, valid_keys.distinct(), _KEY_COLUMNS[dimension]
        ).fillna(False, f"{dimension}_listed")
    streets = materialize(streets)

    completed = join_lookup_table(
        streets, _infer_keys_from_nearest_codes(streets), ["uf", "cep"]
    )
    for dimension, key in _KEY_COLUMNS.items():
        inferred_key = F.when(~F.col(f"{dimension}_listed"), F.col(dimension))
        updates = {
            key: F.coalesce(inferred_key, key),
            f"{dimension}_inferred": inferred_key.isNotNull(),
        }
        completed = completed.withColumns(updates).drop(dimension)
    return completed


def complete_postal_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the postal table, imputing unknown localities and neighbourhoods from nearby codes.

    Overwrites ``output/postal_table``. Inferred and unresolved key counts go to ``output/report``.
    """
    folder = resolve_output_folder(spark, output, "complete_postal_table")
    streets, neighbourhoods, localities = read_release(spark, data_dir)
    typed_tables = typed_neighbourhoods(neighbourhoods), typed_localities(localities)
    dimension_tables = [table.distinct() for table in typed_tables]
    flags = [f"{dimension}_inferred" for dimension in _KEY_COLUMNS]
    with temporary_tables(spark):
        completed = materialize(
            with_inferred_keys(typed_streets(streets).distinct(), *dimension_tables)
        )
        report = completed.agg(
            *(F.count_if(flag).alias(f"n_{flag}") for flag in flags),
            *(
                F.count_if(_is_unresolved(dimension)).alias(f"n_{dimension}_unlisted")
                for dimension in _KEY_COLUMNS
            ),
        )
        logger.info(
            "completed keys: %s",
            write_table(report, f"{folder}/report").first().asDict(),
        )
        rows = join_cleaned_tables(completed, *dimension_tables, carry=flags).select(
            *POSTAL_COLUMNS, *flags
        )
        return write_table(rows, f"{folder}/postal_table")


def _is_unresolved(dimension: str) -> Column:
    return ~F.col(f"{dimension}_listed") & ~F.col(f"{dimension}_inferred")


def _infer_keys_from_nearest_codes(streets: DataFrame) -> DataFrame:
    """Infer unmatched ``locality`` and ``neighbourhood`` keys where both nearest codes agree."""
    keys = F.create_map(
        *(
            column
            for dimension, key in _KEY_COLUMNS.items()
            for column in (
                F.lit(dimension),
                F.when(F.col(f"{dimension}_listed"), F.col(key)),
            )
        )
    )
    valid_streets = streets.filter(
        F.col("uf").isNotNull() & F.col("cep").between(1, MAX_POSTAL_CODE)
    )
    # ``given`` is null if a code has no valid key; ``given.key`` is null if its valid keys conflict.
    unambiguous_key = F.when(F.min("key") == F.max("key"), F.min("key")).alias("key")
    codes = (
        valid_streets.select("uf", "cep", F.explode(keys).alias("place", "key"))
        .groupBy("place", "uf", "cep")
        .agg(
            F.when(F.count("key") > 0, F.struct(unambiguous_key)).alias("given"),
            (F.count("key") < F.count("*")).alias("has_gap"),
        )
    )
    neighbours = RangePartitionedRows(codes, ["place", "uf", "cep"])
    neighbours = neighbours.add_nearest(
        "given", "below", "above", within=["place", "uf"]
    ).rows
    inferred = neighbours.filter(
        F.col("has_gap") & (F.col("below.key") == F.col("above.key"))
    )
    return (
        inferred.groupBy("uf", "cep")
        .pivot("place", list(_KEY_COLUMNS))
        .agg(F.min("below.key"))
    )

"""Build a lookup table with exactly one address per valid postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import MAX_POSTAL_CODE, postal_code, postal_code_text
from streetbook.operators.columns import sentinel_to_null
from streetbook.operators.relational import first_in_order, union_parts
from streetbook.plans.postal.cleaning import typed_localities
from streetbook.plans.postal.table import POSTAL_COLUMNS, postal_rows
from streetbook.sources.scratch import resolve_output_folder, write_table
from streetbook.sources.tables import read_release

# When several addresses share a postal code, keep the first in this sort order.
_TIEBREAK_COLUMNS = (
    "uf",
    "nome_localidade",
    "nome_bairro",
    "logradouro",
    "complemento_logradouro",
    "desc_localidade",
    "municipio_ibge",
)


def build_code_lookup(
    streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return one postal row per code, with ``code_level`` indicating its source.

    Small towns have a single code and no streets in the release. These codes produce a
    ``locality``-level row, unless a street has the same code.
    """
    street_rows = postal_rows(
        streets, neighbourhoods, localities, keep_street_repeats=True
    )
    return build_code_lookup_from_rows(street_rows, localities)


def build_code_lookup_from_rows(
    street_rows: DataFrame, localities: DataFrame
) -> DataFrame:
    """Like :func:`build_code_lookup`, but for pre-joined postal rows, which may have duplicates."""
    locality_rows = typed_localities(localities, scope=["cep", "ufe_sg"]).select(
        postal_code("cep").alias("cep"),
        "nome_localidade",
        "desc_localidade",
        "municipio_ibge",
        F.col("ufe_sg").alias("uf"),
    )
    candidates = union_parts(
        [
            street_rows.withColumn("is_town", F.lit(False)),
            sentinel_to_null(locality_rows).withColumn("is_town", F.lit(True)),
        ]
    )
    first_row = first_in_order("is_town", *_TIEBREAK_COLUMNS, "cep").alias("first")
    deduplicated = candidates.groupBy("cep").agg(first_row).select("first.*")
    # Filter after deduplication so that the scan does not parse each code twice.
    valid = deduplicated.filter(F.col("cep").between(1, MAX_POSTAL_CODE))
    level = F.when(F.col("is_town"), "locality").otherwise("street")
    return valid.select(*POSTAL_COLUMNS, level.alias("code_level"))


def get_known_codes(streets: DataFrame, localities: DataFrame) -> DataFrame:
    """Return the ``cep`` values of :func:`build_code_lookup`, with duplicates, in just two scans."""
    raw_codes = union_parts([streets.select("cep"), localities.select("cep")])
    codes = raw_codes.select(postal_code("cep").alias("cep"))
    return codes.filter(F.col("cep").between(1, MAX_POSTAL_CODE))


def publish_code_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one address per eight-digit postal code, including single-code towns.

    Overwrites ``output/code_lookup``.
    """
    path = f"{resolve_output_folder(spark, output, 'publish_code_lookup')}/code_lookup"
    addresses = build_code_lookup(*read_release(spark, data_dir))
    return write_table(addresses.withColumn("cep", postal_code_text("cep")), path)

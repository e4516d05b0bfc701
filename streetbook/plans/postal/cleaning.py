"""Convert raw, all-string release tables to typed rows that are ready to join.

The ``scope`` columns are passed through unchanged. They identify a row's release when multiple
releases are processed in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import coerce_key, municipality_code, postal_code
from streetbook.functions.text import decode_codes, one_line, street_label
from streetbook.layout import LOCALITIES, NEIGHBOURHOODS, STREETS
from streetbook.sources.tables import read_table

# Descriptions of the locality type codes in ``loc_in_tipo_loc``.
LOCALITY_KINDS = {"M": "MUNICIPIO", "D": "DISTRITO", "P": "POVOADO"}

# Source columns required to build the typed rows.
USED_COLUMNS = {
    STREETS: "log_nu ufe_sg loc_nu bai_nu_ini log_no log_complemento cep tlo_tx".split(),
    NEIGHBOURHOODS: "bai_nu loc_nu bai_no".split(),
    LOCALITIES: "loc_nu loc_no loc_in_tipo_loc mun_nu".split(),
}


def typed_streets(
    streets: DataFrame, strict: bool = False, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per raw street. If ``strict``, non-numeric codes raise an error."""
    return streets.select(
        *scope,
        postal_code("cep", strict).alias("cep"),
        street_label("tlo_tx", "log_no").alias("logradouro"),
        one_line("log_complemento").alias("complemento_logradouro"),
        one_line("ufe_sg").alias("uf"),
        one_line("log_nu").alias("cod_logradouro"),
        coerce_key("bai_nu_ini").alias("cod_bairro"),
        coerce_key("loc_nu").alias("cod_localidade"),
    )


def typed_neighbourhoods(
    neighbourhoods: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per raw neighbourhood. Its locality is not a join key and stays text."""
    return neighbourhoods.select(
        *scope,
        coerce_key("bai_nu").alias("cod_bairro"),
        one_line("loc_nu").alias("cod_localidade"),
        one_line("bai_no").alias("nome_bairro"),
    )


def typed_localities(
    localities: DataFrame, strict: bool = False, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per raw locality. If ``strict``, non-numeric codes raise an error."""
    return localities.select(
        *scope,
        coerce_key("loc_nu").alias("cod_localidade"),
        one_line("loc_no").alias("nome_localidade"),
        municipality_code("mun_nu", strict).alias("municipio_ibge"),
        decode_codes(F.col("loc_in_tipo_loc"), LOCALITY_KINDS).alias("desc_localidade"),
    )


def clean_streets(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return distinct streets with a full label, integer join keys and an integer postal code."""
    return typed_streets(read_table(spark, data_dir, "streets"), strict).distinct()


def clean_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct neighbourhoods with an integer join key and a single-line name."""
    return typed_neighbourhoods(
        read_table(spark, data_dir, "neighbourhoods")
    ).distinct()


def clean_localities(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return distinct localities with a decoded type and an integer municipality code."""
    return typed_localities(
        read_table(spark, data_dir, "localities"), strict
    ).distinct()

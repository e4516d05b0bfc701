"""Build a crosswalk for allocating data from five-digit postal sectors to municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import (
    MAX_POSTAL_CODE,
    coerce_key,
    postal_code,
    postal_code_text,
)
from streetbook.operators.relational import join_lookup_table, with_group_size
from streetbook.plans.coverage.areas import inherited_municipalities
from streetbook.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_tables,
    write_table,
)
from streetbook.sources.tables import read_table

SECTOR_DIGITS = 5


def compute_sector_shares(streets: DataFrame, localities: DataFrame) -> DataFrame:
    """Compute each municipality's postal code count (``n_codes``) and ``share`` per ``sector``.

    Districts roll up to their municipality, and a code in several municipalities is split equally.
    ``is_main`` flags the municipality with the most codes; ties go to the lowest IBGE code.
    """
    raw = streets.select("cep", "loc_nu").union(localities.select("cep", "loc_nu"))
    parsed = raw.select(postal_code("cep"), coerce_key("loc_nu")).toDF(
        "cep", "cod_localidade"
    )
    municipalities = inherited_municipalities(localities).dropna(
        subset="municipio_ibge"
    )
    joined = join_lookup_table(parsed, municipalities, "cod_localidade", "inner")
    pairs = materialize(joined.select("cep", "municipio_ibge").distinct())
    pairs = pairs.filter(F.col("cep").between(1, MAX_POSTAL_CODE))

    sector = F.left(postal_code_text("cep"), F.lit(SECTOR_DIGITS)).alias("sector")
    weights = materialize(
        with_group_size(pairs, ["cep"], "n_owners")
        .groupBy(sector, "municipio_ibge")
        .agg(
            F.count("*").alias("n_codes"), F.sum(1 / F.col("n_owners")).alias("weight")
        )
    )
    main_municipality = F.min(F.struct(-F.col("n_codes"), "municipio_ibge"))[
        "municipio_ibge"
    ]
    sector_totals = weights.groupBy("sector").agg(
        F.sum("weight").alias("whole"), main_municipality.alias("main")
    )
    return join_lookup_table(weights, sector_totals, "sector").select(
        "sector",
        "municipio_ibge",
        "n_codes",
        (F.col("weight") / F.col("whole")).alias("share"),
        (F.col("municipio_ibge") == F.col("main")).alias("is_main"),
    )


def publish_sector_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each municipality's share of each five-digit postal sector.

    Overwrites ``output/sector_crosswalk``.
    """
    path = f"{resolve_output_folder(spark, output, 'publish_sector_crosswalk')}/sector_crosswalk"
    streets, localities = (
        read_table(spark, data_dir, name) for name in ("streets", "localities")
    )
    with temporary_tables(spark):
        return write_table(compute_sector_shares(streets, localities), path)

"""Build the postal table: streets with their postal code, neighbourhood, locality and state."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import is_not_numeric, postal_code_text
from streetbook.layout import OutputDialect
from streetbook.operators.columns import sentinel_to_null
from streetbook.operators.relational import (
    drop_all_null_rows,
    select_and_rename,
    union_parts,
)
from streetbook.plans.postal.cleaning import (
    typed_localities,
    typed_neighbourhoods,
    typed_streets,
)
from streetbook.sources.delimited import write_delimited
from streetbook.sources.scratch import resolve_output_folder
from streetbook.sources.tables import read_release

logger = logging.getLogger(__name__)

# Postal table columns in output order. The CSV header uses the same names in upper case.
POSTAL_TYPES = {
    "cep": "bigint",
    "logradouro": "string",
    "complemento_logradouro": "string",
    "nome_bairro": "string",
    "nome_localidade": "string",
    "desc_localidade": "string",
    "municipio_ibge": "bigint",
    "uf": "string",
}
POSTAL_COLUMNS = tuple(POSTAL_TYPES)
POSTAL_HEADER = tuple(name.upper() for name in POSTAL_COLUMNS)
POSTAL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POSTAL_TYPES.items()
)


def join_localities(
    streets: DataFrame, localities: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join typed streets to localities on the locality key.

    There is no broadcast hint because the localities table grows with the data. Spark broadcasts
    it while it is small, and otherwise splits the skewed partitions of large cities across tasks.
    """
    return streets.join(localities, [*scope, "cod_localidade"], "left")


def join_neighbourhoods(
    streets: DataFrame, neighbourhoods: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join typed streets to neighbourhoods, ignoring the neighbourhood's locality key."""
    return streets.join(
        neighbourhoods.drop("cod_localidade"), [*scope, "cod_bairro"], "left"
    )


def join_cleaned_tables(
    streets: DataFrame,
    neighbourhoods: DataFrame,
    localities: DataFrame,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the postal table from tables that are already typed. See :func:`postal_rows`."""
    extra_cols = [*scope, *carry]
    joined_df = join_neighbourhoods(
        join_localities(streets, localities, scope), neighbourhoods, scope
    )
    postal_df = sentinel_to_null(
        joined_df.select(*extra_cols, *POSTAL_COLUMNS), exclude=extra_cols
    )
    return drop_all_null_rows(postal_df, POSTAL_COLUMNS)


def postal_rows(
    streets: DataFrame,
    neighbourhoods: DataFrame,
    localities: DataFrame,
    dedupe: bool = True,
    cep_as_text: bool = False,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
    keep_street_repeats: bool = False,
) -> DataFrame:
    """Build the postal table from the three raw tables as a single lazy plan.

    Null and unparsable join keys never match, while distinct dimension rows with the same key fan
    out the matching streets. Zero is a sentinel for a missing code and is converted to null.
    All-null rows are dropped.

    :param dedupe: deduplicate the input rows after cleaning.
    :param cep_as_text: format the postal code as a zero-padded string.
    :param scope: columns that identify a release in all three tables; added to the join keys.
    :param carry: additional ``streets`` columns to pass through.
    :param keep_street_repeats: skip ``dedupe`` for streets, which saves a shuffle when the rows
        are aggregated downstream anyway.
    """
    typed_streets_df = typed_streets(streets, scope=[*scope, *carry])
    dimension_dfs = (
        typed_neighbourhoods(neighbourhoods, scope=scope),
        typed_localities(localities, scope=scope),
    )
    if dedupe and not keep_street_repeats:
        typed_streets_df = typed_streets_df.distinct()
    postal_df = join_cleaned_tables(
        typed_streets_df,
        *(df.distinct() if dedupe else df for df in dimension_dfs),
        scope,
        carry,
    )
    return (
        postal_df.withColumn("cep", postal_code_text("cep"))
        if cep_as_text
        else postal_df
    )


def check_codes(
    streets: DataFrame, localities: DataFrame, strict: bool = False
) -> dict[str, int]:
    """Count and log non-numeric ``cep`` and ``mun_nu`` values; raise on any if ``strict``."""
    codes_df = union_parts([streets.select("cep"), localities.select("mun_nu")])
    counts_df = codes_df.agg(
        *(F.count_if(is_not_numeric(c)).alias(c) for c in codes_df.columns)
    )
    counts = counts_df.first().asDict()
    message = "{cep} street cep and {mun_nu} mun_nu values are not numeric".format(
        **counts
    )
    if strict and any(counts.values()):
        raise ValueError(message)
    logger.log(logging.WARNING if any(counts.values()) else logging.INFO, message)
    return counts


def write_postal_csv(
    postal_df: DataFrame,
    path: str,
    dialect: OutputDialect = OutputDialect(),
    single_file: bool = False,
    folder_by: Sequence[str] = (),
) -> None:
    """Write ``postal_df`` as CSV files, each with a header, overwriting the folder ``path``."""
    column_mapping = {name: name for name in folder_by} | dict(
        zip(POSTAL_COLUMNS, POSTAL_HEADER)
    )
    write_delimited(
        select_and_rename(postal_df, column_mapping),
        path,
        dialect,
        single_file,
        folder_by,
    )


def build_postal_table(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the postal table: streets with their postal code, neighbourhood, locality and state.

    Non-numeric codes are counted in the log and converted to null, or raise if ``strict`` is set.
    """
    streets, neighbourhoods, localities = read_release(spark, data_dir)
    check_codes(streets, localities, strict)
    return postal_rows(streets, neighbourhoods, localities)


def build_postal_table_keep_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postal table with duplicates and string postal codes for row-level reconciliation."""
    return postal_rows(*read_release(spark, data_dir), dedupe=False, cep_as_text=True)


def export_postal_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the postal table as semicolon-separated UTF-8 files, and return their records.

    Overwrites the folder ``output/postal``.
    """
    path = f"{resolve_output_folder(spark, output, 'export_postal_csv')}/postal"
    dialect = OutputDialect()
    write_postal_csv(
        postal_rows(*read_release(spark, data_dir)), path, dialect, single_file
    )
    # Fields contain no line feeds and the first is numeric, so no data row can equal the header.
    header = dialect.separator.join(POSTAL_HEADER)
    records_df = spark.read.text(path, lineSep=dialect.record_end).toDF("csv_record")
    return records_df.filter(F.col("csv_record") != header)

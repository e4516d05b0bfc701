"""Resolve the locality hierarchy and find connected components of neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import coerce_key, municipality_code
from streetbook.operators.graphs import connected_components, follow_pointers
from streetbook.operators.relational import join_lookup_table, with_group_size
from streetbook.sources.scratch import keeps_only_result, materialize
from streetbook.sources.tables import read_release, read_table


@keeps_only_result
def inherited_municipalities(localities: DataFrame) -> DataFrame:
    """Return each locality with its own municipality code or that of its nearest ancestor.

    ``outcome`` is ``resolved`` if a code is found, ``dead_end`` if the parent chain ends without
    one, or ``cycle`` if the chain contains a cycle.
    """
    parsed = localities.select(
        coerce_key("loc_nu").alias("node"),
        coerce_key("loc_nu_sub").alias("parent"),
        municipality_code("mun_nu").alias("code"),
    )
    own_code = F.min(F.when(F.col("code") > 0, F.col("code")))
    nodes = parsed.groupBy("node").agg(
        own_code.alias("code"), F.when(own_code.isNull(), F.min("parent")).alias("next")
    )
    nodes = materialize(nodes).filter(F.col("node").isNotNull())
    codes = nodes.select(F.col("node").alias("end"), "code")
    paths = join_lookup_table(follow_pointers(nodes), codes, "end")

    is_resolved = F.col("code").isNotNull()
    has_cycle = F.col("end").isNull()
    outcome = (
        F.when(is_resolved, "resolved").when(has_cycle, "cycle").otherwise("dead_end")
    )
    return paths.select(
        F.col("node").alias("cod_localidade"),
        outcome.alias("outcome"),
        F.col("code").alias("municipio_ibge"),
        F.when(is_resolved, F.col("end")).alias("source_localidade"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
    )


def find_delivery_areas(streets: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Return each neighbourhood with the id (smallest key) and size of its connected component.

    Streets that run from one neighbourhood to another form the edges.
    """
    nodes = (
        neighbourhoods.select(coerce_key("bai_nu").alias("node")).dropna().distinct()
    )
    raw_edges = streets.select("bai_nu_ini", "bai_nu_fim").filter(
        F.col("bai_nu_fim").isNotNull()
    )
    edges = raw_edges.select(
        *(coerce_key(endpoint) for endpoint in raw_edges.columns)
    ).toDF("a", "b")
    for endpoint in edges.columns:
        edges = join_lookup_table(edges, nodes.toDF(endpoint), endpoint, "left_semi")

    components = with_group_size(connected_components(edges), ["component"], "size")
    return nodes.join(components, "node", "left").select(
        F.col("node").alias("cod_bairro"),
        F.coalesce("component", "node").alias("area_id"),
        F.coalesce("size", F.lit(1)).alias("area_size"),
    )


def resolve_parent_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give districts and villages the municipality code of their nearest ancestor that has one."""
    return inherited_municipalities(read_table(spark, data_dir, "localities"))


def neighbourhood_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbourhoods into delivery areas, linked by streets that run from one to another."""
    streets, neighbourhoods, _ = read_release(spark, data_dir)
    return find_delivery_areas(streets, neighbourhoods)

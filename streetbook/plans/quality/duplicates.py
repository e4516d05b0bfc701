"""Detect duplicate streets recorded under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.text import fold
from streetbook.operators.graphs import connected_components
from streetbook.operators.relational import join_lookup_table, with_group_size
from streetbook.operators.similarity import find_fuzzy_matches
from streetbook.plans.postal.cleaning import typed_streets
from streetbook.sources.scratch import keeps_only_result, materialize
from streetbook.sources.tables import read_table

# Shorter labels cause false positives: "rua a" and "rua b" are different streets one edit apart.
MIN_LABEL_LENGTH = 10

_BLOCKING_KEY = ["cod_localidade", "cod_bairro", "complemento_logradouro"]


@keeps_only_result
def duplicate_clusters(streets: DataFrame) -> DataFrame:
    """Return each duplicate street id with its cluster id (the minimum id) and cluster size.

    Two ids are duplicates if they share locality, neighbourhood and complement, and their
    normalized labels are within edit distance 1. Clusters are the resulting connected components.

    Ids with identical labels are linked to their minimum id, and only that id is compared with
    other labels. The edge count therefore grows linearly with the number of exact duplicates.
    """
    candidates_df = materialize(typed_streets(streets).drop("cep"))
    candidates_df = candidates_df.dropna(
        subset=["cod_localidade", "cod_bairro", "cod_logradouro"]
    ).select(
        *_BLOCKING_KEY,
        F.col("cod_logradouro").alias("id"),
        fold("logradouro").alias("label"),
    )
    id_aggs = F.min("id").alias("first_id"), (F.min("id") != F.max("id")).alias(
        "is_shared"
    )
    labels_df = materialize(
        candidates_df.groupBy(*_BLOCKING_KEY, "label").agg(*id_aggs)
    )
    labels_df = labels_df.filter(F.length("label") >= MIN_LABEL_LENGTH)
    exact_matches_df = join_lookup_table(
        candidates_df,
        materialize(labels_df.filter("is_shared")),
        [*_BLOCKING_KEY, "label"],
        "inner",
    )

    edges_df = _find_near_duplicate_edges(labels_df).union(
        exact_matches_df.select("id", "first_id")
    )
    components_df = connected_components(edges_df)
    return with_group_size(
        components_df, ["component"], "cluster_size"
    ).withColumnsRenamed({"node": "cod_logradouro", "component": "cluster_id"})


def duplicate_street_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streets in the same neighbourhood with different ids and near-identical labels."""
    return duplicate_clusters(read_table(spark, data_dir, "streets"))


def _find_near_duplicate_edges(labels_df: DataFrame) -> DataFrame:
    """Return ``first_id`` pairs (``a``, ``b``) for labels one edit apart within a blocking key."""
    label_ids_df = labels_df.select(*_BLOCKING_KEY, "label", "first_id")
    probes_df = label_ids_df.toDF(*_BLOCKING_KEY, "probe", "a")
    targets_df = label_ids_df.toDF(*_BLOCKING_KEY, "target", "b")
    matches_df = materialize(
        find_fuzzy_matches(probes_df, targets_df, _BLOCKING_KEY, max_distance=1).filter(
            "probe < target"
        )
    )
    with_probe_id_df = join_lookup_table(
        matches_df, probes_df, [*_BLOCKING_KEY, "probe"], "inner"
    )
    return join_lookup_table(
        with_probe_id_df, targets_df, [*_BLOCKING_KEY, "target"], "inner"
    ).select("a", "b")

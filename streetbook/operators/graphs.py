"""Find connected components and resolve pointer chains in a logarithmic number of passes."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetbook.operators import local_stars
from streetbook.operators.relational import join_lookup_table, union_parts
from streetbook.sources.scratch import materialize, temporary_tables

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(local_stars)

_JUMPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    A component's id is its smallest node. Self-loops and edges with a null endpoint are ignored.

    Each pass applies the large-star and small-star steps of Kiveris et al. (SoCC 2014), which
    never add edges and need no adjacency lists. Before and after these steps, each task contracts
    about ``edges_per_task`` edges locally, which eliminates most of the passes.
    """
    parent_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    with temporary_tables(edges.sparkSession) as keep:
        parent_edges = materialize(parent_edges)
        n_partitions = parent_edges.count() // edges_per_task + 1
        parent_edges = _contract_within_partitions(parent_edges, n_partitions)
        while not _is_star_forest(parent_edges):
            parent_edges = _contract_within_partitions(
                _small_star(_large_star(parent_edges)), n_partitions
            )
        roots = (
            parent_edges.select("parent").distinct().withColumn("node", F.col("parent"))
        )
        return keep(
            parent_edges.unionByName(roots).withColumnRenamed("parent", "component")
        )


def follow_pointers(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` until the chain terminates or enters a cycle.

    ``node`` must be unique and non-null. A chain terminates at a node whose ``next`` is null, or at
    a value that is not listed as a node. The result has ``node``, the terminal value as ``end``,
    and the number of ``hops`` to it; both are null for a path that enters a cycle.

    Each pass uses pointer jumping to extend unresolved paths with the paths computed so far, which
    multiplies the distance covered. If a pass resolves none, the rest must lead into cycles.
    """
    paths = materialize(
        nodes.select(
            "node",
            F.coalesce("next", "node").alias("end"),
            F.col("next").isNotNull().cast("bigint").alias("hops"),
            F.col("next").isNull().alias("finished"),
        )
    )
    finished_parts = []
    while True:
        known_paths = union_parts([*finished_parts, paths])
        finished_parts.append(paths.filter("finished"))
        paths = paths.filter(~F.col("finished"))
        for _ in range(_JUMPS_PER_PASS):
            paths = _jump_pointers(paths, known_paths)
        paths = materialize(paths)
        n_paths, n_finished = paths.agg(F.count("*"), F.count_if("finished")).first()
        if n_finished in (0, n_paths):
            break
    result_columns = (
        F.when(F.col("finished"), F.col(name)).alias(name) for name in ("end", "hops")
    )
    return union_parts([*finished_parts, paths]).select("node", *result_columns)


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    successors = known_paths.select(
        F.col("node").alias("end"), F.struct("end", "hops", "finished").alias("ahead")
    )
    return join_lookup_table(paths, successors, "end").select(
        "node",
        F.coalesce("ahead.end", "end").alias("end"),
        (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
        F.coalesce("ahead.finished", F.lit(True)).alias("finished"),
    )


def _contract_within_partitions(edges: DataFrame, n_partitions: int) -> DataFrame:
    partitioned = edges.distinct().coalesce(n_partitions)
    return materialize(
        partitioned.mapInArrow(local_stars.contract_batches, edges.schema)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("n")
    )
    return degrees.filter("has_parent = 1 AND n > 1").isEmpty()


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    min_grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup_table(edges, min_grandparents, "parent")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_lookup_table(edges, _find_min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("smallest").alias("parent"))

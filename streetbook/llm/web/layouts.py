"""Partition the pages of a large host into bounded groups with similar layouts.

A page's shape is its set of label paths, and a layout is a cluster of shapes that share most paths.
Shapes are clustered within partitions of a host, then the cluster leaders are merged across
partitions. Each layout has its own groups. A shape's pages are assigned to them in round-robin
batches, so rare shapes stay together and duplicate articles still share groups with other articles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetbook.llm.web.page_trees import Node, hash_label_paths
from streetbook.operators.relational import join_lookup_table
from streetbook.sources.scratch import materialize

_LAYOUT_SIMILARITY_THRESHOLD = 0.5
_BATCHES_PER_GROUP = 5
_PAGES_PER_PART = 5000
_CLUSTER_SCHEMA = (
    "host string, shape binary, n_pages bigint, leader binary, home binary"
)


def page_shape(page: Node) -> bytes:
    """Return the sorted hashes of the distinct label paths below the root of ``page``."""
    paths = {path for node, path in hash_label_paths(page) if node is not page}
    return np.array(sorted(paths), "<u4").tobytes()


def plan_groups(pages: DataFrame, pages_per_group: int) -> DataFrame:
    """Map each ``host`` and ``shape_id`` to its ``layout`` and :func:`assign_group_number` inputs.

    ``pages`` must have ``host``, ``host_pages`` (the host's page count) and ``shape`` columns. A
    layout smaller than one batch is assigned as a whole to one group of the most similar layout.
    """
    batch_size = max(pages_per_group // _BATCHES_PER_GROUP, 1)

    def cluster_by(shapes: DataFrame, *keys: str) -> DataFrame:
        return shapes.groupBy(*keys).applyInArrow(
            lambda rows: _cluster_shapes(rows, batch_size), _CLUSTER_SCHEMA
        )

    partition = F.pmod(
        F.xxhash64("shape"), F.ceil(F.col("host_pages") / _PAGES_PER_PART)
    ).alias("part")
    shapes = pages.groupBy("host", partition, "shape").agg(
        F.count("*").alias("n_pages")
    )
    shapes = materialize(cluster_by(shapes, "host", "part").drop("home"))
    leaders = shapes.groupBy("host", F.col("leader").alias("shape"))
    merged = cluster_by(leaders.agg(F.sum("n_pages").alias("n_pages")), "host").select(
        "host",
        F.col("shape").alias("leader"),
        F.xxhash64("home").alias("layout"),
        F.when(F.col("leader") != F.col("home"), F.hash("leader")).alias("guest"),
    )

    layout_window = Window.partitionBy("host", "layout")
    is_primary = F.col("guest").isNull()
    n_batches = F.when(
        is_primary, F.greatest(F.floor(F.col("n_pages") / batch_size), F.lit(1))
    )
    cumulative_batches = F.sum(n_batches).over(
        layout_window.orderBy("n_pages", "shape_id")
    )
    assigned = join_lookup_table(
        shapes.withColumn("shape_id", F.xxhash64("shape")), merged, ["host", "leader"]
    )
    return materialize(
        assigned.select(
            "host",
            "shape_id",
            "layout",
            F.coalesce("guest", cumulative_batches - n_batches).alias("first_batch"),
            F.coalesce(n_batches, F.lit(1)).alias("n_batches"),
            F.ceil(F.sum("n_pages").over(layout_window) / pages_per_group).alias(
                "n_groups"
            ),
        )
    )


def assign_group_number(row_hash: Column) -> Column:
    """Map a page's ``row_hash`` to a group within its layout, or null if it has no plan entry."""
    return F.pmod(F.col("first_batch") + F.pmod(row_hash, "n_batches"), "n_groups")


def _cluster_shapes(rows: pa.Table, batch_size: int) -> pa.Table:
    """Add each shape's cluster ``leader`` and ``home``, the layout whose groups it will use."""
    rows = rows.sort_by([("n_pages", "descending"), ("shape", "ascending")])
    index = _ShapeIndex()
    leaders = []
    page_counts = Counter()
    for shape, count in zip(rows["shape"].to_pylist(), rows["n_pages"].to_pylist()):
        leaders.append(index.closest(shape, np.maximum) or index.add(shape))
        page_counts[leaders[-1]] += count

    index, targets = _ShapeIndex(), {}
    for leader, count in page_counts.most_common():
        targets[leader] = (
            count < batch_size and index.closest(leader, np.minimum)
        ) or index.add(leader)
    columns = {name: rows[name] for name in ("host", "shape", "n_pages")}
    return pa.table(
        columns | {"leader": leaders, "home": [targets[leader] for leader in leaders]}
    )


class _ShapeIndex:
    """Inverted index from label path hashes to the shapes that contain them."""

    def __init__(self) -> None:
        self._shapes: list[bytes] = []
        self._sizes: list[int] = []
        self._having: dict[int, list[int]] = defaultdict(list)

    def add(self, shape: bytes) -> bytes:
        for path in (paths := _unpack_path_hashes(shape)):
            self._having[path].append(len(self._shapes))
        self._shapes.append(shape)
        self._sizes.append(len(paths))
        return shape

    def closest(self, shape: bytes, combine_sizes: np.ufunc) -> bytes | None:
        """Return the shape with the largest path overlap among those above the threshold, if any.

        Similarity is the number of shared paths divided by ``combine_sizes`` of the two sizes.
        """
        paths = _unpack_path_hashes(shape)
        hits = np.fromiter(
            chain.from_iterable(self._having.get(path, ()) for path in paths), int
        )
        candidates, n_shared = np.unique(hits, return_counts=True)
        sizes = combine_sizes(
            [self._sizes[index] for index in candidates.tolist()], len(paths)
        )
        n_shared[n_shared <= _LAYOUT_SIMILARITY_THRESHOLD * sizes] = 0
        return self._shapes[candidates[n_shared.argmax()]] if n_shared.any() else None


def _unpack_path_hashes(shape: bytes) -> list[int]:
    return np.frombuffer(shape, "<u4").tolist()

"""Contract graph edges within a single partition.

This module is pickled by value and sent to executors, so it imports nothing else from the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_EDGES_PER_BATCH = 2_000_000


def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract ``(node, parent)`` edges into stars in bounded memory, preserving connectivity."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= _MAX_EDGES_PER_BATCH:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes = (
        pa.chunked_array([*edges["node"].chunks, *edges["parent"].chunks])
        .unique()
        .sort()
    )
    left, right = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("node", "parent")
    )
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], ["node", "parent"]
    )

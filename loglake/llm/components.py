"""Connected components for graphs in which near-duplicates form large, dense clusters."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglake.llm.workers import map_batches
from loglake.operators.components import connected_components
from loglake.session import staged

# Number of edges a task contracts at a time, using about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Reduce the edges ``nodes[left], nodes[right]`` to a star forest with the same connectivity."""
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(node_ids))
    left, right = inverse[left], inverse[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_child = parent != np.arange(len(node_ids))
    return [node_ids[is_child], node_ids[parent[is_child]]]


def linked_groups(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by its smallest node.

    ``edges`` must have two non-null long columns. Each task first contracts its partition to stars,
    which leaves fewer edges and shorter paths for the distributed passes.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    with staged(edges) as staged_edges:
        coalesced = staged_edges.coalesce(
            max(1, math.ceil(staged_edges.count() / links_per_task))
        )
        return connected_components(
            map_batches(coalesced, contract_partition, "node long, root long")
        )


def _contract_to_stars(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    return spanning_edges(endpoints, *np.arange(len(endpoints)).reshape(2, -1))

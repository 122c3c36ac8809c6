"""Distributed connected components for graphs that do not fit on one machine.

Nodes are hash-partitioned, and every edge points from a node to a parent with a smaller id. Two steps alternate,
as in the star contraction of Kiveris et al. (2014): each partition merges its nodes' outgoing edges, then pointer
jumping redirects each edge to its parent's ancestor. Neither step increases the edge count. Within a partition,
a component's nodes point to their smallest local member, so a giant component is not concentrated in one task.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.words import splitmix64
from donorlens.sources.scratch import Materializer

_EDGES_PER_PARTITION = 1_000_000
_EDGE_SCHEMA = "part long, node long, parent long"


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest, using pointer jumping."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` of an in-memory graph with the smallest node in their component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = _find_roots(roots)
    return roots


class _PartitionOps:
    """Per-partition steps of the connected components algorithm."""

    def __init__(self, count: int) -> None:
        self.count = count

    def _part_of(self, nodes: np.ndarray) -> np.ndarray:
        return (splitmix64(nodes.view(np.uint64)) % np.uint64(self.count)).view(
            np.int64
        )

    @staticmethod
    def _numbered(
        edges: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        return ids, *np.split(indices, 2)

    def flattened(self, edges: pa.Table | pa.RecordBatch) -> pa.Table:
        """Return an equivalent two-level forest, with each edge assigned to its child node's partition."""
        ids, nodes, parents = self._numbered(edges)
        indices = np.arange(len(ids))
        partitions = self._part_of(ids)
        roots = local_connected_components(len(ids), nodes, parents)
        _, local_roots, group_ids = np.unique(
            roots * self.count + partitions, return_index=True, return_inverse=True
        )
        targets = np.where(
            local_roots[group_ids] == indices, roots, local_roots[group_ids]
        )
        return pa.table(
            {"part": partitions, "node": ids, "parent": ids[targets]}
        ).filter(targets != indices)

    def merge(self, edges: pa.Table) -> pa.Table:
        """Flatten the edges and emit each one to the partitions of both endpoints."""
        forest = self.flattened(edges)
        partitions = self._part_of(forest["parent"].to_numpy())
        cross_edges = forest.set_column(0, "part", pa.array(partitions)).filter(
            partitions != forest["part"].to_numpy()
        )
        return pa.concat_tables([forest, cross_edges])

    def jump(self, edges: pa.Table) -> pa.Table:
        """Return edges ending in this partition, redirecting cross-partition ones to the furthest known ancestor.

        Once no partition has a node with two parents or redirects an edge, each edge's ``root`` is its component id.
        """
        ids, nodes, parents = self._numbered(edges)
        is_local = self._part_of(ids) == edges["part"][0].as_py()
        min_parents = np.arange(len(ids))
        np.minimum.at(min_parents, nodes, parents)
        has_multiple_parents = (min_parents[nodes] != parents).any()
        nodes, parents = np.divmod(
            np.unique((nodes * len(ids) + parents)[is_local[parents]]), len(ids)
        )
        roots = _find_roots(min_parents)[parents]
        targets = np.where(is_local[nodes], parents, roots)
        if has_multiple_parents or (targets != parents).any():
            # Emit a self-loop to signal that another iteration is needed. It does not affect the components.
            nodes, targets, roots = (
                np.append(endpoints, 0) for endpoints in (nodes, targets, roots)
            )
        return pa.table(
            {
                "part": self._part_of(ids[nodes]),
                "node": ids[nodes],
                "parent": ids[targets],
                "root": ids[roots],
            }
        )


def connected_components(edges_df: DataFrame, store: Materializer) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node id) for every non-root node.

    ``edges_df`` has two long columns and is read twice. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. Each iteration is materialized with ``store``, so losing an executor costs at most one iteration.
    """
    edges = edges_df.toDF("node", "parent").filter(F.col("node") != F.col("parent"))
    ops = _PartitionOps(
        max(
            edges_df.sparkSession.sparkContext.defaultParallelism,
            edges.count() // _EDGES_PER_PARTITION,
        )
    )

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            ops.flattened(batch).to_batches() for batch in batches
        )

    forest = edges.mapInArrow(flatten_batches, _EDGE_SCHEMA)
    while True:
        merged_df = forest.groupBy("part").applyInArrow(
            lambda table: ops.merge(table), _EDGE_SCHEMA
        )
        redirected_df = merged_df.groupBy("part").applyInArrow(
            lambda table: ops.jump(table), f"{_EDGE_SCHEMA}, root long"
        )
        forest = store(redirected_df)
        if not forest.filter(F.col("node") == F.col("parent")).count():
            return forest.select("node", F.col("root").alias("component"))

"""Distributed connected components for graphs too large for one machine.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Two steps alternate until every
component is a star: local edge contraction within each partition, and pointer jumping from each node to its
grandparent. Edges are partitioned by their larger endpoint, so the root of a huge component does not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallyloom.llm.columns import with_lookup_column
from tallyloom.runtime import materialize

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Union-find over the distinct node ids in `values`. `members` holds the element index of each input value."""

    def __init__(self, values: np.ndarray):
        self._nodes, self.members = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of element indices in `left` and `right`, using vectorized operations."""
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each node to the smallest node in its component, excluding self-loops."""
        parents = self._nodes[self._roots]
        is_non_root = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_non_root], "parent": parents[is_non_root]}
        )


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each `node` to the smallest node in its connected component, returned as `parent`.

    `edges` must have the long columns `node` and `parent`. The smallest node of each component gets no row of its own.
    """
    edges = materialize(edges)
    num_partitions = edges.count() // links_per_task + 1
    while True:
        edges = materialize(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
        endpoints = edges.union(edges.select("parent", lit(None))).groupBy("node")
        endpoints = endpoints.agg(
            F.min("parent").alias("above"), count("node").alias("links")
        )
        # Once every component is a star, a node with a parent has no other edges.
        internal_nodes = endpoints.filter(
            F.col("above").isNotNull() & (F.col("links") > 1)
        )
        internal_nodes = materialize(
            internal_nodes.select("node", "above").coalesce(num_partitions)
        )
        if internal_nodes.isEmpty():
            return edges
        with_grandparents = with_lookup_column(
            edges, F.col("parent"), internal_nodes, "above"
        )
        edges = with_grandparents.select(
            "node", coalesce("above", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        union_find = UnionFind(
            np.concatenate(
                [col.to_numpy() for col in pa.Table.from_batches(all_batches).columns]
            )
        )
        union_find.unite(*np.split(union_find.members, 2))
        yield union_find.links()

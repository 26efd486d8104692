"""Distributed connected components. No single task or process has to hold the whole graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from shelflife.operators.joins import lookup_join
from shelflife.session import materialize

# Each edge connects two distinct nodes, with the larger id first.
EDGE_SCHEMA = "high long, low long"

_HELD_EDGES = 1 << 20
_MAX_HOPS = 3


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each node to the smallest node in its component. ``edges`` has shape (2, n)."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    src, dst = node_indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def spanning_edges(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of (2, n) edge arrays to about one edge per node, preserving connectivity."""
    buffer, num_edges = [], 0
    for edges in links:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= _HELD_EDGES:
            buffer = [_build_star_edges(np.hstack(buffer))]
            num_edges = buffer[0].shape[1]
            if num_edges >= _HELD_EDGES // 2:
                yield pa.record_batch(list(buffer[0]), ["high", "low"])
                buffer, num_edges = [], 0
    if num_edges:
        yield pa.record_batch(
            list(_build_star_edges(np.hstack(buffer))), ["high", "low"]
        )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the node within ``_MAX_HOPS`` with the lowest seeded hash."""
    endpoints = explode(array("high", "low"))
    adjacency = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("near")
    )
    min_hash_root = min_by("root", xxhash64(lit(seed), "root")).alias("root")
    leaders = (
        adjacency.withColumnRenamed("near", "root").groupBy("node").agg(min_hash_root)
    )
    for _ in range(_MAX_HOPS - 1):
        leaders = (
            lookup_join(adjacency, leaders.toDF("near", "root"), "near")
            .groupBy("node")
            .agg(min_hash_root)
        )
    return leaders


def _relabel_nodes(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined_df = lookup_join(rows, leaders.toDF(column, "leader"), column)
    return joined_df.withColumn(column, coalesce("leader", column)).select(
        *rows.columns
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    cross_edges = _relabel_nodes(
        _relabel_nodes(edges, "high", leaders), "low", leaders
    ).filter("high <> low")
    return cross_edges.selectExpr(
        "greatest(high, low) AS high", "least(high, low) AS low"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to the ``root`` node that represents its component.

    Each iteration merges nodes that share a leader within a few hops (local contraction; Lacki et
    al., 2018). Even a path graph shrinks to a quarter of its size, and converged components drop
    out. A high-degree node takes one row in the aggregations and is split across tasks in the
    joins. Each iteration is materialized, so losing an executor only recomputes its partitions.
    """
    edges, leader_mappings = materialize(edges), []
    while not leader_mappings or edges.count():
        leader_mappings.append(
            materialize(_find_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
    roots = leader_mappings.pop()
    while leader_mappings:
        roots = _relabel_nodes(leader_mappings.pop(), "root", roots)
    return roots

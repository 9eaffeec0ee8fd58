"""Connected components of a graph, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, and a path of any length converges in a polylogarithmic number of steps. A node's neighbours are
only ever aggregated to their minimum, so the cost of a high-degree node is linear in its degree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from annals.operators.groups import aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.session import materialize, tidying_up


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges from ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _edges_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Convert batches of edges to a star forest with the same connectivity."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "lower": roots[nodes != roots]}
    )


def _contract_edges(edges: DataFrame, buffer_size: int) -> DataFrame:
    """Contract edges to stars as a map-side combine, about ``buffer_size`` at a time, and materialize the result."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_size:
                yield _edges_to_stars(buffer)
                buffer = []
        if buffer:
            yield _edges_to_stars(buffer)

    return materialize(
        edges.mapInArrow(contract_partition, "node bigint, lower bigint"), "edges"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = aggregate_by_keys(edges, ["node"], least="min(lower)").toDF(
        "lower", "least"
    )
    return (
        lookup_join(edges, min_neighbours, ["lower"])
        .selectExpr("node", "coalesce(least, lower) AS lower")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = aggregate_by_keys(edges, ["node"], least="min(lower)")
    rewired = lookup_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(lower = least, node, lower) AS node", "least AS lower"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, is_leaf)"
    )
    return (
        aggregate_by_keys(endpoints, ["node"], tangled="any(is_leaf) AND count(*) > 1")
        .where("tangled")
        .isEmpty()
    )


@tidying_up
def connected_components(links: DataFrame, links_at_once: int = 250_000) -> DataFrame:
    """Map each linked ``node`` to its ``component``, identified by the smallest reachable node ID.

    ``links`` has two non-null ``bigint`` columns. The smallest node of each component gets no output row.
    ``links_at_once`` limits memory use per task and does not affect the result.
    """
    edges = _contract_edges(links, links_at_once)
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(_large_star(edges)), links_at_once)
    return edges.toDF("node", "component")

"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Neither step increases the edge count, and few iterations are needed even on long chains. Large-star
finds each node's minimum neighbour with a map-side aggregate and joins it back with a salted join,
so high-degree nodes do not cause skew. In small-star, each task contracts bounded chunks of edges in
memory. This leaves each node at most one edge to a smaller node per chunk, so grouping by node has
no hot keys.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Batches, rebatch_by_key
from footfall.llm.workspace import Workspace
from footfall.operators.skew import salted_join

_EDGE_SCHEMA = "doc_id long, other long"


def find_connected_components(
    edges_df: DataFrame, ws: Workspace, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Rewrite ``doc_id, other`` edges so that each node points to the minimum id in its component.

    The node with the minimum id has no row of its own.
    """
    contract = partial(_contract_local_components, limit=edges_per_chunk)
    edges_df = ws.table(ws.table(edges_df).mapInArrow(contract, _EDGE_SCHEMA))
    while True:
        edges_df = ws.table(_small_star(_large_star(edges_df), edges_per_chunk))
        if _has_converged(edges_df):
            return edges_df


def _contract_local_components(batches: Batches, limit: int) -> Batches:
    """Contract each chunk of about ``limit`` edges into stars rooted at their minimum nodes."""
    buffer = empty = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.append(
            buffer, [batch["doc_id"].to_numpy(), batch["other"].to_numpy()], axis=1
        )
        if buffer.shape[1] >= limit:
            yield _build_star_edges(buffer)
            buffer = empty
    yield _build_star_edges(buffer)


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while np.ptp(endpoints, axis=0).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"doc_id": nodes[is_leaf], "other": nodes[roots][is_leaf]})


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = edges_df.groupBy(F.col("doc_id").alias("other")).agg(
        F.min("other").alias("least")
    )
    joined_df = salted_join(edges_df, min_neighbours_df, ["other"], ["doc_id"], "left")
    return joined_df.selectExpr("doc_id", "coalesce(least, other) AS other")


def _small_star(edges_df: DataFrame, limit: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node reachable in their chunk."""

    def contract_partition(batches: Batches) -> Batches:
        return _contract_local_components(rebatch_by_key(batches, "doc_id"), limit)

    partitioned_df = edges_df.repartition("doc_id").sortWithinPartitions("doc_id")
    return partitioned_df.mapInArrow(contract_partition, _EDGE_SCHEMA)


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge in either direction."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, doc_id, true, other, false) AS (node, points)"
    )
    is_unconverged = F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    return (
        endpoints_df.groupBy("node").agg(is_unconverged).filter("unsettled").count()
        == 0
    )

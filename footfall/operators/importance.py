"""Weighted PageRank over each app's screen flow.

Teleportation and dangling nodes both distribute weight uniformly over an app's components, so the
scores are proportional to the solution of ``weight = 1 + damping * inflow``. That system is solved
by block iteration. An app's components are hash-partitioned into a number of blocks that scales
with its size. In each iteration a task solves one block, given the inflows from the other blocks,
and a join then updates those inflows. Iteration stops when the inflows converge, which takes a
single iteration for an app with one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.errors import BadRequestError
from footfall.functions.records import is_component_use
from footfall.operators.navigation import transition_counts, with_transition_shares
from footfall.operators.skew import NUM_SALTS, with_group_totals
from footfall.runtime.scratch import IterationCheckpointer, materialize

# Target number of rows (components plus distinct transitions) per block of an app.
BLOCK_ROWS = 1_000_000

_NODE_KEYS = ["appkey", "node"]
_SOLVED_SCHEMA = "appkey string, node string, block long, salts array<long>, inflow double, weight double"


def component_importance(
    events: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each component's ``score``. An app's scores sum to 1, with error at most ``tolerance``."""
    if not (0 < damping < 1 and 1e-14 <= tolerance * (1 - damping) < 1):
        raise BadRequestError(
            "damping must lie between 0 and 1, and the tolerance be reachable"
        )
    # An error in the inflows grows by at most 1 / (1 - damping), and normalizing may double it.
    residual_tol = tolerance * (1 - damping) / 4
    graph = materialize(_build_graph(events, damping, block_rows), "screen-flow")
    intra_block_edges = graph.where("block = target_block").select(
        *_NODE_KEYS, "block", "target", "share"
    )
    cross_block_edges = graph.where("block != target_block")

    checkpointer = IterationCheckpointer(events.sparkSession, "weights")
    nodes = graph.groupBy(*_NODE_KEYS, "block").agg(
        F.expr("collect_set(salt) FILTER (WHERE block != target_block) AS salts"),
        F.lit(0.0).alias("inflow"),
    )
    while True:
        solved = checkpointer.hand_on(
            _solve_blocks(nodes, intra_block_edges, residual_tol)
        )
        updated = checkpointer.hand_on(_update_inflows(solved, cross_block_edges))
        if updated.where(F.col("residual") > residual_tol * F.col("total")).isEmpty():
            return updated.selectExpr(
                "appkey", "node AS componentkey", "weight / total AS score"
            )
        # Rescale the inflows to conserve total weight, which otherwise builds up over many iterations.
        nodes = updated.selectExpr(
            *_NODE_KEYS, "block", "salts", "arriving * scale AS inflow"
        )


def _build_graph(events: DataFrame, damping: float, block_rows: int) -> DataFrame:
    """Return one row per ``node`` and one per edge to a ``target``, with block ids and a join salt."""
    nodes = (
        events.where(is_component_use())
        .selectExpr("appkey", "componentkey AS node")
        .distinct()
    )
    edges = with_transition_shares(transition_counts(events)).selectExpr(
        "appkey",
        "from_component AS node",
        "to_component AS target",
        f"share * {damping}D AS share",
    )
    graph = materialize(
        edges.unionByName(nodes, allowMissingColumns=True), "transitions"
    )
    block_count_aggs = [F.ceil(F.count("*") / block_rows).alias("blocks")]

    def hash_bucket(col_name: str, num_buckets: Column) -> Column:
        return F.when(
            F.col(col_name).isNotNull(), F.pmod(F.xxhash64(col_name), num_buckets)
        )

    return with_group_totals(
        graph, ["appkey"], block_count_aggs, ["node", "target"]
    ).withColumns(
        {
            "block": hash_bucket("node", F.col("blocks")),
            "target_block": hash_bucket("target", F.col("blocks")),
            "salt": hash_bucket("target", F.lit(NUM_SALTS)),
        }
    )


def _solve_blocks(
    nodes: DataFrame, intra_block_edges: DataFrame, residual_tol: float
) -> DataFrame:
    """Solve for each node's ``weight``, holding its ``inflow`` from other blocks fixed."""
    schema = StructType.fromDDL(_SOLVED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def solve_block(block_nodes: pa.Table, edges: pa.Table) -> pa.Table:
        source, target = (
            pc.index_in(edges[col], block_nodes["node"]) for col in ("node", "target")
        )
        source = source.to_numpy()
        target = target.to_numpy()
        shares = edges["share"].to_numpy()
        weights = base = 1 + block_nodes["inflow"].to_numpy()
        while True:
            prev_weights = weights
            weights = base + np.bincount(
                target, shares * prev_weights[source], len(block_nodes)
            )
            if np.abs(weights - prev_weights).sum() <= residual_tol * weights.sum():
                return block_nodes.append_column("weight", pa.array(weights)).cast(
                    arrow_schema
                )

    # Re-alias the columns to avoid ambiguous references, as both sides come from the same DataFrame.
    grouped_edges = intra_block_edges.toDF(*intra_block_edges.columns).groupBy(
        "appkey", "block"
    )
    return (
        nodes.groupBy("appkey", "block")
        .cogroup(grouped_edges)
        .applyInArrow(solve_block, schema)
    )


def _update_inflows(solved: DataFrame, cross_block_edges: DataFrame) -> DataFrame:
    """Add each node's new inflow as ``arriving``, and its app's ``total, residual, scale``."""
    source_weights = solved.select(
        *_NODE_KEYS, "weight", F.explode("salts").alias("salt")
    )
    new_inflows = (
        cross_block_edges.join(source_weights, [*_NODE_KEYS, "salt"])
        .groupBy("appkey", F.col("target").alias("node"))
        .agg(F.expr("sum(weight * share) AS arriving"))
    )
    app_aggs = [
        F.expr("sum(weight) AS total"),
        F.expr("sum(abs(arriving - inflow)) AS residual"),
        F.expr("count(*) / sum(1 + inflow - arriving) AS scale"),
    ]
    updated = solved.join(new_inflows, _NODE_KEYS, "left").fillna({"arriving": 0.0})
    return with_group_totals(updated, ["appkey"], app_aggs, ["node"])

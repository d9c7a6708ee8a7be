"""Identity resolution: merge tokens that share a session id into one identity.

Identities are the connected components of the token graph. They are computed with the alternating
large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), which never increases the edge count and converges in few iterations even on long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import with_group_totals
from footfall.runtime.scratch import IterationCheckpointer
from footfall.schema import PLACEHOLDER_SESSION, SESSION_KEYS, USER_KEYS


def resolve_identities(events: DataFrame) -> DataFrame:
    """Return every user with the minimum token and the token count of their identity."""
    components = find_connected_components(_build_session_edges(events))
    roots = components.selectExpr("appkey", "lesser AS token", "lesser").distinct()
    size_aggs = [F.count("*").alias("size")]
    members = with_group_totals(
        components.unionByName(roots), ["appkey", "lesser"], size_aggs, ["token"]
    )
    return (
        events.select(*USER_KEYS)
        .distinct()
        .join(members, list(USER_KEYS), "left")
        .selectExpr(
            *USER_KEYS,
            "coalesce(lesser, token) AS identity_token",
            "coalesce(size, 1) AS identity_size",
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``appkey, token, lesser`` edges until each token points to its component's minimum."""
    checkpointer = IterationCheckpointer(edges.sparkSession, "links")
    edges = checkpointer.hand_on(edges)
    while not _has_converged(edges):
        edges = checkpointer.hand_on(
            _small_star(checkpointer.hand_on(_large_star(edges)))
        )
    return edges


def _build_session_edges(events: DataFrame) -> DataFrame:
    """Connect each token to its session's minimum token, which avoids building all pairs."""
    sessions = (
        events.filter(F.col("session_id") != PLACEHOLDER_SESSION)
        .select(*SESSION_KEYS)
        .distinct()
    )
    session_aggs = [F.min("token").alias("lesser"), F.count("*").alias("tokens")]
    return (
        with_group_totals(sessions, ["appkey", "session_id"], session_aggs, ["token"])
        .filter("tokens > 1 AND token IS DISTINCT FROM lesser")
        .select(*USER_KEYS, "lesser")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each token's larger neighbours to the minimum of that token and its neighbours."""
    neighbours = edges.selectExpr(
        "appkey", "stack(2, token, lesser, lesser, token) AS (token, neighbour)"
    )
    min_token_aggs = [F.min(F.least("token", "neighbour")).alias("lesser")]
    return (
        with_group_totals(neighbours, USER_KEYS, min_token_aggs, ["neighbour"])
        .filter("neighbour > token")
        .selectExpr("appkey", "neighbour AS token", "lesser")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each token and its smaller neighbours to the minimum among them."""
    return (
        with_group_totals(
            edges, USER_KEYS, [F.min("lesser").alias("least")], ["lesser"]
        )
        .selectExpr(
            "appkey", "if(lesser = least, token, lesser) AS token", "least AS lesser"
        )
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every token with an outgoing edge has no other edge in either direction."""
    endpoints = edges.selectExpr(
        "appkey", "stack(2, token, true, lesser, false) AS (token, points)"
    )
    is_unconverged = F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    return (
        endpoints.groupBy(*USER_KEYS).agg(is_unconverged).filter("unsettled").isEmpty()
    )

"""Tests comparing transitions, funnels, PageRank and identity resolution with brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from footfall.operators import identity, navigation
from footfall.operators.importance import component_importance
from footfall.queries import analyses, analyses_sql
from footfall.sources.dataset import Dataset
from tests.builders import event, make_df, parse_timestamp, rows_of
from tests.sql_comparison import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def uses():
    """Return events for short sessions that have tied timestamps and cross hour and day boundaries."""
    rng = random.Random(11)
    midnight = parse_timestamp("2025-01-07")
    return [
        event(
            midnight
            + timedelta(seconds=rng.choice([-90000, -1, 0, 1, 3599, 3600, 200000])),
            componentkey=rng.choice("abc"),
            token=f"u{session % 9}",
            session_id=f"s{session % 7}",
        )
        for session in range(60)
        for _ in range(rng.randint(1, 10))
    ]


def build_session_paths(component_events):
    steps = defaultdict(set)
    for row in component_events:
        steps[row["token"], row["session_id"]].add((row["utc_ts"], row["componentkey"]))
    return {session: sorted(path) for session, path in steps.items()}


def test_transitions_are_counted_across_time_buckets(spark, uses):
    transitions = Counter(
        (a[1], b[1])
        for path in build_session_paths(uses).values()
        for a, b in pairwise(path)
    )
    expected = sorted(
        ("app", *transition, count) for transition, count in transitions.items()
    )
    assert rows_of(navigation.transition_counts(make_df(spark, uses))) == expected


@pytest.mark.parametrize("steps", ["a", "abc", "cba", "aaba", "az"])
def test_funnel_requires_strictly_increasing_timestamps(spark, uses, steps):
    def reaches_step(path, depth):
        return any(
            "".join(name for _, name in subsequence) == steps[:depth]
            and all(a[0] < b[0] for a, b in pairwise(subsequence))
            for subsequence in combinations(path, depth)
        )

    expected = []
    for depth in range(1, len(steps) + 1):
        sessions = [
            session
            for session, path in build_session_paths(uses).items()
            if reaches_step(path, depth)
        ]
        expected.append((depth, len(sessions), len({token for token, _ in sessions})))
    result = navigation.funnel(make_df(spark, uses), list(steps))
    assert rows_of(result, "step", "sessions", "users") == expected


def test_group_usage_matches_sql_without_broadcast(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    usage = navigation.group_usage(
        dataset.events(), dataset.component_groups(), broadcast_bytes=0
    )
    assert_matches_sql(usage, analyses_sql.COMPONENT_GROUP_USAGE, odd_dir)


def stationary_scores(data_dir, damping):
    """Compute reference PageRank scores by solving each app's linear system."""
    edges = run_sql(analyses_sql.COMPONENT_TRANSITIONS, data_dir).to_pandas()
    nodes_sql = (
        "SELECT DISTINCT appkey, componentkey FROM app_events WHERE cmd = 'EVENT'"
    )
    scores = {}
    for app, nodes in (
        run_sql(nodes_sql, data_dir).to_pandas().dropna().groupby("appkey").componentkey
    ):
        names, n = list(nodes), len(nodes)
        transition_matrix = np.zeros((n, n))
        for edge in edges[edges.appkey == app].itertuples():
            transition_matrix[
                names.index(edge.to_component), names.index(edge.from_component)
            ] = edge.share
        transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / n
        pagerank = np.linalg.solve(
            np.eye(n) - damping * transition_matrix, np.full(n, (1 - damping) / n)
        )
        scores |= {(app, name): score for name, score in zip(names, pagerank)}
    return scores


def collect_scores(df):
    return {(app, component): score for app, component, score in df.collect()}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_importance_matches_stationary_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = analyses.component_importance(spark, data_dir)
    assert collect_scores(result) == pytest.approx(
        stationary_scores(data_dir, 0.85), abs=1e-12
    )


def test_importance_converges_on_multi_block_graphs(spark, sample_dir):
    events = Dataset(spark, sample_dir).events()
    result = component_importance(events, tolerance=1e-5, block_rows=50)
    assert collect_scores(result) == pytest.approx(
        stationary_scores(sample_dir, 0.85), abs=1e-5
    )


@pytest.mark.parametrize("shuffled", [False, True], ids=["ascending", "shuffled"])
def test_long_token_chain_resolves_to_single_identity(spark, shuffled):
    chain_tokens = [f"t{n:03}" for n in range(64)]
    if shuffled:
        random.Random(1).shuffle(chain_tokens)
    shared_session_tokens = [f"c{n:03}" for n in range(100)]
    rows = [
        event(token=t, session_id=f"s{n}")
        for n, pair in enumerate(pairwise(chain_tokens))
        for t in pair
    ]
    rows += [event(token=token, session_id="shared") for token in shared_session_tokens]
    rows += [event(token=token, session_id="0") for token in ("alone", "c005", "t005")]
    rows += [event(token="t005", session_id="shared", appkey="other")]

    assert rows_of(identity.resolve_identities(make_df(spark, rows))) == [
        ("app", "alone", "alone", 1),
        *(("app", token, "c000", 100) for token in shared_session_tokens),
        *(("app", token, "t000", 64) for token in sorted(chain_tokens)),
        ("other", "t005", "t005", 1),
    ]

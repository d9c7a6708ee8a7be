from __future__ import annotations

import random
import re
import tracemalloc
from fractions import Fraction
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.errors import BadRequestError
from footfall.llm.periodic_runs import RunThresholds, find_periodic_runs
from footfall.llm.queries import read_table, run_digests
from footfall.llm.suffix_automaton import SuffixAutomaton
from tests.builders import explain_plan, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_periodic_runs(text_words, rule=RunThresholds()):
    symbols = np.unique(np.array(text_words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(symbols) // rule.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=0, append=0)
        )
        for start, end in edges.reshape(-1, 2).tolist():
            if end + period - start >= max(rule.min_length, rule.min_repeats * period):
                runs.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def expected_digests(doc_id, text_words):
    runs = brute_force_periodic_runs(text_words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for pos, word in enumerate(text_words) if pos not in dropped
    )
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(text.encode()).hexdigest() for text in (serialized_runs, collapsed)
    )
    return doc_id, len(runs), *top_run_fields, *digests


def make_nested_repeats(rng, depth):
    if not depth:
        return words(rng, 1, "ab")
    parts = (
        make_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 3, 4, 5])
        for _ in range(2)
    )
    return [word for part in parts for word in part[: len(part) - rng.randint(0, 1)]]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=60))
def test_automaton_reports_previous_occurrence_of_each_suffix(text):
    automaton = SuffixAutomaton()
    for end in range(1, len(text) + 1):
        positions = (
            (text.rfind(text[end - n : end], 0, end - 1), n)
            for n in range(end - 1, 0, -1)
        )
        matches = [(end - pos - n, n) for pos, n in positions if pos >= 0]
        longest = [
            next(group) for _, group in groupby(matches, key=lambda pair: pair[0])
        ]
        assert automaton.append(text[end - 1]) == longest


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=7), st.integers(1, 6)), max_size=6
    ),
    st.builds(RunThresholds, st.integers(0, 8), st.integers(2, 4)),
)
def test_runs_match_brute_force(repeats, rule):
    letters = list("".join(unit * count for unit, count in repeats))
    assert rule.runs_in(letters) == brute_force_periodic_runs(letters, rule)


def test_long_run_has_low_peak_memory():
    symbols = list(range(1000, 1500)) * 60
    tracemalloc.start()
    try:
        assert RunThresholds().runs_in(symbols) == [(0, len(symbols), 500)]
        assert tracemalloc.get_traced_memory()[1] < 100 * len(symbols)
    finally:
        tracemalloc.stop()


def test_finds_and_collapses_runs(spark):
    text = "go\n no no no no no no  a b a b a b a b a stop"
    [(_, n_words, runs, n_dropped, collapsed)] = rows_of(
        find_periodic_runs(documents(spark, [(1, text)]))
    )
    assert (n_words, n_dropped, collapsed) == (17, 12, "go no a b stop")
    assert list(map(tuple, runs)) == [(1, 6, 1), (7, 9, 2)]


def test_digests_for_nested_runs_ties_long_and_edge_case_texts(spark):
    rng = random.Random(1)
    passage = prose(rng, 700)
    texts = [
        *(" ".join(make_nested_repeats(rng, 4)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        *(" ".join("x" * n) for n in (3, 5, 6, 3, 3000)),
        "a b " * 6 + "c " * 6 + "d e f " * 6,
        "é\xa0é " * 7 + "É\xa0É",
        f"{prose(rng, 5000)} {f'{passage} ' * 4}{prose(rng, 9)} {f'{passage} ' * 3}",
    ]
    rows = [(None, "a " * 9), (-1, "b " * 7), (-1, "b " * 7), *enumerate(texts)]
    expected = [expected_digests(doc_id, split_words(text)) for doc_id, text in rows]
    assert sum(row[1] for row in expected) > 500
    assert rows_of(run_digests(documents(spark, rows))) == expected


@pytest.mark.parametrize("rule", [RunThresholds(2, 2), RunThresholds(10, 3)])
def test_custom_thresholds_match_brute_force(spark, rule):
    texts = [make_nested_repeats(random.Random(seed), 3) for seed in range(60)]
    result = find_periodic_runs(documents(spark, enumerate(map(" ".join, texts))), rule)
    runs = [
        list(map(tuple, doc_runs)) for _, doc_runs in rows_of(result, "doc_id", "runs")
    ]
    assert runs == [brute_force_periodic_runs(text, rule) for text in texts]


def test_empty_input_invalid_thresholds_and_shuffle_free_plan(spark, sample_dir):
    assert rows_of(run_digests(documents(spark, []))) == []
    assert rows_of(run_digests(documents(spark, [(1, None)]))) == [
        expected_digests(1, [])
    ]
    assert "Exchange" not in explain_plan(
        run_digests(read_table(spark, sample_dir, "documents"))
    )
    with pytest.raises(BadRequestError):
        RunThresholds(min_repeats=1)

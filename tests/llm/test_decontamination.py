from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries, queries_sql
from footfall.llm.decontamination import find_contamination, drop_contaminated
from footfall.llm.fm_index import FmIndex
from tests.builders import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.sql_comparison import assert_matches_sql


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, benchmark):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in benchmark
    ):
        size = min(10, len(item_words))
        ngrams = {
            item_words[n : n + size] for n in range(len(item_words) - size + 1) if size
        }
        for start in (n for n in range(len(words)) if words[n : n + size] in ngrams):
            hit_positions.update(range(start, start + size))
            matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_matches_linear_search(text, pattern):
    index = FmIndex(np.array(text, int))
    [first], [count] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [n for n in range(len(text)) if text[n : n + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_query_matches_sql(spark, sample_dir):
    result = queries.contamination(spark, sample_dir)
    assert_matches_sql(result, queries_sql.CONTAMINATION, sample_dir)
    assert not result.filter("contaminated").isEmpty()


@pytest.mark.parametrize(
    "bytes_per_pass", [1 << 20, 300], ids=["one pass", "several passes"]
)
def test_injected_contamination_matches_brute_force(spark, bytes_per_pass):
    rng = random.Random(1)
    long_item = prose(rng, 30).split()
    other_item = prose(rng, 12)
    benchmark = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:18])),
        (9, other_item),
    ]
    benchmark += [
        (None, "Short item"),
        (3, "la " * 10),
        (4, "ÉTÉ été"),
        (5, None),
        (6, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 9)} {'-'.join(long_item[3:20]).upper()}. {other_item} short, ITEM",
        " ".join(long_item[:9]),
        " ".join(long_item[9:15]),
        "la " * 5000,
        f"{prose(rng, 400_000)} {other_item}",
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, other_item)]
    result = find_contamination(
        documents(spark, rows), items(spark, benchmark), 10, bytes_per_pass
    )
    expected = [
        (doc_id, *brute_force_contamination(text, benchmark)) for doc_id, text in rows
    ]
    actual = rows_of(result, "doc_id", "n_words", "n_hit", "item_ids")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_merges_and_removes_contaminated_spans(spark):
    docs = documents(
        spark, [(1, "Ça va: one two, THREE four! Bye five six."), (2, "one three")]
    )
    benchmark = items(spark, [(1, "one two three"), (2, "three four"), (3, "five six")])
    result = find_contamination(docs, benchmark, window=2)
    assert rows_of(result, "doc_id", "spans", "clean_text") == [
        (1, [(2, 6), (7, 9)], "Ça va: ! Bye ."),
        (2, [], None),
    ]
    assert rows_of(drop_contaminated(docs, benchmark, 2)) == rows_of(
        docs.filter("doc_id = 2")
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = items(spark, [(1, "a")])
    assert rows_of(find_contamination(docs, items(spark, [])), "n_words", "n_hit") == [
        (2, 0)
    ]
    assert rows_of(find_contamination(documents(spark, []), benchmark)) == []

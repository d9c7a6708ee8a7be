from __future__ import annotations

import random
import re
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import near_duplicates, queries
from footfall.llm.components import find_connected_components
from footfall.llm.near_duplicates import group_near_duplicates, remove_near_duplicates
from footfall.llm.shingles import LshBanding, summarize
from footfall.llm.workspace import workspace
from footfall.runtime.session import unless_set
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_stored_rows,
    table,
)

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
SMALL_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def brute_force_near_duplicates(rows, size):
    def shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - size + 1, bool(words)))
        return {" ".join(words[start : start + size]) for start in starts}

    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            overlap = len(set_a & set_b)
            if 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (d, len(shingle_sets[d]), min(group), d == min(group))
        for d, group in groups.items()
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert rows_of(queries.near_duplicates(spark, sample_dir)) == expected


def test_groups_chains_large_clusters_and_edge_case_texts(spark):
    rng = random.Random(1)
    chain = [prose(rng, 200)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 3))
    original = prose(rng, 150)
    passage = prose(rng, 120)
    long_text = prose(rng, 60_000)
    cluster = [
        replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(150)
    ]
    # These collide in LSH buckets without being similar. Those buckets also hold near-duplicate
    # pairs that comparing against the bucket leaders alone would miss.
    collisions = [f"{passage} {prose(rng, rng.randint(20, 40))}" for _ in range(120)]
    variants = [f"{text} {prose(rng, 30)}" for text in collisions[:20]]
    texts = [
        *chain,
        *cluster,
        *collisions,
        *variants,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text + " more",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups = group_near_duplicates(documents(spark, rows), tile_side=8)
    assert rows_of(groups) == brute_force_near_duplicates(rows, 5)


def test_groups_varying_edit_distances_and_overlapping_templates(spark):
    rng = random.Random(3)
    original = prose(rng, 120)
    passage = prose(rng, 100)
    versions = [
        replace_random_words(rng, original, rng.randint(1, 14)) for _ in range(250)
    ]
    versions += [
        replace_random_words(rng, text, rng.randint(1, 8)) for text in versions[:60]
    ]
    truncated = [
        " ".join(original.split()[rng.randint(0, 25) : -n]) for n in range(1, 40)
    ]
    templates = [f"{passage} {prose(rng, size)}" for size in (8, 12, 14, 30)]
    templated = [
        f"{rng.choice(templates)} {prose(rng, rng.randint(1, 25))}" for _ in range(200)
    ]
    rows = list(enumerate([*versions, *truncated, *templated]))
    groups = group_near_duplicates(documents(spark, rows), shingle_words=2, tile_side=4)
    assert rows_of(groups) == brute_force_near_duplicates(rows, 2)


@pytest.mark.parametrize("own_words", [85, 26], ids=["a common passage", "near misses"])
def test_cost_is_not_quadratic_in_bucket_size(spark, monkeypatch, own_words):
    original_compare = near_duplicates._links_across_groups
    costs = []

    def compare_spy(members, sets, texts, rule, side):
        rows = F.sum(F.size(near_duplicates._assign_tiles(side)))
        comparisons = F.sum(F.expr("size - largest.count"))
        costs.append([total or 0 for total in members.agg(rows, comparisons).first()])
        return original_compare(members, sets, texts, rule, side)

    monkeypatch.setattr(near_duplicates, "_links_across_groups", compare_spy)
    rng = random.Random(4)
    passage = prose(rng, 200)
    for count in (500, 2000):
        rows = [(n, f"{passage} {prose(rng, own_words)}") for n in range(count)]
        groups = group_near_duplicates(documents(spark, rows), tile_side=32)
        assert groups.filter("kept").count() == count
    # Small buckets are compared directly. With 4x the documents, allow 4x that cost, or one row
    # per document if the smaller run had no such cost.
    assert all(large <= 4 * max(small, 500) for small, large in zip(*costs)), costs


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d e"),
        (2, "A b c d e f"),
        (2, "A b c d e f"),
        (3, "p q r s"),
        (4, "p q r s t"),
        (None, "a b c d e"),
    ]
    docs = documents(spark, rows)
    deduplicated = remove_near_duplicates(docs, shingle_words=2)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id") == [(None,), (1,), (3,), (4,)]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(group_near_duplicates(documents(spark, []))) == []


def test_half_key_collision_rate_matches_lsh_probability():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(offset, offset + 90)).encode()
        for pair in range(1500)
        for offset in (0, 10)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "data": texts})
    [summary] = summarize([batch], 1, LshBanding())
    keys = np.array(summary["half_keys"].to_pylist())
    matches = keys[::2] == keys[1::2]
    assert matches.mean() == pytest.approx(0.8**3, abs=0.01)
    assert matches.sum(axis=1).var() == pytest.approx(20 * 0.512 * 0.488, rel=0.15)
    assert LshBanding().collision_probability(0.8) > 0.99998


@pytest.mark.parametrize(
    ("settings", "links_per_share"), [({}, 1000), (SMALL_TASKS_CONF, 7)]
)
def test_finds_connected_components_of_path_and_star_graphs(
    spark, settings, links_per_share
):
    shuffled = random.Random(2).sample(range(100), 100)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(200, 260)),
        *((500, n) for n in range(400, 600)),
    ]
    edges += [(700, 700), *edges[:9], *(edge[::-1] for edge in edges[:9])]
    with unless_set(spark, settings), workspace(spark, "test") as scratch:
        pairs = table(spark, edges, "a long, b long").selectExpr(
            "a AS doc_id", "b AS other"
        )
        labels = rows_of(find_connected_components(pairs, scratch, links_per_share))
    components = [range(100), range(200, 260), range(400, 600)]
    assert labels == [(n, members[0]) for members in components for n in members[1:]]

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.repeated_spans import count_repeated_words, remove_repeated_spans
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_stored_rows,
)


def brute_force_repeated_spans(rows, window):
    """Yield ``(doc_id, n_bytes, spans, kept)`` for each row by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    hashes = [
        [hash(t[n : n + window]) for n in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(value for doc_hashes in hashes for value in doc_hashes)
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes):
        removed = np.zeros(len(text), bool)
        for start in (
            start for start, value in enumerate(doc_hashes) if counts[value] > 1
        ):
            removed[start : start + window] = True
        edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
        yield doc_id, len(text), list(zip(edges[::2], edges[1::2])), kept


def brute_force_repeated_word_counts(rows, size):
    """Return the number of words in repeated passages, keyed by ``doc_id``."""
    texts = [(text or "").encode().split() for _, text in rows]
    hashes = [
        [hash(tuple(t[n : n + size])) for n in range(len(t) - size + 1)] for t in texts
    ]
    counts = Counter(value for doc_hashes in hashes for value in doc_hashes)
    starts = (
        [n for n, value in enumerate(doc_hashes) if counts[value] > 1]
        for doc_hashes in hashes
    )
    word_counts = (
        len({n + offset for n in doc_starts for offset in range(size)})
        for doc_starts in starts
    )
    return {doc_id: n_words for (doc_id, _), n_words in zip(rows, word_counts)}


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_spans(documents(spark, rows), window, **options)
    actual = [
        (d, n, [*map(tuple, spans)], bytes(kept))
        for d, n, spans, kept in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_spans(rows, window), key=repr
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    word_counts = brute_force_repeated_word_counts(rows, 50)
    expected = [
        (
            doc_id,
            size,
            size - len(kept),
            len(spans),
            sha256(kept).hexdigest(),
            word_counts[doc_id],
        )
        for doc_id, size, spans, kept in brute_force_repeated_spans(rows, 400)
    ]
    assert rows_of(queries.repeated_spans(spark, sample_dir)) == sorted(expected)


def test_threshold_boundaries_periodic_and_long_texts_and_edge_case_rows(spark):
    rng = random.Random(1)
    at_threshold, too_short, split_text, self_repeat = (
        prose(rng, 200)[:size] for size in (400, 399, 600, 450)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{n}{passage}{n}"
            for passage in (at_threshold, too_short)
            for n in range(2)
        ),
        *(split_text, split_text[:300], split_text[300:]),
        f"{self_repeat} {prose(rng, 150_000)} {self_repeat}",
        *("A" * 400, "B" * 401, "CD" * 201, "é" * 5000, f"x{prose(rng, 9)[:23] * 19}y"),
    ]
    duplicate = (99, prose(rng, 90))
    null_id_rows = [(None, prose(rng, 90)), (None, f"é{at_threshold}")]
    assert_matches_brute_force(
        spark, [*enumerate(texts), duplicate, duplicate, *null_id_rows], 400
    )


@pytest.mark.parametrize("window", [13, 40])
def test_splitting_skewed_buckets_preserves_results(spark, window):
    rng = random.Random(window)
    passage = prose(rng, 25)
    texts = [
        f"{prose(rng, 6, 'ab')} {passage} {prose(rng, 6, 'abé')}" for _ in range(600)
    ]
    texts += [replace_random_words(rng, passage, 2) for _ in range(300)] + [
        passage[:60]
    ] * 300
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, bucket_pieces=2 * window
    )


def test_counts_repeated_short_words_regardless_of_whitespace(spark):
    rng = random.Random(2)
    at_threshold, too_short, common, shared_with_null_id = (
        prose(rng, size) for size in (50, 49, 55, 60)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{n} {passage} {n}"
            for passage in (at_threshold, too_short)
            for n in range(2)
        ),
        *(f"{prose(rng, 9)} {common} {prose(rng, 9)}" for _ in range(700)),
        at_threshold.replace(" ", "\n\t"),
        f"{shared_with_null_id} {prose(rng, 100_000)}",
        "so " * 51,
    ]
    rows = [*enumerate(texts), (None, shared_with_null_id), *[(-1, prose(rng, 70))] * 2]
    expected = brute_force_repeated_word_counts(rows, 50)
    assert rows_of(
        count_repeated_words(documents(spark, rows), bucket_pieces=300)
    ) == sorted(
        (doc_id, n_words)
        for doc_id, n_words in expected.items()
        if n_words and doc_id is not None
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)
    assert rows_of(count_repeated_words(documents(spark, []))) == []

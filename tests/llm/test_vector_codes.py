from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from footfall.errors import BadRequestError
from footfall.llm import queries, queries_sql
from footfall.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    find_nearest_entries,
    train_codebooks,
)
from tests.builders import rows_of
from tests.llm.corpus import read_stored_rows, table
from tests.sql_comparison import assert_matches_sql

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_nearest_centroid(subvector, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(subvector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def expected_codes(rows):
    rows = sorted(
        r for r in rows if r[1] and all(x is not None and isfinite(x) for x in r[1])
    )
    width = len(rows[0][1]) // 16
    assignments, codebook_values = [], []
    for start in range(0, 16 * width, width):
        subvectors = [
            [floor(256 * x) for x in vector[start : start + width]]
            for _, vector, _ in rows
        ]
        centroids = subvectors[:64]
        for _ in range(2):
            nearest = [
                brute_force_nearest_centroid(subvector, centroids)[0]
                for subvector in subvectors
            ]
            for index in set(nearest):
                cluster = [
                    subvector
                    for subvector, assigned in zip(subvectors, nearest)
                    if assigned == index
                ]
                centroids[index] = [
                    sum(column) // len(cluster) for column in zip(*cluster)
                ]
        assignments.append(
            [
                brute_force_nearest_centroid(subvector, centroids)
                for subvector in subvectors
            ]
        )
        codebook_values += [str(value) for centroid in centroids for value in centroid]
    codes = [
        bytes(index for index, _ in matches).hex() for matches in zip(*assignments)
    ]
    errors = [sum(error for _, error in matches) for matches in zip(*assignments)]
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors):
        error_by_label[label] += error
    digest = sha256(",".join(codebook_values).encode()).hexdigest()
    return sorted(
        (vec_id, code, error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, codes, errors)
    )


def run_vector_codes_query(spark, folder, rows):
    table(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return rows_of(queries.vector_codes(spark, str(folder)))


@settings(deadline=None, database=None)
@given(
    st.integers(), st.integers(1, 5), st.integers(1, 40), st.sampled_from([1, 3, 1000])
)
def test_nearest_centroid_search_matches_brute_force_including_ties(
    seed, width, size, max_abs
):
    rng = np.random.default_rng(abs(seed))
    subvectors, centroids = (
        rng.integers(-max_abs, max_abs + 1, (n, width)) for n in (50, size)
    )
    expected = [
        brute_force_nearest_centroid(subvector, centroids) for subvector in subvectors
    ]
    assert list(zip(*find_nearest_entries(subvectors, centroids))) == expected


def test_tie_at_search_bound_resolves_to_lowest_index():
    nearest, distance = find_nearest_entries(
        np.array([[0, 0]]), np.array([[1, 1], [1, -1]])
    )
    assert (nearest.tolist(), distance.tolist()) == ([0], [2])


def test_query_matches_brute_force_and_sql(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    result = queries.vector_codes(spark, sample_dir)
    assert rows_of(result) == expected_codes(rows)
    assert_matches_sql(result, queries_sql.VECTOR_CODES, sample_dir)


@pytest.mark.parametrize("count", [3, 150])
def test_handles_invalid_vectors_null_labels_and_duplicates(spark, tmp_path, count):
    rng = random.Random(count)
    vectors = [[rng.randint(-5, 5) / 512 for _ in range(32)] for _ in range(count)]
    invalid = [
        None,
        [],
        *([value, *vectors[0][1:]] for value in (None, nan, inf, -inf)),
        [nan],
    ]
    rows = [
        (vec_id, vector, rng.choice([None, 1, 2]))
        for vec_id, vector in enumerate([*invalid, *vectors[:1] * 20, *vectors], -9)
    ]
    rows += rows[-2:]
    assert run_vector_codes_query(spark, tmp_path, rows) == expected_codes(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert run_vector_codes_query(spark, tmp_path, rows) == []


def test_round_trip_is_lossless_when_every_subvector_is_a_centroid(spark):
    rows = [(None, [0.5, -0.25, 1.0, 2.0], 0), (7, [0.0, 0.75, 1.0, -3.0], 0)]
    vectors = table(spark, rows, EMBEDDINGS_SCHEMA)
    codebooks = train_codebooks(vectors, parts=2, entries=2)
    encoded = rows_of(encode_vectors(vectors, codebooks, "row"))
    assert encoded == [(None, b"\1\1", 0, "extra"), (7, b"\0\0", 0, "extra")]
    assert [codebooks.decode(row[1]).tolist() for row in encoded] == [
        row[1] for row in rows
    ]


@pytest.mark.parametrize("element", ["float", "double"])
def test_decoding_with_stored_codebooks_matches_reported_error(
    spark, tmp_path, element
):
    originals = np.random.default_rng(2).integers(-999, 999, (400, 12)) / 512
    rows = [
        *enumerate(originals.tolist()),
        (-1, [-inf] * 12),
        (-2, [None, *[1.0] * 11]),
    ]
    vectors = table(spark, rows, f"vec_id long, embedding array<{element}>")
    trained = train_codebooks(vectors, parts=4, entries=256)
    trained.as_table(spark).write.parquet(str(tmp_path / "books"))
    encoded = encode_vectors(vectors, trained)

    codebooks = Codebooks.from_table(spark.read.parquet(str(tmp_path / "books")))
    decoded = np.array(
        [vector for _, vector in rows_of(decode_vectors(encoded, codebooks))]
    )
    errors = ((np.floor(256 * originals) - 256 * decoded) ** 2).sum(axis=1)
    assert errors.any() and list(enumerate(errors)) == rows_of(
        encoded, "vec_id", "error"
    )


def test_null_codes_invalid_codes_and_empty_codebooks(spark):
    def decode(codebooks, *codes):
        encoded = table(spark, enumerate(codes), "vec_id long, code binary")
        return [
            vector
            for _, vector in rows_of(decode_vectors(encoded.coalesce(1), codebooks))
        ]

    codebooks = Codebooks(np.arange(4).reshape(2, 2, 1), scale=2)
    assert decode(codebooks, b"\0\1", None, b"\1\0") == [[0.0, 1.5], None, [0.5, 1.0]]
    for invalid_code in (b"", b"\0\2"):
        with pytest.raises(PythonException, match="2 bytes, each below 2"):
            decode(codebooks, invalid_code)
    stored = train_codebooks(table(spark, [], EMBEDDINGS_SCHEMA)).as_table(spark)
    assert decode(Codebooks.from_table(stored), None) == [None]
    with pytest.raises(BadRequestError):
        Codebooks.from_table(stored.union(stored))


@pytest.mark.parametrize(
    "vectors", [[[1.0] * 16, [1.0] * 32], [[1.0] * 17], [[1e30] * 16]]
)
def test_rejects_vectors_that_cannot_be_quantized(spark, vectors):
    with pytest.raises(BadRequestError):
        train_codebooks(
            table(spark, [(0, vector, 0) for vector in vectors], EMBEDDINGS_SCHEMA)
        )

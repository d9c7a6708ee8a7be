from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from footfall.errors import BadRequestError
from footfall.llm import queries, queries_sql
from footfall.llm.exact_duplicates import (
    MAX_CHUNK_BYTES,
    chunk_by_content,
    group_exact_duplicates,
)
from tests.builders import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.sql_comparison import assert_matches_sql


def test_query_matches_sql(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, sample_dir)


def test_edge_case_and_long_texts_match_full_text_comparison(spark):
    long_text = prose(random.Random(1), 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a b",
        "a\n\t b",
        " a b",
        "a b ",
        long_text,
        long_text + "x",
    ]
    rows = list(
        enumerate([*texts, long_text.replace(" ", "\r\n"), *["copy"] * 300], start=-3)
    )
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc_id, text in rows
    }
    expected = []
    for doc_id, text in normalized.items():
        group = [other_id for other_id in normalized if normalized[other_id] == text]
        digest = sha256(text.encode()).hexdigest()
        expected.append((doc_id, group[0], len(group), doc_id == group[0], digest))
    assert rows_of(group_exact_duplicates(documents(spark, rows))) == expected


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (None, "b")]
    groups_df = group_exact_duplicates(documents(spark, rows)).drop("text_sha256")
    assert rows_of(groups_df) == [
        (None, None, 1, True),
        (None, 7, 3, False),
        *[(7, 7, 3, True)] * 2,
    ]
    assert rows_of(group_exact_duplicates(documents(spark, []))) == []


def test_chunk_id_collisions_do_not_cause_false_duplicates(spark):
    # With one-byte IDs, 20 chunks have a collision for about half of all seeds.
    docs = documents(spark, [(n, f"text {n}") for n in range(300)])
    groups_df = group_exact_duplicates(docs.filter("doc_id < 20"), id_bytes=1)
    assert rows_of(groups_df, "group_size") == [(1,)] * 20
    with pytest.raises(BadRequestError, match="too short"):
        group_exact_duplicates(docs, id_bytes=1)


def test_chunking_is_content_defined_and_respects_max_size():
    text = prose(random.Random(2), 20_000).encode()
    chunks, shifted_chunks, uniform_chunks = chunk_by_content(
        pa.array([text, b"inserted " + text, b"a" * 100_000])
    )
    assert b"".join(chunks) == text
    assert len(chunks) > 20 and len(set(shifted_chunks) - set(chunks)) <= 2
    assert max(map(len, uniform_chunks)) <= MAX_CHUNK_BYTES

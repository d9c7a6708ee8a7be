"""Check that package code is serialized with tasks, so executors need not install the library."""

from __future__ import annotations

import pytest

from footfall.llm import queries
from footfall.llm.packed_sequences import build_training_inputs
from footfall.llm.packing import pack_documents
from footfall.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.llm.corpus import documents
from tests.llm.test_token_files import tokenizer_file


def packed(docs):
    return pack_documents(
        docs, tokenizer_file(queries.PACKING_TOKENIZER_NAME), queries.END_ID
    )


def packed_for_training(docs):
    return build_training_inputs(packed(docs))


def coded_and_decoded(docs):
    vectors = docs.selectExpr("doc_id AS vec_id", "array(0.5D) AS embedding")
    codebooks = train_codebooks(vectors, parts=1)
    return decode_vectors(encode_vectors(vectors, codebooks), codebooks)


@pytest.mark.parametrize(
    "job",
    [
        packed,
        packed_for_training,
        coded_and_decoded,
        queries.run_digests,
        queries.token_file_index,
    ],
)
def test_jobs_run_without_library_on_worker_path(spark, monkeypatch, job):
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
    assert job(documents(spark, [(1, "some words")])).count() == 1

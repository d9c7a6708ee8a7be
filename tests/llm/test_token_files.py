from __future__ import annotations

import os
import random
from itertools import accumulate, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.errors import BadRequestError
from footfall.llm import encoding, queries
from footfall.llm.token_files import TokenFile, read_documents, write_token_files
from tests.builders import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_stored_rows

EDGE_CASE_FRAGMENTS = [
    *"aAsZé.,' \n\x0b\x1c ́̇İΣJ̌7<≠",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def expected_token_ids(texts, name=queries.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoded.ids, queries.END_ID] for encoded in encodings]


def expected_index(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ids = expected_token_ids([text for _, text in rows])
    starts = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, start, len(token_ids), crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    ]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_BYTES", 2000)
    encoder = encoding.Encoder(tokenizer_file().read_text())
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    text_strategy = (
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text()
    )

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    @example(["J\u030c W\u030a I\u0307"])
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
        expected = [
            encoded.ids
            for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


def test_query_matches_reference_tokenizer(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert rows_of(queries.token_files(spark, sample_dir)) == expected_index(rows)


def test_edge_case_rows_and_text_longer_than_two_batches(spark):
    long_text = f"{prose(random.Random(1), 1000)} " * 450
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, long_text),
        (None, '"""x'),
        (20, "twice"),
        (20, "twice"),
    ]
    assert rows_of(queries.token_file_index(documents(spark, rows))) == expected_index(
        rows
    )
    assert rows_of(queries.token_file_index(documents(spark, []))) == []


def test_sequences_are_fixed_length_and_reads_are_zero_copy(spark, tmp_path):
    tokenizer_name = "byte_bpe_50k.json"
    output_dir = tmp_path / "token files"
    texts = [f"  {prose(random.Random(n), 300)}\n" for n in range(40)]
    docs = documents(spark, enumerate(texts))
    manifest = write_token_files(
        docs, output_dir, tokenizer_file(tokenizer_name), queries.END_ID, 8
    )
    tokens, sequence_count = [], 0
    for entry in manifest.orderBy("part").collect():
        assert (entry.first_token, entry.first_sequence) == (
            len(tokens),
            sequence_count,
        )
        allocated = pa.total_allocated_bytes()
        rows = list(TokenFile(str(output_dir / entry.name)))
        assert pa.total_allocated_bytes() <= allocated
        sequence_count += len(rows)
        for row in rows:
            assert len(row["input_ids"]) == len(row["attention_mask"]) == 8
            tokens += row["input_ids"].filter(row["attention_mask"]).to_pylist()
    assert tokens == [
        token for ids in expected_token_ids(texts, tokenizer_name) for token in ids
    ]

    (output_dir / "tokens-000000-lostattempt.arrow").write_bytes(b"half a file")
    assert read_documents(spark, output_dir).count() == len(texts)
    with pytest.raises(BadRequestError, match="already"):
        write_token_files(
            docs, output_dir, tokenizer_file(tokenizer_name), queries.END_ID
        )


@pytest.mark.parametrize(
    "long_ids", [range(200, 240), [None] * 40], ids=["a range", "copies"]
)
def test_file_sizes_are_balanced_when_long_texts_are_clustered(
    spark, tmp_path, long_ids
):
    short_rows = [(n, "so " * 3) for n in (*range(200), *range(240, 1000))]
    rows = [*short_rows, *((n, "to " * 1000) for n in long_ids)]
    docs, limit = documents(spark, rows), 9000
    manifest = write_token_files(
        docs, tmp_path, tokenizer_file(), 1, text_bytes_per_file=limit
    )
    assert max(rows_of(manifest, "n_tokens")) <= (limit // 3 * 1.2 + 1001,)
    stored = read_documents(spark, tmp_path)
    index = stored.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS size", "crc32(ids) AS crc"
    )
    assert rows_of(index) == expected_index(rows)


def test_order_of_duplicate_ids_is_independent_of_partitioning(spark):
    docs = documents(spark, [(1, "a"), *((2, "b " * n) for n in range(9)), (3, "c")])
    single_partition, multi_partition = (
        rows_of(queries.token_file_index(docs.repartition(n))) for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert sorted(row[2] for row in single_partition if row[0] == 2) == list(
        range(1, 10)
    )


def test_keep_order_preserves_input_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    rng = random.Random(1)
    doc_ids = random.Random(2).sample(range(900), 900)
    for part, (start, end) in enumerate(pairwise([0, 5, 700, 710, 900]), 99_998):
        columns = {
            "doc_id": doc_ids[start:end],
            "text": [prose(rng, 20) for _ in range(start, end)],
        }
        pq.write_table(
            pa.table(columns), tmp_path / f"part-{part}.parquet", row_group_size=50
        )
    stored = session.read.parquet(str(tmp_path))
    for docs, expected in (
        (stored, doc_ids),
        (stored.orderBy(-stored.doc_id), range(899, -1, -1)),
    ):
        index = queries.token_file_index(docs, keep_order=True)
        assert [doc_id for _, doc_id in rows_of(index, "start", "doc_id")] == list(
            expected
        )

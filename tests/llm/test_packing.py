from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.errors import BadRequestError
from footfall.llm import encoding, queries
from footfall.llm.bin_slack import PiecePool
from footfall.llm.packed_sequences import summarize_packing, build_training_inputs
from footfall.llm.packing import PackingConfig, pack_documents, explode_pieces
from tests.builders import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_stored_rows
from tests.llm.test_token_files import (
    EDGE_CASE_FRAGMENTS,
    expected_token_ids,
    tokenizer_file,
)

TOKENIZER_NAME = queries.PACKING_TOKENIZER_NAME


def max_subset_sum(lengths, capacity):
    subsets = (
        subset for n in range(len(lengths) + 1) for subset in combinations(lengths, n)
    )
    return max(total for total in map(sum, subsets) if total <= capacity)


def run_packing(spark, rows, **options):
    return pack_documents(
        documents(spark, rows),
        tokenizer_file(TOKENIZER_NAME),
        1,
        PackingConfig(**options),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 24), max_size=11) | st.lists(st.integers(2, 5), max_size=11)
)
def test_each_bin_reaches_max_subset_sum_of_remaining_pieces(lengths):
    pool = PiecePool("x" * length for length in lengths)
    remaining = Counter(lengths)
    fills = list(pool.take_exact_fills(24))
    exact_count = len(fills)
    while pool:
        fills.append(pool.take_closest_fill(24))
    for index, fill in enumerate(fills):
        assert sum(map(len, fill)) == max_subset_sum(list(remaining.elements()), 24)
        assert (sum(map(len, fill)) == 24) == (index < exact_count)
        remaining.subtract(map(len, fill))
    assert set(remaining.values()) <= {0}


def test_space_prefixed_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_BYTES", 2000)
    encoder = encoding.Encoder(tokenizer_file(TOKENIZER_NAME).read_text())
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_NAME)))
    fragments = [*EDGE_CASE_FRAGMENTS, *"  \t\r\x85\xa0 　×漢", "'ll", " the"]
    text_strategy = (
        st.lists(st.sampled_from(fragments), max_size=30).map("".join) | st.text()
    )

    @settings(deadline=None, database=None, max_examples=1000)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
        expected = [
            encoded.ids
            for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir):
    doc_ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    ids = dict(zip(doc_ids, expected_token_ids(texts, TOKENIZER_NAME)))
    pieces = rows_of(queries.packed_pieces(spark, sample_dir))
    packed_counts = Counter()
    sequences = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == crc32(np.array(ids[doc_id][start : start + length], "<u4"))
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        assert min(lengths) > 0 and sum(lengths) <= 2048
    assert len(sequences) <= packed_counts.total() // 2048 + 2
    assert len(pieces) <= 1.02 * sum(
        -(-size // 2048) for size in packed_counts.values()
    )


@pytest.mark.parametrize("pool_tokens", [64, 1000, 1 << 20])
def test_edge_case_rows_round_trip(spark, pool_tokens):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, rng.randint(1, 30)) for _ in range(200)),
    ]
    rows = [(None, "no id"), *enumerate(texts)]
    sequences = run_packing(
        spark, rows, capacity=64, max_slack=1, pool_tokens=pool_tokens, pad_id=9
    )
    rebuilt = defaultdict(list)
    for doc_id, _, ids in rows_of(explode_pieces(sequences), "doc_id", "start", "ids"):
        rebuilt[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(rebuilt.values()) == expected_token_ids(
        [text for _, text in rows], TOKENIZER_NAME
    )

    sequence_ids, sizes, ids = zip(
        *rows_of(sequences, "sequence_id", "n_tokens", "ids")
    )
    assert len(set(sequence_ids)) == len(sequence_ids)
    assert sum(size < 63 for size in sizes) <= (3 if pool_tokens == 64 else 1)
    for size, token_bytes in zip(sizes, ids):
        padding = np.frombuffer(token_bytes, "<u4")[size:].tolist()
        assert padding == [9] * (0 if size in (1, 2, 4, 8, 16, 32) else 64 - size)


def test_poorly_fitting_documents_are_split_only_when_slack_is_disallowed(spark):
    rows = [(7, " a" * 34)] * 64
    assert (
        rows_of(run_packing(spark, rows, capacity=64, max_slack=0), "n_tokens")
        == [(64,)] * 35
    )
    assert (
        rows_of(run_packing(spark, rows, capacity=64, max_slack=64), "n_tokens")
        == [(35,)] * 64
    )


def test_training_inputs_assign_segment_ids_and_positions_per_piece(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 500),
        *(prose(rng, rng.randint(1, 20)) for _ in range(80)),
    ]
    sequences = run_packing(
        spark, enumerate(texts), capacity=48, max_slack=48, pad_id=9
    )
    expected = defaultdict(list)
    for seq_id, _, ids in rows_of(
        explode_pieces(sequences), "sequence_id", "offset", "ids"
    ):
        segment = expected[seq_id][-1][1] + 1 if expected[seq_id] else 1
        expected[seq_id] += [
            (id_, segment, pos) for pos, id_ in enumerate(np.frombuffer(ids, "<u4"))
        ]
    padding = 0
    for seq_id, *arrays in rows_of(build_training_inputs(sequences)):
        unpadded = expected.pop(seq_id)
        tokens = list(zip(*arrays, strict=True))
        assert len(tokens) == PackingConfig(48).padded_length(len(unpadded))
        assert tokens == unpadded + [(9, 0, 0)] * (len(tokens) - len(unpadded))
        padding += len(tokens) - len(unpadded)
    assert not expected
    assert summarize_packing(sequences).first().padding == padding > 0


def test_summary_counts_padding_and_splits(spark):
    rows = [(1, " a" * 99), (2, " a" * 27), (2, " a" * 29)]
    assert rows_of(summarize_packing(run_packing(spark, rows, capacity=64))) == [
        (3, 158, 34, 3, 1, 4)
    ]
    empty_df = run_packing(spark, [])
    assert rows_of(summarize_packing(empty_df)) == [(0,) * 6]
    assert rows_of(build_training_inputs(empty_df)) == []


def test_empty_input_null_text_and_invalid_config(spark):
    assert rows_of(run_packing(spark, [])) == []
    assert rows_of(run_packing(spark, [(1, None)]), "n_tokens", "ids") == [
        (1, b"\1\0\0\0")
    ]
    with pytest.raises(BadRequestError):
        PackingConfig(capacity=0)

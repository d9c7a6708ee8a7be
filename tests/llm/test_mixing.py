from __future__ import annotations

import random
from fractions import Fraction
from itertools import batched
from operator import itemgetter

import numpy as np
import pytest

from footfall.errors import BadRequestError
from footfall.llm import mixing, queries
from footfall.llm.mixing import allocate_capped_shares, golden_ratio_stride, mix_sources
from footfall.runtime.scratch import materialize
from tests.builders import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_stored_rows, table


def make_source_documents_df(spark, rows):
    return table(spark, rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 10 + ["Z", "é", "é", None, None]
    rows = [(n, "w " * rng.randint(1, 90), rng.choice(sources)) for n in range(600)]
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, "", "blank"),
        (2001, "w " * 20_000, "hot"),
        (None, "a b", "hot"),
        *rows[:5],
    ]
    return make_source_documents_df(spark, rows)


def weigh(names):
    assert names == ["Z", "blank", "hot", "odd", "é", None]
    return [3, 1, 2, 3, 0, 0.25]


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, weigh, budget=0.8, block_words=16)


def test_redistributes_excess_from_capped_sources():
    assert allocate_capped_shares(Fraction(120), [3, 1, 2], [999] * 3) == [60, 20, 40]
    assert allocate_capped_shares(Fraction(120), [3, 1, 2], [30, 999, 50]) == [
        30,
        40,
        50,
    ]
    assert allocate_capped_shares(Fraction(120), [3, 0, 2], [0, 999, 50]) == [0, 0, 50]


def test_query_meets_per_source_targets(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir).toPandas()
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    word_counts = {doc_id: len((text or "").encode().split()) for doc_id, text in rows}
    assert dict(zip(usage.doc_id, usage["size"])) == word_counts
    assert (usage.taken <= 2 * usage["size"]).all()

    by_source = usage.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert by_source.target.sum() == pytest.approx(1.5 * sum(word_counts.values()))
    assert (abs(by_source.taken - by_source.target) <= 0.5).all()
    target_per_weight = by_source.target / np.resize([3, 1, 2], len(by_source))
    assert np.allclose(
        target_per_weight[by_source.target < 2 * by_source["size"]],
        target_per_weight.max(),
    )


def test_usage_includes_all_edge_case_rows(docs, mix):
    usage = mix.usage().toPandas()
    by_source = usage.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert len(usage) == docs.count()
    assert (abs(by_source.taken - by_source.target) <= 0.5).all()
    assert (usage.taken <= 2 * usage["size"]).all()
    assert by_source.taken["blank"] == by_source.taken["é"] == 0


def test_blocks_are_full_and_every_prefix_matches_target_weights(mix):
    pieces = (
        mix.pieces.join(mix.documents.select("row", "source"), "row")
        .fillna("none")
        .toPandas()
    )
    pieces = pieces.sort_values(["slot", "offset"])
    assert (pieces.groupby("slot").words.cumsum() == pieces.offset + pieces.words).all()
    slots = pieces.groupby(["slot", "source"], as_index=False).words.sum()
    assert slots.slot.tolist() == list(range(len(slots)))
    for _, source_slots in slots.groupby("source"):
        assert (source_slots.words[:-1] == 16).all()
        assert (
            abs(
                np.arange(len(source_slots))
                - source_slots.slot * len(source_slots) / len(slots)
            ).max()
            < 5
        )


def test_block_word_counts_match_pieces(docs, mix):
    actual = [
        (slot, doc_id, len(text.encode().split()))
        for slot, _, doc_ids, texts in sorted(mix.blocks(docs).collect())
        for doc_id, text in zip(doc_ids, texts)
    ]
    pieces = rows_of(mix.pieces, "slot", "offset", "doc_id", "words")
    assert actual == [
        (slot, doc_id, num_words) for slot, _, doc_id, num_words in pieces
    ]


def test_single_epoch_blocks_reconstruct_original_texts(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"\n {prose(rng, size)}\t\n x " for size in (1, 6, 7, 8, 50, 100_000)),
    ]
    docs = make_source_documents_df(
        spark, [(n or None, text, None) for n, text in enumerate(texts[::-1])]
    )
    parts_by_doc = {}
    for block in sorted(
        mix_sources(docs, lambda names: [1], block_words=7).blocks(docs).collect()
    ):
        for doc_id, text in zip(block.doc_ids, block.texts):
            parts_by_doc.setdefault(doc_id or 0, []).append(text)
    non_blank_texts = {
        n: text for n, text in enumerate(texts[::-1]) if (text or "").encode().split()
    }
    assert {n: "".join(parts) for n, parts in parts_by_doc.items()} == non_blank_texts


def test_token_files_preserve_mix_order_when_blocks_are_keyed_by_slot(docs, mix):
    blocks_df = mix.blocks(docs).selectExpr(
        "slot AS doc_id", r"array_join(texts, '\n\n') AS text"
    )
    index_df = queries.token_file_index(materialize(blocks_df, "blocks"))
    slots = [slot for _, slot in rows_of(index_df, "start", "doc_id")]
    assert slots == list(range(mix.pieces.select("slot").distinct().count()))


def test_mix_depends_on_seed_but_not_on_partitioning(docs, mix):
    def collect_pieces(df, seed):
        pieces = mix_sources(df, weigh, budget=0.8, block_words=16, seed=seed).pieces
        return rows_of(pieces.drop("row"))

    assert (
        collect_pieces(docs.repartition(7), 0)
        == rows_of(mix.pieces.drop("row"))
        != collect_pieces(docs, 1)
    )


def test_whole_documents_are_upsampled_or_dropped(spark):
    docs = make_source_documents_df(
        spark, [(1, "a b", "x"), (None, "c d", "x"), (3, "e f g h", "y"), (4, "", "x")]
    )
    mixed_df = mix_sources(docs, lambda names: [1, 0]).whole_documents(docs)
    assert mixed_df.columns == docs.columns
    assert rows_of(mixed_df, "text") == [("a b",)] * 2 + [("c d",)] * 2


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    docs = make_source_documents_df(spark, rows)
    mix = queries.build_training_mix(docs)
    assert rows_of(mix.usage(), "size", "target", "taken") == [(0, 0.0, 0)] * len(rows)
    assert rows_of(mix.blocks(docs)) == []


def test_pieces_match_sequential_block_assignment(spark):
    rng, block_words = random.Random(3), 16
    docs = make_source_documents_df(
        spark, [(n, "w " * rng.randint(1, 40), rng.choice("aab")) for n in range(200)]
    )
    mix = mix_sources(docs, lambda names: [1, 1], budget=1.2, block_words=block_words)
    sort_key_exprs = (
        f"xxhash64(doc_id, text_hash, {epoch}L, 0) AS draw{epoch}" for epoch in (0, 1)
    )
    rows = mix.documents.selectExpr("*", *sort_key_exprs).collect()

    blocks_by_source = []
    for source in "ab":
        source_rows = [row for row in rows if row.source == source]
        shuffled = [
            row
            for n in (0, 1)
            for row in sorted(source_rows, key=itemgetter(f"draw{n}"))
        ]
        words = [
            (row.doc_id, position) for row in shuffled for position in range(row.size)
        ]
        blocks_by_source.append(
            list(batched(words[: int(source_rows[0].target + 0.5)], block_words))
        )
    source_ids = [
        source_id for source_id, blocks in enumerate(blocks_by_source) for _ in blocks
    ]
    permutation = (
        slot * golden_ratio_stride(len(source_ids)) % len(source_ids)
        for slot in range(len(source_ids))
    )
    expected = [
        word
        for index in permutation
        for word in blocks_by_source[source_ids[index]].pop(0)
    ]

    pieces = rows_of(mix.pieces, "slot", "offset", "doc_id", "first_word", "words")
    assert [
        (d, start + n) for _, _, d, start, num_words in pieces for n in range(num_words)
    ] == expected
    whole_doc_ids = [row.doc_id for row in mix.whole_documents(docs).collect()]
    started_doc_ids = iter(doc_id for doc_id, position in expected if position == 0)
    assert all(doc_id in started_doc_ids for doc_id in whole_doc_ids)


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 5)
    with pytest.raises(BadRequestError, match="at most 5 sources"):
        mix_sources(docs, weigh)

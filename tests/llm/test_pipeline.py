from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from footfall.errors import BadRequestError
from footfall.llm.queries import read_table
from footfall.runtime.scratch import materialize
from tests.builders import rows_of
from tests.llm.corpus import replace_random_words, prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"aa": "abcdefgh", "zz": "stuvwxyz"}


def write_input_tables(spark, folder, docs, items):
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    languages = [(n, rng.choice(list(ALPHABETS))) for n in range(60)]
    clean_rows = [
        (n, prose(rng, 200, ALPHABETS[lang]), lang, f"s{n % 3}", 0)
        for n, lang in languages
    ]
    question = prose(rng, 20, ALPHABETS["aa"])
    bad_rows = [
        (100, None, None, None, None),
        (101, "123 456", "aa", "s0", 0),
        (102, clean_rows[0][1], None, "s1", 0),
        (
            103,
            replace_random_words(rng, clean_rows[1][1], 2),
            clean_rows[1][2],
            None,
            0,
        ),
        (104, f"{prose(rng, 100, ALPHABETS['aa'])} {question}", "aa", "s2", 0),
    ]
    folder = write_input_tables(
        spark, tmp_path, [*clean_rows, *bad_rows], [(1, question)]
    )

    results = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), "stage"))
    ids = [[doc_id for (doc_id,) in rows_of(df, "doc_id")] for df in results]
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert [stage_ids[60:] for stage_ids in ids[1:4]] == [[102, 103, 104], [104], []]
    assert ids[3] == list(range(60))
    source_counts = rows_of(results[4].select("source").groupBy("source").count())
    assert source_counts == [("s0", 40), ("s1", 17), ("s2", 33)]
    assert ids[5] == ids[4]
    assert rows_of(corpus_pipeline.run(spark, folder)) == rows_of(results[5])


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        rows_of(corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])))
        == []
    )


def test_token_files_match_target_source_weights_in_every_window(spark, tmp_path):
    rng = random.Random(2)
    sources = ["s0", "s0", "s0", "s1", "s2", "s2"]
    docs = [
        (n, prose(rng, 512, ALPHABETS["aa"]), "aa", sources[n // 200], 0)
        for n in range(1200)
    ]
    folder = write_input_tables(spark, tmp_path, docs, [])
    mixed = corpus_pipeline.mix(spark, read_table(spark, folder, "documents"), folder)
    index = corpus_pipeline.write_tokens(spark, materialize(mixed, "stage"), folder)
    ordered_ids = [doc_id for _, doc_id in rows_of(index, "start", "doc_id")]

    assert len(ordered_ids) == 1800
    assert sum(prev_id == next_id for prev_id, next_id in pairwise(ordered_ids)) <= 3
    for start in range(0, 1560, 40):
        source_counts = Counter(
            docs[doc_id][3] for doc_id in ordered_ids[start : start + 240]
        )
        assert source_counts == pytest.approx({"s0": 120, "s1": 40, "s2": 80}, abs=16)


def test_rejects_corpus_without_language_labels(spark):
    docs = table(spark, [(1, "some words", None, "s0", 0)], DOCUMENTS_SCHEMA)
    with pytest.raises(BadRequestError, match="no language"):
        corpus_pipeline.identify_language(spark, docs, "")


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("language_id", [None, 3, 4, 4, 5]),
        ("near_dedup", [None, 1, 2, 3, 4, 4]),
        ("decontamination", [None, 1, 2, 4, 4, 5]),
        ("source_mix", [None, None, 3, 4, 4, 4, 4, 5, 5]),
        ("token_files", [None, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, expected):
    rng = random.Random(3)
    short_text, long_text = (
        prose(rng, size, ALPHABETS["aa"]) for size in (40, 150_000)
    )
    docs = [
        (None, short_text, "aa", None, None),
        (1, None, None, None, None),
        (2, "", "aa", "s0", 0),
        (3, long_text, "aa", "s0", 0),
        *[(4, short_text, "aa", "s1", 0)] * 2,
        (5, short_text, "aa", "s1", 0),
    ]
    folder = write_input_tables(
        spark, tmp_path, docs, [(1, long_text[-200:]), (None, None)]
    )
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, table(spark, docs, DOCUMENTS_SCHEMA), folder
    )
    assert [doc_id for (doc_id,) in rows_of(result, "doc_id")] == expected

from __future__ import annotations

import random
from functools import partial
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.llm import queries
from footfall.llm.language import (
    MAX_LANGUAGES,
    MIN_SCORE,
    fit_language_model,
    identify_languages,
    filter_identified,
)
from footfall.llm.language_codes import LanguageModel, build_codewords
from tests.builders import rows_of
from tests.llm.corpus import documents, prose, read_stored_rows, table

# Synthetic languages. Adjacent alphabets share most of their letters.
ALPHABETS = {f"l{n}": "abcdefghijkéßжщ"[n : n + 6] for n in range(9)}


def make_labelled_df(spark, rows):
    return table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    invalid_rows = [(None, "x"), ("12", "y"), ("abc", None)]
    return fit_language_model(
        make_labelled_df(spark, [*rows, *rows[:9], *invalid_rows])
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    corrupted_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    baseline = queries.train_language_model(docs)
    retrained = queries.train_language_model(corrupted_df)
    assert baseline.languages == retrained.languages
    np.testing.assert_array_equal(baseline.weights, retrained.weights)


def test_distinguishes_nine_similar_languages(spark, model):
    rng = random.Random(2)
    rows = [(n, prose(rng, 30, ALPHABETS[f"l{n % 9}"])) for n in range(180)]
    predictions = identify_languages(documents(spark, rows), model)
    expected = [(n, f"l{n % 9}", False) for n in range(180)]
    assert rows_of(predictions, "doc_id", "lang_pred", "ambiguous") == expected


def test_handles_non_alphabetic_mixed_language_and_long_texts(spark, model):
    rng = random.Random(3)
    l0_text, l5_text = (prose(rng, 40_000, ALPHABETS[lang]) for lang in ("l0", "l5"))
    rows = [(1, None), (2, ""), (3, "12 € 📱"), (4, f"{l0_text} {l5_text}")]
    docs = documents(spark, [*rows, (None, l0_text[:9000] + l5_text)])
    null_id_row, *undetermined_rows, mixed_row = rows_of(
        identify_languages(docs, model)
    )
    assert undetermined_rows == [(n, "und", 0.0, True) for n in (1, 2, 3)]
    assert mixed_row[3] and null_id_row[1] == "l5"
    assert rows_of(filter_identified(docs, model)) == rows_of(
        docs.filter("doc_id IS NULL")
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("a", "en")], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(make_labelled_df(spark, rows))
    predictions = identify_languages(documents(spark, [(1, "text")]), model)
    assert rows_of(predictions, "lang_pred", "score") == [expected]
    assert rows_of(identify_languages(documents(spark, []), model)) == []


@pytest.mark.parametrize("count", [4, 5, 6, 9, 40])
def test_codewords_correct_single_bit_errors(count):
    codewords = build_codewords(count)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= 4
    model = LanguageModel(
        [""] * count, codewords, np.empty(0), np.ones(codewords.shape)
    )
    for flip_mask in 1 - 2 * np.eye(codewords.shape[1]):
        assert model.decode(codewords * flip_mask)[0].tolist() == list(range(count))


def test_decoding_matches_brute_force_weighted_loss(spark, model):
    def weighted_loss(margins, codeword, weights):
        bit_losses = (
            1 - bit * max(-1, min(margin, 1)) for margin, bit in zip(margins, codeword)
        )
        return sum(weight * loss for weight, loss in zip(weights, bit_losses)) / sum(
            weights
        )

    rng = random.Random(4)
    texts = [
        prose(rng, 8, "".join(rng.sample(list(ALPHABETS.values()), 2)))
        for _ in range(100)
    ]
    predictions = rows_of(identify_languages(documents(spark, enumerate(texts)), model))
    for text, (_, language, score, ambiguous) in zip(texts, predictions, strict=True):
        losses = map(
            partial(weighted_loss, model.margins(text.encode())),
            model.codewords,
            model.trust,
        )
        (best_loss, best_language), (second_loss, _), *_ = sorted(
            zip(losses, model.languages)
        )
        assert (language, score) == (
            best_language,
            pytest.approx(1 - best_loss / second_loss),
        )
        assert ambiguous == (score < MIN_SCORE)


def test_rejects_too_many_languages(spark):
    with pytest.raises(BadRequestError, match="at most"):
        fit_language_model(
            make_labelled_df(
                spark, [("text", f"l{n}") for n in range(MAX_LANGUAGES + 1)]
            )
        )

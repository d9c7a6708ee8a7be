"""Training and inference for language identification with error-correcting output codes.

Training makes two passes over the labelled texts: one counts n-grams, and the other counts correct
predictions per code bit and language. Only per-language aggregates are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.errors import BadRequestError
from footfall.llm.arrays import Batches, to_document_struct, split_document_batches
from footfall.llm.language_codes import NUM_FEATURES, LanguageModel, extract_features

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.05

_SHARD_BYTES = 4 << 20


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model on the ``text, lang`` rows that have a label and at least one letter.

    Duplicate rows are counted separately. If no rows qualify, the model has no languages. Raises
    ``BadRequestError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    if labelled.agg(F.count_distinct("lang")).first()[0] > MAX_LANGUAGES:
        raise BadRequestError(f"a model tells at most {MAX_LANGUAGES} languages apart")
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    docs = to_document_struct(
        labelled.filter(is_valid).select("text", F.col("lang").cast("string"))
    )
    model = LanguageModel.from_counts(
        *_sum_by_language(docs, _count_features, NUM_FEATURES)
    )
    if len(model.languages) < 2:
        return model
    count_fn = partial(_count_correct_bits, fields=_broadcast_model(model, docs))
    _, correct_counts = _sum_by_language(docs, count_fn, model.codewords.shape[1])
    return replace(model, trust=correct_counts + 1)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, ambiguous`` for each ``doc_id, text`` row.

    Predictions depend only on the text, so null IDs and duplicate rows need no special handling.
    ``score`` is 1 minus the ratio of the best loss to the second best; texts scoring below
    ``min_score`` are ``ambiguous``. Ties go to the language that sorts first. Null texts and texts
    without letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    Long texts are processed in chunks, so a task only needs memory for a few copies of the text.
    """
    predictions = _score_documents(docs.select("doc_id", "text"), model, ["doc_id"])
    is_ambiguous = (F.col("score") < min_score).alias("ambiguous")
    return predictions.select("document.doc_id", "lang_pred", "score", is_ambiguous)


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose language is neither ``und`` nor ambiguous, preserving all columns.

    Raises ``BadRequestError`` if the model has no languages and any text contains a letter, since
    such a model would drop every row.
    """
    if not model.languages and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise BadRequestError(
            "the model has learned no language, as no text had a label"
        )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return (
        _score_documents(docs, model, docs.columns)
        .filter(is_identified)
        .select("document.*")
    )


def _score_documents(
    docs: DataFrame, model: LanguageModel, carried: list[str]
) -> DataFrame:
    document_schema = StructType([docs.schema[name] for name in carried])
    schema = StructType().add("document", document_schema).add("lang_pred", "string")
    predict = partial(
        _predict_batches, fields=_broadcast_model(model, docs), carried=carried
    )
    return to_document_struct(docs).mapInArrow(predict, schema.add("score", "double"))


def _broadcast_model(model: LanguageModel, df: DataFrame) -> Broadcast:
    """Broadcast the model's fields. The feature and language limits cap their size at 64 MiB."""
    return df.sparkSession.sparkContext.broadcast(vars(model))


def _sum_by_language(
    docs: DataFrame, count_fn: Callable[[Batches], Batches], width: int
) -> tuple[list[str], np.ndarray]:
    """Sum per-task counts and return the sorted languages and a matrix with one row for each."""
    counts = docs.mapInArrow(count_fn, "lang string, place long, amount long")
    totals = counts.groupBy("lang", "place").agg(F.sum("amount").alias("amount"))
    vectors = totals.groupBy("lang").agg(
        F.collect_list(F.struct("place", "amount")).alias("sums")
    )
    table = vectors.toArrow().sort_by("lang")
    matrix = np.zeros((len(table), width))
    for row, sums in zip(matrix, table["sums"]):
        row[sums.values.field("place")] = sums.values.field("amount")
    return table["lang"].to_pylist(), matrix


def _iter_labelled_texts(batches: Batches) -> Iterator[tuple[str, bytes]]:
    for shard, texts in split_document_batches(batches, _SHARD_BYTES):
        languages = shard["document"].field("lang").to_pylist()
        yield from zip(languages, texts.cast(pa.binary()).to_pylist())


def _count_features(batches: Batches) -> Batches:
    counts_by_language = defaultdict(partial(np.zeros, NUM_FEATURES, np.int64))
    for language, text in _iter_labelled_texts(batches):
        for features in extract_features(text):
            np.add.at(counts_by_language[language], features, 1)
    for language, counts in counts_by_language.items():
        yield _build_count_batch(language, np.flatnonzero(counts), counts)


def _count_correct_bits(batches: Batches, fields: Broadcast) -> Batches:
    model = LanguageModel(**fields.value)
    codewords = dict(zip(model.languages, model.codewords))
    counts_by_language = defaultdict(
        partial(np.zeros, model.codewords.shape[1], np.int64)
    )
    for language, text in _iter_labelled_texts(batches):
        counts_by_language[language] += model.margins(text) * codewords[language] > 0
    for language, counts in counts_by_language.items():
        yield _build_count_batch(language, np.arange(len(counts)), counts)


def _build_count_batch(
    language: str, indices: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    languages = pa.repeat(language, len(indices))
    return pa.record_batch(
        {"lang": languages, "place": indices, "amount": counts[indices]}
    )


def _predict_batches(
    batches: Batches, fields: Broadcast, carried: list[str]
) -> Batches:
    model = LanguageModel(**fields.value)
    labels = pa.array([*model.languages, UNDETERMINED])
    for shard, texts in split_document_batches(batches, _SHARD_BYTES):
        margins = [model.margins(text) for text in texts.cast(pa.binary()).to_pylist()]
        label_indices, scores = model.decode(np.array(margins))
        is_scorable = np.array(pc.match_substring_regex(texts, r"\p{L}")) & bool(
            model.languages
        )
        columns = [shard["document"].field(name) for name in carried]
        yield pa.record_batch(
            {
                "document": pa.StructArray.from_arrays(columns, carried),
                "lang_pred": labels.take(
                    np.where(is_scorable, label_indices, len(model.languages))
                ),
                "score": scores * is_scorable,
            }
        )

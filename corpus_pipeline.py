"""Corpus pipeline: filter by language, deduplicate, decontaminate, mix sources and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the schema of ``documents``, including extra columns. Every stage processes the
full text of each document and accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.language import filter_identified
from footfall.llm.near_duplicates import remove_near_duplicates
from footfall.llm.queries import (
    train_language_model,
    read_table,
    token_file_index,
    build_training_mix,
)
from footfall.llm.workspace import workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no identifiable language.

    The model is trained on the labelled documents; a corpus without labels is rejected. Ties count
    as unidentified. The filter depends only on the text, so duplicate rows get the same result.
    """
    return filter_identified(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using five-word shingles and a similarity threshold of 0.8.

    Each cluster keeps all rows with its smallest id. Rows with no id or no words are never matched
    and are always kept.
    """
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Only the text is checked, so duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights.

    Rows are returned in schedule order. Texts with no words are dropped, and null is treated as its
    own source. Duplicate rows and rows with no id get no special handling.
    """
    return build_training_mix(docs).whole_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write the token files in row order and return an index of each row's position in them.

    Every row is written regardless of its id. Null or empty text produces only the end token.
    """
    return token_file_index(docs, token_folder, keep_order=True)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Pass a new ``token_folder`` to keep the token files after the process exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark, "pipeline") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir, token_folder))

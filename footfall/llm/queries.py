"""Corpus operators with production settings, as functions of a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored as
``<name>.parquet``. When an operator's output is as large as the corpus, the query returns sizes
and digests instead.
"""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import chat
from footfall.llm.decontamination import find_contamination
from footfall.llm.exact_duplicates import group_exact_duplicates
from footfall.llm.language import fit_language_model, identify_languages
from footfall.llm.language_codes import LanguageModel
from footfall.llm.licenses import aggregate_licenses_by_document
from footfall.llm.main_text import extract_main_text
from footfall.llm.mixing import DataMixture, mix_sources
from footfall.llm.near_duplicates import group_near_duplicates
from footfall.llm.packing import pack_documents, explode_pieces
from footfall.llm.periodic_runs import find_periodic_runs, most_repeated_run
from footfall.llm.repeated_spans import count_repeated_words, remove_repeated_spans
from footfall.llm.token_files import read_documents, write_token_files
from footfall.llm.vector_codes import encode_vectors, train_codebooks
from footfall.operators.skew import join_lookup
from footfall.runtime.scratch import materialize, create_scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"
PACKING_TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files for the whole corpus and return each document's location in them."""
    return token_file_index(read_table(spark, data_dir, "documents"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document as a comma-separated string."""
    doc_licenses = aggregate_licenses_by_document(
        read_table(spark, data_dir, "documents")
    )
    return doc_licenses.withColumn("licenses", F.array_join("licenses", ","))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "ambiguous"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated spans of at least 400 bytes.

    A 50-word span can be shorter than 400 bytes, so words in repeated 50-word spans are also
    counted.
    """
    docs = read_table(spark, data_dir, "documents")
    word_counts = count_repeated_words(docs)
    removal_stats = remove_repeated_spans(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return removal_stats.join(word_counts, "doc_id", "left").fillna(
        {"n_repeated_words": 0}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document."""
    usage = build_training_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each piece."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_documents(
        docs, _resolve_tokenizer_path(PACKING_TOKENIZER_NAME), END_ID
    )
    location_cols = ("doc_tokens", "sequence_id", "offset")
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, *location_cols
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its quantization error and its label's total error."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join null-safe: null struct fields compare equal.
    encoded = encode_vectors(vectors, codebooks, "label").withColumn(
        "label", F.struct("label")
    )
    encoded = materialize(encoded, "vector-codes")
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.entries.ravel())).encode()).hexdigest()
    return join_lookup(encoded, label_errors, ["label"], ["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Summarize the periodic runs in each document.

    Returns the run count, the most repeated run, and digests of the run list and collapsed text.
    """
    run_lines_sql = (
        r"transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    )
    doc_runs = find_periodic_runs(docs).withColumn(
        "strongest", most_repeated_run(F.col("runs"))
    )
    return doc_runs.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then digest the turns and masked text parsed back from the output.

    Nulls, ties and duplicate rows are handled as in ``format_conversations``, and empty input
    returns no rows. Hashing is sequential, so each conversation must fit in a single value here.
    """
    segmented = chat.assign_segments(turns)
    n_segments = F.count_distinct("segment", "part").alias("segments")
    long_chats = materialize(
        segmented.groupBy("conv_id").agg(n_segments).filter("segments > 1"), "chats"
    )
    joined = join_lookup(
        segmented, long_chats, ["conv_id"], ["segment", "part"], "left"
    )
    is_short = F.col("segments").isNull() & F.col("conv_id").isNotNull()
    # Single-segment conversations need only one shuffle for both formatting and aggregation.
    # Longer ones are distributed across partitions.
    short_chats = joined.filter(is_short).repartition("conv_id")
    return _aggregate_digests(short_chats, unsplit=True).union(
        _aggregate_digests(joined.filter(~is_short))
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on 75% of documents, leaving 25% for evaluation."""
    return fit_language_model(docs.filter(~_is_held_out()))


def build_training_mix(docs: DataFrame) -> DataMixture:
    """Build a training mix with a budget of 150% of the corpus size.

    Source weights cycle through 3, 1, 2, and each source is limited to two epochs.
    """
    return mix_sources(
        docs, lambda sources: islice(cycle(SOURCE_WEIGHTS), len(sources)), budget=1.5
    )


def token_file_index(
    docs: DataFrame,
    folder: object = None,
    tokenizer_dir: Path | str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    If ``folder`` is omitted, the files go to a scratch folder that lasts until the process exits.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or create_scratch_folder(docs.sparkSession, "tokens")
    tokenizer_file = _resolve_tokenizer_path(TOKENIZER_NAME, tokenizer_dir)
    write_token_files(docs, folder, tokenizer_file, END_ID, keep_order=keep_order)
    return read_documents(docs.sparkSession, folder).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _resolve_tokenizer_path(name: str, folder: Path | str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _aggregate_digests(turns: DataFrame, unsplit: bool = False) -> DataFrame:
    segments = chat.format_segments(turns, unsplit=unsplit).select(
        "conv_id",
        "segment",
        "part",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.extract_masked_text(F.col("formatted"), F.col("loss_spans")).alias(
            "masked"
        ),
        F.length("formatted").alias("chars"),
    )

    def ordered_digest(text_sql: str) -> Column:
        sorted_texts_sql = (
            f"sort_array(collect_list(struct(segment, part, {text_sql} AS text))).text"
        )
        return F.sha2(F.array_join(F.expr(sorted_texts_sql), ""), 256)

    transcript_sql = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return segments.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        ordered_digest(transcript_sql).alias("turns_sha256"),
        F.sum(F.length("masked")).alias("loss_chars"),
        ordered_digest("masked").alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    return fold.eqNullSafe(2).alias("held_out")

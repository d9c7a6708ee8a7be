"""Detect benchmark contamination in a corpus using an FM-index per shard.

Each task indexes a few megabytes of documents at a time, searches the index for every benchmark
n-gram, locates the matches and merges them into spans. The corpus is not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.errors import BadRequestError
from footfall.llm.arrays import (
    Batches,
    to_document_struct,
    to_binary_array,
    split_document_batches,
    flatten_bytes,
    merge_spans,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    remove_spans,
    find_word_bounds,
)
from footfall.llm.fm_index import FmIndex
from footfall.llm.workspace import workspace

_MATCH_COLUMN_TYPES = {
    "n_words": "long",
    "item_ids": "array<string>",
    "spans": "array<struct<first_word: long, end_word: long>>",
    "clean_text": "string",
}
_SPAN_TYPE = pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
_SHARD_BYTES = 2 << 20
_SEPARATOR_ID = 1


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Search each ``doc_id, text`` document for passages from an ``item_id, text`` benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    n-gram of ``window`` words in an item is searched for; shorter items must match in full.
    The result has ``doc_id, n_words``, the sorted matching ``item_ids``, the merged word ``spans``
    (``first_word`` zero-based, ``end_word`` exclusive) and ``n_hit``, the number of matched words.
    ``clean_text`` is the text with the spans removed, or null if there are no matches.

    A benchmark larger than ``bytes_per_pass`` is broadcast in chunks, with one corpus pass each.
    Null and blank texts have no words. Document ids are only passed through, so duplicate rows get
    the same result. Items that share an id are reported once, and a null id is reported as "". Each
    text is indexed in full, so its suffix array must fit in a task's memory.
    """
    matches_df = _scan_documents(
        docs_df.select("doc_id", "text"),
        ["doc_id"],
        benchmark_df,
        window,
        bytes_per_pass,
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (sum, span) -> sum + span.end_word - span.first_word)"
    )
    return matches_df.select(
        "document.doc_id", *_MATCH_COLUMN_TYPES, n_hit.alias("n_hit")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, keeping all columns."""
    matches_df = _scan_documents(
        docs_df, docs_df.columns, benchmark_df, window, bytes_per_pass
    )
    return matches_df.filter(F.size("spans") == 0).select("document.*")


def _scan_documents(
    docs_df: DataFrame,
    carried: list[str],
    benchmark_df: DataFrame,
    window: int,
    bytes_per_pass: int,
) -> DataFrame:
    """Return the match columns and a ``document`` struct that passes through the ``carried`` columns."""
    if window < 1:
        raise BadRequestError("a window has at least one word")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = (
        benchmark_df.filter(F.col("text").isNotNull())
        .select(item_id, "text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length(F.concat("item_id", "text")))).first()[
        0
    ]
    num_passes = ceil((total_bytes or 1) / bytes_per_pass)

    def run_pass(df: DataFrame, pass_index: int, columns: list[str]) -> DataFrame:
        chunk_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_index
        )
        broadcast_items = docs_df.sparkSession.sparkContext.broadcast(
            chunk_df.toArrow()
        )
        document_schema = StructType([docs_df.schema[name] for name in columns])
        schema = StructType(
            [*StructType().add("document", document_schema), *df.schema[1:]]
        )
        search = partial(
            _search_shards, items=broadcast_items, window=window, carried=columns
        )
        return df.mapInArrow(search, schema)

    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _MATCH_COLUMN_TYPES.items()
    }
    df = to_document_struct(docs_df).withColumns(null_columns)
    if num_passes == 1:
        return run_pass(df, 0, carried)
    with workspace(docs_df.sparkSession, "contamination") as ws:
        for pass_index in range(1, num_passes):
            df = ws.table(run_pass(df, pass_index, docs_df.columns))
        return ws.result(run_pass(df, 0, carried))


@dataclass(frozen=True)
class _TokenizedTexts:
    """The words of a batch of texts, stored as vocabulary indices and byte ranges."""

    vocabulary: pa.Array
    numbers: np.ndarray
    first_words: np.ndarray
    first_bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        is_word_byte = (
            (data - np.uint8(0x61) < 26) | (data - np.uint8(0x30) < 10) | (data >= 0x80)
        )
        starts, ends = find_word_bounds(is_word_byte, offsets)
        words = to_binary_array(
            data.compress(is_word_byte), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        first_words = np.searchsorted(starts, offsets)
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            first_words,
            offsets,
            starts,
            ends,
        )


class _BenchmarkNgrams:
    """The n-grams to search for, each stored as a slice of the benchmark's words."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.words = _TokenizedTexts.of(items["text"].combine_chunks())
        word_counts = np.diff(self.words.first_words)
        ngram_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        self.starts = ranges(self.words.first_words[:-1], ngram_counts)
        self.lengths = np.repeat(np.minimum(word_counts, window), ngram_counts)
        self.item_ids = np.repeat(items["item_id"].to_numpy(), ngram_counts)

    def occurrences(
        self, shard: _TokenizedTexts
    ) -> dict[int, tuple[np.ndarray, np.ndarray, set[str]]]:
        """Map each matching text's index to its matches' start and end word offsets and item ids."""
        text_indices = np.arange(len(shard.first_words))
        symbols = np.insert(
            shard.numbers + _SEPARATOR_ID + 1, shard.first_words[1:], _SEPARATOR_ID
        )
        index = FmIndex(symbols)
        vocab_to_symbol = pc.add(
            pc.index_in(self.words.vocabulary, shard.vocabulary), _SEPARATOR_ID + 1
        )
        query_symbols = vocab_to_symbol.fill_null(-1).to_numpy()[self.words.numbers]
        first_rows, counts = index.search(query_symbols, self.starts, self.lengths)

        # N-grams shared by several items have the same index rows, so locate them only once.
        items_by_ngram: dict[tuple[int, int, int], set[str]] = {}
        for hit in np.flatnonzero(counts):
            ngram = (first_rows[hit], counts[hit], self.lengths[hit])
            items_by_ngram.setdefault(ngram, set()).add(self.item_ids[hit])
        if not items_by_ngram:
            return {}
        first_rows, counts, lengths = np.array(list(items_by_ngram)).T
        positions = index.locate(ranges(first_rows, counts))
        sort_order = np.argsort(positions)
        positions, ngram = (
            positions[sort_order],
            np.repeat(np.arange(len(items_by_ngram)), counts)[sort_order],
        )

        text_offsets = shard.first_words + text_indices
        match_text_indices = np.searchsorted(text_offsets, positions, "right") - 1
        match_starts = positions - text_offsets[match_text_indices]
        items = list(items_by_ngram.values())
        return {
            int(match_text_indices[group[0]]): (
                match_starts[group],
                match_starts[group] + lengths[ngram[group]],
                set().union(
                    *(items[ngram_index] for ngram_index in np.unique(ngram[group]))
                ),
            )
            for group in np.split(
                np.arange(len(match_text_indices)),
                np.flatnonzero(run_start_mask(match_text_indices))[1:],
            )
        }


def _search_shards(
    batches: Batches, items: Broadcast, window: int, carried: list[str]
) -> Batches:
    """Search for one benchmark chunk and merge its matches with those from earlier passes."""
    ngrams = _BenchmarkNgrams(items.value, window)
    for shard, texts in split_document_batches(batches, _SHARD_BYTES):
        words = _TokenizedTexts.of(texts)
        spans = [previous or [] for previous in shard["spans"].to_pylist()]
        item_ids = [previous or [] for previous in shard["item_ids"].to_pylist()]
        clean_texts = shard["clean_text"].to_pylist()
        for row, (starts, ends, matched_ids) in ngrams.occurrences(words).items():
            previous = [tuple(span.values()) for span in spans[row]]
            starts, ends = merge_spans(*np.transpose([*previous, *zip(starts, ends)]))
            spans[row] = [
                {"first_word": start, "end_word": end}
                for start, end in zip(starts, ends)
            ]
            item_ids[row] = sorted(matched_ids.union(item_ids[row]))
            word_offset = words.first_words[row]
            byte_offset = words.first_bytes[row]
            byte_spans = (
                words.starts[word_offset + starts] - byte_offset,
                words.ends[word_offset + ends - 1] - byte_offset,
            )
            clean_texts[row] = remove_spans(
                texts[row].as_buffer().to_pybytes(), *byte_spans
            )
        fields = [shard["document"].field(name) for name in carried]
        yield pa.record_batch(
            {
                "document": pa.StructArray.from_arrays(fields, carried),
                "n_words": np.diff(words.first_words),
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "clean_text": pa.array(clean_texts, pa.binary()).view(pa.string()),
            }
        )

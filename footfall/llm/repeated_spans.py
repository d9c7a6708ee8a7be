"""Exact substring deduplication using a depth-limited suffix sort.

A window is repeated exactly when two suffixes share their first ``window`` bytes. One row per
suffix would be many times the corpus size, so suffixes are shuffled in *pieces*: substrings whose
windows share a minimizer. The minimizer is the leading digit of the sort and the bucket key.

1. Count minimizers without shuffling any text. Drop non-periodic pieces in singleton buckets.
2. Extract the remaining pieces and shuffle them by bucket, where radix passes finish the sort.
3. Before that sort, salt any skewed bucket, such as one at the boundary of a very common passage.
   Emit its duplicate pieces as repeated spans and re-split the distinct pieces with longer
   minimizers, until no bucket is skewed.

Hashes are only used to partition suffixes. Equality is always checked on the bytes.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from footfall.errors import BadRequestError
from footfall.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_bytes,
    merge_spans,
    ranges,
    split_batches,
    split_words,
    to_utf8_bytes,
    rebatch_by_key,
    remove_spans,
)
from footfall.llm.suffix_sort import (
    DIGIT_BYTES,
    find_minimizer_runs,
    find_duplicate_suffixes,
)
from footfall.llm.workspace import Workspace, get_shuffle_partitions, workspace
from footfall.operators.skew import join_lookup, with_group_totals

# Key rows by both id and text hash so that null and duplicate ids are handled safely.
_ROW_KEY = ["row_id", "text_hash"]
# Rows with a bucket are pieces. Rows with a null bucket are confirmed repeated spans.
_PIECE_SCHEMA = (
    "row_id long, text_hash int, start int, end int, bucket long, data binary"
)
_RUN_SCHEMA = (
    "row_id long, text_hash int, start int, end int, bucket long, periodic boolean"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_SHARD_BYTES = 2 << 20
_SORT_BYTES = 256 << 10
_SLACK_DIVISOR = 7
_CODE_BYTES = 3


def remove_repeated_spans(
    docs: DataFrame, window: int = 400, bucket_pieces: int = 1024
) -> DataFrame:
    """Remove repeated spans from ``doc_id, text`` rows, returning ``doc_id, n_bytes, spans, kept``.

    A byte of the UTF-8 text is removed if it falls in a ``window``-byte substring that also occurs
    elsewhere, in the same text or another. All occurrences are removed. ``spans`` lists the maximal
    removed ranges (zero-based ``start``, exclusive ``end``). ``kept`` is the remaining text, stored
    as bytes because a span boundary may split a multi-byte character.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows match each other. A bucket with more than ``bucket_pieces`` pieces is considered
    skewed. Long texts are shuffled in pieces and only need to fit in the memory of the task that
    splits them.
    """
    texts = _add_row_keys(docs)
    with workspace(docs.sparkSession, "repeated-spans") as scratch:
        spans = scratch.table(
            _find_repeated_ranges(texts, window, bucket_pieces, scratch)
        )
        return scratch.result(
            texts.join(spans, _ROW_KEY, "left").mapInArrow(
                _remove_ranges, _RESULT_SCHEMA
            )
        )


def count_repeated_words(
    docs: DataFrame, min_words: int = 50, bucket_pieces: int = 1024
) -> DataFrame:
    """Return ``doc_id, n_repeated_words`` for texts with a repeated span of ``min_words`` or more.

    Uses the same suffix sort with a threshold in words, so it also finds spans that are too short
    in bytes to be removed or that differ in whitespace. Words are hashed to three-byte codes, so a
    collision can extend a span by one word with a probability of about 1 in 16 million.

    Null and short texts produce no row. Counts are summed across rows with the same id, and rows
    with a null id are used only for matching. A duplicated row is counted once, with all its words
    considered repeated.
    """
    texts = _add_row_keys(docs)
    with workspace(docs.sparkSession, "repeated-words") as scratch:
        encoded = scratch.table(texts.mapInArrow(_encode_words, texts.schema))
        spans = _find_repeated_ranges(
            encoded, min_words * _CODE_BYTES, bucket_pieces, scratch
        )
        counts = spans.mapInArrow(_count_covered_words, "doc_id long, words long")
        doc_counts = counts.join(encoded.select("doc_id"), "doc_id", "left_semi")
        return scratch.result(
            doc_counts.groupBy("doc_id").agg(F.sum("words").alias("n_repeated_words"))
        )


def _add_row_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    ).withColumns(
        {
            "row_id": F.coalesce("doc_id", F.xxhash64("data")),
            "text_hash": F.hash("data"),
        }
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, bucket_pieces: int, scratch: Workspace
) -> DataFrame:
    """Return the ``ranges`` covered by repeated windows, omitting texts that have none."""
    if window < DIGIT_BYTES or bucket_pieces < 2 * window:
        raise BadRequestError(
            f"a window has from {DIGIT_BYTES} bytes to half of bucket_pieces"
        )
    slack = window * 3 // 4
    pieces = scratch.table(
        _find_candidate_pieces(texts, window, window - slack, scratch)
    )
    rebalanced = _split_skewed_buckets(pieces, window, slack, bucket_pieces, scratch)
    bucket_spans = (
        rebalanced.filter("bucket IS NOT NULL")
        .repartition(get_shuffle_partitions(texts), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_repeats_in_buckets, window=window), _PIECE_SCHEMA)
    )
    return _collect_ranges_by_row(
        bucket_spans.union(rebalanced.filter("bucket IS NULL"))
    )


def _find_candidate_pieces(
    texts: DataFrame, window: int, seed_bytes: int, scratch: Workspace
) -> DataFrame:
    """Return pieces that share a bucket with another piece or may repeat a window internally."""
    find_runs = partial(_find_minimizer_runs, window=window, seed_bytes=seed_bytes)
    runs = scratch.table(
        texts.select(*_ROW_KEY, "data").mapInArrow(find_runs, _RUN_SCHEMA)
    )
    agg_exprs = [F.expr("count(*) > 1 OR bool_or(periodic) AS shared")]
    shared_runs = with_group_totals(
        runs, ["bucket"], agg_exprs, [*_ROW_KEY, "start"]
    ).filter("shared")
    candidates = scratch.table(_collect_ranges_by_row(shared_runs, "bucket"))
    return (
        texts.drop("doc_id")
        .join(candidates, _ROW_KEY)
        .mapInArrow(_extract_pieces, _PIECE_SCHEMA)
    )


def _split_skewed_buckets(
    df: DataFrame, window: int, slack: int, bucket_pieces: int, scratch: Workspace
) -> DataFrame:
    """Replace the pieces in skewed buckets with repeated spans and pieces in smaller buckets.

    ``slack`` is the window length minus the minimizer length. Once it reaches 0, a bucket contains
    only duplicates of a single window, and each further pass shrinks it by deduplicating them.
    """
    finished_dfs = []
    while True:
        bucket_sizes = df.filter("bucket IS NOT NULL").groupBy("bucket").count()
        n_salts = F.ceil(F.col("count") / bucket_pieces).alias("salts")
        skewed_buckets = scratch.table(
            bucket_sizes.select("bucket", n_salts).filter("salts > 1")
        )
        if skewed_buckets.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, df)
        finished_dfs.append(df.filter("bucket IS NULL"))
        pieces = df.filter("bucket IS NOT NULL")
        joined = join_lookup(
            pieces, skewed_buckets, ["bucket"], [*_ROW_KEY, "start"], "left"
        )
        finished_dfs.append(joined.filter("salts IS NULL").drop("salts"))
        slack //= _SLACK_DIVISOR
        rebucket = partial(_rebucket_pieces, window=window, seed_bytes=window - slack)
        salt = F.pmod(F.xxhash64(*_ROW_KEY, "start"), "salts")
        df = scratch.table(
            joined.filter("salts IS NOT NULL")
            .repartition("bucket", salt)
            .sortWithinPartitions("bucket", "data")
            .drop("salts")
            .mapInArrow(rebucket, _PIECE_SCHEMA)
        )


def _collect_ranges_by_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each text's distinct ranges into an array, whose size is bounded by the text length."""
    return df.groupBy(*_ROW_KEY).agg(
        F.collect_set(F.struct("start", "end", *extra_cols)).alias("ranges")
    )


def _find_minimizer_runs(batches: Batches, window: int, seed_bytes: int) -> Batches:
    """Yield the byte range and bucket of each piece of each text.

    Two windows in the same piece can be equal only if the substring shared by all its windows
    occurs again later in the piece. Such pieces are flagged as ``periodic``.
    """
    for shard in split_batches(batches, "data", _SHARD_BYTES):
        data, offsets = flatten_bytes(shard["data"])
        starts, counts, buckets = find_minimizer_runs(data, offsets, window, seed_bytes)
        content, last_starts = data.tobytes(), starts + counts - 1
        periodic = [
            content.find(content[last : first + window], last + 1, last + window) >= 0
            for first, last in zip(starts.tolist(), last_starts.tolist())
        ]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        base_offsets = offsets[row_indices]
        runs = _rows(
            shard,
            row_indices,
            starts - base_offsets,
            last_starts + window - base_offsets,
            buckets,
        )
        yield runs.drop_columns("data").append_column(
            "periodic", pa.array(periodic, pa.bool_())
        )


def _extract_pieces(batches: Batches) -> Batches:
    for shard in split_batches(batches, "data", _SHARD_BYTES):
        row_indices = np.repeat(np.arange(len(shard)), shard["ranges"].value_lengths())
        starts, ends, buckets = (
            field.to_numpy() for field in shard["ranges"].flatten().flatten()
        )
        yield _rows(
            shard,
            row_indices,
            starts,
            ends,
            buckets,
            _slice_texts(shard, row_indices, starts, ends),
        )


def _rebucket_pieces(batches: Batches, window: int, seed_bytes: int) -> Batches:
    """Emit duplicate pieces as spans, then re-split each distinct piece with longer minimizers."""
    for shard in split_batches(batches, "data", _SHARD_BYTES):
        value_ids = shard["data"].dictionary_encode().indices.to_numpy()
        _, first_rows, value_counts = np.unique(
            value_ids, return_index=True, return_counts=True
        )
        starts = shard["start"].to_numpy()
        ends = shard["end"].to_numpy()
        duplicate_rows = np.flatnonzero(value_counts[value_ids] > 1)
        yield _rows(shard, duplicate_rows, starts[duplicate_rows], ends[duplicate_rows])

        distinct = shard.take(first_rows)
        data, offsets = flatten_bytes(distinct["data"])
        run_starts, counts, buckets = find_minimizer_runs(
            data, offsets, window, seed_bytes
        )
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        rel_starts = run_starts - offsets[row_indices]
        base_offsets = starts[first_rows][row_indices]
        rel_ends = rel_starts + counts + window - 1
        slices = _slice_texts(distinct, row_indices, rel_starts, rel_ends)
        yield _rows(
            distinct,
            row_indices,
            base_offsets + rel_starts,
            base_offsets + rel_ends,
            buckets,
            slices,
        )


def _find_repeats_in_buckets(batches: Batches, window: int) -> Batches:
    """Yield the span covered by the repeated windows of each piece."""
    for pieces in rebatch_by_key(split_batches(batches, "data", _SORT_BYTES), "bucket"):
        encoded = pieces["data"].dictionary_encode()
        value_ids = encoded.indices.to_numpy()
        _, first_rows, value_counts = np.unique(
            value_ids, return_index=True, return_counts=True
        )
        data, offsets = flatten_bytes(encoded.dictionary)
        counts = np.diff(offsets) - window + 1
        buckets = np.repeat(pieces["bucket"].to_numpy()[first_rows], counts)
        repeat_starts = np.sort(
            find_duplicate_suffixes(data, ranges(offsets[:-1], counts), buckets, window)
        )

        # Identical pieces are sorted only once, and all their windows count as repeated.
        rel_starts = np.zeros_like(counts)
        rel_ends = np.diff(offsets) * (value_counts > 1)
        bounds = np.searchsorted(repeat_starts, offsets)
        matched_ids = np.flatnonzero((np.diff(bounds) > 0) & (value_counts == 1))
        rel_starts[matched_ids] = (
            repeat_starts[bounds[matched_ids]] - offsets[matched_ids]
        )
        rel_ends[matched_ids] = (
            repeat_starts[bounds[matched_ids + 1] - 1] - offsets[matched_ids] + window
        )
        hits = np.flatnonzero(rel_ends[value_ids])
        base_offsets = pieces["start"].to_numpy()[hits]
        yield _rows(
            pieces,
            hits,
            base_offsets + rel_starts[value_ids[hits]],
            base_offsets + rel_ends[value_ids[hits]],
        )


def _remove_ranges(batches: Batches) -> Batches:
    for shard in split_batches(batches, "data", _SHARD_BYTES):
        texts = shard["data"].to_pylist()
        spans = []
        deduped_texts = []
        for text, row_ranges in zip(texts, shard["ranges"]):
            starts, ends = (
                merge_spans(*row_ranges.values.flatten())
                if row_ranges.is_valid
                else ((), ())
            )
            spans.append(
                [{"start": start, "end": end} for start, end in zip(starts, ends)]
            )
            deduped_texts.append(remove_spans(text, starts, ends))
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def _encode_words(batches: Batches) -> Batches:
    """Replace each text with the concatenated hash codes of its words."""
    for shard in split_batches(batches, "data", _SHARD_BYTES):
        words, word_offsets = split_words(shard["data"])
        words = words.dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(xxh32_intdigest, vocabulary), "<u4")[words.indices]
        codes = codes.view(np.uint8).reshape(-1, 4)[:, :_CODE_BYTES].ravel()
        encoded = to_binary_array(codes, _CODE_BYTES * word_offsets)
        yield shard.set_column(shard.schema.get_field_index("data"), "data", encoded)


def _count_covered_words(batches: Batches) -> Batches:
    """Count the word codes fully covered by each text's ranges."""
    for batch in batches:
        counts = []
        for row_ranges in batch["ranges"]:
            starts, ends = map(np.asarray, row_ranges.values.flatten())
            starts, ends = merge_spans(-(-starts // _CODE_BYTES), ends // _CODE_BYTES)
            counts.append((ends - starts).sum())
        yield pa.record_batch(
            {"doc_id": batch["row_id"], "words": pa.array(counts, pa.int64())}
        )


def _slice_texts(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    texts = batch["data"].to_pylist()
    slices = zip(row_indices.tolist(), starts.tolist(), ends.tolist())
    return pa.array([texts[row][start:end] for row, start, end in slices], pa.binary())


def _rows(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray | None = None,
    data: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a batch of pieces for the selected rows, or of spans if ``buckets`` is omitted."""
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in _ROW_KEY},
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "bucket": (
                pa.nulls(len(row_indices), pa.int64()) if buckets is None else buckets
            ),
            "data": pa.nulls(len(row_indices), pa.binary()) if data is None else data,
        }
    )

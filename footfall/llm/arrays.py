"""Helpers for converting between Arrow batches and flat NumPy arrays on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def to_document_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``document`` struct to avoid column name collisions."""
    return docs.select(F.struct("*").alias("document"))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of an array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: pa.Array) -> list:
    """Convert nested numeric arrays to lists, with structs as tuples; much faster than ``to_pylist``."""
    if pa.types.is_list(values.type):
        flat = as_lists(values.flatten())
        offsets = values.offsets.to_numpy()
        return [
            flat[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_struct(values.type):
        return list(zip(*map(as_lists, values.flatten())))
    return values.to_pylist() if values.null_count else np.asarray(values).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate((starts[:1], starts[gaps + 1])), np.concatenate(
        (ends[gaps], ends[-1:])
    )


def remove_spans(text: bytes, starts: Iterable[int], ends: Iterable[int]) -> bytes:
    """Remove the given spans from ``text``. Spans must be sorted and disjoint."""
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def chained_hash(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise into order-sensitive hashes."""
    combined = earlier * _HASH_MULTIPLIER
    combined ^= combined >> np.uint64(29)
    combined += later
    return combined


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def find_word_bounds(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of word bytes, splitting at text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat word array and each text's offsets into it."""
    data, offsets = flatten_bytes(texts)
    word_mask = ~is_whitespace(data)
    starts, ends = find_word_bounds(word_mask, offsets)
    words = to_binary_array(data.compress(word_mask), lengths_to_offsets(ends - starts))
    return words, np.searchsorted(starts, offsets)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; oversized items get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to bound the memory used by derived arrays."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def split_document_batches(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Like ``split_batches`` for ``document`` structs; yield (batch, texts), with null text as empty."""
    for batch in batches:
        texts = batch["document"].field("text").cast(pa.string()).fill_null("")
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
            yield batch[row_slice], texts[row_slice]
    # Python workers are reused and would otherwise retain the peak memory of their largest task.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.flatnonzero(run_start_mask(keys))[-1])
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from input sorted by a numeric key."""
    for batch in rebatch_by_key(batches, key):
        group_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        yield from (
            batch[start:end] for start, end in pairwise([*group_starts, len(batch)])
        )

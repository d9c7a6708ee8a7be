"""Find duplicate byte windows by bucketing on minimizers and verifying with a radix sort."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from footfall.llm.arrays import chained_hash, ranges, run_start_mask

DIGIT_BYTES = 8

_WINDOWS_PER_CHUNK = 1 << 15


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, seed_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition the texts' windows into runs and return their starts, lengths and minimizers.

    A window's minimizer is the minimum hash of its ``seed_bytes``-byte substrings, so equal windows
    always share a minimizer and adjacent windows usually do. Run lengths are measured in windows
    and capped at ``window``, which guarantees that any two windows in a run overlap.
    """
    counts = np.diff(offsets) - window + 1
    text_starts = offsets[:-1][counts > 0]
    text_ends = (offsets[:-1] + counts)[counts > 0]
    if not len(text_starts):
        return (np.empty(0, np.int64),) * 3
    change_points, minimizers = _find_minimizer_changes(data, window, seed_bytes)

    boundaries = np.unique(np.concatenate((change_points, text_starts, text_ends)))
    starts, lengths = boundaries[:-1], np.diff(boundaries)
    n_started, n_ended = (
        np.searchsorted(bounds, starts, "right") for bounds in (text_starts, text_ends)
    )
    starts, lengths = starts[n_started > n_ended], lengths[n_started > n_ended]

    n_splits = -(-lengths // window)
    split_offsets = ranges(np.zeros_like(n_splits), n_splits) * window
    starts, lengths = (
        np.repeat(starts, n_splits) + split_offsets,
        np.repeat(lengths, n_splits) - split_offsets,
    )
    run_minimizers = minimizers[np.searchsorted(change_points, starts, "right") - 1]
    return starts, np.minimum(lengths, window), run_minimizers.view(np.int64)


def find_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the starts of suffixes whose first ``depth`` bytes match another in the same bucket.

    Uses a most-significant-digit (MSD) radix sort limited to ``depth`` bytes. Each pass sorts only
    the groups that differ on the current digit, then drops singleton groups. Each bucket's entries
    must be contiguous in ``starts``.
    """
    all_digits = np.ndarray(max(len(data) - DIGIT_BYTES + 1, 0), ">u8", data, strides=1)
    all_digits = all_digits.astype(np.uint64)
    starts, is_group_start = _drop_singletons(starts, run_start_mask(buckets))
    for offset in (*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES):
        digits = all_digits[offset:].take(starts)
        split_points = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if not len(split_points):
            continue
        bounds = np.flatnonzero(np.append(is_group_start, True))
        groups = np.searchsorted(bounds, split_points, "right") - 1
        groups = groups[run_start_mask(groups)]
        sizes = bounds[groups + 1] - bounds[groups]
        indices = ranges(bounds[groups], sizes)
        sorted_indices = indices[
            np.lexsort((digits[indices], np.repeat(groups, sizes)))
        ]
        starts[indices] = starts[sorted_indices]
        is_group_start[indices] |= run_start_mask(digits[sorted_indices])
        starts, is_group_start = _drop_singletons(starts, is_group_start)
    return starts


def _drop_singletons(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
    return starts[is_tied], is_group_start[is_tied]


def _find_minimizer_changes(
    data: np.ndarray, window: int, seed_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, and the new minimizer at each."""
    positions, values = [], []
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[start : start + _WINDOWS_PER_CHUNK + window - 1].astype(np.uint64)
        hashes = _sliding_window_reduce(chunk, seed_bytes, chained_hash)
        minimizers = _sliding_window_reduce(hashes, window - seed_bytes + 1, np.minimum)
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        positions.append(start + run_starts)
        values.append(minimizers[run_starts])
    positions = np.concatenate(positions)
    values = np.concatenate(values)
    return positions[run_start_mask(values)], values[run_start_mask(values)]


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values

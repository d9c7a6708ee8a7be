"""An FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from footfall.llm.arrays import lengths_to_offsets, run_start_mask


class FmIndex:
    """Counts and locates phrases in a sequence of positive integers without storing the sequence.

    The Burrows-Wheeler transform is stored as a wavelet tree with one bit vector per level (the
    wavelet matrix of Claude and Navarro). Levels start at the least significant bit, so the leaves
    are in symbol order and descending by rank queries yields the row given by the LF mapping.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 8) -> None:
        text = np.append(symbols.astype(np.int32), np.int32(0))
        bit_width = max(int(text.max()).bit_length(), 1)
        suffix_array = _build_suffix_array(text, bit_width)
        self._rows = len(text)

        is_sampled = suffix_array % sample_every == 0
        self._sampled = _BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

        self._levels = []
        bwt = text[suffix_array - 1]
        for bit in range(bit_width):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(_BitVector(is_set))
            bwt = np.concatenate((bwt.compress(~is_set), bwt.compress(is_set)))

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each slice of ``symbols``, by backward search.

        A negative value represents a symbol that does not occur in the text.
        """
        bounds = np.repeat([[0], [self._rows]], len(starts), axis=1)
        unknown_counts = lengths_to_offsets(
            (symbols < 0) | (symbols >> len(self._levels) > 0)
        )
        bounds[1, unknown_counts[starts + lengths] > unknown_counts[starts]] = 0
        active = np.flatnonzero(bounds[1])
        for step in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - 1 - step]
            rows = bounds[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, query_symbols & (1 << bit) != 0)
            bounds[:, active] = rows
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            positions[pending] += 1
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return positions


class _BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _bit_mask(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = self._words[positions >> 6] & (_bit_mask(positions) - np.uint64(1))
        return self._ones_before[positions >> 6] + np.bitwise_count(lower_bits)

    def descend(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where this level's zeros precede its ones."""
        ranks = self.rank(positions)
        return np.where(is_set, self._zeros + ranks, positions - ranks)


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)


def _build_suffix_array(text: np.ndarray, bit_width: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``text`` must end with a zero sentinel and contain no other zeros.
    """
    size = len(text)
    prefix_length = min(63 // bit_width, len(text))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: size - offset] |= text[offset:]

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffix_array[rows][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array

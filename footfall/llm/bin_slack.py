"""Minimum bin slack packing (Gupta and Ho, 1999): fill one window at a time as fully as possible.

Only piece lengths matter. Reachable subset sums are stored in an integer bitset, so processing a
length takes only a few shifts, even when many pieces have that length.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sized


class PiecePool[Piece: Sized]:
    """Unpacked pieces indexed by length. Pieces of equal length are removed in FIFO order."""

    def __init__(self, pieces: Iterable[Piece] = ()) -> None:
        self._pieces: dict[int, deque[Piece]] = defaultdict(deque)
        self._lengths: list[int] = []
        for piece in pieces:
            self.add(piece)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def add(self, piece: Piece) -> None:
        if not self._pieces[len(piece)]:
            insort(self._lengths, len(piece))
        self._pieces[len(piece)].append(piece)

    def take_longest(self) -> Piece:
        return self._take(self._lengths[-1])

    def take_closest_fill(self, capacity: int) -> list[Piece]:
        """Remove and return the pieces with the largest total length that fits in ``capacity``."""
        return [self._take(length) for length in self._closest_fill(capacity)]

    def take_exact_fills(self, capacity: int) -> Iterator[list[Piece]]:
        """Remove and yield groups of pieces that fill a window exactly, until none remain.

        Each window is seeded with the longest piece that allows an exact fill. Long pieces are the
        hardest to place, and the small remaining capacity keeps the search short.
        """
        for seed_length in self._lengths[::-1]:
            while self._pieces[seed_length]:
                lengths = [
                    seed_length,
                    *self._closest_fill(capacity - seed_length, seed_length),
                ]
                if sum(lengths) < capacity:
                    break
                yield [self._take(length) for length in lengths]

    def _closest_fill(self, capacity: int, reserved_length: int = 0) -> list[int]:
        """Return the multiset of lengths with the largest sum that fits in ``capacity``.

        One piece of ``reserved_length`` is excluded. Lengths are tried in descending order and the
        search stops at an exact fill, which saves short pieces for the windows that need them.
        """
        reachable = 1
        capacity_mask = (2 << capacity) - 1
        history = []
        for length in reversed(self._lengths[: bisect_right(self._lengths, capacity)]):
            history.append((length, reachable))
            remaining = min(
                len(self._pieces[length]) - (length == reserved_length),
                capacity // length,
            )
            batch_size = 1
            while remaining:
                reachable |= (reachable << batch_size * length) & capacity_mask
                remaining -= batch_size
                batch_size = min(2 * batch_size, remaining)
            if reachable >> capacity:
                break
        total, lengths = reachable.bit_length() - 1, []
        for length, prev_reachable in reversed(history):
            while not prev_reachable >> total & 1:
                lengths.append(length)
                total -= length
        return lengths[::-1]

    def _take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        return self._pieces[length].popleft()

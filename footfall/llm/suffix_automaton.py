"""A suffix automaton that tracks the previous occurrence of each suffix of its text.

Each state has a *colour*: the most recent end position of its substrings. Appending a word assigns
the new position to every state on the suffix-link path from the last state to the root. A link-cut
tree (Sleator and Tarjan, 1983) stores each single-colour path as a splay tree, so recolouring is
the standard ``access`` operation and visits an amortized O(log n) paths.
"""

from __future__ import annotations

from array import array
from collections.abc import Hashable

_NONE, _ROOT = 0, 1


def _new_state_array() -> array:
    """Create an array of four bytes per state, with slots for the sentinel and root states."""
    return array("I", [_NONE, _NONE])


class SuffixAutomaton:
    """Online suffix automaton over words. States are integer indices into parallel arrays."""

    def __init__(self) -> None:
        self._moves = _TransitionTable()
        self._longest = _new_state_array()
        self._link = _new_state_array()
        self._paths = _LinkCutTree()
        self._whole = _ROOT

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return ``(distance, length)`` for each recoloured path.

        Each pair describes the longest suffix whose previous occurrence ended ``distance`` words
        earlier.
        """
        transitions = self._moves
        max_len = self._longest
        link = self._link
        state, new_state = self._whole, len(link)
        end = max_len[state] + 1
        self._add_state(_NONE, end, _ROOT)
        while state and not (target := transitions.target(state, word)):
            transitions.point(state, word, new_state)
            state = link[state]
        if state:
            is_solid = max_len[target] == max_len[state] + 1
            link[new_state] = target if is_solid else self._split(state, word, target)
        self._whole = new_state
        paths = self._paths.attach_and_recolour(new_state, link[new_state], end)
        return [
            (end - colour, max_len[state]) for colour, state in paths if state != _ROOT
        ]

    def _add_state(self, copy_from: int, max_len: int, link: int) -> None:
        self._moves.add_copy_of(copy_from)
        self._longest.append(max_len)
        self._link.append(link)
        self._paths.add_node()

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Move the shorter substrings of ``target`` to a cloned state and return the clone."""
        transitions = self._moves
        link = self._link
        clone = len(self._link)
        self._add_state(target, self._longest[state] + 1, link[target])
        self._paths.insert_above(target, clone)
        link[target] = clone
        while state and transitions.target(state, word) == target:
            transitions.point(state, word, clone)
            state = link[state]
        return clone


class _TransitionTable:
    """Maps a state and a word to the next state.

    States in periodic text have a single transition, so the first is stored inline without a dict.
    """

    def __init__(self) -> None:
        self._first_word: list[Hashable] = [None, None]
        self._first_target = _new_state_array()
        self._others: list[dict[Hashable, int] | None] = [None, None]

    def add_copy_of(self, state: int) -> None:
        self._first_word.append(self._first_word[state])
        self._first_target.append(self._first_target[state])
        self._others.append(self._others[state] and dict(self._others[state]))

    def target(self, state: int, word: Hashable) -> int:
        if self._first_word[state] == word:
            return self._first_target[state]
        return overflow.get(word, _NONE) if (overflow := self._others[state]) else _NONE

    def point(self, state: int, word: Hashable, target: int) -> None:
        if not self._first_target[state] or self._first_word[state] == word:
            self._first_word[state], self._first_target[state] = word, target
        elif overflow := self._others[state]:
            overflow[word] = target
        else:
            self._others[state] = {word: target}


class _LinkCutTree:
    """A link-cut tree. Each splay tree's root stores the path's colour and path-parent pointer."""

    def __init__(self) -> None:
        self._parent, self._left, self._right, self._colour = (
            _new_state_array() for _ in range(4)
        )

    def add_node(self) -> None:
        self._parent.append(_NONE)
        self._left.append(_NONE)
        self._right.append(_NONE)
        self._colour.append(0)

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, on the same preferred path."""
        self._splay(node)
        left_subtree = self._left[new_node] = self._left[node]
        if left_subtree:
            self._parent[left_subtree] = new_node
        self._left[node], self._parent[new_node] = new_node, node

    def attach_and_recolour(
        self, leaf: int, node: int, new_colour: int
    ) -> list[tuple[int, int]]:
        """Link ``leaf`` under ``node`` and make its path to the root a single preferred path.

        Returns the previous colour and the deepest visited node of each path traversed.
        """
        parent = self._parent
        right = self._right
        colour = self._colour
        parent[leaf], child, paths = node, leaf, []
        while node:
            self._splay(node)
            paths.append((colour[node], node))
            colour[right[node]], right[node] = colour[node], child
            child, node = node, parent[node]
        colour[child] = new_colour
        return paths

    def _splay(self, node: int) -> None:
        parent = self._parent
        left = self._left
        right = self._right
        while left[parent_node := parent[node]] == node or right[parent_node] == node:
            grandparent = parent[parent_node]
            if left[grandparent] == parent_node or right[grandparent] == parent_node:
                is_zig_zig = (left[grandparent] == parent_node) == (
                    left[parent_node] == node
                )
                self._rotate_up(parent_node if is_zig_zig else node)
            self._rotate_up(node)

    def _rotate_up(self, node: int) -> None:
        parent = self._parent
        left = self._left
        right = self._right
        parent_node = parent[node]
        grandparent = parent[parent_node]
        same_side, opposite_side = (
            (left, right) if left[parent_node] == node else (right, left)
        )
        if inner_child := opposite_side[node]:
            parent[inner_child] = parent_node
        same_side[parent_node], opposite_side[node] = inner_child, parent_node
        parent[parent_node], parent[node] = node, grandparent
        if left[grandparent] == parent_node:
            left[grandparent] = node
        elif right[grandparent] == parent_node:
            right[grandparent] = node
        else:
            self._colour[node] = self._colour[parent_node]

"""A double-array trie (Aoe, 1989) with vectorised prefix search from multiple text positions."""

from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArrayTrie(NamedTuple):
    """A byte-keyed trie stored as parallel arrays, with the root at index 0.

    Node `s` transitions on byte `b` to node `t = base[s] + b` if `check[t] == s`.
    `value[t]` is the value of the key that ends at `t`, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, assigning each node the first base with free slots for all its children."""
        base, check, value = {}, {}, {}
        occupied = bytearray(3 * _ALPHABET_SIZE)
        max_slot = _ALPHABET_SIZE
        stack = [(0, 0, sorted(entries))] if entries else []
        while stack:
            node, depth, keys = stack.pop()
            if len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                label: list(group) for label, group in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            # Skip slots far below the highest one in use, as nearly all of them are occupied.
            min_label = min(children)
            slot = occupied.index(0, max(_ALPHABET_SIZE, max_slot - 2 * _ALPHABET_SIZE))
            while any(occupied[slot - min_label + label] for label in children):
                slot = occupied.index(0, slot + 1)
            base[node] = slot - min_label
            for label, group in children.items():
                child = base[node] + label
                occupied[child], check[child], max_slot = 1, node, max(max_slot, child)
                stack.append((child, depth + 1, group))
            occupied.extend(bytes(max_slot + 2 * _ALPHABET_SIZE - len(occupied)))

        def to_dense_array(
            values_by_slot: dict[int, int], fill_value: int
        ) -> np.ndarray:
            array = np.full(len(occupied), fill_value, np.int32)
            array[list(values_by_slot)] = list(values_by_slot.values())
            return array

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find all keys that begin at one of `starts` and end at or before the corresponding limit.

        Yields one `(starts, ends, values)` tuple per key length, shortest first.
        """
        nodes = np.zeros(len(starts), np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            length += 1
            has_child = self.check[children] == nodes
            values = self.value[children]
            matched = np.flatnonzero(has_child & (values >= 0))
            yield starts[matched], starts[matched] + length, values[matched]
            active = np.flatnonzero(has_child & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]

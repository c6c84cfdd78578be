"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

A segment tree over the remaining capacities finds the best-fit open bin in logarithmic time (Ding
et al., 2024). Items of equal length are interchangeable, as are bins with equal free space, so one
lookup places a whole run of items. The result is identical to placing items one at a time.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Run(NamedTuple):
    """Maps items `first` to `first + count - 1` of a length to consecutive bins, `per_bin` each."""

    length: int
    first: int
    count: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBins:
    """Ranges of bin ids, indexed by remaining capacity in a max segment tree.

    Leaf `r` holds `r` if any bin has that remaining capacity, otherwise 0. Each internal node
    holds the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit bin range for `length` as (free space, bins), or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def plan_runs(counts: Mapping[int, int], capacity: int) -> Iterator[Run]:
    """Pack `counts[length]` items of each length into bins numbered from 0.

    Each length adds at most two bin ranges, and a bin holds fewer than `sqrt(2 * capacity)`
    distinct lengths, so the number of runs is bounded by the capacity regardless of item count.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    open_bins, num_bins = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        placed = 0
        while remaining := counts[length] - placed:
            best_fit = open_bins.take_tightest(length)
            if best_fit is None:
                best_fit = capacity, range(
                    num_bins, num_bins - (-remaining // (capacity // length))
                )
                num_bins = best_fit[1].stop
            # Once a bin receives an item, it stays the best fit until the next item no longer fits.
            free_space, bins = best_fit
            per_bin = free_space // length
            count = min(remaining, per_bin * len(bins))
            yield Run(length, placed, count, bins.start, per_bin, capacity - free_space)
            placed += count
            num_full, remainder = divmod(count, per_bin)
            num_used = num_full + bool(remainder)
            open_bins.add(free_space - per_bin * length, bins[:num_full])
            open_bins.add(free_space - remainder * length, bins[num_full:num_used])
            open_bins.add(free_space, bins[num_used:])

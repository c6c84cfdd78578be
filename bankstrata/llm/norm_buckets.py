"""Top-k inner product search for one task: a block of queries against norm-bucketed vectors.

Each query has a score threshold that an item must reach to enter its top k. Dividing the threshold
by the query norm and a bucket's largest norm gives the minimum cosine similarity for that bucket.
Above 1 the bucket is skipped. A high cosine allows pruning by coordinate intervals, and a low one
still allows pruning by norm. The remaining candidates are scored exactly (Teflioudi et al., 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MIN_BUCKET, _MAX_BUCKET = 32, 512
_BUCKET_NORM_RATIO = 0.9
_COORDINATE_PRUNING_THRESHOLD = 0.85
_FOCUS_COORDINATES = 4
# Relative tolerance applied to every bound, so that rounding error never prunes a tie.
TOLERANCE = 1e-9

Candidates = Iterator[tuple[np.ndarray, np.ndarray]]


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*(field[rows] for field in self))

    def directions(self) -> np.ndarray:
        return self.values / np.where(self.lengths > 0, self.lengths, 1)[:, None]


class Matches(NamedTuple):
    query_rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def search(
    items: Vectors, queries: Vectors, thresholds: np.ndarray, k: int, skip_own: bool
) -> tuple[Matches, np.ndarray]:
    """Return each query's top `k` items that meet its threshold, and the updated thresholds."""
    top_k = Matches(
        np.empty(0, np.int64), items.ids[:0], np.empty(0, items.values.dtype)
    )
    thresholds = thresholds.copy()
    for bucket in _iter_norm_buckets(items):
        max_scores = queries.lengths * bucket.lengths[0]
        min_scores = thresholds - TOLERANCE * max_scores
        cosines = np.divide(
            min_scores,
            max_scores,
            out=np.full(len(max_scores), -1.0),
            where=max_scores > 0,
        )
        active_rows = np.flatnonzero(min_scores <= max_scores)
        if not len(active_rows):
            break
        high_cosine = cosines[active_rows] >= _COORDINATE_PRUNING_THRESHOLD
        matches = [top_k]
        for rows, columns in (
            *_prune_by_norm(bucket, active_rows[~high_cosine], cosines),
            *_prune_by_coordinates(bucket, queries, active_rows[high_cosine], cosines),
        ):
            matches.append(
                _score_candidates(
                    bucket.take(columns), queries, rows, min_scores, k, skip_own
                )
            )
        top_k, ranks = _select_top_k(matches, k)
        is_kth = ranks == k - 1
        np.maximum.at(thresholds, top_k.query_rows[is_kth], top_k.scores[is_kth])
    return top_k, thresholds


def _iter_norm_buckets(items: Vectors) -> Iterator[Vectors]:
    """Yield size-bounded buckets by descending norm, splitting where the norm has dropped 10%."""
    items = items.take(np.lexsort((items.ids, -items.lengths)))
    neg_norms, start = -items.lengths, 0
    while start < len(neg_norms):
        num_similar = (
            np.searchsorted(neg_norms, _BUCKET_NORM_RATIO * neg_norms[start], "right")
            - start
        )
        end = start + np.clip(num_similar, _MIN_BUCKET, _MAX_BUCKET)
        yield items.take(slice(start, end))
        start = end


def _prune_by_norm(
    bucket: Vectors, rows: np.ndarray, cosines: np.ndarray
) -> Candidates:
    """Yield groups of queries with the bucket prefix whose norms are large enough to match."""
    min_norms = np.maximum(cosines[rows], 0) * bucket.lengths[0]
    block_counts = -(
        -np.searchsorted(-bucket.lengths, -min_norms, "right") // _MIN_BUCKET
    )
    for num_blocks in np.unique(block_counts):
        yield rows[block_counts == num_blocks], np.arange(
            min(num_blocks * _MIN_BUCKET, len(bucket.ids))
        )


def _prune_by_coordinates(
    bucket: Vectors, queries: Vectors, rows: np.ndarray, cosines: np.ndarray
) -> Candidates:
    """Yield groups of queries with the items that are feasible in the queries' largest coordinates.

    The angles of two vectors to any axis differ by at most the angle between the vectors.
    """
    if not len(rows):
        return
    query_dirs = queries.take(rows).directions()
    item_dirs = bucket.directions().T
    focus_axes = np.argsort(-np.abs(query_dirs), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.clip(np.take_along_axis(query_dirs, focus_axes, axis=1), -1, 1)
    )
    max_angles = np.arccos(np.minimum(cosines[rows], 1))[:, None] + np.sqrt(TOLERANCE)
    low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - TOLERANCE
    high = np.cos(np.maximum(axis_angles - max_angles, 0)) + TOLERANCE
    half_axes = 2 * focus_axes[:, 0] + (axis_angles[:, 0] > np.pi / 2)
    for half_axis in np.unique(half_axes):
        group = half_axes == half_axis
        main_coords = item_dirs[half_axis // 2]
        columns = np.flatnonzero(
            (main_coords >= low[group, 0].min()) & (main_coords <= high[group, 0].max())
        )
        focus_coords = item_dirs[:, columns][focus_axes[group]]
        feasible = (focus_coords >= low[group, :, None]) & (
            focus_coords <= high[group, :, None]
        )
        yield rows[group], columns[feasible.all(axis=1).any(axis=0)]


def _score_candidates(
    items: Vectors,
    queries: Vectors,
    rows: np.ndarray,
    min_scores: np.ndarray,
    k: int,
    skip_own: bool,
) -> Matches:
    """Score candidates and keep those that meet the threshold, breaking ties by smallest id."""
    items = items.take(np.argsort(items.ids))
    query_batch = queries.take(rows)
    scores = _products(query_batch, items)
    is_match = scores >= min_scores[rows, None]
    if skip_own:
        is_match &= query_batch.ids[:, None] != items.ids
    # Cut off at k + 1 candidates, because one of them may be a self-match.
    overflow_rows = np.flatnonzero(is_match.sum(axis=1) > k + 1)
    if len(overflow_rows):
        overflow_scores = scores[overflow_rows]
        cutoff = np.partition(overflow_scores, -k - 1, axis=1)[:, -k - 1, None]
        tied = overflow_scores == cutoff
        is_match[overflow_rows] &= (overflow_scores > cutoff) | (
            tied & (tied.cumsum(axis=1) <= k + 1)
        )
    row_idx, item_idx = np.nonzero(is_match)
    return Matches(rows[row_idx], items.ids[item_idx], scores[row_idx, item_idx])


def _products(queries: Vectors, items: Vectors) -> np.ndarray:
    """Compute all inner products. Doubles are faster than integers, and exact for small values."""
    if queries.lengths.max(initial=0) * items.lengths.max(initial=0) < 2.0**52:
        products = queries.values.astype(float) @ items.values.astype(float).T
        return products.astype(items.values.dtype, copy=False)
    return queries.values @ items.values.T


def _select_top_k(matches: list[Matches], k: int) -> tuple[Matches, np.ndarray]:
    """Return the top `k` matches per query and their zero-based ranks."""
    rows, ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((ids, -scores, rows))
    ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    top_idx = order[ranks < k]
    return Matches(rows[top_idx], ids[top_idx], scores[top_idx]), ranks[ranks < k]

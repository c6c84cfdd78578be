"""Viterbi decoding over a lattice of any length, processed one window at a time.

Every path passes through the cut points (`is_joint`), the positions that no edge spans. Segments
between them are independent, so one vectorised operation advances all of them by a byte. The few
long segments, such as runs of spaces, are finished edge by edge in a scalar loop.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from bankstrata.llm.batches import sizes_to_offsets

# Bytes of each segment processed by vectorised steps before falling back to the scalar loop.
_CUT_POINT_STEPS = 64


class Edges(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


class _Trellis(NamedTuple):
    """Per-position state: the best score since the previous cut point, and that path's last edge."""

    best: np.ndarray
    widths: np.ndarray
    ids: np.ndarray
    is_joint: np.ndarray


def find_best_path(windows: Iterable[Edges], scores: np.ndarray, size: int) -> Edges:
    """Return the ordered edges of the highest-scoring path from position 0 to `size`.

    `scores` is indexed by edge id. All edges of a window must start after those of the previous
    one, and only one window is in memory at a time. Ties go to the path with the longer last edge.
    """
    widths, ids = np.zeros((2, size + 1), np.int32)
    trellis = _Trellis(np.full(size + 1, -np.inf), widths, ids, np.ones(size + 1, bool))
    for window in windows:
        low, high = window.starts.min(), window.ends.max()
        trellis_view = _Trellis(*(field[low : high + 1] for field in trellis))
        _relax_edges(
            trellis_view,
            Edges(window.starts - low, window.ends - low, window.ids),
            scores,
        )

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(trellis.is_joint)[1:]
    while len(positions):
        on_path[positions] = True
        positions = positions - widths[positions]
        positions = positions[~trellis.is_joint[positions]]
    ends = np.flatnonzero(on_path)
    return Edges(ends - widths[ends], ends, ids[ends])


def _relax_edges(trellis: _Trellis, edges: Edges, scores: np.ndarray) -> None:
    """Relax each edge once the best score at its start is final, updating `trellis` in place."""
    (starts, ends, ids), best_scores = edges, trellis.best
    depths = _mark_cut_points(trellis.is_joint, edges)
    by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )
    depth_offsets = sizes_to_offsets(np.bincount(depths)[:_CUT_POINT_STEPS]).tolist()

    backpointers = np.full(len(best_scores), -1)
    for depth, (low, high) in enumerate(pairwise(depth_offsets)):
        candidates = by_depth[low:high]
        start_scores = best_scores[starts[candidates]]
        if not depth:
            start_scores[trellis.is_joint[starts[candidates]]] = 0
        totals = start_scores + scores[ids[candidates]]
        is_better = totals > best_scores[ends[candidates]]
        improved_ends = ends[candidates[is_better]]
        best_scores[improved_ends], backpointers[improved_ends] = (
            totals[is_better],
            candidates[is_better],
        )

    if len(remaining := by_depth[depth_offsets[-1] :]):
        score_list = best_scores.tolist()
        backpointer_list = backpointers.tolist()
        columns = remaining, starts[remaining], ends[remaining], scores[ids[remaining]]
        for edge, start, end, score in zip(*map(memoryview, columns)):
            if (total := score_list[start] + score) > score_list[end]:
                score_list[end], backpointer_list[end] = total, edge
        best_scores[:], backpointers[:] = score_list, backpointer_list

    selected = backpointers[backpointers >= 0]
    trellis.widths[ends[selected]], trellis.ids[ends[selected]] = (
        ends[selected] - starts[selected],
        ids[selected],
    )


def _mark_cut_points(is_cut_point: np.ndarray, edges: Edges) -> np.ndarray:
    """Unmark spanned positions; return each edge's offset from the last cut point or position 0."""
    positions = np.arange(len(is_cut_point))
    max_ends = np.zeros(len(is_cut_point), np.int64)
    np.maximum.at(max_ends, edges.starts + 1, edges.ends)
    is_cut_point &= np.maximum.accumulate(max_ends) <= positions
    return (positions - np.maximum.accumulate(positions * is_cut_point))[edges.starts]

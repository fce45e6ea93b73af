"""Streaming top-k selection, vectorised across groups."""

from __future__ import annotations

import numpy as np

from kindred.functions.numeric import ROUNDING_SCALE
from kindred.kernels.arrays import run_starts

# With this many segments for each of the k ranks, only slightly more than k scores pass the bound.
SEGMENTS_PER_RANK = 4


def tie_lower_bound(score: np.ndarray) -> np.ndarray:
    """Return a strict lower bound on the scores that tie with ``score`` to nine decimals."""
    return score - 2 / ROUNDING_SCALE - np.abs(score) * 1e-15


def kth_best_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on the k-th largest score in each row of a matrix.

    Maxima of disjoint segments are separate entries, so their k-th largest is a valid bound.
    """
    width = scores.shape[1]
    if width < k:
        return np.full(len(scores), -np.inf)
    n_segments = min(width, SEGMENTS_PER_RANK * k)
    maxima = np.maximum.reduceat(
        scores, np.arange(n_segments) * width // n_segments, axis=1
    )
    return np.partition(maxima, n_segments - k, axis=1)[:, n_segments - k]


class TopKAccumulator:
    """Track each group's top-k candidates, ranked by score to nine decimals and then by lower id.

    ``floor`` holds the per-group score threshold that a candidate must exceed to be considered.
    """

    def __init__(self, floor: np.ndarray, k: int):
        self.floor = floor
        self.k = k
        self._offers = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._n_waiting = 0

    def offer(
        self, group_idx: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add candidates. Each (group, candidate) pair must be added at most once."""
        above_floor = np.flatnonzero(scores > self.floor[group_idx])
        self._offers.append(
            (group_idx[above_floor], candidate_ids[above_floor], scores[above_floor])
        )
        self._n_waiting += len(above_floor)
        if self._n_waiting > 4 * self.k * len(self.floor):
            self.settle()

    def offer_runs(
        self, group_idx: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Like ``offer``, for input sorted by group with many candidates per group."""
        starts = run_starts(group_idx)
        lengths = np.diff(starts, append=len(group_idx))
        n_segments = SEGMENTS_PER_RANK * self.k
        segment_starts = (
            starts[:, None] + lengths[:, None] * np.arange(n_segments) // n_segments
        )
        maxima = np.maximum.reduceat(scores, segment_starts.ravel()).reshape(
            -1, n_segments
        )
        bound = np.partition(maxima, n_segments - self.k, axis=1)[
            :, n_segments - self.k
        ]
        self._raise_floor(
            group_idx[starts], np.where(lengths >= n_segments, bound, -np.inf)
        )
        self.offer(group_idx, candidate_ids, scores)

    def offer_matrix(
        self, group_idx: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Like ``offer``, for a score matrix with one row per group and one column per candidate."""
        self._raise_floor(group_idx, kth_best_bound(scores, self.k))
        rows, cols = np.divmod(
            np.flatnonzero(scores > self.floor[group_idx, None]), len(candidate_ids)
        )
        self.offer(group_idx[rows], candidate_ids[cols], scores[rows, cols])

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to the top k and return groups, candidates and scores, sorted by group and rank."""
        group_idx, candidate_ids, scores = map(
            np.concatenate, zip(*self._offers, strict=True)
        )
        order = np.lexsort(
            (candidate_ids, -np.rint(scores * ROUNDING_SCALE), group_idx)
        )
        starts = run_starts(group_idx[order])
        ranks = np.arange(len(order)) - np.repeat(
            starts, np.diff(starts, append=len(order))
        )
        top_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self._raise_floor(group_idx[kth_idx], scores[kth_idx])
        self._offers = [(group_idx[top_idx], candidate_ids[top_idx], scores[top_idx])]
        self._n_waiting = 0
        return self._offers[0]

    def _raise_floor(self, group_idx: np.ndarray, kth_best: np.ndarray) -> None:
        self.floor[group_idx] = np.fmax(
            self.floor[group_idx], tie_lower_bound(kth_best)
        )

"""Hierarchical softmax trees that map each slot to its words.

Word ids are contiguous within a slot, and a node is an id range split into branches of roughly equal mass.
Rarer words are therefore deeper, and the depth adapts to the vocabulary. Equal-length ranges of equally frequent
words share a node layout (*shape*), so the tree's size scales with the number of distinct counts, not of words.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np

from shelfmark.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    bisect_last_at_most,
    mix64,
    take_unchecked,
)
from shelfmark.llm.maxent import BRANCHING, SLOTS, RowProportions, Step

_LEAF = -1


class WordTree:
    """One tree per slot, built from run-length encoded word masses. ``slots`` must be sorted in ascending order."""

    def __init__(self, slots: np.ndarray, masses: np.ndarray, run_lengths: np.ndarray):
        shapes = _NodeShapes(masses, run_lengths)
        self._slot_starts = sizes_to_offsets(run_lengths)[
            np.searchsorted(slots, np.arange(SLOTS + 1))
        ]
        self._roots = np.array(
            [
                shapes.of(*word_range)
                for word_range in pairwise(self._slot_starts.tolist())
            ]
        )
        self._children = np.array(shapes.children, np.int64).ravel()
        self._shares = RowProportions(
            np.diff(np.reshape(shapes.masses, (-1, BRANCHING + 1)))
        )
        # Flatten all shapes into one offsets array so that a single binary search finds every word's branch.
        split_points = np.array(shapes.cuts, np.int64).reshape(-1, BRANCHING + 1)
        self._branch_starts = sizes_to_offsets(np.diff(split_points).ravel())

    def steps(self, word_ids: np.ndarray, target_idx: np.ndarray) -> Iterator[Step]:
        """Yield the branch choices at each level below the slot for events with targets ``word_ids[target_idx]``."""
        slots = np.searchsorted(self._slot_starts, word_ids, "right") - 1
        shapes = self._roots[slots]
        offsets = word_ids - self._slot_starts[slots]
        events = np.arange(len(target_idx))
        for depth in count(1):
            is_internal = shapes != _LEAF
            internal_idx = np.flatnonzero(is_internal)
            active_idx = np.flatnonzero(take_unchecked(is_internal, target_idx))
            if not len(active_idx):
                return
            events = take_unchecked(events, active_idx)
            target_idx = take_unchecked(
                np.cumsum(is_internal) - 1, take_unchecked(target_idx, active_idx)
            )
            word_ids = word_ids[internal_idx]
            shapes = shapes[internal_idx]
            offsets = offsets[internal_idx]
            node_hashes = mix64(
                (word_ids - offsets).view(np.uint64) * GOLDEN_GAMMA + np.uint64(depth)
            )
            first_branches = shapes * BRANCHING
            flat_offsets = self._branch_starts[first_branches] + offsets
            branches = bisect_last_at_most(
                self._branch_starts, flat_offsets, first_branches, BRANCHING
            )
            yield Step(
                events,
                target_idx,
                node_hashes,
                self._shares,
                shapes,
                branches - first_branches,
            )
            shapes = self._children[branches]
            offsets = flat_offsets - self._branch_starts[branches]


class _NodeShapes:
    """Memoized node shapes, each with its split points, the cumulative mass at each split, and its child shapes."""

    def __init__(self, masses: np.ndarray, run_lengths: np.ndarray):
        self.cuts = []
        self.masses = []
        self.children = []
        self._known = {}
        self._starts = sizes_to_offsets(run_lengths).tolist()
        self._each = [*masses.tolist(), 1.0]
        self._before = [0.0, *np.cumsum(masses * run_lengths).tolist()]

    def of(self, start: int, end: int) -> int:
        """Return the shape id of the node covering word ids ``[start, end)``, building the shape if needed."""
        if end - start <= 1:
            return _LEAF
        is_uniform = end <= self._starts[bisect_right(self._starts, start)]
        cache_key = end - start if is_uniform else (start, end)
        if cache_key not in self._known:
            split_points = self._cut(start, end)
            children = [self.of(*branch) for branch in pairwise(split_points)]
            self._known[cache_key] = len(self.cuts)
            self.cuts.append(split_points)
            self.masses.append([self._mass_before(point) for point in split_points])
            self.children.append(children)
        return self._known[cache_key]

    def _cut(self, start: int, end: int) -> list[int]:
        """Return split points that divide the remaining mass evenly, with at least one word per branch if possible."""
        split_points = [start]
        end_mass = self._mass_before(end)
        for remaining_branches in range(BRANCHING, 1, -1):
            start_mass = self._mass_before(split_points[-1])
            target_split = min(
                self._word_at(
                    start_mass + (end_mass - start_mass) / remaining_branches
                ),
                end - remaining_branches + 1,
            )
            split_points.append(min(max(target_split, split_points[-1] + 1), end))
        return [*split_points, end]

    def _mass_before(self, word_id: int) -> float:
        run = bisect_right(self._starts, word_id) - 1
        return self._before[run] + (word_id - self._starts[run]) * self._each[run]

    def _word_at(self, mass: float) -> int:
        run = bisect_right(self._before, mass) - 1
        return self._starts[run] + round((mass - self._before[run]) / self._each[run])

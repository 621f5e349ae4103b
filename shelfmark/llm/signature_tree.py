"""Exact Jaccard self-join of the sets within a single task, using dual traversal of a signature tree.

The leaves are the sets sorted by size, each with a bitmap of its tokens. An internal node stores the OR
of its children's bitmaps and the range of their sizes. These give an upper bound on the overlap of any two
sets under a pair of nodes, and the pair is pruned if that bound is too low even for their smallest sets.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmark.llm.arrays import sizes_to_offsets, expand_row_indices, union_edges

_FAN_OUT = 4
_BITS_PER_TOKEN = 4
_BITMAP_WORDS_PER_STEP = 1 << 19
_TOKENS_PER_CHECK = 1 << 16

Pairs = tuple[np.ndarray, np.ndarray]


class _Level(NamedTuple):
    """The nodes of one tree level. ``hidden`` is the maximum number of bitmap collisions in any set under a node."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _Level(
            *(
                _reduce_by_parent(reducer, values)
                for reducer, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """Finds pairs of sets for which ``100 * intersection >= percent * union``.

    Args:
        tokens, offsets: The sets, as a flat token array and per-set offsets. Sets must be non-empty.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, percent: int):
        self._percent = percent
        sizes = np.diff(offsets)
        set_idx = expand_row_indices(sizes)[0]
        # Tokens unique to one set cannot add to an overlap. They get no bit, and sets with too many are pruned.
        token_ids = _factorize(tokens)
        is_shared = np.bincount(token_ids)[token_ids] > 1
        n_shared = np.bincount(set_idx[is_shared], minlength=len(sizes))
        candidates = np.flatnonzero(100 * n_shared >= percent * sizes)
        self._sets = candidates[np.argsort(sizes[candidates], kind="stable")]
        self._sizes, self._n_shared = sizes[self._sets], n_shared[self._sets]
        self._bounds = sizes_to_offsets(self._n_shared)
        leaf, pos = expand_row_indices(self._n_shared)
        token_ids = _factorize(
            token_ids[is_shared][sizes_to_offsets(n_shared)[self._sets][leaf] + pos]
        )
        self._entries = np.sort(leaf << 32 | token_ids)

        n_bits = 64 * (
            1 + _BITS_PER_TOKEN * len(token_ids) // (64 * max(len(self._sets), 1))
        )
        bits = np.zeros((len(self._sets), n_bits), bool)
        bits[leaf, token_ids % n_bits] = True
        n_collisions = self._n_shared - bits.sum(axis=1)
        self._levels = [
            _Level(
                np.packbits(bits, axis=1).view(np.uint64),
                self._sizes,
                self._sizes,
                n_collisions,
            )
        ]
        while len(self._levels[-1].smallest) > 1:
            self._levels.append(self._levels[-1].parents())

    def all_pairs(self) -> Pairs:
        """Return each pair of similar sets exactly once."""
        pair_batches = [
            (np.zeros(0, np.int64),) * 2,
            *self._similar(np.arange(len(self._sets))),
        ]
        return tuple(
            self._sets[np.concatenate(leaves)] for leaves in zip(*pair_batches)
        )

    def spanning_pairs(self) -> Pairs:
        """Return pairs with the same connected components as :meth:`all_pairs`, skipping already connected sets."""
        roots = np.arange(len(self._sets))
        for a, b in self._similar(roots):
            roots[:] = union_edges(roots, a, b)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return self._sets[non_roots], self._sets[roots[non_roots]]

    def _similar(self, roots: np.ndarray) -> Iterator[Pairs]:
        """Yield similar leaf pairs with different ``roots``, depth first. The caller may merge roots between yields."""
        batch_size = max(
            1,
            _BITMAP_WORDS_PER_STEP // (self._levels[0].bitmaps.shape[1] * _FAN_OUT**2),
        )
        top_nodes = np.arange(len(self._levels[-1].smallest))
        stack = (
            [(len(self._levels) - 1, top_nodes, top_nodes)]
            if len(self._sets) > 1
            else []
        )
        while stack:
            height, a, b = stack.pop()
            a, b = self._child_pairs(height - 1, a, b, roots)
            if height > 1:
                stack += [
                    (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                    for i in range(0, len(a), batch_size)
                ]
                continue
            while len(a):
                n_pairs = 1 + np.searchsorted(
                    np.cumsum(self._n_shared[a]), _TOKENS_PER_CHECK
                )
                yield self._verified(a[:n_pairs], b[:n_pairs])
                unconnected = n_pairs + np.flatnonzero(
                    roots[a[n_pairs:]] != roots[b[n_pairs:]]
                )
                a, b = a[unconnected], b[unconnected]

    def _child_pairs(
        self, height: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray
    ) -> Pairs:
        """Return the child node pairs at ``height`` that may contain two similar, unconnected sets."""
        nodes = self._levels[height]
        child_a, child_b = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        a = (a[:, None] * _FAN_OUT + child_a).ravel()
        b = (b[:, None] * _FAN_OUT + child_b).ravel()
        is_valid = (a <= b) & (b < len(nodes.smallest))
        a, b = a[is_valid], b[is_valid]

        leaf_offsets = np.arange(0, len(roots), _FAN_OUT**height)
        min_root = np.minimum.reduceat(roots, leaf_offsets)
        max_root = np.maximum.reduceat(roots, leaf_offsets)
        spans_components = np.minimum(min_root[a], min_root[b]) < np.maximum(
            max_root[a], max_root[b]
        )
        # Leaves are sorted by size, so node a holds the smaller sets.
        is_candidate = spans_components & (
            100 * nodes.largest[a] >= self._percent * nodes.smallest[b]
        )
        a, b = a[is_candidate], b[is_candidate]

        common_bits = np.bitwise_count(nodes.bitmaps[a] & nodes.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits + np.minimum(nodes.hidden[a], nodes.hidden[b]), nodes.largest[a]
        )
        may_match = self._is_enough(max_overlap, nodes.smallest[a], nodes.smallest[b])
        return a[may_match], b[may_match]

    def _verified(self, a: np.ndarray, b: np.ndarray) -> Pairs:
        pair_idx, pos = expand_row_indices(self._n_shared[a])
        probe_keys = (
            self._entries[self._bounds[a][pair_idx] + pos] + ((b - a) << 32)[pair_idx]
        )
        is_common = (
            self._entries.take(np.searchsorted(self._entries, probe_keys), mode="clip")
            == probe_keys
        )
        is_match = self._is_enough(
            np.bincount(pair_idx[is_common], minlength=len(a)),
            self._sizes[a],
            self._sizes[b],
        )
        return a[is_match], b[is_match]

    def _is_enough(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (size_a + size_b - overlap)


def _reduce_by_parent(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    return reducer.reduceat(values, np.arange(0, len(values), _FAN_OUT))


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values in order of first appearance, so each set's new tokens get adjacent bits."""
    return pa.array(values).dictionary_encode().indices.to_numpy()

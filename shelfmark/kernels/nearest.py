"""Lossless candidate generation for nearest-title search, where there is no threshold to index on.

The edit distance between title prefixes is cheap to compute for a whole group at once. It gives
lower and upper bounds on the score, so titles that cannot be the best match are pruned. The best
score so far narrows the band of the distance matrix computed for later titles. Titles that share a
prefix as long as the query have the same score, so only the first is kept.
"""

from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pandas as pd

from shelfmark.kernels.bit_vectors import WORD_BITS
from shelfmark.kernels.bitmaps import (
    TILE_TEXTS,
    WORDS_PER_STEP,
    compute_banded_distances,
    build_bitmap,
)
from shelfmark.kernels.bundles import IndexPairs, Side, split_by_size

_PREFIX_LENGTH = 255
# Up to this many titles, scoring them all is cheaper than computing bounds first.
_SMALL_GROUP_SIZE = 64
_QUERY_BATCH_SIZE = 2048
# Tiles shrink when the queries use more distinct characters than this.
_TYPICAL_ALPHABET_SIZE = 256
_ROUNDING_MARGIN = 1e-6


def nearest_candidates(left: Side, right: Side) -> IndexPairs:
    """Yield, for each left row, the right rows in its group that may have the best title score.

    Titles must be non-empty.
    """
    right_rows = _group_row_indices(right.groups)
    for group, left_rows in _group_row_indices(left.groups).items():
        candidates = np.array(sorted(right_rows[group], key=right.texts.__getitem__))
        if len(candidates) <= _SMALL_GROUP_SIZE:
            yield left_rows.repeat(len(candidates)), np.tile(candidates, len(left_rows))
            continue
        titles = _SortedTitles(right.take(candidates).texts)
        by_length = np.array(sorted(left_rows, key=lambda i: len(left.texts[i])))
        for query_rows in np.split(
            by_length, range(_QUERY_BATCH_SIZE, len(by_length), _QUERY_BATCH_SIZE)
        ):
            for i, j in titles.contenders(left.take(query_rows).texts):
                yield query_rows[i], candidates[j]


class _TitlePrefixes:
    """Code point matrix of title prefixes. Titles must be sorted by length."""

    def __init__(self, titles: list[str]):
        self.length = np.fromiter(map(len, titles), np.int32, len(titles))
        self.depth = min(int(self.length[-1]), _PREFIX_LENGTH)
        self.codes = (
            np.array(titles, f"U{self.depth}").view(np.uint32).reshape(len(titles), -1)
        )

    def letters(self, alphabet: np.ndarray) -> np.ndarray:
        """Return a (position, title) matrix of 1-based indices into ``alphabet``, with 0 for other characters."""
        lookup = np.zeros(alphabet[-1] + 2, np.int32)
        lookup[alphabet] = np.arange(1, len(alphabet) + 1)
        return lookup.take(self.codes.T, mode="clip")


class _SortedTitles:
    """Nearest-neighbor search over titles sorted in code point order."""

    def __init__(self, titles: list[str]):
        self._titles = titles
        self._by_length = np.argsort(
            np.fromiter(map(len, titles), np.int64, len(titles)), kind="stable"
        )
        # Length of each title's common prefix with the previous distinct title.
        distinct, counts = zip(
            *((title, len(list(duplicates))) for title, duplicates in groupby(titles))
        )
        self._shared = np.repeat(
            [0, *(len(commonprefix(pair)) for pair in pairwise(distinct))], counts
        )
        self._rank = np.arange(len(distinct)).repeat(counts)

    def contenders(self, titles: list[str]) -> IndexPairs:
        """Yield the candidate nearest rows for each of ``titles``, which must be sorted by length."""
        queries, best, pending = _TitlePrefixes(titles), np.ones(len(titles)), []
        alphabet = np.unique(queries.codes)
        rows = self._by_length[self._shared[self._by_length] < queries.length[-1]]
        tile_size = max(
            TILE_TEXTS
            * _TYPICAL_ALPHABET_SIZE
            // max(len(alphabet), _TYPICAL_ALPHABET_SIZE),
            WORD_BITS,
        )
        for tile in np.array_split(rows, -(-len(rows) // tile_size)):
            pending.extend(self._within_reach(queries, alphabet, tile, best))
            # Buffer pairs so that later tiles can tighten the bound; flush early if the buffer grows too large.
            if (
                tile[-1] == rows[-1]
                or sum(len(i) for i, _, _ in pending)
                > _SMALL_GROUP_SIZE * _QUERY_BATCH_SIZE
            ):
                for i, j, lower_bound in pending:
                    keep = lower_bound <= best[i] + _ROUNDING_MARGIN
                    yield i[keep], j[keep]
                pending = []

    def _within_reach(
        self,
        queries: _TitlePrefixes,
        alphabet: np.ndarray,
        tile: np.ndarray,
        best: np.ndarray,
    ) -> list[tuple]:
        """Return the pairs that may achieve the ``best`` edits per character, with their lower bounds.

        Lowers ``best`` in place as closer titles are found.
        """
        prefixes = _TitlePrefixes([self._titles[j] for j in tile])
        n_letters = len(alphabet) + 1
        results = []
        position, text = np.nonzero(
            np.arange(prefixes.depth)[:, None] < prefixes.length
        )
        keys = position * n_letters + prefixes.letters(alphabet)[position, text]
        index = build_bitmap(keys, text, prefixes.depth * n_letters, len(tile)).reshape(
            prefixes.depth, n_letters, -1
        )
        letters = queries.letters(alphabet)
        max_lengths = np.minimum(queries.length, prefixes.length[-1])
        bands = np.minimum(
            ((best + _ROUNDING_MARGIN) * max_lengths + 1).astype(np.int64) // 2,
            prefixes.depth,
        )
        for batch in split_by_size((bands + 1) * index.shape[2], WORDS_PER_STEP):
            batch_letters = letters[
                : min(max_lengths[batch[-1]], prefixes.depth), batch
            ]
            edits = compute_banded_distances(
                index, batch_letters, queries.length[batch], int(bands[batch].max())
            )[:, : len(tile)]
            lengths = np.minimum(queries.length[batch, None], prefixes.length).astype(
                np.float32
            )
            # Trimming a trailing space changes the distance by at most one, as does each letter beyond the prefix.
            upper_bound = (
                edits + np.maximum(lengths - (_PREFIX_LENGTH - 1), 1)
            ) / lengths
            threshold = (
                np.minimum(best[batch], upper_bound.min(axis=1)).astype(np.float32)
                + 2 * _ROUNDING_MARGIN
            )
            i, j = np.divmod(
                np.flatnonzero(edits <= threshold[:, None] * lengths + 1), len(tile)
            )
            edits, i = edits[i, j].astype(np.int64), batch[i]
            lengths = np.minimum(queries.length[i], prefixes.length[j])
            last = np.minimum(lengths, _PREFIX_LENGTH) - 1
            slack = (
                (queries.codes[i, last] == ord(" "))
                | (prefixes.codes[j, last] == ord(" "))
                | (lengths > last + 1)
            )
            np.minimum.at(best, i, (edits + slack + lengths - last - 1) / lengths)
            lower_bound, j = (edits - slack) / lengths, tile[j]
            is_tied = ~slack & (lower_bound == best[i])
            min_rank = np.full(len(best), len(self._rank))
            np.minimum.at(min_rank, i[is_tied], self._rank[j[is_tied]])
            keep = np.where(
                is_tied,
                self._rank[j] == min_rank[i],
                lower_bound <= best[i] + _ROUNDING_MARGIN,
            )
            keep &= self._shared[j] < queries.length[i]
            results.append((i[keep], j[keep], lower_bound[keep]))
        return results


def _group_row_indices(groups: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(groups).groupby(groups).indices

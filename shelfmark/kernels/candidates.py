"""Lossless candidate generation for edit-distance joins.

A pattern that allows k edits is split into k + 1 segments. Some segment i then matches exactly,
with i edits before it, at most k - i after it and at most j in the next j segments (Li et al.,
"Pass-Join", 2011; Kärkkäinen and Na, "Faster Filters for Approximate String Matching", 2007). Each
segment is therefore looked up within a window of positions. A hit must then pass three filters of
increasing cost: similar letters after the segment, similar letter counts, and prefix edit distance.
Hash collisions can only add false positives.

In a dense group, a large fraction of all pairs share a segment. Instead of processing individual hits,
bitmaps count how much of a pattern each text contains near the expected position, 64 texts at a time.
Distances for the remaining pairs are also computed 64 at a time. Sparse groups, which have few pairs per
row (such as a typical author's titles), compare all pairs this way, as an index would cost more than it saves.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import product
from operator import contains
from typing import NamedTuple

import numpy as np

from shelfmark.kernels.bit_vectors import (
    WORD_BITS,
    compute_lcs_upper_bounds,
    diverges,
    head_distances,
)
from shelfmark.kernels.bitmaps import (
    ALL_BITS,
    TILE_TEXTS,
    WORDS_PER_STEP,
    Marks,
    Part,
    WindowUnionCache,
    counts_at_least,
    get_bit_positions,
    build_bit_planes,
    count_bits,
    decoded,
    compute_paired_distances,
    build_length_masks,
    set_in_at_least,
)
from shelfmark.kernels.bundles import (
    IndexPairs,
    Side,
    rebatch_columns,
    split_by_size,
    expand_counts,
)

_MAX_SEGMENT_WIDTH = 6
_ANCHOR_WIDTH = 8
_LETTER_BITS = 5
_LETTER_CLASSES = 1 << _LETTER_BITS
_MAX_COUNTED_LENGTH = 255
_HITS_PER_CHUNK = 1 << 16
_SLOT_BITS = 62
_HASH_FILTER_BITS = 20
_HASH_FILTER_SHIFT = _SLOT_BITS - _HASH_FILTER_BITS
_HASH_BASE = 0x9E3779B97F4A7C15

# Long texts are first aligned in batches, over a prefix of twice the allowed edits plus this margin.
_PREFIX_MARGIN = 16
_MIN_ALIGNED = 12
_ALIGNMENT_BATCH_CHARS = 400_000

_CROWDED_PAIRS = 1_000_000
# Indexing one row costs about as much as computing distances for this many pairs.
_PAIRS_PER_INDEXED_ROW = 24
# A segment index uses about 250 bytes per character; bitmaps use a fraction of that.
_INDEX_BATCH_CHARS = 200_000
_DENSE_BATCH_CHARS = 1_000_000
_BIGRAM_CLASSES = 251
_DEDICATED_CLASSES = 170
# Allowed edits are rounded up to one of these values so that patterns can share windows.
_WINDOW_EDITS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 12, 16, 24, 32, 48, 64, 96])
# In this range of allowed edits, non-overlapping bigrams are selective enough, at a third of the cost.
_BIGRAM_EDITS = range(3, 25)
# Large sets of equal-length patterns scan a tile in strips, so that a strip's tables all fit in the CPU cache.
_STRIP_WORDS = 16
# Pair distances are computed 64 per machine word when at least this many pairs have a similar length.
_FEWEST_PAIRED = 1024
_PAIR_BATCH_CHARS = 2_000_000

_Triple = tuple[np.ndarray, np.ndarray, np.ndarray]
_Triples = Iterator[_Triple]


def candidate_pairs(
    left: Side, right: Side, rate: float, whole: bool, both_ways: bool = True
) -> IndexPairs:
    """Yield distinct pairs of left and right row indices that share a group and may match.

    Args:
        rate: Maximum number of edits per character.
        whole: If True, compare full texts, using the longer one as the pattern. If False, use the
            shorter one as the pattern, compare it with the longer one's prefix and also check containment.
        both_ways: If False, take patterns from the left side only, which is sufficient for a self-join.
    """
    for search_cls, left_rows, right_rows in _portions(left, right):
        left_texts = _PackedTexts(left.take(left_rows))
        right_texts = _PackedTexts(right.take(right_rows))
        for i, j in search_cls(
            left_texts, right_texts, rate, whole, equal_lengths=True
        ).pairs():
            yield left_rows[i], right_rows[j]
        if both_ways:
            for j, i in search_cls(
                right_texts, left_texts, rate, whole, equal_lengths=False
            ).pairs():
                yield left_rows[i], right_rows[j]


def _portions(
    left: Side, right: Side
) -> Iterator[tuple[type["_Search"], np.ndarray, np.ndarray]]:
    """Yield size-bounded row batches with their search class: dense groups one by one, then the rest combined."""
    groups = np.unique(
        np.concatenate([left.groups, right.groups]), return_inverse=True
    )[1]
    sizes = (
        np.fromiter(map(len, left.texts + right.texts), np.int64, len(groups))
        + _ANCHOR_WIDTH
    )
    is_left = np.arange(len(groups)) < len(left.texts)
    n_left, n_right, n_chars = (
        np.bincount(groups, weights) for weights in (is_left, ~is_left, sizes)
    )
    is_dense = n_left * n_right >= _CROWDED_PAIRS
    is_sparse = ~is_dense & (
        n_left * n_right <= _PAIRS_PER_INDEXED_ROW * (n_left + n_right)
    )
    is_sparse &= (n_left * n_right)[is_sparse].sum() >= _FEWEST_PAIRED
    is_indexed = ~is_dense & ~is_sparse
    for search_cls, is_selected, batch_ids, limit in (
        (_DenseSearch, is_dense, np.cumsum(is_dense), _DENSE_BATCH_CHARS),
        (
            _Search,
            is_indexed,
            np.cumsum(n_chars * is_indexed) // _INDEX_BATCH_CHARS,
            2 * _INDEX_BATCH_CHARS,
        ),
        (
            _SparseSearch,
            is_sparse,
            np.cumsum(n_chars * is_sparse) // _DENSE_BATCH_CHARS,
            _DENSE_BATCH_CHARS,
        ),
    ):
        for batch_id in np.unique(batch_ids[is_selected]):
            rows = np.flatnonzero((is_selected & (batch_ids == batch_id))[groups])
            rows = rows[np.argsort(sizes[rows], kind="stable")]
            sides = rows[is_left[rows]], rows[~is_left[rows]]
            for lefts, rights in product(
                *(
                    [side[idx] for idx in split_by_size(sizes[side], limit)]
                    for side in sides
                )
            ):
                if len(lefts) and len(rights):
                    yield search_cls, lefts, rights - len(left.texts)


class _PackedTexts:
    """Concatenated texts with prefix sums for constant-time substring hashes and letter counts."""

    def __init__(self, side: Side):
        self.text = side.texts
        self.group = side.groups.astype(np.uint64)
        self.length = np.fromiter(map(len, side.texts), np.int64, len(side.texts))
        self.offset = np.cumsum(self.length + 1) - self.length - 1
        padded = "\0".join(side.texts) + "\0" * 2 * _MAX_COUNTED_LENGTH
        self._codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        self.letter = self._codes.astype(np.uint8) & (_LETTER_CLASSES - 1)

    @cached_property
    def _unshift(self) -> np.ndarray:
        return _compute_powers(pow(_HASH_BASE, -1, 1 << 64), len(self._codes))

    @cached_property
    def _hashes(self) -> np.ndarray:
        return _prefix_sum(self._codes * _compute_powers(_HASH_BASE, len(self._codes)))

    @cached_property
    def is_inside_word(self) -> np.ndarray:
        """Mask of the characters that cannot be the start of a word."""
        is_lowercase = (self._codes >= ord("a")) & (self._codes <= ord("z"))
        return is_lowercase & np.roll(is_lowercase, 1)

    @cached_property
    def _counts(self) -> np.ndarray:
        one_hot = np.eye(_LETTER_CLASSES, dtype=np.uint8).view(np.uint64)
        return _prefix_sum(one_hot.take(self.letter, axis=0))

    @cached_property
    def whole_counts(self) -> np.ndarray:
        """The :meth:`letter_counts` of each full text, computed without a prefix sum over all characters."""
        counts = np.empty((len(self.length), _LETTER_CLASSES), np.int8)
        for rows in split_by_size(self.length + 1, _HITS_PER_CHUNK):
            text, position = expand_counts(self.length[rows])
            bins = (
                text * _LETTER_CLASSES + self.letter[self.offset[rows][text] + position]
            )
            counts[rows] = np.bincount(
                bins, minlength=len(rows) * _LETTER_CLASSES
            ).reshape(-1, _LETTER_CLASSES)
        return counts

    @cached_property
    def bigram(self) -> np.ndarray:
        """Integer code of the bigram that ends at each position."""
        return np.roll(self.letter, 1).astype(np.uint16) * _LETTER_CLASSES + self.letter

    def heads(self, classes: np.ndarray, rows: np.ndarray, padding: int) -> np.ndarray:
        """Return a (position, row) matrix of the classes in each row's prefix, padded with ``padding``."""
        position = np.arange(np.clip(self.length[rows].max(), 1, _MAX_COUNTED_LENGTH))[
            :, None
        ]
        return np.where(
            position < self.length[rows],
            classes.take(self.offset[rows] + position, mode="clip"),
            padding,
        )

    def cut(self, rows: np.ndarray, sizes: np.ndarray, padding: int) -> np.ndarray:
        """Return a (position, row) matrix of letters, truncated to ``sizes`` and padded with ``padding``."""
        position = np.arange(sizes.max())[:, None]
        return np.where(
            position < sizes,
            self.letter.take(self.offset[rows] + position, mode="clip"),
            padding,
        )

    def holders(
        self, classes: np.ndarray, rows: np.ndarray, padding: int, depth: int
    ) -> np.ndarray:
        """Build a bitmap index of ``rows`` by position (up to ``depth``) and class; ``padding`` matches all rows."""
        planes = build_bit_planes(
            classes, self.offset[rows], depth, padding.bit_length()
        )
        table = decoded(planes, build_length_masks(self.length[rows], depth))[
            :, : padding + 1
        ]
        table[:, padding] = ALL_BITS
        return table

    def hash(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Return the polynomial hash of each substring."""
        return (self._hashes[end] - self._hashes[start]) * self._unshift[start]

    def letter_counts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the letter class histogram of each substring, using one byte per class."""
        return (self._counts.take(end, axis=0) - self._counts.take(start, axis=0)).view(
            np.int8
        )

    def letter_sets(self, start: np.ndarray, width: int) -> np.ndarray:
        """Return a bitset of the letter classes in the ``width`` characters from each ``start``."""
        bitsets = np.zeros(len(start), np.uint32)
        for step in range(width):
            bitsets |= np.uint32(1) << self.letter[step:][start]
        return bitsets

    def letter_places(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Return, per row and letter class, a bitmask of its positions in the first ``width`` characters."""
        masks = np.zeros(len(rows) * _LETTER_CLASSES, np.uint64)
        start = self.offset[rows]
        row_offsets = np.arange(0, len(masks), _LETTER_CLASSES)
        for step in range(width):
            masks[row_offsets + self.letter[step:][start]] |= 1 << step
        return masks


class _PatternSegments(NamedTuple):
    """Pattern substrings, ordered by row, with the range of text positions at which each may start."""

    row: np.ndarray
    start: np.ndarray
    width: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    next_width: np.ndarray


class _Search:
    """Segment-index search for one table's patterns in the other table's texts."""

    def __init__(
        self,
        patterns: _PackedTexts,
        texts: _PackedTexts,
        rate: float,
        whole: bool,
        equal_lengths: bool,
    ):
        self._patterns, self._texts = patterns, texts
        self._whole = whole
        self._equal_lengths = equal_lengths
        self._edits = (patterns.length * rate).astype(np.int64)
        self._full_width = math.floor(round(1 / max(rate, 1 / _MAX_SEGMENT_WIDTH), 4))

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._patterns.hash(
            self._patterns.offset, self._patterns.offset + self._patterns.length
        )

    def pairs(self) -> IndexPairs:
        """Yield the pattern and text row indices of the pairs that pass all filters."""
        candidates = (
            self._with_close_letters(*pairs)
            for pairs in self._distinct(self._hits(self._cut()))
        )
        return self._close(candidates)

    def _close(self, candidates: _Triples) -> IndexPairs:
        """Yield the pairs where the text contains the pattern or the prefix distance filters pass."""
        filtered = (
            self._within_reach(*pairs)
            for pairs in rebatch_columns(candidates, _HITS_PER_CHUNK)
        )
        for pattern, text, is_contained in rebatch_columns(filtered):
            keep = is_contained == 1
            if not keep.all():
                keep[~keep] = self._heads_are_close(pattern[~keep], text[~keep])
            yield pattern[keep], text[keep]

    def _cut(self) -> _PatternSegments:
        """Split each pattern into segments, narrowest first, adding an anchor for containment searches."""
        row, i = expand_counts(self._edits + (1 if self._whole else 2))
        n = self._patterns.length[row]
        k = self._edits[row]
        narrow_width, wide_count = np.divmod(
            np.minimum(n, (k + 1) * self._full_width), k + 1
        )
        narrow_count = k + 1 - wide_count
        start = i * narrow_width + np.maximum(i - narrow_count, 0)
        # A longer text's prefix is at most one character shorter than the pattern, when it ends in a space.
        max_left_shift = i if self._whole else np.minimum(i, k - i + 1)
        is_anchor = i > k
        anchor_width = np.where(
            n < _ANCHOR_WIDTH, np.minimum(n, self._full_width), _ANCHOR_WIDTH
        )
        return _PatternSegments(
            row=row,
            start=np.where(is_anchor, 0, start),
            width=np.where(is_anchor, anchor_width, narrow_width + (i >= narrow_count)),
            earliest=np.where(is_anchor, 0, np.maximum(start - max_left_shift, 0)),
            latest=np.where(
                is_anchor,
                np.sign(n) * self._texts.length.max(),
                start + np.minimum(i, k - i),
            ),
            next_width=np.maximum(narrow_width + (i + 1 >= narrow_count), 1),
        )

    def _hits(self, pieces: _PatternSegments) -> _Triples:
        """Yield chunks of (pattern, text, position) for the segment hits that are followed by similar letters."""
        (entry_text, entry_position, entry_end), first, counts = self._look_up(pieces)
        segment_end = self._patterns.offset[pieces.row] + pieces.start + pieces.width
        remaining = self._patterns.length[pieces.row] - pieces.start - pieces.width
        # Each segment that a span overlaps allows one edit, which changes at most two letters.
        (expected, actual, allowed), (expected_wide, actual_wide, allowed_wide) = [
            (
                self._patterns.letter_sets(segment_end, span),
                self._texts.letter_sets(entry_end, span),
                np.where(
                    remaining >= span,
                    2 * np.ceil(span / pieces.next_width),
                    _LETTER_CLASSES,
                ).astype(np.uint8),
            )
            for span in (self._full_width, 2 * self._full_width)
        ]
        for chunk in split_by_size(counts, _HITS_PER_CHUNK):
            sizes = counts[chunk]
            entry = np.arange(sizes.sum()) + (
                first[chunk] + sizes - np.cumsum(sizes)
            ).repeat(sizes)
            mismatches = np.bitwise_count(
                expected[chunk].repeat(sizes) ^ actual.take(entry)
            )
            keep = np.flatnonzero(mismatches <= allowed[chunk].repeat(sizes))
            segment = chunk.repeat(sizes).take(keep)
            entry = entry.take(keep)
            keep = (
                np.bitwise_count(expected_wide[segment] ^ actual_wide[entry])
                <= allowed_wide[segment]
            )
            segment, entry = segment[keep], entry[keep]
            yield pieces.row[segment], entry_text[entry], entry_position[entry]

    def _look_up(self, pieces: _PatternSegments) -> _Triple:
        """Index the texts by group, substring and position, and probe the index with each segment.

        Returns:
            Each index entry's text, position and end, and each segment's first entry and entry count.
        """
        texts = self._texts
        text_ids, positions = expand_counts(texts.length + 1)
        groups = texts.group[text_ids]
        size = len(text_ids)
        position_mask = (1 << int(texts.length.max()).bit_length()) - 1
        start = self._patterns.offset[pieces.row] + pieces.start
        probe_keys = _slots(
            self._patterns.hash(start, start + pieces.width),
            self._patterns.group[pieces.row],
        )

        # A hash filter keeps most substrings that match no segment out of the index.
        entries = []
        for width in np.flatnonzero(np.bincount(pieces.width)):
            hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
            hash_filter[probe_keys[pieces.width == width] >> _HASH_FILTER_SHIFT] = True
            text_keys = _slots(
                texts.hash(slice(size), slice(width, size + width)), groups
            )
            in_range = positions <= pieces.latest[pieces.width == width].max()
            selected = np.flatnonzero(
                hash_filter[text_keys >> _HASH_FILTER_SHIFT] & in_range
            )
            key = (text_keys[selected] & ~position_mask) | positions[selected]
            entries.append(
                np.stack(
                    [key, text_ids[selected], positions[selected], selected + width]
                )
            )
        index = np.concatenate(entries, axis=1)
        index = index.take(np.argsort(index[0]), axis=1)

        # Probe in index order for CPU cache locality.
        order = np.argsort(probe_keys)
        window = np.minimum([pieces.earliest, pieces.latest + 1], position_mask + 1) + (
            probe_keys & ~position_mask
        )
        window[:, order] = np.searchsorted(index[0], window.take(order, axis=1))
        return index[1:], window[0], window[1] - window[0]

    def _distinct(self, hits: _Triples) -> _Triples:
        """Deduplicate hits into (pattern, text, is_contained), dropping pairs with incompatible lengths."""
        patterns, texts = self._patterns, self._texts
        pending = np.empty(0, np.int64)
        for pattern, text, position in hits:
            n = patterns.length[pattern]
            m = texts.length[text]
            start = texts.offset[text]
            is_valid = np.where(n == m, self._equal_lengths, (n > m) == self._whole)
            is_valid &= patterns.group[pattern] == texts.group[text]
            is_contained = (
                texts.hash(start + position, start + np.minimum(position + n, m))
                == self._hashes[pattern]
            )
            packed = np.sort(
                np.concatenate(
                    [pending, _pack_hits(pattern, text, is_contained)[is_valid]]
                )
            )
            packed = packed[np.diff(packed >> 1, append=-1) != 0]
            # Only the last pattern of a chunk can have more hits in the next one.
            is_last = (packed >> 32) == (packed.max(initial=0) >> 32)
            pending = packed[is_last]
            yield _unpack_hits(packed[~is_last])
        yield _unpack_hits(pending)

    def _with_close_letters(
        self, pattern: np.ndarray, text: np.ndarray, is_contained: np.ndarray
    ) -> _Triple:
        """Filter pairs by letter counts. A substitution changes two counts, an insertion or deletion only one."""
        n = self._patterns.length[pattern]
        m = self._texts.length[text]
        start = self._texts.offset[text]
        if self._whole:
            text_counts = self._texts.whole_counts.take(text, axis=0)
        else:
            text_counts = self._texts.letter_counts(start, start + np.minimum(n, m))
        diffs = self._patterns.whole_counts.take(pattern, axis=0) - text_counts
        is_close = (
            np.abs(diffs).sum(axis=1, dtype=np.int16) + np.maximum(n - m, 0)
            <= 2 * self._edits[pattern]
        )
        keep = is_close | (is_contained == 1) | (n > _MAX_COUNTED_LENGTH)
        return pattern[keep], text[keep], is_contained[keep]

    def _within_reach(
        self, pattern: np.ndarray, text: np.ndarray, is_contained: np.ndarray
    ) -> _Triple:
        """Filter pairs in batches by edit distance, with both texts truncated to the shorter one's length."""
        patterns, texts = self._patterns, self._texts
        n = patterns.length[pattern]
        m = texts.length[text]
        lengths = np.minimum(n, m)
        max_edits = self._edits[pattern] + np.maximum(n - m, 1)
        buckets = np.where(
            (is_contained == 0) & (n <= _MAX_COUNTED_LENGTH), np.frexp(lengths)[1], 0
        )
        keep = np.ones(len(n), bool)
        for bucket in 1 + np.flatnonzero(np.bincount(buckets)[1:] >= _FEWEST_PAIRED):
            indices = np.flatnonzero(buckets == bucket)
            indices = indices[
                np.argsort(lengths[indices].astype(np.uint8), kind="stable")
            ]
            for batch in np.array_split(
                indices, math.ceil(lengths[indices].sum() / _PAIR_BATCH_CHARS)
            ):
                size = int(lengths[batch[-1]])
                band = int(max_edits[batch].max()) // 2
                first = build_bit_planes(
                    patterns.letter, patterns.offset[pattern[batch]], size, _LETTER_BITS
                )
                second = build_bit_planes(
                    texts.letter, texts.offset[text[batch]], size, _LETTER_BITS
                )
                keep[batch] = (
                    compute_paired_distances(first, second, lengths[batch], band)
                    <= max_edits[batch]
                )
        return pattern[keep], text[keep], is_contained[keep]

    def _heads_are_close(self, pattern: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose prefixes are within the allowed edit distance.

        Prefix distance is a lower bound for equal-length texts; equalizing the lengths adds edits.
        """
        n = self._patterns.length[pattern]
        m = self._texts.length[text]
        start = self._texts.offset[text]
        lengths = np.minimum(np.minimum(n, m), WORD_BITS)
        rows, row_number = np.unique(pattern, return_inverse=True)
        masks = self._patterns.letter_places(rows, lengths.max())
        row_offsets = row_number * _LETTER_CLASSES
        match_masks = (
            [masks[row_offsets + self._texts.letter[step:][start]]]
            for step in range(lengths.max())
        )
        max_edits = self._edits[pattern] + np.maximum(n - m, 1)
        is_close = head_distances(match_masks, lengths) <= max_edits
        # A long text may allow more edits than its prefix has characters.
        long_pairs = np.flatnonzero(is_close & (n > _MAX_COUNTED_LENGTH))
        is_close[long_pairs] = self._share_enough(
            pattern[long_pairs], text[long_pairs], max_edits[long_pairs]
        )
        for i in np.flatnonzero(is_close & (n > _MAX_COUNTED_LENGTH)):
            first = self._patterns.text[pattern[i]]
            second = self._texts.text[text[i]]
            edits = int(max_edits[i])
            is_close[i] = not (
                diverges(first[: 3 * edits // 2], second, edits)
                or diverges(first, second, edits)
            )
        return is_close

    def _share_enough(
        self, pattern: np.ndarray, text: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose prefixes may have a long enough common subsequence (LCS).

        Each prefix letter outside the LCS costs an edit. Unrelated texts share less than half their letters.
        """
        patterns, texts = self._patterns, self._texts
        sizes = np.minimum(
            np.minimum(patterns.length[pattern], texts.length[text]),
            2 * max_edits + _PREFIX_MARGIN,
        )
        keep = np.ones(len(sizes), bool)
        order = np.argsort(-sizes)[: np.count_nonzero(sizes)]
        for batch in (
            order[idx] for idx in split_by_size(sizes[order], _ALIGNMENT_BATCH_CHARS)
        ):
            if len(batch) >= _MIN_ALIGNED:
                first = patterns.cut(pattern[batch], sizes[batch], _LETTER_CLASSES)
                second = texts.cut(text[batch], sizes[batch], _LETTER_CLASSES + 1)
                lcs_bounds = compute_lcs_upper_bounds(
                    first, second, int(max_edits[batch].max()) // 2
                )
                keep[batch] = sizes[batch] - lcs_bounds <= max_edits[batch]
        return keep


class _SparseSearch(_Search):
    """Search for groups with few pairs per row, which enumerates all pairs instead of building an index."""

    def pairs(self) -> IndexPairs:
        """Yield the pattern and text row indices of the pairs that pass all filters."""
        return self._close(self._of_fitting_lengths())

    def _of_fitting_lengths(self) -> _Triples:
        """Yield chunks of (pattern, text, is_contained) for the pairs with compatible lengths."""
        patterns, texts = self._patterns, self._texts
        pattern_keys, text_keys = (
            (side.group.astype(np.int64) << 32) + side.length
            for side in (patterns, texts)
        )
        order = np.argsort(text_keys)
        text_keys = text_keys[order]
        near_bound = np.searchsorted(
            text_keys,
            pattern_keys,
            "right" if self._whole == self._equal_lengths else "left",
        )
        far_bound = np.searchsorted(
            text_keys,
            pattern_keys - self._edits if self._whole else pattern_keys | 0xFFFFFFFF,
        )
        first, end = (far_bound, near_bound) if self._whole else (near_bound, far_bound)
        needles, haystacks = (np.array(side.text, object) for side in (patterns, texts))
        for chunk in split_by_size(end - first, _HITS_PER_CHUNK):
            chunk_idx, offset = expand_counts(end[chunk] - first[chunk])
            pattern = chunk[chunk_idx]
            text = order[first[chunk][chunk_idx] + offset]
            if self._whole:
                yield pattern, text, np.zeros(len(text), bool)
            else:
                yield pattern, text, np.fromiter(
                    map(contains, haystacks[text], needles[pattern]), bool, len(text)
                )


class _DenseSearch(_Search):
    """Bitmap search within a single dense group. Patterns and texts must both be sorted by length."""

    def pairs(self) -> IndexPairs:
        """Yield the pattern and text row indices of the pairs that pass all filters."""
        candidates = self._plausible()
        # In prefix mode, the bitmaps leave too few candidates to justify counting the letters of every text.
        if self._whole:
            candidates = (self._with_close_letters(*pairs) for pairs in candidates)
        return self._close(candidates)

    def _plausible(self) -> _Triples:
        """Yield (pattern, text, is_contained) for the candidate pairs, one tile at a time."""
        n, m = self._patterns.length, self._texts.length
        bound = np.searchsorted(
            m, n, "right" if self._whole == self._equal_lengths else "left"
        )
        first, end = (
            (np.searchsorted(m, n - self._edits), bound)
            if self._whole
            else (bound, np.full(len(n), len(m)))
        )
        for rows, tile in _iter_tiles(first, end, self._edits >= _BIGRAM_EDITS.stop):
            similar = _restrict_to_range(
                Marks.of(self._hold_enough(rows, tile)), first, end, tile
            )
            if not self._whole:
                contained = _restrict_to_range(
                    self._contained(rows, tile), first, end, tile
                )
                yield from _marks_to_triples(contained, tile, is_contained=True)
                similar = similar.without(contained)
            yield from _marks_to_triples(similar, tile, is_contained=False)

    @cached_property
    def _bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Bigram classes of the patterns and of the texts. Only less frequent bigrams share a class."""
        counts = np.bincount(self._texts.bigram, minlength=_LETTER_CLASSES**2)
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        shared_classes = _DEDICATED_CLASSES + rank % (
            _BIGRAM_CLASSES - _DEDICATED_CLASSES
        )
        classes = np.where(rank < _DEDICATED_CLASSES, rank, shared_classes).astype(
            np.uint8
        )
        return classes[self._patterns.bigram], classes[self._texts.bigram]

    def _hold_enough(self, rows: np.ndarray, tile: np.ndarray) -> Iterator[Part]:
        """Yield batches of patterns, each pattern with a bitmap of the texts that pass the count filter.

        Each letter or bigram missing from its window in a text costs a separate edit, unless they overlap.
        """
        patterns, texts = self._patterns, self._texts
        n = patterns.length[rows]
        edits = self._edits[rows]
        windows = _WINDOW_EDITS.take(np.searchsorted(_WINDOW_EDITS, edits), mode="clip")
        depth = min(n[-1], _MAX_COUNTED_LENGTH) + windows[-1] // 2 + 1
        bigram_index = texts.holders(self._bigrams[1], tile, _BIGRAM_CLASSES, depth)
        n_words, stride = bigram_index.shape[2], 1
        yield rows[edits > windows], 0, np.full(
            (np.count_nonzero(edits > windows), n_words), ALL_BITS
        )
        use_bigrams = (edits >= _BIGRAM_EDITS.start) & (edits < _BIGRAM_EDITS.stop)
        window_cache = WindowUnionCache(bigram_index)
        for length in np.unique(n[use_bigrams]):
            bucket = slice(*np.searchsorted(n, [length, length + 1]))
            yield from self._count_bigrams(rows[bucket], tile, window_cache)
        use_letters = ~use_bigrams & (edits <= windows)
        if not use_letters.any():
            return
        depth = (
            min(n[use_letters][-1], _MAX_COUNTED_LENGTH)
            + windows[use_letters][-1] // 2
            + 1
        )
        tables = (
            texts.holders(texts.letter, tile, _LETTER_CLASSES, depth),
            bigram_index[:depth],
        )
        for window in np.unique(windows[use_letters]):
            # Wider windows use a larger stride, so more adjacent positions share a window.
            while 8 * stride <= window:
                tables, stride = [
                    _merge_adjacent_positions(table) for table in tables
                ], 2 * stride
            bucket = np.flatnonzero((windows == window) & use_letters)
            spans = (
                window if self._whole else (window + 1) // 2,
                window // 2,
                min(n[bucket[-1]], _MAX_COUNTED_LENGTH),
            )
            letters, bigrams = (
                _union_over_windows(table, stride, *spans) for table in tables
            )
            for batch in np.array_split(
                bucket, math.ceil(len(bucket) * n_words / WORDS_PER_STEP)
            ):
                pattern_letters = patterns.heads(
                    patterns.letter, rows[batch], _LETTER_CLASSES
                )
                pattern_bigrams = patterns.heads(
                    self._bigrams[0], rows[batch], _BIGRAM_CLASSES
                )
                matches = _iter_position_matches(
                    letters, pattern_letters, bigrams, pattern_bigrams
                )
                yield rows[batch], 0, counts_at_least(
                    count_bits(matches), len(pattern_bigrams) - edits[batch]
                )

    def _count_bigrams(
        self, rows: np.ndarray, tile: np.ndarray, window_cache: WindowUnionCache
    ) -> Iterator[Part]:
        """Split equal-length patterns into bigrams and mark the texts missing at most one per allowed edit.

        As with segments, enough bigrams match exactly with no more edits than bigrams on either side of them.
        """
        n = int(self._patterns.length[rows[0]])
        edits = int(self._edits[rows[0]])
        min_length, max_length = (
            self._texts.length[tile[[0, -1]]].tolist() if self._whole else (n - 1, n)
        )
        min_gap = max(n - max_length, 0)
        max_gap = min(n - min_length, edits)
        count = n // 2
        tables = []
        for before, after in enumerate(reversed(range(count))):
            lookback = min(before, after + max_gap, (edits + max_gap) // 2)
            lookahead = min(before, after - min_gap, (edits - min_gap) // 2)
            tables.append(
                window_cache.moved(
                    before, 2 * before + 1 - lookback, 2 * before + 2 + lookahead
                )
            )
        bigrams = (
            self._bigrams[0]
            .take(self._patterns.offset[rows] + np.arange(1, n, 2)[:, None])
            .astype(np.int64)
        )
        n_words = tables[0].shape[1]
        width = (
            min(n_words, _STRIP_WORDS)
            if len(rows) * _STRIP_WORDS >= WORDS_PER_STEP
            else n_words
        )
        size = math.ceil(len(rows) / max(round(len(rows) * width / WORDS_PER_STEP), 1))
        for word in range(0, n_words, width):
            strips = [
                np.ascontiguousarray(table[:, word : word + width]) for table in tables
            ]
            for start in range(0, len(rows), size):
                hits = (
                    strip.take(bigram, axis=0)
                    for strip, bigram in zip(strips, bigrams[:, start : start + size])
                )
                yield rows[start : start + size], word, set_in_at_least(
                    hits, count - edits
                )

    def _contained(self, rows: np.ndarray, tile: np.ndarray) -> Marks:
        """Mark the texts that contain each pattern as a substring starting at a possible word boundary.

        A start position is pruned at the first width at which it matches no pattern's prefix.
        """
        patterns, texts = self._patterns, self._texts
        n = patterns.length[rows]
        ends = texts.offset[tile] + texts.length[tile]
        pos = texts.offset[tile[0]] + np.flatnonzero(
            ~texts.is_inside_word[texts.offset[tile[0]] : ends[-1]]
        )
        text = np.arange(len(tile)).repeat(
            np.diff(np.searchsorted(pos, ends, "right"), prepend=0)
        )
        remaining = ends[text] - pos
        active = np.arange(len(pos))
        found = np.zeros((len(rows), math.ceil(len(tile) / WORD_BITS)), np.uint64)
        is_found = np.zeros(len(rows), bool)
        widths = (1 << np.frexp(n)[1].astype(np.int64)) // 2
        for width in np.unique(widths[n > 0]):
            lo, hi = np.searchsorted(widths, [width, width + 1])
            active = active[remaining[active] >= width]
            start = patterns.offset[rows[lo:]]
            text_start = pos[active]
            probes, text_hashes = patterns.hash(start, start + width), texts.hash(
                text_start, text_start + width
            )
            prefix_hits = _prefilter_hashes(text_hashes, probes)
            active, text_hashes, probes = (
                active[prefix_hits],
                text_hashes[prefix_hits],
                probes[: hi - lo],
            )
            order = _prefilter_hashes(text_hashes, probes)
            order = order[np.argsort(text_hashes[order])]
            first, end = (
                np.searchsorted(text_hashes[order], probes, side)
                for side in ("left", "right")
            )
            for chunk in split_by_size(end - first, _HITS_PER_CHUNK):
                chunk_idx, offset = expand_counts(end[chunk] - first[chunk])
                i = lo + chunk[chunk_idx]
                hit = active[order[first[chunk][chunk_idx] + offset]]
                is_match = (
                    texts.hash(pos[hit], pos[hit] + np.minimum(n[i], remaining[hit]))
                    == self._hashes[rows[i]]
                )
                words, bits = get_bit_positions(text[hit[is_match]])
                np.bitwise_or.at(found, (i[is_match], words), bits)
                is_found[i[is_match]] = True
        return Marks.of([(rows[is_found], 0, found[is_found])])


def _prefilter_hashes(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that occur in ``targets``, possibly with a few false positives."""
    hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
    hash_filter[_slots(targets, 0) >> _HASH_FILTER_SHIFT] = True
    return np.flatnonzero(hash_filter.take(_slots(hashes, 0) >> _HASH_FILTER_SHIFT))


def _iter_tiles(first: np.ndarray, end: np.ndarray, is_long: np.ndarray) -> IndexPairs:
    """Yield pattern rows with a tile of the texts in their range.

    Long patterns are tiled separately because they are expensive and have few texts in range.
    """
    for selected in (
        np.flatnonzero((first < end) & (is_long == flag)) for flag in (False, True)
    ):
        if not len(selected):
            continue
        text_rows = np.arange(first[selected].min(), end[selected].max())
        for tile in np.array_split(text_rows, math.ceil(len(text_rows) / TILE_TEXTS)):
            rows = selected[(first[selected] <= tile[-1]) & (end[selected] > tile[0])]
            if len(rows):
                yield rows, tile


def _iter_position_matches(
    letters: list[np.ndarray],
    pattern_letters: np.ndarray,
    bigrams: list[np.ndarray],
    pattern_bigrams: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield a bitmap per position of the pairs that need no edit there. After an edit, a letter match suffices."""
    after_edit = ALL_BITS
    for by_letter, letter, by_bigram, bigram in zip(
        letters, pattern_letters, bigrams, pattern_bigrams
    ):
        matches = by_letter.take(letter, axis=0)
        after_edit |= by_bigram.take(bigram, axis=0)
        matches &= after_edit
        np.invert(matches, out=after_edit)
        yield matches


def _merge_adjacent_positions(table: np.ndarray) -> np.ndarray:
    """Downsample a table by ORing each pair of adjacent positions."""
    merged = table[::2].copy()
    merged[: len(table) // 2] |= table[1::2]
    return merged


def _union_over_windows(
    table: np.ndarray, stride: int, lookback: int, lookahead: int, length: int
) -> list[np.ndarray]:
    """Return the union of the bitmaps in each position's window; a ``table`` entry spans ``stride`` positions."""
    lookback, lookahead, length = (
        math.ceil(span / stride) for span in (lookback, lookahead, max(length, 1))
    )
    merged = [
        np.bitwise_or.reduce(table[max(pos - lookback, 0) : pos + lookahead + 1])
        for pos in range(length)
    ]
    return [window for window in merged for _ in range(stride)]


def _restrict_to_range(
    marks: Marks, first: np.ndarray, end: np.ndarray, tile: np.ndarray
) -> Marks:
    """Keep the marked texts of ``tile`` that fall within their pattern's ``[first, end)`` range."""
    return marks.between(
        first[marks.row] - tile[0], np.minimum(end[marks.row] - tile[0], len(tile))
    )


def _marks_to_triples(marks: Marks, tile: np.ndarray, is_contained: bool) -> _Triples:
    return ((i, tile[j], np.full(len(i), is_contained)) for i, j in marks.members())


def _slots(hashes: np.ndarray, groups: np.ndarray | int) -> np.ndarray:
    """Combine substring hashes and group IDs into well-mixed hash keys."""
    return (((hashes + (groups << 32)) * _HASH_BASE) >> (WORD_BITS - _SLOT_BITS)).view(
        np.int64
    )


def _pack_hits(
    pattern: np.ndarray, text: np.ndarray, is_contained: np.ndarray
) -> np.ndarray:
    """Pack each hit into an integer that sorts by pair, with containment hits last within a pair."""
    return (pattern << 32) | (text << 1) | is_contained


def _unpack_hits(packed: np.ndarray) -> _Triple:
    return packed >> 32, (packed & 0xFFFFFFFF) >> 1, packed & 1


def _compute_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, as an outer product of high and low powers."""
    size = math.isqrt(count) + 1
    low, high = (
        np.uint64(step) ** np.arange(size, dtype=np.uint64)
        for step in (base, pow(base, size, 1 << 64))
    )
    return np.multiply.outer(high, low).ravel()[:count]


def _prefix_sum(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, axis=0, include_initial=True)

"""A compressed FM-index over the passages of one shard, with vectorized search.

The index stores the Burrows-Wheeler transform (BWT) in a frequency-shaped wavelet tree, plus a longest common
prefix (LCP) array of one byte per symbol. The text and its suffix array are discarded after construction.
Matching statistics follow Ohlebusch, Gog and Kügel (2010): extend a match by backward search while possible,
and otherwise fall back to the parent LCP interval.
"""

import numpy as np

from shelfmark.llm.arrays import sizes_to_offsets, expand_row_indices

_SEPARATOR = 0
# Long texts are split into lanes of this many positions, plus an overlap, which are searched in lockstep.
_LANE_LENGTH = 200
_FAN_OUT = 16


class FMIndex:
    """An index of labeled texts that computes match lengths of up to ``max_depth`` symbols.

    Args:
        codes, offsets: The texts as a ragged array of codes below ``alphabet_size``. ``codes`` must not be empty.
        labels: A non-negative integer for each text.
    """

    def __init__(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        alphabet_size: int,
        max_depth: int,
    ):
        self._depth = max_depth
        counts = np.bincount(codes, minlength=alphabet_size)
        codes_by_frequency = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ]
        # Out-of-vocabulary codes map to the separator, which never matches.
        self._symbols = np.full(alphabet_size, _SEPARATOR, np.int32)
        self._symbols[codes_by_frequency] = np.arange(1, len(codes_by_frequency) + 1)
        text = np.insert(self._symbols[codes], offsets[1:], _SEPARATOR)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text, max_depth)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = _MinTree(lcp)
        # Suffixes that share their first max_depth symbols are adjacent, so store one minimum label per run.
        is_run_start = lcp[:-1] < max_depth
        self._firsts = BitVector(is_run_start)
        position_labels = np.repeat(
            labels.astype(np.min_scalar_type(labels.max())), np.diff(offsets) + 1
        )
        self._least_labels = np.minimum.reduceat(
            position_labels[suffix_array], np.flatnonzero(is_run_start)
        )

    def matching_statistics(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each query position, capped at the maximum depth.

        Also returns the minimum label of the texts containing each match, which is valid only for full-depth matches.
        """
        symbols = self._symbols[codes]
        match_lengths = np.zeros(len(codes), np.int32)
        bwt_rows = np.zeros(len(codes), np.int64)
        text_idx, lane_idx = expand_row_indices(-(-np.diff(offsets) // _LANE_LENGTH))
        lane_start = offsets[text_idx] + lane_idx * _LANE_LENGTH
        pos = (
            np.minimum(
                lane_start + _LANE_LENGTH + self._depth - 1, offsets[text_idx + 1]
            )
            - 1
        )
        root_interval = np.array([[0], [self._size]])
        interval = np.repeat(root_interval, len(pos), axis=1)
        length = np.zeros(len(pos), np.int64)
        while len(pos):
            symbol = symbols[pos]
            is_known = symbol != _SEPARATOR
            next_interval = np.where(
                is_known, self._transform.step_back(symbol, interval), root_interval
            )
            length = np.minimum(length + 1, self._depth) * is_known
            is_mismatch = next_interval[0] == next_interval[1]
            if is_mismatch.any():
                next_interval[:, is_mismatch], length[is_mismatch] = self._enclosing(
                    interval[:, is_mismatch]
                )
            interval = next_interval
            is_final = ~is_mismatch & (pos < lane_start + _LANE_LENGTH)
            match_lengths[pos[is_final]], bwt_rows[pos[is_final]] = (
                length[is_final],
                interval[0][is_final],
            )
            pos -= ~is_mismatch
            active = np.flatnonzero(pos >= lane_start)
            pos = pos[active]
            lane_start = lane_start[active]
            length = length[active]
            interval = interval.take(active, axis=1)
        return match_lengths, self._least_labels[self._firsts.rank(bwt_rows + 1) - 1]

    def _enclosing(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval and the length of its common prefix."""
        length = self._common.values[interval].max(axis=0)
        threshold = np.maximum(length, 1)
        start = self._common.nearest_below(interval[0], threshold, -1)
        end = self._common.nearest_below(interval[1], threshold, 1)
        return np.where(length > 0, [start, end], [[0], [self._size]]), length


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._words)).astype(np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        prefix_mask = ~(-1 << (positions & 63)).view(np.uint64)
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & prefix_mask
        )


class WaveletTree:
    """A wavelet tree that stores a sequence in space close to its entropy. Symbols must be contiguous from 0.

    Each node splits its symbol range at the weighted median, so frequent symbols have short paths.
    The nodes of a level share a bit vector, with all left children placed before all right children.
    """

    def __init__(self, sequence: np.ndarray):
        cum_counts = sizes_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        self._levels = []
        while len(low):
            split = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            ).clip(low + 1, high - 1)
            bits = sequence >= np.repeat(
                split.astype(sequence.dtype), cum_counts[high] - cum_counts[low]
            )
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            sizes, is_internal = cum_counts[high] - cum_counts[low], high - low > 1
            # Adding a child's shift to a rank among this level's zeros or ones gives the position in the
            # next level or, for a leaf, in the sorted sequence.
            rank_at_start = np.concatenate(
                [sizes_to_offsets(half)[:-1] for half in np.split(sizes, 2)]
            )
            shift = (
                np.where(
                    is_internal,
                    sizes_to_offsets(sizes * is_internal)[:-1],
                    cum_counts[low],
                )
                - rank_at_start
            )
            next_node = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            self._levels.append(
                (
                    BitVector(bits),
                    *(table.astype(np.int32) for table in (split, shift, next_node)),
                )
            )
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )[np.repeat(is_internal, sizes)]
            low, high = low[is_internal], high[is_internal]

    def step_back(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping ``C[symbol] + rank(symbol, position)`` for each symbol and its column of positions."""
        result = np.empty_like(positions)
        query = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for bits, split, shift, next_node in self._levels:
            goes_right = symbols >= split.take(node)
            child = node + goes_right * len(split)
            rank1 = bits.rank(positions)
            positions = np.where(goes_right, rank1, positions - rank1) + shift.take(
                child
            )
            node = next_node.take(child)
            if len(done := np.flatnonzero(node < 0)):
                result[:, query[done]] = positions.take(done, axis=1)
                active = np.flatnonzero(node >= 0)
                if not len(active):
                    break
                query = query[active]
                node = node[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return result


class _MinTree:
    """A range-minimum tree for previous and next smaller value queries. The first and last values must be 0."""

    def __init__(self, values: np.ndarray):
        self._blocks = np.pad(values, (0, -len(values) % _FAN_OUT)).reshape(
            -1, _FAN_OUT
        )
        self.values = self._blocks.ravel()
        self._above = (
            _MinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the first index with a value below the threshold, scanning in ``direction`` from each position inclusive."""
        block, offset = np.divmod(positions, _FAN_OUT)
        hits = (self._blocks[block] < thresholds[:, None]) & (
            direction * (np.arange(_FAN_OUT) - offset[:, None]) >= 0
        )
        if len(misses := np.flatnonzero(~hits.any(axis=1))):
            block[misses] = self._above.nearest_below(
                block[misses] + direction, thresholds[misses], direction
            )
            hits[misses] = self._blocks[block[misses]] < thresholds[misses, None]
        offset = (
            hits.argmax(axis=1)
            if direction > 0
            else _FAN_OUT - 1 - hits[:, ::-1].argmax(axis=1)
        )
        return block * _FAN_OUT + offset


def _build_suffix_and_lcp_arrays(
    text: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array with values capped at ``max_depth``.

    Each separator is treated as a unique symbol. The LCP array is padded with a 0 at both ends.
    """
    size = len(text)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int32)
    tied = np.arange(size)
    keys = np.where(text == _SEPARATOR, suffix_array - size, text)
    ranks_by_prefix_len, prefix_len = {}, 1
    while len(tied):
        order = np.argsort(keys, kind="stable")
        keys, suffix_array[tied] = keys[order], suffix_array[tied[order]]
        is_run_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_run_start)
        if prefix_len <= max_depth:
            ranks_by_prefix_len[prefix_len] = rank.copy()
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        starts = suffix_array[tied]
        keys = rank[starts].astype(np.int64) * size + rank[starts + prefix_len]
        prefix_len = 2 * prefix_len

    lcp = np.zeros(size - 1, np.int64)
    for prefix_len, ranks in reversed(ranks_by_prefix_len.items()):
        lcp += prefix_len * (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        )
    return suffix_array, np.pad(np.minimum(lcp, max_depth), 1).astype(
        np.min_scalar_type(max_depth)
    )

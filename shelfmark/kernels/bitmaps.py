"""Bit-sliced comparison of many patterns against many texts, with one bit per text and 64 texts per machine word."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain
from operator import iand, ior
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfmark.kernels.bit_vectors import WORD_BITS

TILE_TEXTS = 4096
# All arrays used in one step should fit in the CPU cache together.
WORDS_PER_STEP = 8192
ALL_BITS = ~np.uint64(0)

# A block of a bitmap: (row indices, index of the first word, bits).
Part = tuple[np.ndarray, int, np.ndarray]


class WindowUnionCache:
    """Caches the union of each window of bitmaps, so that widening a window only merges the added bitmaps."""

    def __init__(self, bitmaps: np.ndarray):
        self._tables, self._kept = bitmaps, {}

    def moved(self, window_id: int, start: int, end: int) -> np.ndarray:
        """Return the union of the bitmaps in ``[start, end)``, valid until the next call for ``window_id``."""
        start, end = max(start, 0), max(end, 0)
        indices = set(range(start, min(end, len(self._tables))))
        cached_indices, union = self._kept.get(window_id, (None, None))
        if cached_indices is None or not cached_indices <= indices:
            cached_indices = indices
            union = np.bitwise_or.reduce(self._tables[start:end])
        for idx in indices - cached_indices:
            union |= self._tables[idx]
        self._kept[window_id] = indices, union
        return union


class Marks(NamedTuple):
    """A sparse bitmap, stored as the row index, word index and bits of each nonzero word."""

    row: np.ndarray
    word: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, blocks: Iterable[Part]) -> "Marks":
        """Build a sparse bitmap from dense blocks, processing each while it is still in the CPU cache."""
        chunks = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for rows, first_word, bitmap in blocks:
            nonzero_idx = (bitmap != 0).ravel().nonzero()[0]
            row = nonzero_idx // bitmap.shape[1]
            chunks.append(
                (
                    rows[row],
                    first_word + nonzero_idx - row * bitmap.shape[1],
                    bitmap.take(nonzero_idx),
                )
            )
        return cls(*map(np.concatenate, zip(*chunks)))

    def where(self, mask: np.ndarray) -> "Marks":
        """Return the words selected by ``mask``."""
        return Marks(*(column[mask] for column in self))

    def between(self, lower: np.ndarray, upper: np.ndarray) -> "Marks":
        """Keep only the bits whose text index is in their word's ``[lower, upper)`` range."""
        start, stop = (
            np.clip(bound - self.word * WORD_BITS, 0, WORD_BITS).astype(np.uint64)
            for bound in (lower, upper)
        )
        bits = self.bits & (ALL_BITS << start) & ~(ALL_BITS << stop)
        return self._replace(bits=bits).where(bits != 0)

    def without(self, other: "Marks") -> "Marks":
        """Return the bits that are not set in ``other``, which must be sorted by row and word."""
        if not len(other.row):
            return self
        keys, other_keys = (
            (bitmap.row << 32) | bitmap.word for bitmap in (self, other)
        )
        idx = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
        bits = np.where(
            other_keys[idx] == keys, self.bits & ~other.bits[idx], self.bits
        )
        return self._replace(bits=bits).where(bits != 0)

    def members(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and text indices of all set bits, in chunks."""
        for i, bit in members(self.bits[:, None]):
            yield self.row[i], self.word[i] * WORD_BITS + bit


def build_bitmap(
    rows: np.ndarray, text_indices: np.ndarray, n_rows: int, n_texts: int
) -> np.ndarray:
    """Build a bitmap with one bit set per (row, text index) pair. The pairs must be unique."""
    bitmap = np.zeros((n_rows, -(-n_texts // WORD_BITS)), np.uint64)
    word_idx, bit_masks = get_bit_positions(text_indices)
    np.add.at(bitmap.reshape(-1), rows * bitmap.shape[1] + word_idx, bit_masks)
    return bitmap


def build_bit_planes(
    values: np.ndarray, offsets: np.ndarray, n_positions: int, n_bits: int
) -> np.ndarray:
    """For each of the low ``n_bits`` bits and each position, build a bitmap of the texts with that bit set there.

    The texts start at ``offsets`` in ``values``, which must have at least ``n_positions + 7`` bytes from each offset.
    """
    offsets = np.pad(offsets, (0, -len(offsets) % WORD_BITS)).reshape(-1, 8).T.ravel()
    buffer = np.ascontiguousarray(
        sliding_window_view(values, n_positions + -n_positions % 8)[offsets]
    )
    # 8x8 bit-matrix transpose: three rounds of swaps turn one byte from each of eight texts into one byte per bit.
    for shift, mask in (
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        for low, high in buffer.view(np.uint64).reshape(4 // shift, 2, -1):
            delta = low >> shift
            delta ^= high
            delta &= mask
            high ^= delta
            delta <<= shift
            low ^= delta
    planes = buffer.reshape(8, -1, buffer.shape[1])[:n_bits, :, :n_positions]
    return np.ascontiguousarray(planes.swapaxes(1, 2)).view(np.uint64)


def decoded(planes: np.ndarray, text_mask: np.ndarray) -> np.ndarray:
    """Decode :func:`build_bit_planes` output into one bitmap per position and value, restricted to ``text_mask``."""
    if len(planes) == 1:
        return np.stack([text_mask & ~planes[0], text_mask & planes[0]], axis=1)
    low, high = (decoded(half, text_mask) for half in np.array_split(planes, 2))
    bitmaps = high.repeat(low.shape[1], axis=1).reshape(*high.shape[:2], -1)
    bitmaps &= low.reshape(len(low), 1, -1)
    return bitmaps.reshape(len(low), -1, low.shape[2])


def build_length_masks(lengths: np.ndarray, n_positions: int) -> np.ndarray:
    """For each position, build a bitmap of the texts that are long enough to include it."""
    lengths = np.pad(
        np.minimum(lengths, n_positions), (0, -len(lengths) % WORD_BITS)
    ).astype(np.int16)
    return np.packbits(
        np.arange(n_positions, dtype=np.int16)[:, None] < lengths,
        axis=1,
        bitorder="little",
    ).view(np.uint64)


def get_bit_positions(text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word index within a bitmap row and its bit mask within that word."""
    return text_indices // WORD_BITS, np.uint64(1) << (
        text_indices & (WORD_BITS - 1)
    ).astype(np.uint64)


def unpack_bitmap(bitmap: np.ndarray) -> np.ndarray:
    """Unpack a bitmap into one byte per bit."""
    return np.unpackbits(bitmap.view(np.uint8), axis=-1, bitorder="little")


def members(bitmap: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and text indices of all set bits, in chunks."""
    nonzero_idx = np.flatnonzero(bitmap != 0)
    for start in range(0, len(nonzero_idx), WORDS_PER_STEP):
        word_idx = nonzero_idx[start : start + WORDS_PER_STEP]
        bit_idx_chunks = []
        words = bitmap.take(word_idx)
        while len(words):
            decremented = words - np.uint64(1)
            bit_idx_chunks.append(
                word_idx * WORD_BITS + np.bitwise_count(decremented & ~words)
            )
            words &= decremented
            remaining = np.flatnonzero(words != 0)
            word_idx = word_idx[remaining]
            words = words[remaining]
        bit_idx = np.concatenate(bit_idx_chunks)
        rows = bit_idx // (bitmap.shape[1] * WORD_BITS)
        yield rows, bit_idx - rows * bitmap.shape[1] * WORD_BITS


def count_bits(bitmaps: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Count how many bitmaps have each bit set, returning one bitmap per binary digit, least significant first.

    The input bitmaps are overwritten.
    """
    digits = _carry_save_add(bitmaps)
    for level, addends in enumerate(digits):
        if len(addends) == 2:
            _add(digits, addends[0] & addends[1], level + 1)
            addends[0] ^= addends[1]
    return [addends[0] for addends in digits]


def set_in_at_least(bitmaps: Iterable[np.ndarray], min_count: int) -> np.ndarray:
    """Return the bits set in at least ``min_count`` bitmaps, using only the carries rather than the full count.

    Requires at least ``max(min_count, 1)`` input bitmaps, which are overwritten.
    """
    digits = _carry_save_add(bitmaps)
    if min_count <= 0:
        return digits[0][0] | ALL_BITS
    # Add the gap between ``min_count`` and the next power of two, so that any qualifying count carries into that power.
    top_level = (min_count - 1).bit_length()
    for level in range(top_level):
        if (-min_count >> level) & 1:
            _add(digits, reduce(ior, digits[level]), level + 1)
        elif len(digits[level]) == 2:
            _add(digits, iand(*digits[level]), level + 1)
    return reduce(ior, chain.from_iterable(digits[top_level:]))


def counts_at_least(digits: list[np.ndarray], min_counts: np.ndarray) -> np.ndarray:
    """Return the bits whose :func:`count_bits` total meets the row's minimum, which must not exceed the bitmap count."""
    meets_min = ALL_BITS
    min_counts = np.maximum(min_counts, 0).reshape(-1, 1)
    for level, digit in enumerate(digits):
        min_bit_unset = np.where((min_counts >> level) & 1, np.uint64(0), ALL_BITS)
        if min_bit_unset.all():
            meets_min = digit | meets_min
        elif min_bit_unset.any():
            meets_min = (digit & meets_min) | ((digit | meets_min) & min_bit_unset)
        else:
            meets_min = digit & meets_min
    return meets_min


def iter_zero_cost_steps(
    match_fn: Callable[[slice, slice], np.ndarray], shape: tuple[int, ...], band: int
) -> Iterator[np.ndarray]:
    """For each prefix length, yield a bitmap of the pairs whose edit distance did not increase at that character.

    The edit distance of two prefixes is their length minus their number of zero-cost steps. It is exact
    up to ``2 * band + 1`` and an upper bound beyond that.

    Args:
        match_fn: Takes a slice of pattern positions and a slice of text positions (indexed from the end),
            and returns bitmaps of the pairs whose characters match.
        shape: The number of positions, followed by the shape of a bitmap of the pairs.
    """
    n_positions = shape[0]
    # DP matrix deltas in Myers' notation: vertical (vp, vn) per row, horizontal (hp, hn) per column in reverse order.
    vn_by_row, not_hp_by_col, hn_by_col = np.zeros((3, *shape), np.uint64)
    vp_by_row = ~vn_by_row
    for antidiag in range(2 * n_positions - 1):
        first = max(0, antidiag - n_positions + 1, (antidiag - band + 1) // 2)
        last = min(antidiag, n_positions - 1, (antidiag + band) // 2)
        rows = slice(first, last + 1)
        columns = slice(
            n_positions - 1 - antidiag + first, n_positions - antidiag + last
        )
        vp = vp_by_row[rows]
        vn = vn_by_row[rows]
        not_hp = not_hp_by_col[columns]
        hn = hn_by_col[columns]
        d0 = match_fn(rows, columns)
        d0 |= vn
        d0 |= hn
        scratch = d0 & not_hp
        next_vp = not_hp ^ scratch
        np.bitwise_or(d0, vp, out=not_hp)
        not_hp ^= vn
        np.bitwise_xor(d0, scratch, out=vn)
        np.bitwise_and(d0, vp, out=scratch)
        np.bitwise_or(next_vp, hn, out=vp)
        hn[:] = scratch
        if antidiag % 2 == 0:
            yield d0[antidiag // 2 - first]


def compute_banded_distances(
    char_bitmaps: np.ndarray, pattern_chars: np.ndarray, lengths: np.ndarray, band: int
) -> np.ndarray:
    """Compute pattern-text prefix edit distances using :func:`iter_zero_cost_steps`.

    Each pair is compared over the length of its shorter string, which must be at most 255.

    Args:
        char_bitmaps: For each position and character, a bitmap of the texts with that character there.
        pattern_chars: For each position, the character code of each pattern.
    """
    (n_positions, n_patterns), (_, alphabet_size, n_words) = (
        pattern_chars.shape,
        char_bitmaps.shape,
    )
    flat_bitmaps = char_bitmaps.reshape(-1, n_words)
    row_offsets = (np.arange(n_positions)[::-1] * alphabet_size)[:, None]

    def get_matches(rows: slice, columns: slice) -> np.ndarray:
        return flat_bitmaps.take(row_offsets[columns] + pattern_chars[rows], axis=0)

    step_costs = np.stack(
        [
            ~step
            for step in iter_zero_cost_steps(
                get_matches, (n_positions, n_patterns, n_words), band
            )
        ]
    )
    step_costs &= np.bitwise_or.reduce(
        char_bitmaps[: len(step_costs)], axis=1, keepdims=True
    )
    step_costs[np.arange(len(step_costs))[:, None] >= lengths] = 0
    return _counts(step_costs)


def compute_paired_distances(
    first_planes: np.ndarray, second_planes: np.ndarray, lengths: np.ndarray, band: int
) -> np.ndarray:
    """Like :func:`compute_banded_distances`, for explicit pairs (64 per word) encoded by :func:`build_bit_planes`."""
    inverted_reversed_planes = ~second_planes[:, ::-1]

    def get_matches(rows: slice, columns: slice) -> np.ndarray:
        return reduce(
            iand, first_planes[:, rows] ^ inverted_reversed_planes[:, columns]
        )

    step_costs = np.stack(
        [
            ~step
            for step in iter_zero_cost_steps(get_matches, first_planes.shape[1:], band)
        ]
    )
    step_costs &= build_length_masks(lengths, len(step_costs))
    return _counts(step_costs)[: len(lengths)]


def _counts(bitmaps: np.ndarray) -> np.ndarray:
    return sum(
        unpack_bitmap(digit) * np.uint8(1 << level)
        for level, digit in enumerate(count_bits(bitmaps))
    )


def _carry_save_add(bitmaps: Iterable[np.ndarray]) -> list[list[np.ndarray]]:
    """Sum the bitmaps in carry-save form, leaving one or two addends per binary digit."""
    digits: list[list[np.ndarray]] = []
    for bitmap in bitmaps:
        _add(digits, bitmap, 0)
    return digits


def _add(digits: list[list[np.ndarray]], bitmap: np.ndarray, level: int) -> None:
    while level < len(digits) and len(digits[level]) == 2:
        first, second = digits[level]
        second ^= first
        first ^= bitmap
        bitmap ^= second
        first |= second
        first ^= bitmap
        digits[level] = [bitmap]
        bitmap, level = first, level + 1
    if level == len(digits):
        digits.append([])
    digits[level].append(bitmap)

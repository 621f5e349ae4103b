"""Bit-parallel prefix edit distances for batches of string pairs, with 64 characters per machine word.

Each column of the dynamic programming (DP) matrix is encoded as bit vectors of +1 and -1 deltas, as in
Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). ``vp``/``vn`` are the positive
and negative vertical deltas, ``hp``/``hn`` are the horizontal ones, and ``d0`` marks zero diagonal deltas.
"""

from collections.abc import Iterable, Sequence

import numpy as np

WORD_BITS = 64
_CARRY_BIT = WORD_BITS - 1


def head_distances(
    equalities: Iterable[Sequence[np.ndarray]], lengths: np.ndarray
) -> np.ndarray:
    """Return the edit distance between the first ``lengths`` characters of the two strings in each pair.

    ``equalities`` yields one multi-word match mask per character position of the second strings, marking
    where that character occurs in each pair's first string. Bits beyond ``lengths`` are ignored.
    """
    bit_offsets = range(0, max(lengths.max(), 1), WORD_BITS)
    vn = [np.zeros(len(lengths), np.uint64) for _ in bit_offsets]
    vp = [~word for word in vn]
    zero_cost_steps = np.array(vn)
    for step, match_masks in enumerate(equalities):
        hp_carry, hn_carry = 1, 0
        for w, bit_offset in enumerate(bit_offsets):
            eq = match_masks[w] | hn_carry if w else match_masks[w]
            d0 = (((eq & vp[w]) + vp[w]) ^ vp[w]) | eq | vn[w]
            if 0 <= step - bit_offset < WORD_BITS:
                zero_cost_steps[w] |= d0 & (1 << (step - bit_offset))
            hp, hn = vn[w] | ~(d0 | vp[w]), d0 & vp[w]
            hp_shifted = (hp << 1) | hp_carry
            vp[w], vn[w] = (hn << 1) | hn_carry | ~(d0 | hp_shifted), d0 & hp_shifted
            if w + 1 < len(bit_offsets):
                hp_carry = hp >> (WORD_BITS - 1)
                hn_carry = hn >> (WORD_BITS - 1)
    unused_bits = np.clip(
        np.add.outer(bit_offsets, WORD_BITS - lengths), 0, WORD_BITS
    ).astype(np.uint64)
    return lengths - np.bitwise_count(zero_cost_steps << unused_bits).sum(
        axis=0, dtype=np.int64
    )


def compute_lcs_upper_bounds(
    first: np.ndarray, second: np.ndarray, band: int
) -> np.ndarray:
    """Return an upper bound on the LCS length within ``band`` positions for each pair of character-code columns.

    Uses the recurrence from Crochemore et al., "A Fast and Practical Bit-Vector Algorithm for the Longest
    Common Subsequence Problem" (2001). Each word lags one character behind the word that supplies its carry,
    so a single vectorized step advances all words of all pairs.
    """
    (length, n_pairs), alphabet_size = (
        first.shape,
        int(max(first.max(), second.max())) + 1,
    )
    n_words = -(-length // _CARRY_BIT)
    word_mask = np.uint64(2**_CARRY_BIT - 1)
    word_idx, bit_idx = np.divmod(np.arange(length), _CARRY_BIT)
    match_masks = np.zeros(n_words * n_pairs * alphabet_size, np.uint64)
    offsets = np.arange(0, len(match_masks), alphabet_size).reshape(n_words, n_pairs)
    np.add.at(
        match_masks,
        (offsets[word_idx] + first).ravel(),
        (1 << bit_idx).astype(np.uint64).repeat(n_pairs),
    )
    second_reversed = second[::-1].astype(np.int64)
    unmatched = np.full((n_words, n_pairs), word_mask)
    carries = np.zeros((n_words + 1, n_pairs), np.uint64)
    for step in range(length + n_words - 1):
        start = max(0, step - length + 1, (step - band) // WORD_BITS)
        end = (step + band) // WORD_BITS + 1
        end = min(end, step + 1, n_words)
        active_words = unmatched[start:end]
        lag = length - 1 - step
        matched = match_masks.take(
            offsets[start:end] + second_reversed[lag + start : lag + end], mode="wrap"
        )
        matched &= active_words
        sums = active_words + matched
        sums += carries[start:end]
        carries[start] = 0
        np.right_shift(sums, _CARRY_BIT, out=carries[start + 1 : end + 1])
        sums &= word_mask
        active_words ^= matched
        active_words |= sums
    return n_words * _CARRY_BIT - np.bitwise_count(unmatched).sum(
        axis=0, dtype=np.int64
    )


def diverges(first: str, second: str, edits: int) -> bool:
    """Return whether any equal-length prefixes of two long strings have an edit distance greater than ``edits``.

    Applies Myers' recurrence to a single pair, storing each bit vector in one Python integer.
    """
    match_masks: dict[str, int] = {}
    for pos, char in enumerate(first):
        match_masks[char] = match_masks.get(char, 0) | (1 << pos)
    vp = all_bits = (1 << len(first)) - 1
    vn = 0
    for step, char in enumerate(second[: len(first)]):
        eq = match_masks.get(char, 0)
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & all_bits
        edits -= 1 - ((d0 >> step) & 1)
        if edits < 0:
            return True
        hp_shifted = ((vn | ~(d0 | vp)) << 1) | 1
        vp = (((d0 & vp) << 1) | ~(d0 | hp_shifted)) & all_bits
        vn = d0 & hp_shifted
    return False

"""Word-level tokenization cache, so that each distinct word is tokenized about once per worker."""

from collections.abc import Callable, Iterable

import numpy as np

from shelfmark.llm.arrays import sizes_to_offsets, from_binary, to_binary
from shelfmark.llm.words import Spans

TOKEN_ID = np.dtype("<u4")

_BYTES_PER_WORD = 32


class TokenCache:
    """A direct-mapped cache from 64-bit word hashes to packed token ids.

    The cache is cleared when it exceeds ``capacity`` words or the byte budget for that many typical words.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int = 1_500_000
    ):
        self._encode, self._capacity = encode, capacity
        self._slot_bits = (2 * capacity).bit_length()
        self._forget()

    def ids(
        self, words: Spans, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed token ids of all ``words`` and the byte offsets corresponding to ``word_offsets``."""
        if (
            len(self._hashes) > self._capacity
            or len(self._packed) > _BYTES_PER_WORD * self._capacity
        ):
            self._forget()
        hashes = words.hashes()
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        entries = self._entries[slots]
        misses = np.flatnonzero((entries == 0) | (self._hashes[entries] != hashes))
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._entries[slots[misses]] = len(self._hashes) + inverse
        new_words = [
            word.decode(errors="replace")
            for word in words.cut(misses[first_idx], misses[first_idx])
        ]
        encoded = list(self._encode(new_words))
        self._hashes = np.append(self._hashes, new_hashes)
        self._bounds = np.append(
            self._bounds,
            len(self._packed) + sizes_to_offsets(list(map(len, encoded)))[1:],
        )
        self._packed += b"".join(encoded)
        values, byte_offsets = from_binary(
            to_binary(self._packed, self._bounds).take(entries)
        )
        return values, byte_offsets[word_offsets]

    def _forget(self) -> None:
        """Clear the cache, keeping only entry 0, the sentinel for an empty slot."""
        self._entries = np.zeros(2**self._slot_bits, np.int32)
        self._hashes, self._bounds, self._packed = (
            np.zeros(1, np.uint64),
            np.zeros(2, np.int64),
            bytearray(),
        )

"""Vectorized tokenization and hashing of text batches. Words are delimited by ASCII whitespace."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfmark.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    expand_row_indices,
    to_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STRIP_ASCII_PUNCTUATION = re.sub(
    rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower()
)
# The Latin-1, general and CJK punctuation in UTF-8: U+00A0 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
_UNICODE_PUNCTUATION = re.compile(
    rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]"
)
_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array([256**size - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64)


class Spans:
    """Half-open byte ranges ``[starts, ends)`` in a shared ``data`` buffer."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        self.data = data + bytes(_BLOCK_BYTES)
        self.starts = starts
        self.ends = ends

    def cut(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Slice the buffer from the start of each ``first`` span to the end of the corresponding ``last`` span."""
        return [
            self.data[start:end]
            for start, end in zip(self.starts[first].tolist(), self.ends[last].tolist())
        ]

    def read(self, positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read ``sizes`` bytes (at most eight) at each position in ``data`` as a little-endian uint64."""
        blocks = np.ndarray(
            len(self.data) - _BLOCK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return blocks[positions] & _BLOCK_MASKS[np.minimum(sizes, _BLOCK_BYTES)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self.read(self.starts, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(sizes > _BLOCK_BYTES)
        row, block_idx = expand_row_indices((sizes[long_spans] - 1) // _BLOCK_BYTES)
        span_idx = long_spans[row]
        offsets = (block_idx + 1) * _BLOCK_BYTES
        block_hashes = mix64(
            self.read(self.starts[span_idx] + offsets, sizes[span_idx] - offsets)
        )
        np.add.at(hashes, span_idx, mix64(block_hashes + offsets.view(np.uint64)))
        return hashes


class Words(Spans):
    """Ordered word spans of a batch of texts after ``normalize``, which must preserve the UTF-8 byte length.

    Attributes:
        origins: Byte offset of each text in ``data``, plus a trailing offset. Texts are separated by a space.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Word count of each text; 0 for a null text.
    """

    def __init__(self, texts: pa.Array, normalize: Callable[[bytes], bytes] = bytes):
        raw_texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = normalize(b" ".join([b"", *raw_texts, b""]))
        byte_values = np.frombuffer(data, np.uint8)
        self._blank = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        boundaries = np.flatnonzero(self._blank[1:] != self._blank[:-1])
        super().__init__(data, boundaries[::2] + 1, boundaries[1::2] + 1)
        self.origins = 1 + sizes_to_offsets([len(text) + 1 for text in raw_texts])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        byte_values = np.frombuffer(self.data, np.uint8, len(self._blank))
        return to_binary(
            byte_values[~self._blank], sizes_to_offsets(self.ends - self.starts)
        )


def without_marks(data: bytes) -> bytes:
    """Lowercase ASCII letters and replace each punctuation byte with a space, including typographic quotes and spaces."""
    return _UNICODE_PUNCTUATION.sub(
        lambda match: b" " * len(match[0]), data.translate(_STRIP_ASCII_PUNCTUATION)
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of ``n`` consecutive words by repeatedly combining the hashes of shorter n-grams."""
    current_size = 1
    while current_size < n:
        step = min(current_size, n - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_size += step
    return hashes

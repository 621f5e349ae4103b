"""Utilities for 64-bit hashing and for ragged arrays stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def expand_row_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within that row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather the elements or rows at ``indices``, which must be in range. Skips bounds checks for speed."""
    return values.take(indices, axis=0, out=out, mode="wrap")


def bisect_last_at_most(
    sorted_values: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Find the index of the last element <= each query, assuming it lies in ``[start, start + width)``.

    The binary searches are vectorized so that their memory reads overlap. No result is less than its start.
    """
    indices = starts.astype(np.int64)
    for bit in reversed(range((width - 1).bit_length())):
        indices += (
            sorted_values.take(indices + 2**bit, mode="clip") <= queries
        ) * 2**bit
    return np.minimum(indices, len(sorted_values) - 1, out=indices)


def to_binary(values, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary view of a buffer, split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_lists(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def compress_shorts(values: np.ndarray) -> bytes:
    """Compress values as int16 with zstd, separating the high bytes from the far more variable low bytes."""
    return pa.compress(
        values.astype("<i2").view(np.uint8).reshape(-1, 2).T.copy(),
        "zstd",
        asbytes=True,
    )


def decompress_shorts(compressed: bytes, size: int) -> np.ndarray:
    """Decompress ``size`` int16 values written by :func:`compress_shorts`."""
    low, high = np.frombuffer(
        pa.decompress(compressed, 2 * size, "zstd", asbytes=True), np.uint8
    ).reshape(2, size)
    return np.stack([low, high], axis=1).view("<i2").ravel()


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest in which every node points to the smallest node in its component."""
    src, dst = roots[src], roots[dst]
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots

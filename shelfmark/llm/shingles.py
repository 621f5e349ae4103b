"""Word shingle sets, and blocking keys that guarantee similar sets share at least one key."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfmark.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    expand_row_indices,
    to_binary,
)
from shelfmark.llm.batches import sum_over_tasks
from shelfmark.llm.key_groups import KEY_DTYPE
from shelfmark.llm.words import Words, ngram_hashes

_COUNTER_BITS = 19
# Below either limit, too many partitions of a set would be empty, so unrelated sets would share signatures.
_LEAST_PARTED_SIZE, _LEAST_PARTED_PERCENT = 48, 80

RowValues = tuple[np.ndarray, np.ndarray]


class Shingler:
    """Converts texts to sorted sets of shingle fingerprints, whose top byte increases with word frequency."""

    def __init__(self, documents: DataFrame, size: int):
        self._size = size
        self._commonness = _broadcast_word_log_counts(documents)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text as a flat array and per-text offsets."""
        words = Words(texts, bytes.lower)
        hashes = words.hashes()
        shingle_counts = np.maximum(
            words.counts - self._size + 1, np.minimum(words.counts, 1)
        )
        offsets = sizes_to_offsets(shingle_counts)
        freq_cumsum = sizes_to_offsets(
            self._commonness.value[hashes >> (64 - _COUNTER_BITS)]
        )
        freq_bucket = np.minimum(
            freq_cumsum[self._size :] - freq_cumsum[: -self._size], 255
        ).view(np.uint64)
        fingerprints = np.zeros(len(hashes), np.uint64)
        fingerprints[: len(freq_bucket)] = (
            freq_bucket << 56 | ngram_hashes(hashes, self._size) >> 8
        )

        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < self._size))
        row, pos = expand_row_indices(words.counts[short_rows])
        first_word = words.bounds[short_rows][row]
        fingerprints[first_word] = 0
        np.add.at(
            fingerprints,
            first_word,
            mix64(hashes[first_word + pos] + pos.view(np.uint64) * GOLDEN_GAMMA),
        )

        row, pos = expand_row_indices(shingle_counts)
        shingles = _sort_rows(fingerprints[words.bounds[row] + pos], offsets)
        is_first = (pos == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def blocking_keys(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> pa.Array:
    """Return packed blocking keys per sorted set. Sets with at least ``percent`` Jaccard similarity share a key.

    The smaller set of a pair determines the key type (prefix or partition signature), so each set
    gets keys for every size from that of its smallest possible match up to its own.
    """
    sizes = np.diff(offsets)
    min_sizes = -(-sizes * percent // 100)
    partition_cutoff = (
        _LEAST_PARTED_SIZE if percent >= _LEAST_PARTED_PERCENT else len(shingles) + 1
    )
    # Prefix filter: a match lacks at most sizes - min_sizes of a set's shingles (Chaudhuri, Ganti and Kaushik, 2006).
    row_keys = [
        _row_prefixes(
            shingles,
            offsets,
            np.minimum(sizes - min_sizes + 1, sizes) * (min_sizes < partition_cutoff),
        )
    ]

    # Strict upper bound on the number of shingles in which similar sets differ, valid for either set's size.
    min_keys, max_keys = (
        size * (100 - percent) // percent + 1
        for size in (np.maximum(min_sizes, partition_cutoff), sizes)
    )
    n_coarse, n_fine = (
        _partition_count(n_keys) * (sizes >= partition_cutoff)
        for n_keys in (min_keys, max_keys)
    )
    for n_parts in (n_fine, n_coarse * (n_coarse < n_fine)):
        row_keys.append(
            _partition_signatures(
                shingles, offsets, n_parts, np.minimum(max_keys, 4 * n_parts // 5)
            )
        )
    row, keys = map(np.concatenate, zip(*row_keys))
    keys_by_row = keys[np.argsort(row, kind="stable")]
    return to_binary(
        keys_by_row,
        sizes_to_offsets(np.bincount(row, minlength=len(sizes))) * KEY_DTYPE.itemsize,
    )


def _partition_count(n_keys: np.ndarray) -> np.ndarray:
    """Return the smallest power of two that is at least ``5 / 4 * n_keys``."""
    return np.left_shift(1, np.frexp((5 * n_keys - 1) // 4)[1], dtype=np.int64)


def _partition_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_parts: np.ndarray, n_keys: np.ndarray
) -> RowValues:
    """Hash-partition each set into ``n_parts`` partitions and fingerprint the ``n_keys`` largest.

    Each differing shingle changes only one partition, so a similar set shares at least one signature (Arasu,
    Ganti and Kaushik, 2006). Unlike single shingles, whole partitions stay selective as the corpus grows.
    """
    row, pos = expand_row_indices(np.diff(offsets) * (n_parts > 0))
    values = shingles[offsets[row] + pos]
    part_offsets = sizes_to_offsets(n_parts)
    part_idx = part_offsets[row] + (values.view(np.int64) & (n_parts - 1)[row])
    part_row, part_pos = expand_row_indices(n_parts)
    hash_sums = (n_parts[part_row] + part_pos).view(np.uint64) * GOLDEN_GAMMA
    np.add.at(hash_sums, part_idx, values)
    size_sort_key = np.maximum(
        255 - np.bincount(part_idx, minlength=len(hash_sums)), 0
    ).view(np.uint64)
    return _row_prefixes(
        _sort_rows(size_sort_key << 56 | mix64(hash_sums) >> 8, part_offsets),
        part_offsets,
        n_keys,
    )


def _row_prefixes(
    values: np.ndarray, offsets: np.ndarray, prefix_lengths: np.ndarray
) -> RowValues:
    row, pos = expand_row_indices(prefix_lengths)
    return row, values[offsets[row] + pos]


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for start, end in pairwise(np.unique(offsets).tolist()):
        values[start:end].sort()
    return values


def _broadcast_word_log_counts(documents: DataFrame) -> Broadcast:
    """Broadcast log2 word counts over a fixed number of hash buckets. They are only used to order shingles."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        counters = np.zeros(2**_COUNTER_BITS, np.int64)
        for batch in batches:
            hashes = Words(batch.column(0), bytes.lower).hashes()
            np.add.at(counters, (hashes >> (64 - _COUNTER_BITS)).view(np.int64), 1)
        return counters, int(counters.any())

    counters, _ = sum_over_tasks(
        documents.select("text"), count_words, 2**_COUNTER_BITS, np.uint32
    )
    return documents.sparkSession.sparkContext.broadcast(
        np.log2(counters + 1).astype(np.uint8)
    )

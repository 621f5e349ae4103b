"""Generate candidate pairs for scoring from the Arrow batches that a Spark task receives in a text join."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 10_000
_CHUNK_BYTES = 2 * 1024 * 1024


class Side(NamedTuple):
    """One side of the join: its texts and their group IDs. Texts are only compared within a group."""

    texts: list[str]
    groups: np.ndarray

    def take(self, rows: np.ndarray) -> "Side":
        """Return the rows at the given indices, in that order."""
        return Side([self.texts[row] for row in rows.tolist()], self.groups[rows])


Batches = Iterator[pa.RecordBatch]
IndexPairs = Iterator[tuple[np.ndarray, np.ndarray]]
PairFinder = Callable[[Side, Side], IndexPairs]


class PairingSpec(NamedTuple):
    """Specifies how to generate candidate pairs from two tables that each have a text and a ``_group`` column."""

    find: PairFinder
    left_columns: list[str]
    right_columns: list[str]
    texts: tuple[str, str]

    def within_bundle(self) -> Callable[[Batches], Batches]:
        """Return an ``applyInArrow`` function that generates pairs within one bundle of the unioned tables."""

        def generate_pairs(batches: Batches) -> Batches:
            bundle = pa.concat_batches(list(batches))
            left_text = bundle[self.texts[0]]
            yield from self._pairs(
                bundle.filter(left_text.is_valid()), bundle.filter(left_text.is_null())
            )

        return generate_pairs

    def against(self, left: pa.Table) -> Callable[[Batches], Batches]:
        """Return a ``mapInArrow`` function for the right table, with the small left table captured in its closure."""
        left_batches = left.combine_chunks().to_batches()

        def generate_pairs(batches: Batches) -> Batches:
            for right in coalesce_batches(batches, _CHUNK_BYTES):
                for left_batch in left_batches:
                    yield from self._pairs(left_batch, right)

        return generate_pairs

    def _pairs(self, left: pa.RecordBatch, right: pa.RecordBatch) -> Batches:
        group_ids = (
            pa.concat_arrays([left["_group"], right["_group"]])
            .dictionary_encode()
            .indices.to_numpy()
        )
        left_groups, right_groups = np.split(group_ids, [len(left)])
        has_right = np.isin(left_groups, right_groups)
        has_left = np.isin(right_groups, left_groups)
        if not has_right.any():
            return
        left = left.select(self.left_columns).filter(has_right)
        right = right.select(self.right_columns).filter(has_left)
        index_pairs = self.find(
            Side(left[self.texts[0]].to_pylist(), left_groups[has_right]),
            Side(right[self.texts[1]].to_pylist(), right_groups[has_left]),
        )
        for i, j in rebatch_columns(index_pairs):
            yield pa.record_batch(
                left.take(i).columns + right.take(j).columns,
                self.left_columns + self.right_columns,
            )


def split_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices into consecutive chunks whose sizes sum to roughly ``target_size``."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1,
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count and number the repeats: [2, 1] gives [0, 0, 1], [0, 1, 0]."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def coalesce_batches(batches: Batches, size: int) -> Batches:
    """Concatenate consecutive batches until they reach ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_columns(
    chunks: Iterable[tuple[np.ndarray, ...]], rows: int | None = None
) -> Iterator[np.ndarray]:
    """Regroup chunks of equal-length columns into batches. The default batch size is efficient for NumPy and Arrow."""
    buffer, rows = None, rows or _BATCH_ROWS
    for columns in chunks:
        buffer = (
            np.stack(columns)
            if buffer is None
            else np.concatenate([buffer, columns], axis=1)
        )
        while buffer.shape[1] >= rows:
            batch, buffer = np.split(buffer, [rows], axis=1)
            yield batch
    if buffer is not None and buffer.size:
        yield buffer

"""Deterministic shuffling of a corpus into shards with balanced row counts.

Rows are numbered in id order, and the row numbers are mapped through a keyed permutation: a
Feistel network with cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
The position of any row, and the row at any position, can therefore be computed without reading the data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    to_json,
    xxhash64,
)

from shelfmark.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64
from shelfmark.llm.frames import unnest_columns, nest_columns
from shelfmark.plans.checkpoints import checkpoint

_ROUNDS = 6
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)``."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, backwards=False)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, backwards=True)

    def _walk(self, values: np.ndarray, backwards: bool) -> np.ndarray:
        """Cycle-walk: re-encrypt each value until it is below ``size`` (under four iterations on average)."""
        values = np.array(values, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encrypt(values[pending], backwards)
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encrypt(self, values: np.ndarray, backwards: bool) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        round_keys = mix64(
            np.arange(1, _ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed % 2**64)
        )
        left, right = values >> half_bits, values & mask
        for key in round_keys[::-1] if backwards else round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << half_bits) | left


def assign_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (zero-based, by ``doc_id``), ``shard`` and ``slot`` (contiguous from 0 per shard).

    The row at permuted position ``p`` gets shard ``p % n_shards`` and slot ``p // n_shards``, so shard
    row counts differ by at most one. The result depends only on the rows and the seed, not on input
    order or partitioning. Null ids sort first, rows with the same id are ordered by a content hash,
    and exact duplicates each get their own position. Texts, including nulls, pass through unchanged,
    and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # The input partition id is the final tiebreaker, so even exact duplicates are sorted across many tasks.
    sorted_df = checkpoint(
        nest_columns(documents, doc_id=col("doc_id"), origin=spark_partition_id())
        .withColumn("content", xxhash64(to_json("row", {"timeZone": "UTC"})))
        .orderBy("doc_id", "content", "origin")
        .select("row", monotonically_increasing_id().alias("tag"))
    )
    row_counts = dict(sorted_df.groupBy(shiftright("tag", _ROW_BITS)).count().collect())
    offsets = sizes_to_offsets(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )
    permutation = FeistelPermutation(int(offsets[-1]), seed)

    @arrow_udf("number long, position long")
    def compute_positions(monotonic_ids: pa.Array) -> pa.Array:
        partition_ids, local_idx = np.divmod(monotonic_ids.to_numpy(), 2**_ROW_BITS)
        row_numbers = offsets[partition_ids] + local_idx
        return pa.StructArray.from_arrays(
            [row_numbers, permutation.forward(row_numbers)], ["number", "position"]
        )

    assigned_df = sorted_df.withColumn("place", compute_positions("tag")).selectExpr(
        "row",
        "place.number AS row_number",
        f"int(place.position % {n_shards}) AS shard",
        f"place.position DIV {n_shards} AS slot",
    )
    return unnest_columns(assigned_df, "row_number", "shard", "slot")


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` as Parquet to ``path``, which must not already exist.

    Slot ``s`` is row ``s % rows_per_file`` of the single file in ``shard=<n>/block=<s // rows_per_file>``,
    so large shards are written in parallel by multiple tasks.
    """
    blocks_df = assigned_df.withColumn("block", expr(f"slot DIV {rows_per_file}"))
    sorted_df = blocks_df.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(path)

"""Group rows that share a key, where each row has hundreds of keys and nearly all keys are unique.

Keys are packed into bounded-size buckets and shuffled once. Hot keys, which would skew their
buckets, are detected up front and excluded from the shuffle.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shelfmark.llm.arrays import from_binary, mix64, to_binary
from shelfmark.llm.batches import flat_map, map_groups

KEY_DTYPE = np.dtype("<u8")

# Within a bucket, a key is identified by its hash truncated to this type.
_SHORT_KEY_DTYPE = np.dtype("<u4")
_TAG_DTYPE = np.dtype("<i8")
_SLICE_BYTES = 8 * 1024 * 1024
# A slice contributes to a key's hot-key count only if it contains the key at least this many times.
_MIN_REPEATS = 3
_MAX_HOT_KEYS = 500_000


def group_by_shared_keys(df: DataFrame, bucket_keys: int = 65_536) -> DataFrame:
    """Return distinct (``tag``, ``group``) pairs such that any two tags sharing a key also share a group.

    A key's group ID is one of its smallest tags, so the many keys shared by near-duplicates collapse
    into one group instead of one group per key. Unrelated tags may occasionally share a group too.

    Args:
        df: Rows with ``keys``, packed into one binary value, and a long ``tag``. Scanned multiple times.
        bucket_keys: Target number of keys per bucket. Each bucket is sorted as a unit.
    """
    df = df.select("keys", "tag")
    n_keys = (
        df.selectExpr(f"sum(length(keys)) DIV {KEY_DTYPE.itemsize}").first()[0] or 1
    )
    hot_keys = _find_hot_keys(df, least_count=bucket_keys // 16)
    hot_keys_bc = df.sparkSession.sparkContext.broadcast(hot_keys)
    partition_fn = partial(
        _partition_rare_keys, hot_keys_bc, math.ceil(n_keys / bucket_keys)
    )
    buckets_df = flat_map(
        df, partition_fn, "bucket long, keys binary, tags binary", _SLICE_BYTES
    )
    groups_df = map_groups(buckets_df, _group_bucket, "tag long, group long")
    if len(hot_keys):
        groups_df = groups_df.union(
            flat_map(
                df,
                partial(_group_hot_keys, hot_keys_bc),
                "tag long, group long",
                _SLICE_BYTES,
            )
        )
    return groups_df.distinct()


def _find_hot_keys(df: DataFrame, least_count: int) -> pa.Table:
    """Collect a size-capped table of the most frequent keys, each with its ``group``.

    Any key left out accounts for only a tiny fraction of all key occurrences.
    """
    return (
        flat_map(
            df, _count_repeated_keys, "key long, tag long, count long", _SLICE_BYTES
        )
        .groupBy("key")
        .agg(expr("min(tag) AS group"), expr("sum(count) AS count"))
        .where(f"count > {least_count}")
        .orderBy(desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
        .toArrow()
        .select(["key", "group"])
        .combine_chunks()
    )


def _count_repeated_keys(packed: pa.Array, row_tags: pa.Array) -> tuple:
    keys, tags = _unpack_keys(packed, row_tags)
    unique_keys, counts = np.unique(keys, return_counts=True)
    repeated_indices = np.flatnonzero(counts >= _MIN_REPEATS)
    positions = _find_positions(keys, pa.array(unique_keys[repeated_indices]))
    min_tags = np.full(len(repeated_indices), np.iinfo(_TAG_DTYPE).max)
    np.minimum.at(min_tags, positions[positions >= 0], tags[positions >= 0])
    return unique_keys[repeated_indices], min_tags, counts[repeated_indices]


def _group_hot_keys(common: Broadcast, packed: pa.Array, row_tags: pa.Array) -> tuple:
    keys, tags = _unpack_keys(packed, row_tags)
    positions = _find_positions(keys, common.value["key"])
    return (
        tags[positions >= 0],
        common.value["group"].to_numpy()[positions[positions >= 0]],
    )


def _partition_rare_keys(
    common: Broadcast, n_buckets: int, packed: pa.Array, row_tags: pa.Array
) -> tuple:
    keys, tags = _unpack_keys(packed, row_tags)
    rare_indices = np.flatnonzero(_find_positions(keys, common.value["key"]) < 0)
    hashes = mix64(keys[rare_indices].view(KEY_DTYPE))
    buckets = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = _find_run_offsets(buckets[order])
    return (
        buckets[order[offsets[:-1]]],
        to_binary(
            hashes.astype(_SHORT_KEY_DTYPE)[order], offsets * _SHORT_KEY_DTYPE.itemsize
        ),
        to_binary(tags[rare_indices[order]], offsets * _TAG_DTYPE.itemsize),
    )


def _group_bucket(_: pa.Array, packed_keys: pa.Array, packed_tags: pa.Array) -> tuple:
    keys = from_binary(packed_keys)[0].view(_SHORT_KEY_DTYPE)
    tags = from_binary(packed_tags)[0].view(_TAG_DTYPE)
    order = np.argsort(keys)
    tags = tags[order]
    offsets = _find_run_offsets(keys[order])
    min_tags = np.minimum.reduceat(tags, offsets[:-1])
    sizes = np.diff(offsets)
    is_shared = min_tags < np.maximum.reduceat(tags, offsets[:-1])
    return tags[np.repeat(is_shared, sizes)], np.repeat(
        min_tags[is_shared], sizes[is_shared]
    )


def _unpack_keys(packed: pa.Array, tags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every key as a signed integer, along with the tag of its row."""
    values, offsets = from_binary(packed)
    return values.view(np.int64), np.repeat(
        tags.to_numpy(), np.diff(offsets) // KEY_DTYPE.itemsize
    )


def _find_positions(
    keys: np.ndarray, lookup_keys: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each key in ``lookup_keys``, or -1 if it is absent."""
    return pc.index_in(pa.array(keys), lookup_keys).fill_null(-1).to_numpy()


def _find_run_offsets(values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)

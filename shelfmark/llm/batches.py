"""Helpers for running NumPy kernels over a DataFrame in Arrow batches of a few megabytes.

A kernel takes one Arrow array per input column and returns one array per output column.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.arrays import compress_shorts, decompress_shorts

Kernel = Callable[..., Sequence]

SLICE_BYTES = 1024 * 1024
_BYTES_PER_ROW = 64
_NUM_STRIPES = 256


def with_kernel_columns(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns to ``rows``. Only ``inputs`` are sent to Python; the first must be a text column."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield _to_record_batch(
                kernel(*batch.columns), arrow_schema
            ).to_struct_array()

    result = kernel_udf(struct(*inputs))
    return rows.withColumns({name: result[name] for name in result_type.names})


def flat_map(
    rows: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Map ``rows`` to any number of output rows with the given ``schema``. The first input column must be text."""
    return map_partitions(
        rows,
        lambda batches: (
            kernel(*b.columns) for b in slice_batches(batches, slice_bytes)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame, kernel: Kernel, schema: str, bundle_bytes: int = 0
) -> DataFrame:
    """Run ``kernel`` on batches of complete groups. The first column is the group key and must be a long.

    A batch exceeds ``bundle_bytes`` by at most one group, so callers must limit their group sizes.
    By default, each batch contains a single group.
    """

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            kernel(*batch.columns) for batch in _coalesce_batches(batches, bundle_bytes)
        )

    group_col = rows.columns[0]
    return map_partitions(
        rows.repartition(group_col).sortWithinPartitions(group_col),
        apply_kernel,
        schema,
    )


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields sequences of columns instead of record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def sum_over_tasks(
    rows: DataFrame,
    summarize: Callable[[Iterable[pa.RecordBatch]], tuple[np.ndarray, int]],
    size: int,
    dtype: type,
) -> tuple[np.ndarray, int]:
    """Return the weighted sum of one integer vector per task, and the total weight.

    The vectors are split into stripes and reduced in a shuffle, so the driver collects only the sum.
    Integer arithmetic makes the result independent of the reduction order.
    """

    def emit_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        vector, weight = summarize(slice_batches(batches))
        if weight:
            stripes = np.array_split(vector.astype(dtype), _NUM_STRIPES)
            yield range(_NUM_STRIPES), [stripe.tobytes() for stripe in stripes], [
                weight
            ] * _NUM_STRIPES

    def sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        sums, weights = defaultdict(int), defaultdict(int)
        for batch in batches:
            for stripe, values, weight in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                sums[stripe] += weight * np.frombuffer(values, dtype).astype(np.int64)
                weights[stripe] += weight
        yield list(sums), [values.tobytes() for values in sums.values()], list(
            weights.values()
        )

    schema = "stripe int, values binary, weight long"
    totals = sorted(
        map_partitions(
            map_partitions(rows, emit_stripes, schema).repartition("stripe"),
            sum_stripes,
            schema,
        ).collect()
    )
    if not totals:
        return np.zeros(size, np.int64), 0
    return (
        np.frombuffer(b"".join(row["values"] for row in totals), np.int64),
        totals[0].weight,
    )


def mean_over_tasks(
    rows: DataFrame,
    summarize: Callable[[Iterable[pa.RecordBatch]], tuple[np.ndarray, int]],
    size: int,
) -> np.ndarray:
    """Return the rounded weighted mean of one large int16 vector per task, shuffled as compressed stripes."""

    def stripe_size(stripe: int) -> int:
        return size // _NUM_STRIPES + (stripe < size % _NUM_STRIPES)

    def emit_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        vector, weight = summarize(slice_batches(batches))
        if weight:
            for stripe, values in enumerate(
                np.array_split(vector.ravel(), _NUM_STRIPES)
            ):
                yield [stripe], [compress_shorts(values)], [weight]

    def average_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        sums, weights = defaultdict(int), defaultdict(int)
        for batch in batches:
            for stripe, values, weight in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                sums[stripe] += weight * decompress_shorts(
                    values, stripe_size(stripe)
                ).astype(np.int64)
                weights[stripe] += weight
        yield list(sums), [
            compress_shorts(np.rint(values / weights[stripe]))
            for stripe, values in sums.items()
        ]

    stripes = map_partitions(
        rows, emit_stripes, "stripe int, values binary, weight long"
    ).repartition("stripe")
    means = sorted(
        map_partitions(stripes, average_stripes, "stripe int, values binary").collect()
    )
    if not means:
        return np.zeros(size, np.int16)
    return np.concatenate(
        [decompress_shorts(values, stripe_size(stripe)) for stripe, values in means]
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that lazily builds an object once per Python worker and reuses it across tasks.

    The object is cached in the worker's copy of a broadcast variable and is released with it.
    """
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["recipe"])()
        return cache.value["built"]

    return get_or_create


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the first column of each slice exceeds ``max_bytes`` by at most one value."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy().astype(np.int64)
            + _BYTES_PER_ROW
        )
        for start, end in find_key_runs(
            (np.cumsum(row_sizes) - row_sizes) // max_bytes
        ):
            yield batch.slice(start, end - start)


def find_key_runs(keys: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and end index of each run of consecutive equal keys."""
    return pairwise(
        [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if len(keys)
        else []
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, size, last_key = [], 0, None
    for batch in batches:
        group_keys = batch.column(0).to_numpy()
        for start, end in find_key_runs(group_keys):
            if size > target_bytes and group_keys[start] != last_key:
                yield pa.concat_batches(buffer)
                buffer, size = [], 0
            buffer.append(batch.slice(start, end - start))
            size = size + buffer[-1].nbytes
            last_key = group_keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)

"""Helpers for task parallelism and concurrent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def task_count(spark: SparkSession) -> int:
    """Return the partition count for work Spark cannot estimate: the configured shuffle partitions, or one per core."""
    return int(
        spark.conf.get(PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def run_concurrently[A, B](
    spark: SparkSession, first: Callable[[], A], second: Callable[[], B]
) -> tuple[A, B]:
    """Run two callables concurrently, so that each can use the cores that the other leaves idle.

    Both belong to the caller's job group, and are cancelled with it.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(second))
        return first(), future.result()

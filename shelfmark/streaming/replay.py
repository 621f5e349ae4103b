"""Backfill a streaming job by replaying stored data, one delivery at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.checkpoints import scratch_path
from shelfmark.plans.concurrency import task_count
from shelfmark.sources import filesystem
from shelfmark.sources.catalog_dump import stream_catalog_dumps
from shelfmark.sources.line_archive import (
    restore_files,
    restored_file_digest,
    with_archived_names,
)
from shelfmark.streaming.job import StreamJob

DELIVERIES = 3


class Replay:
    """Partitions of files staged in a scratch folder, and the ``stream`` that reads them once delivered."""

    def __init__(self, stream: DataFrame, staging_dir: str, input_dir: str):
        self.stream, self._inbox = stream, input_dir
        self._parcels = filesystem.find(stream.sparkSession, staging_dir, "*=*")

    @classmethod
    def of_table(cls, df: DataFrame, arrival_order: str) -> "Replay":
        """Replay a table, range-partitioned on the numeric ``arrival_order`` into deliveries of similar size."""
        spark = df.sparkSession
        staging_dir, input_dir = _new_replay_folders(spark)
        delivery_sql = _delivery_number_sql(df, arrival_order)
        df.selectExpr("*", f"{delivery_sql} AS parcel").write.partitionBy(
            "parcel"
        ).parquet(staging_dir)
        stream = spark.readStream.schema(df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        return cls(stream, staging_dir, input_dir)

    @classmethod
    def of_dump_archive(cls, archive: DataFrame) -> "Replay":
        """Replay the files of an archived catalog dump, never splitting a file across deliveries."""
        spark = archive.sparkSession
        staging_dir, input_dir = _new_replay_folders(spark)
        # Range-partition the files evenly by name hash, so the partition count stays small however many files there are.
        order_sql = "hash(file_name)"
        delivery_sql = _delivery_number_sql(
            archive.select("file_name").distinct(), order_sql
        )
        for delivery in range(DELIVERIES):
            restore_files(
                archive.where(f"{delivery_sql} = {delivery}"),
                f"{staging_dir}/parcel={delivery}",
            )
        dump_stream = stream_catalog_dumps(spark, input_dir, restored_file_digest())
        return cls(with_archived_names(dump_stream, archive), staging_dir, input_dir)

    def deliver(self, delivery: int) -> None:
        """Move one delivery into the stream's input folder. Deliveries are 0-based and may come in any order."""
        for partition_dir in self._parcels[delivery::DELIVERIES]:
            filesystem.move(
                self.stream.sparkSession,
                partition_dir,
                f"{self._inbox}/{partition_dir.rpartition('/')[2]}",
            )


def backfill(job: StreamJob, replays: Sequence[Replay]) -> DataFrame:
    """Run ``job`` over every delivery and return its table.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    n_partitions = task_count(job.source.sparkSession)
    for delivery in range(DELIVERIES):
        for replay in replays:
            replay.deliver(delivery)
        job.catch_up(state_partitions=n_partitions)
    return job.table.read()


def _delivery_number_sql(df: DataFrame, order_sql: str) -> str:
    """Build SQL that assigns each row a delivery number by approximate quantiles of the numeric ``order_sql``."""
    probabilities = [i / DELIVERIES for i in range(1, DELIVERIES)]
    boundaries = df.selectExpr(f"{order_sql} AS place").approxQuantile(
        "place", probabilities, 0.01
    )
    return (
        " + ".join(f"int({order_sql} > {boundary}D)" for boundary in boundaries) or "0"
    )


def _new_replay_folders(spark: SparkSession) -> tuple[str, str]:
    folder = scratch_path(spark, "replay")
    filesystem.make_folder(spark, f"{folder}/inbox")
    return f"{folder}/waiting", f"{folder}/inbox"

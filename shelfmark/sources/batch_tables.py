"""Parquet tables written in numbered batches with exactly-once semantics.

Each write attempt goes to a new folder and finishes by creating a commit marker there. Readers use
only committed folders, so a job that is interrupted at any point can safely be rerun, and nothing
is ever overwritten, renamed or deleted.
"""

import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelfmark.plans.ranking import first_per_group
from shelfmark.sources import filesystem

_COMMIT_MARKER = "_FINISHED"


class BatchTable:
    """An append-only table under ``path``; ``schema`` is a DDL string."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def has_batch(self, batch_id: int) -> bool:
        """Return True if the batch is committed."""
        return self.folder_of(batch_id) is not None

    def folder_of(self, batch_id: int) -> str | None:
        """Return the batch's folder, or None if it is not committed. Does not list other batches."""
        markers = filesystem.find(
            self._spark, f"{self._path}/batch={batch_id}", f"*/{_COMMIT_MARKER}"
        )
        return markers[-1].removesuffix(f"/{_COMMIT_MARKER}") if markers else None

    def finished(self) -> dict[int, str]:
        """Return the folder of each committed batch, keyed by batch ID."""
        markers = filesystem.find(
            self._spark, self._path, f"batch=*/*/{_COMMIT_MARKER}"
        )
        matches = (
            re.fullmatch(rf"(.*/batch=(\d+)/[^/]+)/{_COMMIT_MARKER}", marker)
            for marker in markers
        )
        return {int(match[2]): match[1] for match in matches}

    def append(
        self, batch_id: int, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write and commit ``df`` as a batch. Does nothing if the batch is already committed."""
        if not self.has_batch(batch_id):
            attempt_path = f"{self._path}/batch={batch_id}/attempt={uuid.uuid4().hex}"
            df.write.parquet(attempt_path, partitionBy=partition_by)
            filesystem.touch(self._spark, f"{attempt_path}/{_COMMIT_MARKER}")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_folders(self.finished().values()).drop("batch")

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read a subset of the folders returned by :meth:`finished`, including the ``batch`` column."""
        reader = self._spark.read.schema(
            f"{self._schema}, batch bigint, attempt string"
        )
        if folders:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*map(filesystem.literal, folders)).drop("attempt")


class KeyedTable:
    """A merge-on-read table with one row per key, in which each batch stores only the changed rows.

    Every ``snapshot_every``-th batch stores a full snapshot instead, which bounds the cost of a
    read. Batches before the latest snapshot are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self._log = BatchTable(spark, path, f"{schema}, deleted boolean")
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def has_batch(self, batch_id: int) -> bool:
        """Return True if the batch is committed."""
        return self._log.has_batch(batch_id)

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self._log.finished(), default=-1) + 1

    def merge(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. Does nothing if the batch is already committed.

        If ``df`` has a ``deleted`` column, rows where it is true are tombstones that delete their key.
        """
        if "deleted" not in df.columns:
            df = df.selectExpr("*", "false AS deleted")
        if batch_id and batch_id % self._snapshot_every == 0:
            df = self._overlay(self.read(), df).selectExpr("*", "false AS deleted")
        self._log.append(batch_id, df)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        folders = self._log.finished()
        snapshot_ids = [
            batch_id for batch_id in folders if batch_id % self._snapshot_every == 0
        ]
        base_id = max(snapshot_ids, default=min(folders, default=0))
        base_df = self._log.read_folders([folders[base_id]] if folders else [])
        current_df = base_df.where("NOT deleted").drop("batch", "deleted")
        delta_folders = [
            folder for batch_id, folder in folders.items() if batch_id > base_id
        ]
        if not delta_folders:
            return current_df
        changes_df = first_per_group(
            self._log.read_folders(delta_folders), self._keys, [desc("batch")]
        )
        return self._overlay(current_df, changes_df)

    def _overlay(self, current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.where("NOT deleted").selectExpr(*current_df.columns)
        return upserts_df.unionByName(current_df.join(changes_df, self._keys, "anti"))


class PartitionedLog:
    """A log of streaming state, partitioned by the integer ``part`` so a batch reads only the partitions it needs.

    Batch IDs are consecutive from 0. With a ``fan_in`` of 8, every 8th batch compacts the last 8,
    every 64th the last 64, and so on. A read therefore opens a logarithmic number of batches, whose
    IDs it can compute, and the others may be expired.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fan_in: int = 8):
        self._batches = BatchTable(spark, path, f"{schema}, part bigint")
        self._fan_in = fan_in

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as a batch. Does nothing if the batch is already committed."""
        compacted_df = self._between(self._first_held(batch_id), batch_id).unionByName(
            df
        )
        self._batches.append(
            batch_id, compacted_df.hint("rebalance", "part"), partition_by="part"
        )

    def before(self, batch_id: int, partitions: Collection[int]) -> DataFrame:
        """Read the given ``partitions`` of all batches before ``batch_id``."""
        return self._between(0, batch_id).where(col("part").isin(list(partitions)))

    def _first_held(self, batch_id: int) -> int:
        """Return the ID of the earliest batch compacted into ``batch_id``."""
        n_batches = 1
        while (batch_id + 1) % (n_batches * self._fan_in) == 0:
            n_batches *= self._fan_in
        return batch_id + 1 - n_batches

    def _between(self, start: int, end: int) -> DataFrame:
        folders = []
        while end > start:
            if (folder := self._batches.folder_of(end - 1)) is None:
                raise FileNotFoundError(f"batch {end - 1} of a stream's log is missing")
            folders.append(folder)
            end = self._first_held(end - 1)
        return self._batches.read_folders(folders).drop("batch")

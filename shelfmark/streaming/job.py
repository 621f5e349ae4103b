"""A streaming source paired with the sink table that it writes to."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.plans.concurrency import PARTITIONS_SETTING
from shelfmark.sources.batch_tables import BatchTable, KeyedTable

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A ``foreachBatch`` streaming job that checkpoints under ``folder``.

    Spark retries an interrupted batch and the table skips committed ones, which gives exactly-once semantics.

    Attributes:
        source: The streaming DataFrame.
        handle: Writes one micro-batch to ``table``, given its DataFrame and batch ID.
    """

    source: DataFrame
    handle: Callable[[DataFrame, int], None]
    table: BatchTable | KeyedTable
    folder: str

    def start(
        self, interval: str = "1 minute", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query in the background, triggering a micro-batch every ``interval``.

        Args:
            state_partitions: Defaults to the session's number of shuffle partitions. Spark fixes this
                permanently on a stream's first run, and commits one file per partition in every batch.
        """
        return self._start(state_partitions, processingTime=interval)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all input since the last run, then stop. See :meth:`start` for ``state_partitions``."""
        self._start(state_partitions, availableNow=True).awaitTermination()

    def _start(
        self, state_partitions: int | None, **trigger: str | bool
    ) -> StreamingQuery:
        writer = self.source.writeStream.outputMode("update").foreachBatch(
            self._handle_once
        )
        with _START_LOCK, _shuffle_partitions(
            self.source.sparkSession, state_partitions
        ):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def _handle_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Consume the batch anyway: a stateful query commits state only for rows that are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.handle(batch_df, batch_id)


@contextmanager
def _shuffle_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set shuffle partitions. A query copies the session config at startup and has no option for this."""
    previous_value = spark.conf.get(PARTITIONS_SETTING, None)
    if partitions is None or str(partitions) == previous_value:
        yield
        return
    spark.conf.set(PARTITIONS_SETTING, partitions)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(PARTITIONS_SETTING)
        else:
            spark.conf.set(PARTITIONS_SETTING, previous_value)

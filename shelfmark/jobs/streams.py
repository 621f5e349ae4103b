"""Backfill the streaming jobs from the stored tables and return their output tables.

Each job runs once per delivery and resumes from its checkpoint, as it would on a schedule.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.common import load_catalog_index, resolve_output_path
from shelfmark.sources.tables import read_table
from shelfmark.streaming.catalog import (
    alert_on_new_matches,
    ingest_dumps,
    summarize_files,
    track_volume_keys,
)
from shelfmark.streaming.fulfilment import notify_requesters
from shelfmark.streaming.replay import Replay, backfill
from shelfmark.streaming.requests import (
    answer_requests,
    monitor_match_rate,
    aggregate_demand,
)


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming dump file exactly once and return a per-file summary."""
    output = resolve_output_path(spark, output)
    dumps = Replay.of_dump_archive(read_table(spark, data_dir, "catalog_lines"))
    return summarize_files(backfill(ingest_dumps(dumps.stream, output), [dumps]))


def stream_request_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match incoming requests against the static catalog."""
    output = resolve_output_path(spark, output)
    requests = _build_request_replay(spark, data_dir)
    catalog = load_catalog_index(spark, data_dir, ["title", "author"])
    return backfill(answer_requests(requests.stream, catalog, output), [requests])


def stream_request_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running aggregate of the distinct works requested."""
    output = resolve_output_path(spark, output)
    requests = _build_request_replay(spark, data_dir)
    return backfill(aggregate_demand(requests.stream, output), [requests])


def stream_daily_match_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the daily match rate of incoming requests against the catalog."""
    output = resolve_output_path(spark, output)
    requests = _build_request_replay(spark, data_dir)
    return backfill(
        monitor_match_rate(
            requests.stream, load_catalog_index(spark, data_dir), output
        ),
        [requests],
    )


def stream_reading_list_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a catalog update produces a new match for a reading-list entry."""
    output = resolve_output_path(spark, output)
    updates = _build_update_replay(spark, data_dir)
    entries = read_table(spark, data_dir, "reading_list")
    catalog = load_catalog_index(spark, data_dir)
    return backfill(
        alert_on_new_matches(updates.stream, entries, catalog, output), [updates]
    )


def stream_volume_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest match keys and access flag for each updated volume."""
    output = resolve_output_path(spark, output)
    updates = _build_update_replay(spark, data_dir)
    return backfill(track_volume_keys(updates.stream, output), [updates])


def stream_request_fulfilment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Notify users of open-access volumes that arrive within 30 days of their request."""
    output = resolve_output_path(spark, output)
    requests = _build_request_replay(spark, data_dir)
    updates = _build_update_replay(spark, data_dir)
    return backfill(
        notify_requesters(requests.stream, updates.stream, output), [requests, updates]
    )


def _build_request_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.of_table(read_table(spark, data_dir, "requests"), "request_id")


def _build_update_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.of_table(read_table(spark, data_dir, "catalog_updates"), "update_id")

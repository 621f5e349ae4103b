"""Join the stream of requests to the stream of catalog updates.

Spark's built-in stream-stream join requires equal join keys and a watermark, which drops late rows.
This is a similarity join with unbounded lateness, so the keys of both streams go to a time-partitioned
log, and each batch is matched against the other stream's partitions within the maximum wait.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from shelfmark.functions.fields import is_open
from shelfmark.operators.linkage import (
    CatalogIndex,
    PreparedRequests,
    add_catalog_keys,
    add_request_keys,
    link,
)
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.concurrency import run_concurrently
from shelfmark.plans.joins import skew_join
from shelfmark.rules import DEFAULT_RULES, MatchRules
from shelfmark.sources.batch_tables import BatchTable, PartitionedLog
from shelfmark.streaming.job import StreamJob

_EVENT_SCHEMA = (
    "is_request boolean, id bigint, micros bigint, wanted_title string, name_keys array<string>, "
    "volume_id string, title_key string, author_key string"
)
_NOTIFICATION_SCHEMA = (
    "request_id bigint, update_id bigint, volume_id string, wait_seconds bigint"
)
_VOLUME_KEYS = ("volume_id", "title_key", "author_key")
_PERIOD_MICROS = timedelta(days=7) // timedelta(microseconds=1)


def notify_requesters(
    requests: DataFrame,
    updates: DataFrame,
    folder: str,
    max_wait: timedelta = timedelta(days=30),
    rules: MatchRules = DEFAULT_RULES,
) -> StreamJob:
    """Append one notification per request and matching open-access update that follows it within ``max_wait``."""
    max_wait_micros = max_wait // timedelta(microseconds=1)
    max_offset = -(-max_wait_micros // _PERIOD_MICROS)
    event_log = PartitionedLog(requests.sparkSession, f"{folder}/events", _EVENT_SCHEMA)
    notifications = BatchTable(
        requests.sparkSession, f"{folder}/notices", _NOTIFICATION_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        partitions = batch_df.select("is_request", "part").distinct().collect()
        request_parts = {row.part for row in partitions if row.is_request}
        update_parts = {row.part for row in partitions if not row.is_request}

        # A redelivered update keeps its event time, so deduplication only needs to check the same partition.
        new_events = checkpoint(
            batch_df.join(
                event_log.before(batch_id, request_parts | update_parts),
                ["is_request", "id"],
                "anti",
            )
        )
        event_log.append(batch_id, new_events)
        new_requests = new_events.where("is_request")
        new_updates = new_events.where("NOT is_request")
        old_requests = event_log.before(
            batch_id,
            {
                part - offset
                for part in update_parts
                for offset in range(max_offset + 1)
            },
        )
        old_updates = event_log.before(
            batch_id,
            {
                part + offset
                for part in request_parts
                for offset in range(max_offset + 1)
            },
        )
        # Each pair is emitted exactly once, in the batch where the second of its two rows arrives.
        new_request_matches, old_request_matches = run_concurrently(
            requests.sparkSession,
            lambda: _join_within_wait(
                new_requests,
                new_updates.unionByName(old_updates.where("NOT is_request")),
                max_wait_micros,
                rules,
            ),
            lambda: (
                _join_within_wait(
                    old_requests.where("is_request"),
                    new_updates,
                    max_wait_micros,
                    rules,
                )
                if batch_id
                else None
            ),
        )
        notifications.append(
            batch_id,
            (
                new_request_matches.union(old_request_matches)
                if batch_id
                else new_request_matches
            ),
        )

    return StreamJob(
        _union_events(requests, updates), process_batch, notifications, folder
    )


def _union_events(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the match keys of requests and open-access updates into one stream. Keys are normalized only here."""
    request_events = add_request_keys(
        requests, ["request_id", "submitted_at"]
    ).selectExpr(
        "true AS is_request",
        "request_id AS id",
        "unix_micros(submitted_at) AS micros",
        "wanted_title",
        "name_keys",
    )
    update_events = add_catalog_keys(
        updates.where(is_open("access")), ["update_id", "changed_at", "volume_id"]
    ).selectExpr(
        "false AS is_request",
        "update_id AS id",
        "unix_micros(changed_at) AS micros",
        *_VOLUME_KEYS,
    )
    events = request_events.unionByName(update_events, allowMissingColumns=True)
    return events.selectExpr(
        "*", f"(micros - pmod(micros, {_PERIOD_MICROS})) div {_PERIOD_MICROS} AS part"
    )


def _join_within_wait(
    requests: DataFrame, updates: DataFrame, max_wait_micros: int, rules: MatchRules
) -> DataFrame:
    """Range-join requests to matching updates. Time bins span the maximum wait, so only neighbouring bins are joined."""
    bin_sql = f"micros div {max_wait_micros + 1}"
    keyed_requests = requests.selectExpr(
        "id AS request_id",
        "micros AS asked",
        f"{bin_sql} AS span",
        "wanted_title",
        "name_keys",
    )
    keyed_updates = updates.select("id", "micros", *_VOLUME_KEYS)
    linkage = link(
        PreparedRequests.of_keyed_rows(keyed_requests),
        CatalogIndex.of_keyed_rows(keyed_updates),
        rules,
    )
    hits = linkage.hits().selectExpr(
        "*", f"explode(array({bin_sql}, {bin_sql} - 1)) AS span"
    )
    return (
        skew_join(hits, linkage.requests, ["search_id", "span"])
        .where(f"micros - asked BETWEEN 0 AND {max_wait_micros}")
        .selectExpr(
            "request_id",
            "id AS update_id",
            "volume_id",
            "(micros - asked) div 1000000 AS wait_seconds",
        )
    )

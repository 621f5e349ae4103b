"""Test that tables and streams never lose or duplicate rows after failures, replays or out-of-order input."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.jobs import lookups, streams, upkeep
from shelfmark.jobs.common import load_request_linkage
from shelfmark.maintenance.catalog_store import CatalogStore
from shelfmark.maintenance.match_store import MatchStore
from shelfmark.maintenance.resumable import ResumableLookup
from shelfmark.plans.checkpoints import CHECKPOINT_SETTING, scratch_path
from shelfmark.plans.literals import small_table
from shelfmark.rules import FUZZY_RULES
from shelfmark.sources import filesystem
from shelfmark.sources.batch_tables import BatchTable, KeyedTable, PartitionedLog
from shelfmark.sources.tables import read_table, read_tables
from shelfmark.streaming.fulfilment import notify_requesters
from shelfmark.streaming.replay import DELIVERIES, Replay
from shelfmark.streaming.requests import aggregate_demand
from tests.compare import assert_same_rows


def run_with_injected_failure(job, monkeypatch, table_name, after_commit):
    """Run ``job`` and inject a failure just before or just after it commits a batch to the given table."""
    original_touch = filesystem.touch

    def failing_touch(spark, path):
        if after_commit or table_name not in path:
            original_touch(spark, path)
        if table_name in path:
            raise OSError("the test cut the power")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "touch", failing_touch)
        job.catch_up()


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "odd [name] 100%"), "id bigint")
    assert table.read().isEmpty()
    table.append(0, spark.range(2))
    table.append(0, spark.range(5))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"], snapshot_every=3
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b"}, {2: "c", 3: "d"}, {2: None}, {1: None, 4: "e"}, {2: "f"}]
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.merge(
            batch_id, small_table(spark, rows, "key int, value string, deleted boolean")
        )
        expected.update(changes)
        assert_same_rows(table.read(), [row for row in expected.items() if row[1]])


def test_partitioned_log_reads_compacted_batches_and_prunes_partitions(spark, tmp_path):
    log = PartitionedLog(spark, str(tmp_path), "id bigint", fan_in=3)
    for batch_id in range(13):
        log.append(
            batch_id,
            spark.range(4 * batch_id, 4 * batch_id + 4).selectExpr(
                "id", "id % 4 AS part"
            ),
        )
    for batch_id, expected_file_count in (
        (0, 0),
        (2, 2),
        (3, 1),
        (8, 4),
        (9, 1),
        (13, 3),
    ):
        rows = (
            log.before(batch_id, [1])
            .selectExpr("id", "input_file_name() AS file")
            .collect()
        )
        assert sorted(row.id for row in rows) == list(range(1, 4 * batch_id, 4))
        assert len({row.file for row in rows}) == expected_file_count


def test_catalog_upsert_is_idempotent_and_order_independent(spark, sample, tmp_path):
    catalog, updates = read_tables(
        spark, sample.folder, "catalog_volumes", "catalog_updates"
    )
    store = CatalogStore(spark, str(tmp_path))
    store.load(catalog)
    for predicate in ("update_id >= 40", "update_id < 60", "update_id % 2 = 0"):
        store.apply(updates.where(predicate))
    assert_same_rows(store.read(), sample.catalog_upsert())


def test_match_refresh_stores_retained_and_new_matches(spark, sample, tmp_path):
    upkeep.match_refresh(spark, sample.folder, str(tmp_path / "store"))
    expected = [row[:2] for row in sample.match_refresh() if row[2] != "lost"]
    assert_same_rows(MatchStore(spark, str(tmp_path / "store")).read(), expected)


def test_match_refresh_handles_late_and_duplicate_updates(spark, sample, tmp_path):
    linkage = load_request_linkage(spark, sample.folder)
    updates = read_table(spark, sample.folder, "catalog_updates")
    store = MatchStore(spark, str(tmp_path))
    store.load(linkage.pairs())
    for predicate in (
        "changed_at >= '2024-02-15'",
        "changed_at < '2024-02-15'",
        "update_id % 2 = 0",
    ):
        store.refresh(linkage.requests, updates.where(predicate))
    assert_same_rows(
        store.read(), [row[:2] for row in sample.match_refresh() if row[2] != "lost"]
    )


def test_resuming_lookup_with_different_rules_raises(spark, sample, tmp_path):
    tables = read_tables(spark, sample.folder, "requests", "catalog_volumes")
    ResumableLookup(spark, str(tmp_path), portions=2).run(*tables, stop_after=1)
    with pytest.raises(ValueError, match="begun under"):
        ResumableLookup(spark, str(tmp_path), portions=2, rules=FUZZY_RULES).run(
            *tables
        )


def test_resumed_lookup_skips_committed_batches_and_retries_partial_write(
    spark, sample, tmp_path
):
    tables = read_tables(spark, sample.folder, "requests", "catalog_volumes")
    ResumableLookup(spark, str(tmp_path), portions=2).run(*tables, stop_after=1)
    uncommitted_dir = tmp_path / "answers_in_2" / "batch=1" / "attempt=interrupted"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("made-up debris of a stopped run")

    resumed = ResumableLookup(spark, str(tmp_path), portions=2)
    assert resumed.pending() == [1]
    resumed.run(*tables)
    paths_before_rerun = set(tmp_path.rglob("*"))
    resumed.run(*tables)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    first_batch_tables = sorted(
        attempt.parts[-3] for attempt in tmp_path.glob("*/batch=0/attempt=*")
    )
    assert first_batch_tables == ["answers_in_2", "catalog_keys", "settings"]
    assert_same_rows(resumed.read(), sample.catalog_lookup_resumable())


def test_stateful_stream_recovers_from_failures_before_and_after_commit(
    spark, sample, tmp_path, monkeypatch
):
    requests = Replay.of_table(
        read_table(spark, sample.folder, "requests"), "request_id"
    )
    job = aggregate_demand(requests.stream, str(tmp_path))
    for delivery in reversed(range(DELIVERIES)):
        requests.deliver(delivery)
        if delivery:
            run_with_injected_failure(
                job, monkeypatch, "/register/", after_commit=delivery == 1
            )
        job.catch_up()
    assert_same_rows(job.table.read(), sample.stream_request_demand())


def test_notifications_are_independent_of_stream_arrival_order(
    spark, sample, tmp_path, monkeypatch
):
    requests = Replay.of_table(
        read_table(spark, sample.folder, "requests"), "request_id"
    )
    updates, duplicates = (
        Replay.of_table(
            read_table(spark, sample.folder, "catalog_updates"), "update_id"
        )
        for _ in "ab"
    )
    job = notify_requesters(
        requests.stream, updates.stream.union(duplicates.stream), str(tmp_path)
    )
    requests.deliver(0)
    updates.deliver(2)
    run_with_injected_failure(job, monkeypatch, "/notices/", after_commit=False)
    for replay, delivery in (
        (requests, 1),
        (requests, 2),
        (updates, 0),
        (updates, 1),
        (duplicates, 2),
    ):
        replay.deliver(delivery)
    job.catch_up()
    assert_same_rows(job.table.read(), sample.stream_request_fulfilment())


@pytest.mark.parametrize(
    "job", ["stream_request_fulfilment", "stream_reading_list_alerts"]
)
def test_late_rows_are_preserved_across_batches_and_compactions(
    spark, sample, monkeypatch, job
):
    monkeypatch.setattr("shelfmark.streaming.replay.DELIVERIES", 7)
    for module in ("fulfilment", "catalog"):
        monkeypatch.setattr(
            f"shelfmark.streaming.{module}.PartitionedLog",
            partial(PartitionedLog, fan_in=2),
        )
    assert_same_rows(
        getattr(streams, job)(spark, sample.folder), getattr(sample, job)()
    )


def test_long_running_stream_uses_configured_state_partitions(spark, sample, tmp_path):
    requests = Replay.of_table(
        read_table(spark, sample.folder, "requests"), "request_id"
    )
    job = aggregate_demand(requests.stream, str(tmp_path))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    query = job.start("100 milliseconds", state_partitions=2)
    try:
        for delivery in range(DELIVERIES):
            requests.deliver(delivery)
            query.processAllAvailable()
        # The previous call may have returned on a trigger that listed the directory just before the files arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.table.read(), sample.stream_request_demand())
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_salted_lookup_recovers_from_loss_of_shuffle_and_cached_data(
    spark_without_broadcasts, sample
):
    pairs_df = lookups.match_pairs(spark_without_broadcasts, sample.folder)
    pairs_df.collect()
    jsc = spark_without_broadcasts.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    assert jsc.getPersistentRDDs().isEmpty()
    assert_same_rows(pairs_df, sample.match_pairs())


def test_cluster_requires_shared_checkpoint_directory():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert scratch_path(configured_session, "x").startswith("hdfs:///shared/x-")
    assert checkpoint_dirs == ["hdfs:///shared/"]

"""Streaming jobs for dump files and the catalog update feed, which may contain duplicate and out-of-order rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.fields import is_open
from shelfmark.operators.linkage import (
    INDEX_ENTRY_COLUMNS,
    CatalogIndex,
    index_catalog,
    add_catalog_keys,
    link,
    prepare_requests,
)
from shelfmark.plans.checkpoints import checkpoint, stage
from shelfmark.plans.joins import skew_join
from shelfmark.rules import DEFAULT_RULES, MatchRules
from shelfmark.sources.batch_tables import BatchTable, KeyedTable, PartitionedLog
from shelfmark.streaming.job import StreamJob

_SEEN_UPDATE_BUCKETS = 32


def ingest_dumps(dump_stream: DataFrame, folder: str) -> StreamJob:
    """Append the typed rows of each incoming dump file to one table."""
    volumes = BatchTable(
        dump_stream.sparkSession,
        f"{folder}/volumes",
        dump_stream.schema.toNullable().toDDL(),
    )
    return StreamJob(
        dump_stream,
        lambda batch_df, batch_id: volumes.append(batch_id, batch_df),
        volumes,
        folder,
    )


def summarize_files(volumes: DataFrame) -> DataFrame:
    """Compute summary statistics for each ingested file."""
    return volumes.groupBy("file_name").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT volume_id) AS n_volumes"),
        expr("count_if(access) AS n_open"),
        expr("count_if(author IS NULL) AS n_no_author"),
        expr("max(rights_timestamp) AS latest_rights"),
    )


def track_volume_keys(updates: DataFrame, folder: str) -> StreamJob:
    """Upsert the match keys and access flag from each volume's latest update."""
    schema = (
        "volume_id string, update_id bigint, changed_at timestamp, title_key string, author_key string, "
        "is_open boolean"
    )
    volumes = KeyedTable(
        updates.sparkSession, f"{folder}/volume_keys", schema, ["volume_id"]
    )
    latest_updates = (
        add_catalog_keys(updates, ["volume_id", "update_id", "changed_at", "access"])
        .withColumn("is_open", is_open("access"))
        .groupBy("volume_id")
        .agg(
            expr(
                "max(struct(changed_at, update_id, title_key, author_key, is_open)) AS latest"
            )
        )
        .selectExpr("volume_id", "latest.*")
    )
    return StreamJob(
        latest_updates,
        lambda batch_df, batch_id: volumes.merge(batch_id, batch_df),
        volumes,
        folder,
    )


def alert_on_new_matches(
    updates: DataFrame,
    reading_list: DataFrame,
    catalog: CatalogIndex,
    folder: str,
    rules: MatchRules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain one alert per (entry, volume) pair that matches in an update but not in ``catalog``.

    Only matching updates are kept as state, to deduplicate them if they are redelivered. The state
    is bucketed by volume, and each batch reads only the buckets of its own matches.
    """
    spark = updates.sparkSession
    pair_keys = ["entry_id", "volume_id"]
    pair_schema = "entry_id bigint, volume_id string"
    match_log = PartitionedLog(
        spark,
        f"{folder}/sightings",
        f"{pair_schema}, update_id bigint, changed_at timestamp",
    )
    alerts = KeyedTable(
        spark,
        f"{folder}/alerts",
        f"{pair_schema}, first_changed_at timestamp, n_updates bigint",
        pair_keys,
    )
    entries = prepare_requests(reading_list, ["entry_id"])
    known_pairs = checkpoint(link(entries, catalog, rules).pairs("entry_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_cols = ("volume_id", "update_id", "changed_at")
        linkage = link(entries, index_catalog(batch_df, update_cols), rules)
        matches = linkage.per_match(
            linkage.matched_holdings()
            .selectExpr(*INDEX_ENTRY_COLUMNS, *update_cols)
            .distinct()
        )
        bucket_sql = f"pmod(xxhash64(volume_id), {_SEEN_UPDATE_BUCKETS}) AS part"
        new_matches = stage(
            matches.selectExpr("entry_id", *update_cols, bucket_sql).join(
                known_pairs, pair_keys, "anti"
            )
        )
        match_log.append(batch_id, new_matches.frame)
        history = match_log.before(
            batch_id,
            [row.part for row in new_matches.frame.select("part").distinct().collect()],
        )
        affected_matches = skew_join(
            history, new_matches, pair_keys, "semi", stored=True
        ).unionByName(new_matches.frame)
        alerts.merge(
            batch_id,
            affected_matches.groupBy(*pair_keys).agg(
                expr("min(changed_at) AS first_changed_at"),
                expr("count(DISTINCT update_id) AS n_updates"),
            ),
        )

    return StreamJob(updates, process_batch, alerts, folder)

"""Jobs that persist and incrementally update the catalog and match tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.analysis.deliveries import classify_delivery_overlap
from shelfmark.jobs.common import (
    load_request_linkage,
    resolve_output_path,
    load_reading_list,
    restore_archived_files,
)
from shelfmark.maintenance.catalog_store import (
    CatalogStore,
    build_key_index,
    open_key_index,
)
from shelfmark.maintenance.match_store import MatchStore, apply_verdicts
from shelfmark.operators.linkage import link
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.sources.catalog_dump import read_catalog_dump
from shelfmark.sources.exports import write_table
from shelfmark.sources.tables import read_table, read_tables


def catalog_key_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the catalog once and write an index of distinct match keys and their volumes for later lookups."""
    return write_table(
        build_key_index(read_table(spark, data_dir, "catalog_volumes")),
        resolve_output_path(spark, output),
    )


def key_index_lookup(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Match the reading list against a stored key index, building the index first if no path is given."""
    index_df = (
        spark.read.parquet(index) if index else catalog_key_index(spark, data_dir)
    )
    return link(load_reading_list(spark, data_dir), open_key_index(index_df)).pairs(
        "entry_id"
    )


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each volume in the archived delivery as a new work or a duplicate of an existing one."""
    delivery_df = read_catalog_dump(
        spark, restore_archived_files(spark, data_dir, "catalog_lines")
    )
    return classify_delivery_overlap(
        delivery_df, read_table(spark, data_dir, "catalog_volumes")
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalog and upsert the update feed into it, keeping the latest row per volume."""
    store = CatalogStore(spark, resolve_output_path(spark, output))
    store.load(read_table(spark, data_dir, "catalog_volumes"))
    store.apply(read_table(spark, data_dir, "catalog_updates"))
    return store.read()


def match_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the matches, refresh them from the update feed, and report added and removed matches."""
    store = MatchStore(spark, resolve_output_path(spark, output))
    linkage = load_request_linkage(spark, data_dir)
    store.load(linkage.pairs())
    return store.refresh(
        linkage.requests, read_table(spark, data_dir, "catalog_updates")
    )


def reviewed_match_overrides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Override automatic matches with librarians' review decisions and write the non-rejected matches."""
    output = resolve_output_path(spark, output)
    review_tables = read_tables(spark, data_dir, "candidate_pairs", "pair_reviews")
    reviewed_df = checkpoint(
        apply_verdicts(load_request_linkage(spark, data_dir).pairs(), *review_tables)
    )
    write_table(reviewed_df.where("status != 'rejected'"), output)
    return reviewed_df

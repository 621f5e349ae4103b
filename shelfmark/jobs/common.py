"""Shared setup helpers for jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmark.operators.linkage import (
    CatalogIndex,
    Linkage,
    index_catalog,
    link_tables,
    prepare_requests,
)
from shelfmark.plans.checkpoints import Staged, scratch_path
from shelfmark.rules import DEFAULT_RULES, MatchRules
from shelfmark.sources.filesystem import require_new_output
from shelfmark.sources.line_archive import restore_files
from shelfmark.sources.tables import read_table, read_tables


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` after checking that it does not exist, or a new scratch path if it is None."""
    if output is None:
        return scratch_path(spark, "output")
    require_new_output(spark, output)
    return output


def restore_archived_files(
    spark: SparkSession, data_dir: str, archive_table: str, headers: bool = True
) -> str:
    """Restore the files stored in a line archive table to a scratch directory, and return its path."""
    scratch_dir = scratch_path(spark, archive_table)
    restore_files(read_table(spark, data_dir, archive_table), scratch_dir, headers)
    return scratch_dir


def load_catalog_index(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> CatalogIndex:
    """Load and index the catalog for lookups, retaining ``volume_id`` and ``extra_columns``."""
    return index_catalog(
        read_table(spark, data_dir, "catalog_volumes"), ["volume_id", *extra_columns]
    )


def load_reading_list(spark: SparkSession, data_dir: str) -> Staged:
    """Load and prepare the reading list for lookups, retaining ``entry_id``."""
    return prepare_requests(read_table(spark, data_dir, "reading_list"), ["entry_id"])


def load_request_linkage(
    spark: SparkSession,
    data_dir: str,
    rules: MatchRules = DEFAULT_RULES,
    *,
    request_columns: Sequence[str] = (),
    catalog_columns: Sequence[str] = (),
) -> Linkage:
    """Match all requests against the full catalog, retaining the ids and the specified columns."""
    requests, catalog = read_tables(spark, data_dir, "requests", "catalog_volumes")
    return link_tables(
        requests,
        catalog,
        rules,
        ["request_id", *request_columns],
        ["volume_id", *catalog_columns],
    )

"""Jobs that load, validate and clean the input data."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.fields import IDENTIFIER_COLUMNS
from shelfmark.jobs.common import resolve_output_path, restore_archived_files
from shelfmark.maintenance.dump_checks import quarantine
from shelfmark.operators import cleaning
from shelfmark.operators.report import preview
from shelfmark.sources.catalog_dump import read_catalog_dump, parse_coded_fields
from shelfmark.sources.exports import write_table
from shelfmark.sources.request_files import read_request_files
from shelfmark.sources.tables import (
    REQUEST_FILE_COLUMNS,
    REQUEST_TEXT_COLUMNS,
    read_table,
    read_tables,
)


def catalog_dump_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived dump files into a typed table, keeping the parseable fields of malformed lines."""
    output = resolve_output_path(spark, output)
    return write_table(
        read_catalog_dump(
            spark, restore_archived_files(spark, data_dir, "catalog_lines")
        ),
        output,
    )


def catalog_dump_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the dump lines that a permissive load would corrupt, and list their validation errors."""
    return quarantine(
        read_table(spark, data_dir, "catalog_lines"), resolve_output_path(spark, output)
    )


def request_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived request files, mapping their columns by position."""
    requests = read_request_files(
        spark, restore_archived_files(spark, data_dir, "request_lines")
    )
    return requests.toDF(*REQUEST_FILE_COLUMNS)


def catalog_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access code into a boolean and the comma-separated identifier fields into deduplicated arrays."""
    catalog = read_table(spark, data_dir, "catalog_volumes")
    return parse_coded_fields(
        catalog.select("volume_id", "access", *IDENTIFIER_COLUMNS)
    )


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate the requests, and assign each a stable key."""
    return cleaning.deduplicate_requests(
        read_table(spark, data_dir, "requests"), REQUEST_TEXT_COLUMNS
    )


def request_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten normalized, deduplicated requests, as shown at the start of a lookup."""
    return preview(
        read_table(spark, data_dir, "requests").select(*REQUEST_TEXT_COLUMNS)
    )


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents and expand ligatures in titles, authors and imprints for accent-insensitive search."""
    text_columns = ("title", "author", "imprint")
    catalog = read_table(spark, data_dir, "catalog_volumes")
    return cleaning.fold_columns(
        catalog.select("volume_id", *text_columns), text_columns
    )


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every catalog and request title into its match key."""
    return cleaning.title_key_table(
        *read_tables(spark, data_dir, "catalog_volumes", "requests")
    )


def catalog_heading_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip life dates, notes, brackets and annotations from the catalog's author headings."""
    return cleaning.heading_table(
        read_table(spark, data_dir, "catalog_volumes")
    ).select("author", "heading")


def catalog_author_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each catalog heading to a forename-first name and its match key."""
    return cleaning.heading_table(read_table(spark, data_dir, "catalog_volumes")).drop(
        "heading"
    )


def request_author_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's author field into names and normalize each into its match key."""
    return cleaning.request_name_table(read_table(spark, data_dir, "requests"))

"""Jobs that match requests against the catalog and output the results."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.analysis import search, weighted_search
from shelfmark.jobs.common import (
    load_request_linkage,
    resolve_output_path,
    restore_archived_files,
)
from shelfmark.lookup import InputFormats, export_files, lookup_files
from shelfmark.maintenance.resumable import ResumableLookup
from shelfmark.operators.report import REPORT_COLUMNS, flat_matches, match_report
from shelfmark.plans.checkpoints import checkpoint, scratch_path
from shelfmark.plans.concurrency import run_concurrently
from shelfmark.rules import DEFAULT_RULES, FUZZY_RULES, STRICT_RULES, MatchRules
from shelfmark.sources.exports import read_report, write_headerless_csv, write_report
from shelfmark.sources.tables import (
    REQUEST_FILE_COLUMNS,
    REQUEST_TEXT_COLUMNS,
    read_tables,
)


def catalog_lookup_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end lookup on archived request files and catalog dumps, and write the report."""
    output = resolve_output_path(spark, output)
    report = lookup_files(
        spark, *_restore_input_files(spark, data_dir, headers=True), output
    )
    return report.toDF(*REQUEST_FILE_COLUMNS, *REPORT_COLUMNS)


def headerless_files_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export flat matches from headerless request files and a headerless, unquoted catalog dump."""
    output = resolve_output_path(spark, output)
    headerless_formats = InputFormats(
        request_header=False, catalog_header=False, catalog_quoting=False
    )
    return export_files(
        spark,
        *_restore_input_files(spark, data_dir, headers=False),
        output,
        formats=headerless_formats
    )


def catalog_lookup_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Report the matching volumes for each distinct request."""
    output = resolve_output_path(spark, output)
    requests, catalog = read_tables(spark, data_dir, "requests", "catalog_volumes")
    return write_report(
        match_report(requests.select(*REQUEST_TEXT_COLUMNS), catalog, rules), output
    )


def catalog_lookup_fuzzy_authors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report matches, allowing misspelled, concatenated and differently transliterated author names."""
    return catalog_lookup_report(spark, data_dir, output, FUZZY_RULES)


def catalog_lookup_strict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: MatchRules = STRICT_RULES,
) -> DataFrame:
    """Report matches using higher thresholds, trading recall for precision."""
    return catalog_lookup_report(spark, data_dir, output, rules)


def reading_list_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the matching volumes for each distinct reading-list entry."""
    output = resolve_output_path(spark, output)
    entries, catalog = read_tables(spark, data_dir, "reading_list", "catalog_volumes")
    return write_report(
        match_report(entries.select("author", "title", "note"), catalog), output
    )


def reading_list_title_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the reading list on title only, to find works cataloged with a different or missing author."""
    entries, catalog = read_tables(spark, data_dir, "reading_list", "catalog_volumes")
    return match_report(entries.selectExpr("'' AS author", "title"), catalog).drop(
        "author"
    )


def match_report_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reading-list report as a single file, then read it back and return it."""
    output = resolve_output_path(spark, output)
    return read_report(
        spark, output, reading_list_lookup(spark, data_dir, output).columns
    )


def match_export_flat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the matches, one line per volume, as headerless files that can be concatenated."""
    output = resolve_output_path(spark, output)
    requests, catalog = read_tables(spark, data_dir, "requests", "catalog_volumes")
    matches = checkpoint(flat_matches(requests.select("author", "title"), catalog))
    write_headerless_csv(matches, output)
    return matches


def catalog_lookup_resumable(
    spark: SparkSession, data_dir: str, output: str | None = None, portions: int = 2
) -> DataFrame:
    """Look up all requests in persisted batches, stopping after the first batch and then resuming.

    If ``output`` points to an earlier run, only the remaining batches are processed.
    """
    output = output or scratch_path(spark, "output")
    tables = read_tables(spark, data_dir, "requests", "catalog_volumes")
    ResumableLookup(spark, output, portions).run(*tables, stop_after=1)
    resumed = ResumableLookup(spark, output, portions)
    resumed.run(*tables)
    return resumed.read()


def match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all matching request-volume pairs."""
    return load_request_linkage(spark, data_dir).pairs()


def approx_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all matching request-volume pairs using fuzzy author matching.

    Callers may tolerate a small loss of recall, but the result is exact: names are compared once
    per distinct spelling, so skipping comparisons would save very little.
    """
    return load_request_linkage(spark, data_dir, FUZZY_RULES).pairs()


def isbn_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volumes by a request's ISBN, and flag whether the author and title also match."""
    return search.search_by_isbn(
        *read_tables(spark, data_dir, "requests", "catalog_volumes")
    )


def approx_reordered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog titles that use nearly the same words as a request, in any order."""
    return search.search_by_word_set(
        *read_tables(spark, data_dir, "requests", "catalog_volumes")
    )


def weighted_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five catalog titles for each reading-list entry by IDF-weighted cosine similarity."""
    return weighted_search.search_titles_by_cosine(
        *read_tables(spark, data_dir, "reading_list", "catalog_volumes")
    )


def _restore_input_files(
    spark: SparkSession, data_dir: str, headers: bool
) -> tuple[str, str]:
    return run_concurrently(
        spark,
        lambda: restore_archived_files(spark, data_dir, "request_lines", headers),
        lambda: restore_archived_files(spark, data_dir, "catalog_lines", headers),
    )

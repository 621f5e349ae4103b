"""Jobs that build worksets (research collections) from the matches and measure their coverage."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.analysis import coverage, selection
from shelfmark.jobs.common import (
    load_catalog_index,
    load_request_linkage,
    resolve_output_path,
    load_reading_list,
)
from shelfmark.operators.linkage import link
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.sources.exports import write_workset


def ranked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three volumes per request, ranked by title similarity."""
    return selection.select_top_matches(load_request_linkage(spark, data_dir))


def preferred_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one volume per request, preferring open-access copies and then the earliest edition."""
    linkage = load_request_linkage(
        spark, data_dir, catalog_columns=["access", "rights_date_used"]
    )
    return selection.select_preferred_copies(linkage)


def workset_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the IDs of volumes that match the reading list, split into open and restricted access."""
    output = resolve_output_path(spark, output)
    linkage = link(
        load_reading_list(spark, data_dir),
        load_catalog_index(spark, data_dir, ["access"]),
    )
    workset_df = checkpoint(selection.build_workset(linkage))
    write_workset(workset_df, output)
    return workset_df


def workset_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the matches with volumes linked by bibliographic record or OCLC control number."""
    linkage = load_request_linkage(
        spark, data_dir, catalog_columns=["bib_key", "oclc_num"]
    )
    return selection.expand_matches(linkage)


def workset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched volumes with the full catalog by language and decade to detect selection bias."""
    linkage = load_request_linkage(
        spark, data_dir, catalog_columns=["lang", "rights_date_used"]
    )
    return selection.profile_by_language_and_decade(linkage)


def list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overall and open-access catalog coverage for each request list."""
    linkage = load_request_linkage(
        spark, data_dir, request_columns=["list_name"], catalog_columns=["access"]
    )
    return coverage.compute_coverage_by_list(linkage)


def library_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use greedy set cover to select libraries that together can supply all matched requests."""
    return coverage.greedy_library_cover(
        load_request_linkage(spark, data_dir, catalog_columns=["source"])
    )

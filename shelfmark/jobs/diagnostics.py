"""Lookup diagnostics: unmatched requests, overly broad matches and sensitivity to match settings."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.analysis import authors, clusters, misses, precision
from shelfmark.jobs.common import (
    load_catalog_index,
    load_request_linkage,
    load_reading_list,
)
from shelfmark.rules import FUZZY_RULES
from shelfmark.sources.tables import read_table, read_tables


def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unmatched request by the reason it failed to match."""
    return misses.classify_unmatched_requests(load_request_linkage(spark, data_dir))


def near_miss_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar title by the same author for each unmatched request."""
    return misses.find_nearest_titles(load_request_linkage(spark, data_dir))


def most_wanted_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most requested works that are missing from the catalog."""
    return misses.rank_unmatched_works(
        load_request_linkage(spark, data_dir, request_columns=["list_name"])
    )


def ambiguous_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose matches span multiple catalog authors."""
    return precision.find_ambiguous_requests(load_request_linkage(spark, data_dir))


def overbroad_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 catalog titles by the number of distinct requested titles they match."""
    return precision.find_overbroad_titles(load_request_linkage(spark, data_dir))


def fuzzy_author_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog names that match a request only with fuzzy author matching."""
    return precision.find_fuzzy_only_authors(
        load_request_linkage(spark, data_dir, FUZZY_RULES)
    )


def title_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each reading-list entry at title thresholds from 50% to 100%."""
    return precision.sweep_title_thresholds(
        load_reading_list(spark, data_dir), load_catalog_index(spark, data_dir)
    )


def blocking_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate simple blocking keys by the number of candidate pairs generated and matches retained."""
    return precision.evaluate_blocking_schemes(load_request_linkage(spark, data_dir))


def author_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog holdings for each requested author, regardless of title."""
    return authors.count_holdings_by_author(
        *read_tables(spark, data_dir, "requests", "catalog_volumes")
    )


def author_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three most similar catalog names for each requested name missing from the catalog."""
    return authors.suggest_author_spellings(
        *read_tables(spark, data_dir, "requests", "catalog_volumes")
    )


def request_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests that refer to the same work with different spellings."""
    return clusters.cluster_requests(read_table(spark, data_dir, "requests"))

"""Catalog-only jobs for profiling, data quality and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.analysis import authors, catalog_quality, clusters, identities
from shelfmark.sources.tables import read_table


def catalog_match_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per library that are unmatchable or prone to false matches after normalization."""
    return catalog_quality.count_key_issues_by_source(
        read_table(spark, data_dir, "catalog_volumes")
    )


def catalog_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles by the same author."""
    return catalog_quality.find_duplicate_titles(
        read_table(spark, data_dir, "catalog_volumes")
    )


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers shared by volumes with unrelated titles."""
    return catalog_quality.find_conflicting_identifiers(
        read_table(spark, data_dir, "catalog_volumes")
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title, author and record counts per library and for the whole catalog."""
    return catalog_quality.estimate_distinct_keys(
        read_table(spark, data_dir, "catalog_volumes")
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title words and name tokens that are too frequent to distinguish volumes."""
    return catalog_quality.find_frequent_tokens(
        read_table(spark, data_dir, "catalog_volumes")
    )


def author_heading_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the heading variants for each author key and identify the most frequent one."""
    return authors.find_heading_variants(read_table(spark, data_dir, "catalog_volumes"))


def record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into connected components linked by shared identifiers."""
    return clusters.cluster_records(read_table(spark, data_dir, "catalog_volumes"))


def author_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster full and shortened forms of author names, as a starting point for an authority file."""
    return clusters.cluster_author_names(read_table(spark, data_dir, "catalog_volumes"))


def author_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve headings to author identities, disambiguating shared names and merging spelling variants."""
    return identities.resolve_author_identities(
        read_table(spark, data_dir, "catalog_volumes")
    )

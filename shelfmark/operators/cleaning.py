"""Cleaning steps exposed as standalone DataFrames so that their output can be inspected and reused."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, nullif, posexplode_outer, when

from shelfmark.functions import keys
from shelfmark.functions.text import digest, fold_unicode, normalize_whitespace


def normalize_whitespace_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize whitespace in ``columns``, replacing the original values."""
    return df.withColumns({name: normalize_whitespace(name) for name in columns})


def fold_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip accents and normalize Unicode compatibility characters in ``columns``, preserving nulls."""
    return df.withColumns(
        {name: when(isnotnull(name), fold_unicode(name)) for name in columns}
    )


def deduplicate_requests(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on whitespace-normalized ``columns`` and add a ``request_key`` hashed from those columns only."""
    return (
        normalize_whitespace_columns(requests, columns)
        .groupBy(*columns)
        .agg(
            expr("min(request_id) AS first_request_id"), expr("count(*) AS n_requests")
        )
        .select(
            *columns,
            digest(*columns).alias("request_key"),
            "first_request_id",
            "n_requests"
        )
    )


def title_key_table(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct raw catalog title and whitespace-normalized request title with its key and row count."""
    titles = catalog.selectExpr("'catalog' AS side", "title").union(
        requests.select(lit("request"), normalize_whitespace("title"))
    )
    return (
        titles.groupBy("side", "title")
        .agg(expr("count(*) AS n_rows"))
        .select("side", "title", keys.title_key("title").alias("title_key"), "n_rows")
    )


def heading_table(catalog: DataFrame) -> DataFrame:
    """Return each distinct catalog ``author`` with its normalization stages: ``heading``, ``full_name``, ``author_key``."""
    return (
        catalog.where("author IS NOT NULL")
        .select("author")
        .distinct()
        .withColumn("heading", keys.clean_heading("author"))
        .withColumn("full_name", keys.to_forename_first("heading"))
        .withColumn("author_key", nullif(keys.name_key("full_name"), lit("")))
    )


def distinct_author_keys(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null ``author_key`` values in the catalog."""
    return (
        heading_table(catalog)
        .where("author_key IS NOT NULL")
        .select("author_key")
        .distinct()
    )


def request_name_table(requests: DataFrame) -> DataFrame:
    """Explode requests to one row per author name, numbered from 1; a request with no names gets one row numbered 0."""
    exploded_names = posexplode_outer(keys.split_request_names("author")).alias(
        "place", "name"
    )
    return requests.select("request_id", exploded_names).select(
        "request_id",
        expr("coalesce(place + 1, 0) AS name_no"),
        "name",
        when(isnotnull("name"), keys.request_name_key("name")).alias("author_key"),
    )

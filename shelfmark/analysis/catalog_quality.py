"""Catalog data quality checks: near-duplicate titles, conflicting identifiers and low-quality match keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, inline, theta_sketch_estimate

from shelfmark.functions.fields import IDENTIFIER_COLUMNS, extract_identifiers
from shelfmark.functions.similarity import name_tokens, meets_threshold, title_score
from shelfmark.functions.text import has_text
from shelfmark.operators.linkage import add_catalog_keys
from shelfmark.operators.text_join import title_self_join
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.joins import skew_join
from shelfmark.rules import DEFAULT_RULES

# A sketch of 2 ** 14 hashes is exact up to that count and has a standard error of 0.8% above it.
_SKETCH_BITS = 14


def find_duplicate_titles(catalog: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return pairs of distinct title keys that share an author key and score at least ``threshold``."""
    works = (
        add_catalog_keys(catalog)
        .where("author_key IS NOT NULL AND title_key != ''")
        .groupBy("author_key", "title_key")
        .agg(expr("count(DISTINCT volume_id) AS n_volumes"))
    )
    is_ordered = "title_key_a < title_key_b"
    return title_self_join(
        checkpoint(works), "title_key", threshold, ["author_key"]
    ).selectExpr(
        "author_key",
        "least(title_key_a, title_key_b) AS title_key_a",
        "greatest(title_key_a, title_key_b) AS title_key_b",
        "title_score",
        f"if({is_ordered}, n_volumes_a, n_volumes_b) AS n_volumes_a",
        f"if({is_ordered}, n_volumes_b, n_volumes_a) AS n_volumes_b",
    )


def find_conflicting_identifiers(
    catalog: DataFrame, threshold: float = DEFAULT_RULES.min_title_sim
) -> DataFrame:
    """Return identifiers that appear on titles dissimilar to their main title (the one with the most volumes)."""
    identifiers = checkpoint(
        add_catalog_keys(catalog, ["volume_id", *IDENTIFIER_COLUMNS])
        .where("title_key != ''")
        .select(
            "title_key", "volume_id", inline(extract_identifiers(IDENTIFIER_COLUMNS))
        )
    )
    id_cols = ["kind", "id_value"]
    n_volumes = expr("count(DISTINCT volume_id) AS n_volumes")
    title_counts = checkpoint(identifiers.groupBy(*id_cols, "title_key").agg(n_volumes))
    shared_ids = (
        title_counts.groupBy(*id_cols)
        .agg(
            expr("min(struct(-n_volumes, title_key)).title_key AS main_title_key"),
            expr("count(*) AS n_title_keys"),
        )
        .where("n_title_keys > 1")
        .join(identifiers.groupBy(*id_cols).agg(n_volumes), id_cols)
    )
    return (
        skew_join(title_counts.drop("n_volumes"), shared_ids, id_cols)
        .where(
            ~meets_threshold(
                title_score("title_key", "main_title_key", floor=threshold), threshold
            )
        )
        .groupBy(*id_cols, "main_title_key", "n_title_keys")
        .agg(
            expr("count(*) AS n_conflicting_keys"), expr("max(n_volumes) AS n_volumes")
        )
    )


def count_key_issues_by_source(catalog: DataFrame) -> DataFrame:
    """Count rows per source whose keys are missing, empty after normalization, too short or still contain dates."""
    issue_conditions = {
        "n_no_title": "title_key IS NULL",
        "n_empty_title": "title_key = ''",
        "n_one_word_title": "title_key != '' AND NOT contains(title_key, ' ')",
        "n_no_author": "NOT has_author",
        "n_erased_author": "has_author AND author_key IS NULL",
        "n_dated_author": "author_key RLIKE '[0-9]'",
    }
    return (
        add_catalog_keys(
            catalog.withColumn("has_author", has_text("author")),
            ["source", "volume_id", "has_author"],
        )
        .groupBy("source")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT volume_id) AS n_volumes"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in issue_conditions.items()
            ),
        )
    )


def estimate_distinct_keys(catalog: DataFrame) -> DataFrame:
    """Estimate distinct title, author and record counts per ``source`` and overall, in a single pass.

    A theta sketch keeps the smallest hashes of its values, so the estimates are unaffected by
    row order and duplicate rows.
    """
    metric_cols = {
        "n_title_keys": "title_key",
        "n_author_keys": "author_key",
        "n_records": "bib_key",
    }
    # Sketches skip empty strings, so add a prefix to make sure the empty key is counted.
    sketch_exprs = [
        f"theta_sketch_agg('#' || {column}, {_SKETCH_BITS}) AS {name}"
        for name, column in metric_cols.items()
    ]
    source_sketches = checkpoint(
        add_catalog_keys(catalog, ["source", "bib_key"])
        .groupBy("source")
        .agg(expr("count(*) AS n_rows"), *map(expr, sketch_exprs))
    )
    union_exprs = (f"theta_union_agg({name}, {_SKETCH_BITS})" for name in metric_cols)
    return (
        source_sketches.selectExpr("'source' AS level", "*")
        .union(
            source_sketches.selectExpr(
                "'all'", "NULL", "coalesce(sum(n_rows), 0)", *union_exprs
            )
        )
        .withColumns({name: theta_sketch_estimate(name) for name in metric_cols})
    )


def find_frequent_tokens(catalog: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the title and author tokens that occur in at least ``min_share`` of the rows.

    Counts are exact. With map-side aggregation, only each task's distinct tokens are shuffled.
    """
    return (
        add_catalog_keys(catalog, [])
        .selectExpr(
            "stack(2, 'title', title_key, 'author', author_key) AS (field, text)"
        )
        .select("field", explode(name_tokens("text")).alias("token"))
        .groupBy("field", "token")
        .agg(expr("count(*) AS n_rows"))
        .where(f"n_rows >= {min_share}BD * {catalog.count()}")
    )

"""Detect overly broad matches and measure the effect of changing the match rules."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnotnull

from shelfmark.functions.rows import stacked
from shelfmark.operators.linkage import (
    INDEX_ENTRY_COLUMNS,
    CatalogIndex,
    Linkage,
    PreparedRequests,
    link,
)
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.counting import count_items
from shelfmark.plans.joins import skew_join
from shelfmark.plans.literals import small_table
from shelfmark.plans.ranking import top_k
from shelfmark.rules import MatchRules

# SQL template for each scheme's blocking key, in terms of a title key and a name key.
BLOCKING_SCHEMES = {
    "title_start": "left({title}, 4)",
    "title_word": "substring_index({title}, ' ', 1)",
    "last_name": "substring_index({name}, ' ', -1)",
}
_UNBLOCKED = "unblocked"


def find_ambiguous_requests(linkage: Linkage) -> DataFrame:
    """Return requests that match multiple author keys, along with the key that has the most volumes."""
    volume_classes = checkpoint(
        linkage.volume_classes()
        .where("author_key IS NOT NULL")
        .selectExpr("search_id", "author_key", "class_id", "class_size")
    )
    author_stats = (
        count_items(volume_classes, ["search_id", "author_key"], "n")
        .groupBy("search_id")
        .agg(
            expr("count(*) AS n_author_keys"),
            expr("min(struct(-n, author_key)).author_key AS top_author_key"),
            expr("max(n) AS n_top_volumes"),
        )
        .where("n_author_keys > 1")
    )
    ambiguous_searches = author_stats.join(
        count_items(volume_classes, ["search_id"], "n_volumes"), "search_id"
    )
    return linkage.per_request(ambiguous_searches).selectExpr(
        "request_id", "n_author_keys", "n_volumes", "top_author_key", "n_top_volumes"
    )


def find_overbroad_titles(linkage: Linkage, k: int = 100) -> DataFrame:
    """Return the ``k`` catalog title keys that match the most distinct requested titles (at least two)."""
    search_counts = linkage.requests.frame.groupBy("search_id", "wanted_title").agg(
        expr("count(*) AS n")
    )
    volume_counts = count_items(
        linkage.volume_classes(), ["search_id", "title_key"], "n_volumes"
    )
    title_stats = (
        skew_join(volume_counts, search_counts, "search_id")
        .groupBy("title_key")
        .agg(
            expr("count(DISTINCT wanted_title) AS n_request_titles"),
            expr("sum(n) AS n_requests"),
            expr("sum(n * n_volumes) AS n_pairs"),
        )
        .where("n_request_titles > 1")
    )
    return top_k(
        title_stats,
        [desc("n_request_titles"), desc("n_pairs"), "title_key"],
        k,
        "breadth_rank",
    )


def find_fuzzy_only_authors(linkage: Linkage) -> DataFrame:
    """Given a linkage with fuzzy author matching, return each request's author keys that only match fuzzily.

    ``newly_found`` is true if the request would otherwise have no match at all.
    """
    fuzzy_linkage = replace(
        linkage, links=linkage.links.where("name_similarity IS NOT NULL")
    )
    fuzzy_authors = count_items(
        fuzzy_linkage.volume_classes(),
        ["search_id", "author_key", "name_similarity"],
        "n_volumes",
    )
    non_fuzzy_matches = linkage.links.frame.where("name_similarity IS NULL").selectExpr(
        "search_id", "true AS found"
    )
    return linkage.per_request(
        skew_join(fuzzy_authors, non_fuzzy_matches.distinct(), "search_id", "left")
    ).selectExpr(
        "request_id",
        "author_key",
        "name_similarity AS author_similarity",
        "n_volumes",
        "found IS NULL AS newly_found",
    )


def sweep_title_thresholds(
    entries: PreparedRequests,
    catalog: CatalogIndex,
    percents: Sequence[int] = (50, 60, 70, 80, 90, 100),
) -> DataFrame:
    """Count the volumes and title keys that each ``entry_id`` matches at each title threshold.

    The catalog is searched only once, at the lowest threshold.
    """
    linkage = link(entries, catalog, MatchRules(min_title_sim=min(percents) / 100))
    explode_thresholds_expr = (
        f"explode(array({', '.join(map(str, percents))})) AS threshold_pct"
    )
    item_exprs = [("class_id", "class_size", "0"), ("title_key", "0L", "1")]
    counts = (
        linkage.volume_classes()
        .selectExpr(
            "search_id",
            "title_score",
            stacked(["item", "n_volumes", "n_title_keys"], item_exprs),
        )
        .groupBy("search_id", "item", "n_volumes", "n_title_keys")
        .agg(expr("max(title_score) AS best_score"))
        .selectExpr("*", explode_thresholds_expr)
        .where("best_score >= float(threshold_pct / 100)")
        .groupBy("search_id", "threshold_pct")
        .agg(
            expr("sum(n_volumes) AS n_volumes"),
            expr("sum(n_title_keys) AS n_title_keys"),
        )
    )
    entry_thresholds = entries.frame.selectExpr(
        "entry_id", "search_id", explode_thresholds_expr
    )
    return skew_join(
        entry_thresholds, counts, ["search_id", "threshold_pct"], "left"
    ).selectExpr(
        "entry_id",
        "threshold_pct",
        "coalesce(n_volumes, 0) AS n_volumes",
        "coalesce(n_title_keys, 0) AS n_title_keys",
    )


def evaluate_blocking_schemes(linkage: Linkage) -> DataFrame:
    """Count the candidate pairs and retained matches for each of :data:`BLOCKING_SCHEMES`.

    Pairs are never materialized: every count is a sum of products of block sizes.
    """
    request_blocks = _count_block_sizes(
        linkage.requests.frame, "wanted_title", "get(name_keys, 0)", "search_id"
    )
    matched_blocks = linkage.per_search(
        _count_block_sizes(
            linkage.matched_holdings(), "title_key", "author_key", *INDEX_ENTRY_COLUMNS
        )
    )
    catalog_blocks = _count_block_sizes(linkage.catalog.rows, "title_key", "author_key")
    # Groups with a search ID count that search's matches; groups with a NULL search count all candidate pairs.
    totals = (
        request_blocks.selectExpr(
            "scheme",
            "block",
            "explode(array(search_id, NULL)) AS search",
            "count AS n",
            "0 AS m",
        )
        .union(matched_blocks.selectExpr("scheme", "block", "search_id", "0", "count"))
        .union(catalog_blocks.selectExpr("scheme", "block", "NULL", "0", "count"))
        .groupBy("scheme", "block", "search")
        .agg(expr("sum(n) * sum(m) AS n_pairs"))
        .groupBy("scheme", isnotnull("search"))
        .sum("n_pairs")
    )
    pair_counts = Counter(
        {(scheme, is_match): count for scheme, is_match, count in totals.collect()}
    )
    rows = [
        (
            name,
            pair_counts[name, False],
            pair_counts[_UNBLOCKED, True],
            pair_counts[name, True],
        )
        for name in BLOCKING_SCHEMES
    ]
    schema = "scheme string, n_candidates bigint, n_matches bigint, n_kept bigint"
    return small_table(totals.sparkSession, rows, schema).selectExpr(
        "*", "try_divide(n_kept, n_matches) AS recall"
    )


def _count_block_sizes(
    df: DataFrame, title_expr: str, name_expr: str, *group_cols: str
) -> DataFrame:
    """Count rows per ``scheme`` and ``block``, including an unblocked baseline with all rows in one block."""
    schemes = {**BLOCKING_SCHEMES, _UNBLOCKED: "'*'"}
    block_exprs = [
        (f"'{scheme}'", sql.format(title=title_expr, name=name_expr))
        for scheme, sql in schemes.items()
    ]
    blocked = df.selectExpr(
        *group_cols, stacked(["scheme", "block"], block_exprs)
    ).where("block != ''")
    return blocked.groupBy(*group_cols, "scheme", "block").count()

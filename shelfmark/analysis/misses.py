"""Analysis of unmatched requests: reasons, nearest titles and acquisition priorities."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc, expr

from shelfmark.functions.keys import author_label
from shelfmark.functions.text import normalize_whitespace
from shelfmark.operators.linkage import ANY_AUTHOR_KEY, INDEX_ENTRY_COLUMNS, Linkage
from shelfmark.operators.text_join import nearest_title_join
from shelfmark.plans.checkpoints import checkpoint, stage
from shelfmark.plans.counting import count_items
from shelfmark.plans.joins import skew_join
from shelfmark.plans.ranking import top_k


def classify_unmatched_requests(linkage: Linkage) -> DataFrame:
    """Label each unmatched request with the first ``reason`` that applies."""
    author_matches = linkage.visits.frame.selectExpr(
        "search_id", "true AS author_found"
    ).distinct()
    return skew_join(
        linkage.unmatched_requests(), author_matches, "search_id", "left"
    ).selectExpr(
        "request_id",
        """CASE WHEN wanted_title IS NULL THEN 'no_title'
                WHEN size(name_keys) = 0 THEN 'title_not_found'
                WHEN array_max(name_keys) = '' THEN 'unusable_author'
                WHEN author_found IS NULL THEN 'author_not_found'
                ELSE 'title_not_under_author' END AS reason""",
    )


def find_nearest_titles(linkage: Linkage) -> DataFrame:
    """For each unmatched request, find the most similar catalog title by one of its authors."""
    author_probes = linkage.probes().where(
        f"filed_under != '{ANY_AUTHOR_KEY}' AND wanted_title != ''"
    )
    nearest_titles = nearest_title_join(
        checkpoint(skew_join(author_probes, linkage.links, "search_id", "anti")),
        linkage.catalog.cards.frame.where(
            f"filed_under != '{ANY_AUTHOR_KEY}' AND title_key != ''"
        ).select(*INDEX_ENTRY_COLUMNS),
        ("wanted_title", "title_key"),
        on=["filed_under"],
        per="search_id",
    )
    nearest_linkage = replace(
        linkage,
        links=stage(
            nearest_titles.selectExpr("search_id", *INDEX_ENTRY_COLUMNS, "title_score")
        ),
    )
    volume_counts = count_items(
        nearest_linkage.volume_classes(),
        ["search_id", "title_key", "title_score"],
        "n_volumes",
    )
    return linkage.per_request(volume_counts).selectExpr(
        "request_id", "title_key AS nearest_title_key", "title_score", "n_volumes"
    )


def rank_unmatched_works(linkage: Linkage, k: int = 100) -> DataFrame:
    """Return the ``k`` unmatched works requested by the most lists. The requests must include ``list_name``."""
    works = (
        linkage.unmatched_requests()
        .where("wanted_title != ''")
        .select(
            expr("wanted_title AS title_key"),
            author_label("name_keys").alias("author_keys"),
            "list_name",
        )
        .groupBy("title_key", "author_keys")
        .agg(
            count_distinct(normalize_whitespace("list_name")).alias("n_lists"),
            expr("count(*) AS n_requests"),
        )
    )
    return top_k(
        works,
        [desc("n_lists"), desc("n_requests"), "title_key", "author_keys"],
        k,
        "demand_rank",
    )

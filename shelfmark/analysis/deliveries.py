"""Compare a new delivery of catalog rows with the existing catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.fields import is_open
from shelfmark.operators.linkage import (
    INDEX_ENTRY_COLUMNS,
    CatalogIndex,
    PreparedRequests,
    add_catalog_keys,
    link,
)
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.concurrency import run_concurrently
from shelfmark.plans.joins import skew_join
from shelfmark.rules import DEFAULT_RULES, MatchRules

_IS_USABLE = "title_key != '' AND author_key != ''"


def classify_delivery_overlap(
    delivery: DataFrame, catalog: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each delivered ``volume_id`` by whether it duplicates a work already in the catalog.

    Only rows with both a title and an author are compared. ``status`` is "unusable" for a volume
    without such a row, "held" if any of them matches, and otherwise "new". ``held_volume_id`` is the
    first match, ordered by open access first and then by id.
    """
    keyed_delivery = add_catalog_keys(
        delivery.where("volume_id IS NOT NULL")
    ).selectExpr(
        "volume_id",
        f"if({_IS_USABLE}, title_key, NULL) AS wanted_title",
        "array(author_key) AS name_keys",
    )
    keyed_catalog = add_catalog_keys(
        catalog.withColumn("is_closed", ~is_open("access")), ["volume_id", "is_closed"]
    )
    prepared, index = run_concurrently(
        delivery.sparkSession,
        lambda: PreparedRequests.of_keyed_rows(keyed_delivery),
        lambda: CatalogIndex.of_keyed_rows(checkpoint(keyed_catalog.where(_IS_USABLE))),
    )
    linkage = link(prepared, index, rules)
    best_by_entry = (
        linkage.matched_holdings()
        .groupBy(*INDEX_ENTRY_COLUMNS)
        .agg(expr("min(struct(is_closed, volume_id)) AS copy"))
    )
    best_by_search = (
        linkage.per_search(best_by_entry)
        .groupBy("search_id")
        .agg(expr("min(copy) AS copy"))
    )
    status_expr = "CASE WHEN count(wanted_title) = 0 THEN 'unusable' WHEN count(copy) = 0 THEN 'new' ELSE 'held' END"
    return (
        skew_join(prepared.frame, best_by_search, "search_id", "left", stored=True)
        .groupBy("volume_id")
        .agg(
            expr(f"{status_expr} AS status"),
            expr("min(copy).volume_id AS held_volume_id"),
        )
    )

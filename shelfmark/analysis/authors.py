"""Author-level catalog analysis: holdings, spelling suggestions and heading variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shelfmark.functions.fields import is_open, collect_sorted_set
from shelfmark.functions.keys import catalog_author_key
from shelfmark.functions.rows import stacked
from shelfmark.operators.cleaning import distinct_author_keys, request_name_table
from shelfmark.operators.linkage import add_catalog_keys
from shelfmark.operators.name_join import (
    common_name_tokens,
    fuzzy_name_join,
    index_names,
    subset_name_join,
)
from shelfmark.plans.checkpoints import Staged, checkpoint, stage
from shelfmark.plans.counting import count_items, item_classes
from shelfmark.plans.joins import expanding_join, skew_join
from shelfmark.plans.ranking import top_per_group
from shelfmark.rules import DEFAULT_RULES


def count_holdings_by_author(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each requested name, count the catalog's matching author keys, titles and volumes."""
    names = _stage_distinct_request_names(requests)
    flagged_catalog = catalog.withColumn("is_open", is_open("access"))
    keyed_catalog = checkpoint(
        add_catalog_keys(flagged_catalog, ["volume_id", "is_open"]).where(
            "author_key IS NOT NULL"
        )
    )
    author_matches = stage(
        _match_author_keys(names, stage(keyed_catalog.select("author_key").distinct()))
    )

    metric_exprs = {
        "n_catalog_keys": "author_key",
        "n_titles": "title_key",
        "n_volumes": "volume_id",
        "n_open": "if(is_open, volume_id, NULL)",
    }
    unpivot_expr = stacked(
        ["kind", "item"], [(f"'{kind}'", item) for kind, item in metric_exprs.items()]
    )
    matched_rows = skew_join(keyed_catalog, author_matches, "author_key", "semi")
    items = matched_rows.selectExpr("author_key", unpivot_expr).where(
        "item IS NOT NULL"
    )
    classes = expanding_join(
        item_classes(items, ["author_key", "kind"], ["kind", "item"]),
        author_matches,
        "author_key",
    )
    return (
        count_items(classes, ["name_key", "kind"], "n")
        .unionByName(names.frame, allowMissingColumns=True)
        .groupBy(expr("name_key AS author_key"))
        .agg(
            *(
                expr(f"sum(if(kind = '{kind}', n, 0)) AS {kind}")
                for kind in metric_exprs
            )
        )
    )


def suggest_author_spellings(
    requests: DataFrame,
    catalog: DataFrame,
    k: int = 3,
    threshold: float = DEFAULT_RULES.min_author_sim,
) -> DataFrame:
    """Return the ``k`` most similar catalog author keys for each requested name with no token-subset match."""
    names = _stage_distinct_request_names(requests)
    authors = stage(distinct_author_keys(catalog))
    matched_names = _match_author_keys(names, authors).select("name_key").distinct()
    unmatched_names = stage(names.frame.join(matched_names, "name_key", "anti"))
    fuzzy_matches = fuzzy_name_join(
        unmatched_names, authors.frame, ("name_key", "author_key"), threshold
    )
    ranked = top_per_group(
        fuzzy_matches,
        ["name_key"],
        [desc("similarity"), "author_key"],
        k,
        "suggestion_rank",
    )
    return ranked.selectExpr(
        "name_key AS author_key",
        "suggestion_rank",
        "author_key AS suggested_key",
        "similarity",
    )


def find_heading_variants(catalog: DataFrame) -> DataFrame:
    """Return the author keys that have multiple raw headings, along with each key's most used heading."""
    keyed_catalog = checkpoint(
        catalog.select(
            "author", "volume_id", catalog_author_key("author").alias("author_key")
        ).where("author_key IS NOT NULL")
    )
    n_volumes = expr("count(DISTINCT volume_id) AS n_volumes")
    return (
        keyed_catalog.groupBy("author_key", "author")
        .agg(n_volumes)
        .groupBy("author_key")
        .agg(
            collect_sorted_set("author").alias("headings"),
            expr("min(struct(-n_volumes, author)).author AS preferred_heading"),
        )
        .where("size(headings) > 1")
        .join(keyed_catalog.groupBy("author_key").agg(n_volumes), "author_key")
    )


def _match_author_keys(names: Staged, authors: Staged) -> DataFrame:
    common_tokens = common_name_tokens(authors, "author_key")
    return subset_name_join(
        index_names(names, "name_key"), authors.frame, "author_key", common_tokens
    )


def _stage_distinct_request_names(requests: DataFrame) -> Staged:
    names = request_name_table(requests).where("author_key != ''")
    return stage(names.selectExpr("author_key AS name_key").distinct())

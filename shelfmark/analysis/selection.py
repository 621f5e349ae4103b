"""Rank and select request matches, and build the set of volumes to fetch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, every, explode, expr

from shelfmark.functions.fields import (
    parse_identifier_values,
    is_open,
    parse_publication_year,
    collect_sorted_set,
)
from shelfmark.functions.rows import stacked
from shelfmark.functions.text import lower
from shelfmark.operators.linkage import INDEX_ENTRY_COLUMNS, Linkage
from shelfmark.plans.checkpoints import stage
from shelfmark.plans.joins import expanding_join, skew_join
from shelfmark.plans.ranking import first_per_group, top_per_group


def select_top_matches(linkage: Linkage, k: int = 3) -> DataFrame:
    """Return the top ``k`` volumes per request, ranked by title score, then by title length difference."""
    volumes = (
        linkage.matched_holdings()
        .selectExpr(*INDEX_ENTRY_COLUMNS, "volume_id")
        .distinct()
    )
    # Volumes that share an index entry tie on both metrics, so only the first k per entry can be selected.
    candidates = linkage.per_search(
        top_per_group(volumes, INDEX_ENTRY_COLUMNS, ["volume_id"], k, "place")
    )
    sort_order = [desc("title_score"), "length_gap", "volume_id"]
    best_rows = first_per_group(candidates, ["search_id", "volume_id"], sort_order)
    ranked = top_per_group(best_rows, ["search_id"], sort_order, k, "match_rank")
    return linkage.per_request(ranked).selectExpr(
        "request_id", "match_rank", "volume_id", "title_score", "length_gap"
    )


def select_preferred_copies(linkage: Linkage) -> DataFrame:
    """Select one volume per request, preferring open access, then the earliest publication year.

    Unmatched requests get nulls. The catalog index must include ``access`` and ``rights_date_used``.
    """
    copies = linkage.matched_holdings().select(
        *INDEX_ENTRY_COLUMNS,
        "volume_id",
        is_open("access").alias("is_open"),
        parse_publication_year("rights_date_used").alias("pub_year"),
    )
    sort_order = [desc("is_open"), asc_nulls_last("pub_year"), "volume_id"]
    candidates = linkage.per_search(
        first_per_group(copies, INDEX_ENTRY_COLUMNS, sort_order)
    )
    copy_columns = ("volume_id", "is_open", "pub_year")
    preferred = first_per_group(
        candidates.selectExpr("search_id", *copy_columns), ["search_id"], sort_order
    )
    return skew_join(linkage.requests.frame, preferred, "search_id", "left").selectExpr(
        "request_id", *copy_columns
    )


def build_workset(linkage: Linkage) -> DataFrame:
    """Return each volume matched by a reading list, with its ``entry_ids`` and ``is_open`` flag.

    A volume is open only if all of its matching rows are. The catalog index must include ``access``.
    """
    volumes = linkage.matched_holdings().groupBy(*INDEX_ENTRY_COLUMNS, "volume_id")
    return (
        linkage.per_match(volumes.agg(every(is_open("access")).alias("is_open")))
        .groupBy("volume_id")
        .agg(
            expr("every(is_open) AS is_open"),
            collect_sorted_set("entry_id").alias("entry_ids"),
        )
    )


def expand_matches(linkage: Linkage) -> DataFrame:
    """Return the matches plus the volumes that share a record key or OCLC number with a matching row.

    ``via`` is the first of "match", "record" and "number" that applies. The catalog index must
    include ``bib_key`` and ``oclc_num``.
    """

    def extract_join_keys(df: DataFrame, *columns: str) -> DataFrame:
        oclc_keys = df.select(
            *columns, expr("3 AS way"), explode(parse_identifier_values("oclc_num"))
        )
        return (
            df.where("bib_key != ''")
            .selectExpr(*columns, "2 AS way", "bib_key AS tie")
            .union(oclc_keys)
        )

    matched_keys = linkage.per_search(
        extract_join_keys(linkage.matched_holdings(), *INDEX_ENTRY_COLUMNS).distinct()
    )
    search_keys = stage(matched_keys.selectExpr("search_id", "way", "tie").distinct())
    volume_keys = skew_join(
        extract_join_keys(linkage.catalog.rows, "volume_id"),
        search_keys,
        ["way", "tie"],
        "semi",
    )
    related_volumes = expanding_join(
        volume_keys.distinct(), search_keys, ["way", "tie"]
    )
    expanded = (
        related_volumes.selectExpr("search_id", "volume_id", "way")
        .union(linkage.hits().selectExpr("search_id", "volume_id", "1"))
        .groupBy("search_id", "volume_id")
        .agg(expr("elt(min(way), 'match', 'record', 'number') AS via"))
    )
    return linkage.per_request(expanded).selectExpr("request_id", "volume_id", "via")


def profile_by_language_and_decade(linkage: Linkage) -> DataFrame:
    """Compute the share of catalog volumes matched per language and decade, per language, and overall.

    The catalog index must include ``lang`` and ``rights_date_used``.
    """
    columns = ("volume_id", "coalesce(lang, 'und') AS lang", "rights_date_used")
    volumes = linkage.catalog.rows.selectExpr(*columns, "false AS matched").union(
        linkage.matched_holdings().selectExpr(*columns, "true")
    )
    levels = [
        ("'decade'", "language", "year - year % 10"),
        ("'lang'", "language", "NULL"),
        ("'all'", "NULL", "NULL"),
    ]
    return (
        volumes.withColumns(
            {
                "language": lower("lang"),
                "year": parse_publication_year("rights_date_used"),
            }
        )
        .selectExpr(
            "volume_id", "matched", stacked(["level", "lang", "decade"], levels)
        )
        .groupBy("level", "lang", "decade", "volume_id")
        .agg(expr("any(matched) AS matched"))
        .groupBy("level", "lang", "decade")
        .agg(expr("count(*) AS n_volumes"), expr("count_if(matched) AS n_matched"))
        .selectExpr("*", "n_matched / n_volumes AS matched_share")
    )

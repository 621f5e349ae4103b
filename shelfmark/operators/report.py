"""The lookup report: the matching volumes for every request, grouped by catalog spelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.fields import format_id_list, collect_sorted_set
from shelfmark.operators.cleaning import normalize_whitespace_columns
from shelfmark.operators.linkage import INDEX_ENTRY_COLUMNS, Linkage, link_tables
from shelfmark.rules import DEFAULT_RULES, MatchRules

REPORT_COLUMNS = ("match_title", "match_author", "match_ids")
SPELLING_COLUMNS = ("volume_id", "title", "author")


def check_request_columns(columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if there is no title column or a name conflicts with a report column."""
    if len(columns) < 2:
        raise ValueError(
            f"requests need an author and a title column, but have only {list(columns)}"
        )
    conflicts = [name for name in columns if name.lower() in REPORT_COLUMNS]
    if conflicts:
        raise ValueError(
            f"request columns {conflicts} have the names of report columns"
        )


def normalize_and_deduplicate(requests: DataFrame) -> DataFrame:
    """Normalize whitespace and drop duplicate rows in a table of string columns with arbitrary names."""
    renamed = _with_positional_names(requests)
    return (
        normalize_whitespace_columns(renamed, renamed.columns)
        .distinct()
        .toDF(*requests.columns)
    )


def preview(requests: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first normalized, deduplicated requests, to check that the columns were read as intended."""
    renamed = _with_positional_names(normalize_and_deduplicate(requests))
    return renamed.orderBy(*renamed.columns).limit(num_rows).toDF(*requests.columns)


def match_report(
    requests: DataFrame, catalog: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Look up every distinct request and list the volumes that match it.

    Args:
        requests: String columns with arbitrary names. The first is the author and the second
            the title; any others are passed through.
        catalog: A table with ``volume_id``, ``title`` and ``author``.

    Returns:
        The normalized request columns, the raw ``match_title`` and ``match_author``, and
        ``match_ids`` as a string like ``["a", "b"]``. There is one row per request and matching
        spelling; an unmatched request has one row with null, null and ``[]``.
    """
    check_request_columns(requests.columns)
    distinct_requests = _with_positional_names(normalize_and_deduplicate(requests))
    linkage = link_tables(
        distinct_requests, catalog, rules, distinct_requests.columns, SPELLING_COLUMNS
    )
    return (
        volumes_by_spelling(linkage, distinct_requests.columns)
        .withColumn("volume_ids", format_id_list("volume_ids"))
        .toDF(*requests.columns, *REPORT_COLUMNS)
    )


def volumes_by_spelling(linkage: Linkage, request_columns: Sequence[str]) -> DataFrame:
    """Build the report rows, with ``volume_ids`` as an array.

    The catalog index must retain :data:`SPELLING_COLUMNS`. Each array is aggregated once,
    regardless of how many requests match it.
    """
    spellings = (
        linkage.matched_holdings()
        .groupBy(*INDEX_ENTRY_COLUMNS, "title", "author")
        .agg(collect_sorted_set("volume_id"))
        .toDF(*INDEX_ENTRY_COLUMNS, "match_title", "match_author", "volume_ids")
    )
    matched = linkage.per_match(spellings)
    return matched.selectExpr(
        *request_columns, "match_title", "match_author", "volume_ids"
    ).union(
        linkage.unmatched_requests().selectExpr(
            *request_columns, "NULL", "NULL", "array()"
        )
    )


def flat_matches(
    requests: DataFrame, catalog: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per matching volume and spelling for each distinct normalized author and title (the first two columns)."""
    distinct_requests = normalize_and_deduplicate(
        _with_positional_names(requests).select("author", "title")
    )
    linkage = link_tables(
        distinct_requests, catalog, rules, distinct_requests.columns, SPELLING_COLUMNS
    )
    volumes = (
        linkage.matched_holdings()
        .selectExpr(
            *INDEX_ENTRY_COLUMNS,
            "volume_id",
            "title AS match_title",
            "author AS match_author",
        )
        .distinct()
    )
    return linkage.per_match(volumes).selectExpr(
        "volume_id", "title", "match_title", "author", "match_author"
    )


def _with_positional_names(requests: DataFrame) -> DataFrame:
    """Rename columns by position, since user-supplied headers may be unsafe in SQL expressions."""
    return requests.toDF(
        "author", "title", *(f"extra_{i}" for i in range(2, len(requests.columns)))
    )

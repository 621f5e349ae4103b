"""Request coverage by the catalog and by each contributing library."""

from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, expr, lit, some

from shelfmark.functions.fields import is_open
from shelfmark.functions.text import normalize_whitespace
from shelfmark.operators.linkage import INDEX_ENTRY_COLUMNS, Linkage
from shelfmark.plans.checkpoints import checkpoint, stage
from shelfmark.plans.counting import count_items
from shelfmark.plans.joins import skew_join
from shelfmark.plans.literals import small_table

# Each pass collects at most 2 ** _MAX_CANDIDATE_SOURCES rows to the driver.
_MAX_CANDIDATE_SOURCES = 16


def compute_coverage_by_list(linkage: Linkage) -> DataFrame:
    """Count matched requests, requests with an open-access match, and matched volumes per request list.

    The requests must include ``list_name``, and the catalog index must include ``access``.
    """
    search_counts = stage(
        linkage.requests.frame.groupBy(
            normalize_whitespace("list_name").alias("list_name"), "search_id"
        ).agg(expr("count(*) AS n"))
    )
    matched_holdings = checkpoint(linkage.matched_holdings())
    index_entries = matched_holdings.groupBy(*INDEX_ENTRY_COLUMNS).agg(
        some(is_open("access")).alias("is_open")
    )
    matched_searches = (
        linkage.per_search(index_entries)
        .groupBy("search_id")
        .agg(expr("any(is_open) AS is_open"))
    )
    request_counts = skew_join(
        search_counts.frame, matched_searches, "search_id", "left"
    ).selectExpr(
        "list_name",
        "n AS n_requests",
        "if(is_open IS NULL, 0, n) AS n_matched",
        "if(is_open, n, 0) AS n_matched_open",
        "0L AS n_volumes",
    )
    volume_counts = count_items(
        skew_join(linkage.volume_classes(matched_holdings), search_counts, "search_id"),
        ["list_name"],
        "n",
    )
    return (
        request_counts.union(volume_counts.selectExpr("list_name", "0", "0", "0", "n"))
        .groupBy("list_name")
        .agg(*(expr(f"sum({name}) AS {name}") for name in request_counts.columns[1:]))
        .selectExpr("*", "n_matched / n_requests AS coverage")
    )


def greedy_library_cover(
    linkage: Linkage, contenders: int = _MAX_CANDIDATE_SOURCES
) -> DataFrame:
    """Compute a greedy set cover by repeatedly picking the ``source`` that covers the most uncovered requests.

    A source's marginal gain never increases, so one pass over the data determines every pick among the top
    ``contenders`` sources that still outranks the best excluded source. The index must include ``source``.
    """
    entry_sources = (
        linkage.matched_holdings()
        .where("source IS NOT NULL")
        .selectExpr(*INDEX_ENTRY_COLUMNS, "source")
        .distinct()
    )
    weights = linkage.requests.frame.groupBy("search_id").agg(
        expr("count(*) AS n_requests")
    )
    search_sources = (
        linkage.per_search(entry_sources).selectExpr("search_id", "source").distinct()
    )
    uncovered = checkpoint(search_sources.join(weights, "search_id"))

    picks: list[tuple[str, int]] = []
    while True:
        gains = uncovered.groupBy("source").agg(expr("sum(n_requests) AS gain"))
        top_gains = [
            tuple(row)
            for row in gains.orderBy(desc("gain"), "source").take(contenders + 1)
        ]
        if not top_gains:
            break
        sources = [source for source, _ in top_gains[:contenders]]
        best_excluded = top_gains[contenders] if len(top_gains) > contenders else None
        new_picks = _pick_greedy_sources(
            _count_requests_by_source_set(uncovered, sources), best_excluded
        )
        picks += new_picks
        if best_excluded is None:
            break
        covered = uncovered.where(
            col("source").isin([source for source, _ in new_picks])
        )
        uncovered = checkpoint(uncovered.join(covered, "search_id", "anti"))

    running_totals = accumulate(gain for _, gain in picks)
    rows = [
        (pick_no, *pick, total)
        for pick_no, (pick, total) in enumerate(zip(picks, running_totals), 1)
    ]
    return small_table(
        entry_sources.sparkSession,
        rows,
        "pick_no int, source string, n_added bigint, n_covered bigint",
    )


def _count_requests_by_source_set(
    search_sources: DataFrame, sources: list[str]
) -> dict[frozenset[str], int]:
    """Count requests by the exact subset of ``sources`` that covers them."""
    histogram = (
        search_sources.withColumn("place", array_position(lit(sources), col("source")))
        .where("place > 0")
        .groupBy("search_id", "n_requests")
        .agg(expr("bit_or(shiftleft(1, int(place - 1))) AS bits"))
        .groupBy("bits")
        .sum("n_requests")
    )
    return {
        frozenset(source for i, source in enumerate(sources) if bitmask >> i & 1): count
        for bitmask, count in histogram.collect()
    }


def _pick_greedy_sources(
    request_counts: dict[frozenset[str], int], best_excluded: tuple[str, int] | None
) -> list[tuple[str, int]]:
    """Return greedy ``(source, gain)`` picks, stopping once ``best_excluded`` would rank first."""
    picks = []
    while request_counts:
        gains: Counter[str] = Counter(dict([best_excluded]) if best_excluded else {})
        for source_set, count in request_counts.items():
            gains.update(dict.fromkeys(source_set, count))
        best = min(gains.items(), key=lambda pick: (-pick[1], pick[0]))
        if best == best_excluded:
            break
        picks.append(best)
        request_counts = {
            source_set: count
            for source_set, count in request_counts.items()
            if best[0] not in source_set
        }
    return picks

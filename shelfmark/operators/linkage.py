"""Link requests to the catalog rows that match them.

Matching runs on distinct keys, so that a frequently requested or reprinted work is compared once:

* A *search* is a distinct combination of a request's title key and name keys.
* An *index entry* is a distinct pair of author key (``filed_under``) and catalog title key. Every
  title also has an entry under :data:`ANY_AUTHOR_KEY`, for title-only searches.
* A *block* (``shelf``) groups the entries that are searched together: those of authors who differ only in
  initials, or those of all authors that match one frequently requested name. Searches are assigned to blocks,
  so the requests for a common surname are never cross-joined with every author who has it.
* A *link* joins a search to an index entry that it matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from shelfmark.functions.keys import (
    catalog_author_key,
    request_name_keys,
    request_title_key,
    title_key,
)
from shelfmark.functions.rows import stacked
from shelfmark.functions.similarity import bare_name
from shelfmark.functions.text import digest
from shelfmark.operators.name_join import (
    common_name_tokens,
    fuzzy_name_join,
    index_names,
    subset_name_join,
)
from shelfmark.operators.text_join import title_join
from shelfmark.plans.checkpoints import Staged, checkpoint, stage
from shelfmark.plans.concurrency import run_concurrently, task_count
from shelfmark.plans.counting import item_classes
from shelfmark.plans.joins import expanding_join, skew_join
from shelfmark.rules import DEFAULT_RULES, MatchRules

ANY_AUTHOR_KEY = ""
INDEX_ENTRY_COLUMNS = ("filed_under", "title_key")
_ANY_AUTHOR_SQL = f"'{ANY_AUTHOR_KEY}'"
_SEARCH_COLUMNS = ("search_id", "wanted_title")
_BARE_NAME_COLUMNS = ("bare_name", "bare_author")
# Keys are trimmed, so this suffix cannot collide with an author's block key.
_NAME_BLOCK_MARKER = " "
_NAME_SIMILARITY = (
    "if(count(similarity) = count(*), max(similarity), NULL) AS name_similarity"
)

_MAX_HOT_SEARCHES = 2048
_HOT_SEARCH_MIN_REQUESTS = 256
_REQUESTS_PER_SALT = 16
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class CatalogIndex:
    """A normalized, indexed catalog that can be reused across lookups.

    Attributes:
        rows: Every catalog row: the retained columns, ``title_key`` and ``author_key``.
        cards: The index entries: distinct ``filed_under`` and ``title_key`` pairs, plus one entry with
            a null title per author key. ``bare_author`` is ``filed_under`` without initials.
        common_tokens: The name tokens that are too frequent to be selective in a lookup.
    """

    rows: DataFrame
    cards: Staged
    common_tokens: list[str]

    @classmethod
    def of_keyed_rows(cls, rows: DataFrame) -> "CatalogIndex":
        """Index materialized rows that already have a ``title_key`` and an ``author_key``."""
        return cls.of_cards(rows, stage(build_index_entries(rows)))

    @classmethod
    def of_cards(cls, rows: DataFrame, entries: Staged) -> "CatalogIndex":
        """Create an index from materialized rows and their materialized :func:`build_index_entries` output."""
        return cls(
            rows,
            entries,
            common_name_tokens(entries.where("title_key IS NULL"), "filed_under"),
        )

    def author_keys(self) -> DataFrame:
        """Return the catalog's distinct ``author_key`` values."""
        author_entries = self.cards.frame.where(
            f"title_key IS NULL AND filed_under != {_ANY_AUTHOR_SQL}"
        )
        return author_entries.selectExpr("filed_under AS author_key")

    @cached_property
    def bare_authors(self) -> DataFrame:
        """Each ``bare_author`` (author key without initials) and ``n_cards``, its count of entries with a title."""
        authors = self.cards.frame.where(f"filed_under != {_ANY_AUTHOR_SQL}").groupBy(
            "bare_author"
        )
        return checkpoint(
            authors.agg(F.count("title_key")).toDF("bare_author", "n_cards")
        )

    def holdings(self) -> DataFrame:
        """Return the catalog rows with ``filed_under``, once for each index entry they belong to."""
        exploded = self.rows.selectExpr(
            "*", stacked(["filed_under"], [[_ANY_AUTHOR_SQL], ["author_key"]])
        )
        return exploded.where("title_key IS NOT NULL AND filed_under IS NOT NULL")


@dataclass(frozen=True)
class PreparedRequests(Staged):
    """Normalized, staged requests: the retained columns, ``wanted_title``, ``name_keys`` and ``search_id``.

    Attributes:
        names: ``search_id``, ``wanted_title`` and each ``bare_name`` of the searches with a title.
        name_index: Each ``bare_name`` with its ``n_searches``, indexed for token subset matching.
        popular: Approximate request counts for up to 2,048 hot searches, those with hundreds of requests or more.
    """

    names: Staged
    name_index: Staged
    popular: dict[str, int]

    @classmethod
    def of_keyed_rows(cls, rows: DataFrame) -> "PreparedRequests":
        """Prepare rows that already have a ``wanted_title`` and ``name_keys``."""
        observation = Observation()
        top_k_sql = f"approx_top_k(search_id, {_MAX_HOT_SEARCHES})"
        hot_searches = expr(
            f"filter({top_k_sql}, search -> search.count >= {_HOT_SEARCH_MIN_REQUESTS}) AS popular"
        )
        keyed = stage(
            rows.withColumn("search_id", digest("wanted_title", "name_keys")).observe(
                observation, hot_searches
            )
        )
        with_title = keyed.frame.where("wanted_title IS NOT NULL")
        exploded = with_title.selectExpr(
            *_SEARCH_COLUMNS, "explode(name_keys) AS name_key"
        )
        names = stage(
            exploded.select(
                *_SEARCH_COLUMNS, bare_name("name_key").alias("bare_name")
            ).distinct()
        )
        name_counts = Staged(
            names.frame.groupBy("bare_name").agg(expr("count(*) AS n_searches")),
            names.size,
        )
        return cls(
            keyed.frame,
            keyed.size,
            names,
            index_names(name_counts, "bare_name"),
            dict(observation.get["popular"]),
        )


@dataclass(frozen=True)
class Linkage:
    """The result of a lookup, before it is expanded to individual requests and volumes.

    Attributes:
        requests: Every request that was looked up.
        catalog: The catalog that was searched.
        shelves: Author-to-block mapping: each searched block (``shelf``) with each ``bare_author`` in it.
        visits: Search-to-block mapping: ``search_id``, ``wanted_title`` and each ``shelf`` matched by
            one of the search's names, with a ``similarity`` for fuzzy matches.
        links: ``search_id``, the index entry, a ``name_similarity`` if the author is only a fuzzy
            match, ``title_score`` and the ``length_gap`` between the two title keys.
    """

    requests: PreparedRequests
    catalog: CatalogIndex
    shelves: Staged
    visits: Staged
    links: Staged

    def probes(self) -> DataFrame:
        """Return ``search_id``, ``wanted_title`` and each matching ``filed_under``, with its ``name_similarity``."""
        authors = self.catalog.cards.frame.where("title_key IS NULL").select(
            "filed_under", "bare_author"
        )
        search_authors = expanding_join(
            skew_join(authors, self.shelves, "bare_author", stored=True),
            self.visits,
            "shelf",
        )
        return search_authors.groupBy(*_SEARCH_COLUMNS, "filed_under").agg(
            expr(_NAME_SIMILARITY)
        )

    def pairs(self, request_id: str = "request_id") -> DataFrame:
        """Return the distinct matching pairs of ``request_id`` and ``volume_id``."""
        volumes = self.hits().selectExpr("search_id", "volume_id").distinct()
        return self.per_request(volumes).selectExpr(request_id, "volume_id")

    def hits(self) -> DataFrame:
        """Return each matching catalog row once per search, with the link columns."""
        return skew_join(
            self.catalog.holdings(), self.links, INDEX_ENTRY_COLUMNS, stored=True
        )

    def matched_holdings(self) -> DataFrame:
        """Return the catalog rows of each linked index entry. Aggregate these before expanding."""
        return skew_join(
            self.catalog.holdings(),
            self.links,
            INDEX_ENTRY_COLUMNS,
            "semi",
            stored=True,
        )

    def matched_requests(self) -> DataFrame:
        """Return the requests with at least one match."""
        return skew_join(
            self.requests.frame, self.links, "search_id", "semi", stored=True
        )

    def unmatched_requests(self) -> DataFrame:
        """Return the requests with no match."""
        return skew_join(
            self.requests.frame, self.links, "search_id", "anti", stored=True
        )

    def per_search(self, entry_rows: DataFrame) -> DataFrame:
        """Expand rows keyed by index entry to one row per linked search."""
        return expanding_join(entry_rows, self.links, INDEX_ENTRY_COLUMNS)

    def per_request(self, search_rows: DataFrame) -> DataFrame:
        """Expand rows keyed by ``search_id`` to one row per request."""
        if not self.requests.popular:
            return expanding_join(search_rows, self.requests, "search_id")
        # One row may hold a long list of ids, so salt hot searches to spread even a single row's requests across tasks.
        hot_searches = self.requests.popular
        max_salts = _SALTS_PER_TASK * task_count(search_rows.sparkSession)
        salt_map_args = ", ".join(
            f"'{search_id}', {min(count // _REQUESTS_PER_SALT, max_salts)}"
            for search_id, count in hot_searches.items()
        )
        num_salts = when(
            col("search_id").isin(list(hot_searches)),
            expr(f"map({salt_map_args})[search_id]"),
        ).otherwise(1)
        salted_requests = stage(
            self.requests.frame.withColumn("_share", pmod(expr("hash(*)"), num_salts))
        )
        replicated = search_rows.withColumn(
            "_share", explode(sequence(lit(0), num_salts - 1))
        )
        return expanding_join(
            replicated, salted_requests, ["search_id", "_share"]
        ).drop("_share")

    def per_match(self, entry_rows: DataFrame) -> DataFrame:
        """Expand rows keyed by index entry to one row per matching request."""
        return self.per_request(self.per_search(entry_rows))

    def volume_classes(self, matched: DataFrame | None = None) -> DataFrame:
        """Return the links with each ``author_key`` and volume equivalence class, for distinct counts.

        Args:
            matched: The result of :meth:`matched_holdings`, if it is already materialized.
        """
        matched = self.matched_holdings() if matched is None else matched
        return self.per_search(
            item_classes(matched, [*INDEX_ENTRY_COLUMNS, "author_key"], ["volume_id"])
        )


def add_catalog_keys(
    catalog: DataFrame, keep_columns: Sequence[str] = ("volume_id",)
) -> DataFrame:
    """Select ``keep_columns`` from the catalog and add ``title_key`` and ``author_key``."""
    return catalog.select(
        *keep_columns,
        title_key("title").alias("title_key"),
        catalog_author_key("author").alias("author_key"),
    )


def build_index_entries(rows: DataFrame) -> DataFrame:
    """Build the entries of a :class:`CatalogIndex` from rows that have a ``title_key`` and an ``author_key``."""
    entries_sql = stacked(
        INDEX_ENTRY_COLUMNS,
        [
            (_ANY_AUTHOR_SQL, "title_key"),
            ("author_key", "title_key"),
            ("author_key", "NULL"),
        ],
    )
    entries = rows.selectExpr(entries_sql).where("filed_under IS NOT NULL").distinct()
    return entries.withColumn("bare_author", bare_name("filed_under"))


def add_request_keys(
    requests: DataFrame, keep_columns: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Select ``keep_columns`` from the requests and add the ``wanted_title`` key and ``name_keys``."""
    return requests.select(
        *keep_columns,
        request_title_key("title").alias("wanted_title"),
        array_distinct(request_name_keys("author")).alias("name_keys"),
    )


def index_catalog(
    catalog: DataFrame, keep_columns: Sequence[str] = ("volume_id",)
) -> CatalogIndex:
    """Index any table that has a ``title`` and an ``author`` heading."""
    return CatalogIndex.of_keyed_rows(
        checkpoint(add_catalog_keys(catalog, keep_columns))
    )


def prepare_requests(
    requests: DataFrame, keep_columns: Sequence[str] = ("request_id",)
) -> PreparedRequests:
    """Add match keys and a ``search_id`` to any table with ``author`` and ``title`` columns."""
    return PreparedRequests.of_keyed_rows(add_request_keys(requests, keep_columns))


def link(
    requests: PreparedRequests, catalog: CatalogIndex, rules: MatchRules = DEFAULT_RULES
) -> Linkage:
    """Find all matches by blocking on author, then comparing titles within each block."""
    author_matches = stage(_match_authors(requests, catalog, rules))
    search_blocks = stage(_search_blocks(requests, author_matches))
    author_blocks = _stage_author_blocks(author_matches, search_blocks)
    # Deduplicate: searches that differ only in how they spell a name share the same title and block.
    block_titles = Staged(
        search_blocks.frame.select("shelf", "wanted_title").distinct(),
        search_blocks.size,
    )
    entries = _index_entries_for_blocks(author_blocks, catalog)
    title_columns = ("wanted_title", "title_key")
    title_matches = title_join(
        block_titles, entries, title_columns, rules.min_title_sim, ["shelf"]
    )
    # Most search-block pairs have no match, so the matches may be broadcastable even when the pairs are far too large.
    if search_blocks.fits_broadcast:
        search_matches = skew_join(
            title_matches, search_blocks, block_titles.frame.columns
        )
    else:
        search_matches = skew_join(
            search_blocks.frame, title_matches, block_titles.frame.columns, stored=True
        )
    links = search_matches.groupBy("search_id", *INDEX_ENTRY_COLUMNS).agg(
        expr(_NAME_SIMILARITY),
        expr("max(title_score) AS title_score"),
        expr("max(abs(length(wanted_title) - length(title_key))) AS length_gap"),
    )
    return Linkage(requests, catalog, author_blocks, search_blocks, stage(links))


def link_tables(
    requests: DataFrame,
    catalog: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    request_columns: Sequence[str] = ("request_id",),
    catalog_columns: Sequence[str] = ("volume_id",),
) -> Linkage:
    """Prepare two raw tables, keeping the named columns, and :func:`link` them."""
    prepared, index = run_concurrently(
        requests.sparkSession,
        lambda: prepare_requests(requests, request_columns),
        lambda: index_catalog(catalog, catalog_columns),
    )
    return link(prepared, index, rules)


def _match_authors(
    requests: PreparedRequests, catalog: CatalogIndex, rules: MatchRules
) -> DataFrame:
    """Return matching ``bare_name`` and ``bare_author`` pairs with their block (``shelf``) and any ``similarity``."""
    authors = catalog.bare_authors
    # Replicate the smaller side: the name's searches to the author's block, or the author's entries to the name's.
    subset_matches = subset_name_join(
        requests.name_index, authors, "bare_author", catalog.common_tokens
    ).selectExpr(
        *_BARE_NAME_COLUMNS,
        f"if(n_cards < n_searches, bare_name || '{_NAME_BLOCK_MARKER}', bare_author) AS shelf",
        "float(NULL) AS similarity",
    )
    if not rules.fuzzy_authors:
        return subset_matches
    names = Staged(
        requests.names.frame.select("bare_name").distinct(), requests.names.size
    )
    fuzzy_matches = fuzzy_name_join(
        names, authors.select("bare_author"), _BARE_NAME_COLUMNS, rules.min_author_sim
    )
    return subset_matches.union(
        fuzzy_matches.selectExpr(*_BARE_NAME_COLUMNS, "bare_author", "similarity")
    )


def _search_blocks(requests: PreparedRequests, author_matches: Staged) -> DataFrame:
    title_only = (
        requests.frame.where("wanted_title IS NOT NULL AND size(name_keys) = 0")
        .select(*_SEARCH_COLUMNS)
        .distinct()
    )
    with_author = skew_join(
        author_matches.frame.drop("bare_author").distinct(), requests.names, "bare_name"
    )
    return with_author.select(*_SEARCH_COLUMNS, "shelf", "similarity").union(
        title_only.selectExpr("*", _ANY_AUTHOR_SQL, "NULL")
    )


def _stage_author_blocks(author_matches: Staged, search_blocks: Staged) -> Staged:
    any_author_block = search_blocks.frame.where(
        f"shelf = {_ANY_AUTHOR_SQL}"
    ).selectExpr("shelf", "shelf AS bare_author")
    author_blocks = (
        author_matches.frame.select("shelf", "bare_author")
        .union(any_author_block)
        .distinct()
    )
    estimated = Staged(author_blocks, author_matches.size + search_blocks.size)
    return estimated if estimated.fits_broadcast else stage(author_blocks)


def _index_entries_for_blocks(
    author_blocks: Staged, catalog: CatalogIndex
) -> DataFrame:
    """Return only the requested authors' entries, keeping the rest out of the title join's shuffle and Python UDF."""
    title_entries = catalog.cards.frame.where("title_key IS NOT NULL")
    return checkpoint(
        skew_join(title_entries, author_blocks, "bare_author", stored=True).drop(
            "bare_author"
        )
    )

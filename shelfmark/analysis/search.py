"""Search the catalog by ISBN or by Jaccard similarity of title words."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, split

from shelfmark.functions.fields import isbn_key
from shelfmark.functions.keys import request_title_key, title_key
from shelfmark.functions.text import digest, words
from shelfmark.operators.linkage import add_catalog_keys, add_request_keys
from shelfmark.operators.pairs import judge_authors, judge_titles
from shelfmark.plans.checkpoints import checkpoint, stage
from shelfmark.plans.joins import expanding_join, skew_join
from shelfmark.plans.rarity import common_words, sort_by_rarity

_MIN_TITLE_WORDS = 3
_MAX_PAIRED_WORDS = 24


def search_by_isbn(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the volumes that match each request's ``isbn``, flagging whether author and title also match.

    Match rules are evaluated once per distinct search and edition, rather than per request and volume.
    """
    isbn_requests = requests.withColumn("isbn_key", isbn_key("isbn")).where(
        "isbn_key IS NOT NULL"
    )
    search_cols = ("isbn_key", "wanted_title", "name_keys")
    keyed_requests = stage(
        add_request_keys(isbn_requests, ["request_id", "isbn_key"]).withColumn(
            "search_id", digest(*search_cols)
        )
    )

    exploded_catalog = catalog.withColumn("piece", explode(split("isbn", ",")))
    catalog_isbns = exploded_catalog.select(
        "volume_id", "title", "author", isbn_key("piece").alias("isbn_key")
    )
    edition_cols = ("isbn_key", "title_key", "author_key")
    isbn_matches = add_catalog_keys(
        skew_join(catalog_isbns, keyed_requests, "isbn_key", "semi"),
        ["volume_id", "isbn_key"],
    )
    edition_volumes = checkpoint(
        isbn_matches.distinct().withColumn("edition_id", digest(*edition_cols))
    )

    searches = stage(keyed_requests.frame.drop("request_id").distinct())
    evaluated_pairs = judge_authors(
        judge_titles(
            expanding_join(
                edition_volumes.drop("volume_id").distinct(), searches, "isbn_key"
            )
        )
    )
    match_flags = stage(
        evaluated_pairs.selectExpr(
            "search_id", "edition_id", "author_matched AND title_matched AS matched"
        )
    )
    volumes = (
        expanding_join(
            edition_volumes.select("edition_id", "volume_id"), match_flags, "edition_id"
        )
        .groupBy("search_id", "volume_id")
        .agg(expr("any(matched) AS text_matched"))
    )
    return expanding_join(volumes, keyed_requests, "search_id").select(
        "request_id", "volume_id", "isbn_key", "text_matched"
    )


def search_by_word_set(
    requests: DataFrame, catalog: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return catalog title keys whose word-set ``jaccard`` similarity to a requested title is at least ``threshold``.

    Titles with fewer than three words are excluded. Otherwise there are no false negatives.
    """
    keyed_requests = stage(
        requests.select("request_id", request_title_key("title").alias("wanted_title"))
    )
    request_sets = stage(_build_word_sets(keyed_requests.frame, "wanted_title"))
    catalog_sets = stage(
        _build_word_sets(
            catalog.select(title_key("title").alias("title_key")), "title_key"
        )
    )
    frequent_words = common_words(catalog_sets, "words")
    signature_matches = skew_join(
        _build_prefix_signatures(catalog_sets.frame, frequent_words, threshold),
        _build_prefix_signatures(request_sets.frame, frequent_words, threshold).toDF(
            "wanted_id", "signature"
        ),
        "signature",
    )
    candidates = skew_join(
        catalog_sets.frame, signature_matches.select("id", "wanted_id").distinct(), "id"
    )
    similar_pairs = (
        skew_join(
            candidates,
            request_sets.select(
                "wanted_title", "words AS wanted_words", "id AS wanted_id"
            ),
            "wanted_id",
        )
        .selectExpr(
            "wanted_title",
            "title_key",
            "size(array_intersect(words, wanted_words)) AS n_shared",
            "size(array_union(words, wanted_words)) AS n_either",
        )
        .where(
            f"n_shared * {threshold.denominator} >= n_either * {threshold.numerator}"
        )
    )
    return skew_join(similar_pairs, keyed_requests, "wanted_title").selectExpr(
        "request_id", "title_key", "n_shared / n_either AS jaccard"
    )


def _build_word_sets(df: DataFrame, key_col: str) -> DataFrame:
    """Return each distinct ``key_col`` value that meets the minimum word count, with its ``words`` and an ``id``."""
    return (
        df.select(key_col)
        .distinct()
        .withColumn("words", words(key_col))
        .where(f"size(words) >= {_MIN_TITLE_WORDS}")
        .select(key_col, "words", digest(key_col).alias("id"))
    )


def _build_prefix_signatures(
    word_sets: DataFrame, frequent_words: list[str], threshold: Fraction
) -> DataFrame:
    """Build prefix-filter signatures per ``id``. Any two titles that meet ``threshold`` share at least one.

    Words are sorted rarest first. If a matching title can lack at most s of a title's words, two of the
    first s + 2 words must be shared, so titles are joined on pairs of prefix words. A long title would produce
    too many pairs, so it is joined on single prefix words instead, with titles long enough to match it.
    """
    max_missing = f"int(size(words) * {threshold.denominator - threshold.numerator} div {threshold.denominator})"
    partner_words = f"if(n_words <= {_MAX_PAIRED_WORDS}, slice(leading, place + 2, n_words), array())"
    empty_partner = (
        f"if(n_words > {int(_MAX_PAIRED_WORDS * threshold)}, array(''), array())"
    )
    return (
        word_sets.withColumn(
            "leading",
            F.slice(
                sort_by_rarity("words", frequent_words), 1, expr(f"{max_missing} + 2")
            ),
        )
        .selectExpr(
            "id",
            "size(words) AS n_words",
            "leading",
            "posexplode_outer(leading) AS (place, word)",
        )
        .selectExpr(
            "id", "word", f"explode({partner_words} || {empty_partner}) AS partner"
        )
        .selectExpr("id", "xxhash64(word, partner) AS signature")
    )

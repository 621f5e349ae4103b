"""Rank catalog titles by IDF-weighted cosine similarity, so that rare words count most.

A word that occurs in d of the N distinct titles has weight ln((N + 1) / (d + 1)) + 1. Only the
squared weights are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from shelfmark.functions.keys import request_title_key, title_key
from shelfmark.functions.text import words
from shelfmark.plans.checkpoints import Staged, checkpoint, stage
from shelfmark.plans.joins import skew_join
from shelfmark.plans.ranking import top_per_group

_MAX_RARE_WORD_SHARE = 0.02
_RANKING_DECIMALS = 9


def search_titles_by_cosine(
    entries: DataFrame, catalog: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` catalog title keys with the highest ``cosine`` for each ``entry_id``.

    Joining on common words like "the" would pair every entry with much of the catalog, so a first
    pass scores each entry only against titles that share one of its rare words. The entry's
    ``k``-th score becomes the threshold for a second pass, which prunes titles whose shared words
    have too little weight to reach it. The result is exact.
    """
    keys = checkpoint(
        catalog.select(title_key("title").alias("title_key"))
        .where("title_key != ''")
        .distinct()
    )
    postings = _explode_words(keys, "title_key")
    weights = stage(_compute_idf_weights(postings, keys.count()))
    norm = expr("sqrt(sum(square)) AS norm")
    titles = checkpoint(
        skew_join(postings, weights, "word").groupBy("title_key").agg(norm)
    )
    entry_terms = stage(_build_entry_terms(entries, weights))

    def search_top_k(probe_terms: Staged, threshold: str) -> DataFrame:
        hits = skew_join(_explode_words(titles, "title_key"), probe_terms, "word")
        # This is an upper bound on the cosine when the word is the pair's highest-weighted shared word.
        candidates = hits.where(
            f"this_and_lighter / (norm * entry_norm) >= {threshold}"
        )
        return _rank(
            candidates.select("entry_id", "title_key", "norm").distinct(),
            entry_terms,
            k,
        )

    first_pass = search_top_k(entry_terms.where("is_rare"), threshold="0")
    # Lower the threshold slightly so that titles that tie with it after rounding are not pruned.
    thresholds = first_pass.where(f"hit_rank = {k}").selectExpr(
        "entry_id", f"cosine - 2e-{_RANKING_DECIMALS} AS bar"
    )
    return search_top_k(
        stage(entry_terms.frame.join(thresholds, "entry_id", "left")),
        threshold="coalesce(bar, 0)",
    )


def _explode_words(df: DataFrame, key_column: str) -> DataFrame:
    return df.withColumn("word", explode(words(key_column)))


def _compute_idf_weights(postings: DataFrame, n_titles: int) -> DataFrame:
    return postings.groupBy("word").agg(
        expr(f"pow(ln({n_titles + 1} / (count(*) + 1)) + 1, 2) AS square"),
        expr(f"count(*) <= {n_titles * _MAX_RARE_WORD_SHARE} AS is_rare"),
    )


def _build_entry_terms(entries: DataFrame, weights: Staged) -> DataFrame:
    """Return one row per entry and title word, limited to words in the catalog vocabulary."""
    entry_keys = entries.select(
        "entry_id", request_title_key("title").alias("wanted_title")
    )
    return skew_join(
        _explode_words(entry_keys, "wanted_title"), weights, "word"
    ).selectExpr(
        "entry_id",
        "word",
        "square",
        "is_rare",
        "sqrt(sum(square) OVER (PARTITION BY entry_id)) AS entry_norm",
        "sum(square) OVER (PARTITION BY entry_id ORDER BY square) AS this_and_lighter",
    )


def _rank(candidates: DataFrame, entry_terms: Staged, k: int) -> DataFrame:
    scored = (
        skew_join(
            _explode_words(candidates, "title_key"), entry_terms, ["entry_id", "word"]
        )
        .groupBy("entry_id", "title_key", "norm", "entry_norm")
        .agg(expr("sum(square) / (norm * entry_norm) AS cosine"))
    )
    sort_order = [F.round("cosine", _RANKING_DECIMALS).desc(), "title_key"]
    hits = top_per_group(scored, ["entry_id"], sort_order, k, "hit_rank")
    return hits.selectExpr("entry_id", "hit_rank", "title_key", "cosine")

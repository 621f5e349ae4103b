"""Learn edit costs from confirmed matches, so that common typos cost less than rare ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    stack,
    struct,
    transform,
)

from shelfmark.functions.similarity import (
    compact_name,
    name_similarity,
    truncate_to_shorter,
)
from shelfmark.kernels.alignment import edit_scripts
from shelfmark.learning.labels import with_labels
from shelfmark.operators.pairs import judge_pairs, key_pairs
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.joins import skew_join
from shelfmark.rules import DEFAULT_RULES

# Below this similarity, strings are unrelated rather than misspelled, and their edits are noise.
NEAR_MISS_THRESHOLD = 0.5
_EDIT_COLUMNS = ["field", "printed", "typed"]


def rescore_near_misses(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rescore the pairs that narrowly fail the fuzzy rules, using learned edit costs.

    Returns:
        ``pair_id`` and ``label``; ``title_score`` and ``author_score`` at unit costs, each with
        a ``learned_`` counterpart; and ``rescued``, true if both learned scores meet their thresholds.
    """
    scored_pairs = checkpoint(_select_plausible_pairs(with_labels(pairs, reviews)))
    edits = checkpoint(_edits(scored_pairs.where("label OR NOT matched")))
    score_adjustments = (
        skew_join(
            edits.where("NOT matched"),
            learn_edit_costs(edits.where("label")),
            _EDIT_COLUMNS,
        )
        .groupBy("pair_id")
        .pivot("field", ["title", "author"])
        .agg(expr("sum((1 - cost) / length)"))
    )
    return (
        scored_pairs.where("NOT matched")
        .join(score_adjustments, "pair_id", "left")
        .selectExpr(
            "pair_id",
            "label",
            "title_score",
            "float(title_score + coalesce(title, 0)) AS learned_title_score",
            "author_score",
            "float(author_score + coalesce(author, 0)) AS learned_author_score",
        )
        .selectExpr(
            "*",
            f"learned_title_score >= {DEFAULT_RULES.min_title_sim}F"
            f" AND learned_author_score >= {DEFAULT_RULES.min_author_sim}F AS rescued",
        )
    )


def learn_edit_costs(edits: DataFrame) -> DataFrame:
    """Learn costs from observed edits (``field``, ``printed``, ``typed``) and return those below 1.

    An edit's cost is its surprisal divided by the mean surprisal of edits in its field. Edits are counted
    once per ``pair_id``, and each count is reduced by one so that a pair cannot lower its own edit costs.
    """
    edit_counts = checkpoint(
        edits.groupBy(*_EDIT_COLUMNS).agg(expr("count(DISTINCT pair_id) AS n"))
    )
    field_stats = edit_counts.groupBy("field").agg(
        expr("sum(n) AS total"), expr("ln(sum(n)) - sum(n * ln(n)) / sum(n) AS entropy")
    )
    return (
        edit_counts.where("n > 1")
        .join(field_stats, "field")
        .selectExpr(
            *_EDIT_COLUMNS,
            "round(ln(total / (n - 1)) / greatest(entropy, 1), 6) AS cost",
        )
        .where("cost < 1")
    )


def _select_plausible_pairs(labeled_pairs: DataFrame) -> DataFrame:
    return (
        judge_pairs(key_pairs(labeled_pairs))
        .selectExpr(
            "pair_id",
            "label",
            "title_key",
            "wanted_title",
            "author_key",
            "name_keys",
            "title_matched AND fuzzy_matched AS matched",
            "title_score",
            "if(author_matched, 1F, author_similarity) AS author_score",
        )
        .where(
            f"author_score >= {NEAR_MISS_THRESHOLD} AND title_score >= {NEAR_MISS_THRESHOLD}"
        )
    )


def _edits(scored_pairs: DataFrame) -> DataFrame:
    """Return one row per edit between each pair's truncated titles and between its most similar author names."""
    scored_names = transform(
        "name_keys",
        lambda name: struct(name_similarity(name, "author_key"), name.alias("name")),
    )
    edits_udf = arrow_udf(edit_scripts, "array<struct<printed: string, typed: string>>")
    title_cols = (
        lit("title"),
        col("title_score"),
        *truncate_to_shorter("title_key", "wanted_title"),
    )
    closest_name = compact_name(array_max(scored_names)["name"])
    author_cols = (
        lit("author"),
        col("author_score"),
        compact_name("author_key"),
        closest_name,
    )
    pair_cols = ("pair_id", "label", "matched")
    return (
        scored_pairs.select(
            *pair_cols,
            stack(lit(2), *title_cols, *author_cols).alias("field", "score", "a", "b"),
        )
        .where("score < 1")
        .select(
            *pair_cols,
            "field",
            expr("greatest(length(a), length(b)) AS length"),
            inline(edits_udf("a", "b")),
        )
    )

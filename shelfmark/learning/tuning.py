"""Tune the thresholds of the rule-based matcher with a grid search over labeled pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, explode, expr, lit, row_number

from shelfmark.learning.labels import with_labels
from shelfmark.operators.pairs import judge_pairs, key_pairs

TITLE_PERCENTS = (50, 60, 70, 80, 90, 100)
AUTHOR_PERCENTS = (60, 70, 80, 90)

# Token-only matching is the strictest author rule, so its sentinel ranks above every percentage.
_FUZZY_OFF = 101


def evaluate_threshold_grid(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the confusion matrix and F1 score for each combination of title threshold and author rule.

    Each pair is scored once and bucketed by the strictest thresholds it passes, which leaves fewer
    than a hundred groups to evaluate against the grid. Ties for ``is_best`` go to stricter rules.
    """
    author_level = f"if(author_matched, {_FUZZY_OFF}, {_highest_threshold_sql('author_similarity', AUTHOR_PERCENTS)})"
    level_counts = (
        judge_pairs(key_pairs(with_labels(pairs, reviews).where("label IS NOT NULL")))
        .selectExpr(
            "label",
            f"{_highest_threshold_sql('title_score', TITLE_PERCENTS)} AS title_level",
            f"{author_level} AS author_level",
        )
        .groupBy("label", "title_level", "author_level")
        .agg(expr("count(*) AS n"))
    )
    # Add a zero-count row so that the full grid is returned even when no pairs are labeled.
    level_counts = level_counts.union(pairs.sparkSession.sql("SELECT true, 0, 0, 0L"))
    confusion_conditions = {
        "true_pos": "label AND predicted",
        "false_pos": "NOT label AND predicted",
        "false_neg": "label AND NOT predicted",
        "true_neg": "NOT label AND NOT predicted",
    }
    rank_window = Window.orderBy(desc("f1"), desc("title_pct"), desc("author_pct"))
    return (
        level_counts.withColumn("title_pct", explode(lit(list(TITLE_PERCENTS))))
        .withColumn("author_pct", explode(lit([*AUTHOR_PERCENTS, _FUZZY_OFF])))
        .selectExpr(
            "*", "title_level >= title_pct AND author_level >= author_pct AS predicted"
        )
        .groupBy("title_pct", "author_pct")
        .agg(
            *(
                expr(f"sum(if({condition}, n, 0)) AS {name}")
                for name, condition in confusion_conditions.items()
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg), 0) AS f1",
        )
        .select(
            "title_pct",
            expr(
                f"if(author_pct = {_FUZZY_OFF}, 'off', string(author_pct)) AS author_rule"
            ),
            *confusion_conditions,
            "f1",
            (row_number().over(rank_window) == 1).alias("is_best"),
        )
    )


def _highest_threshold_sql(score_col: str, percents: tuple[int, ...]) -> str:
    level_exprs = (
        f"if({score_col} >= float({percent / 100}), {percent}, 0)"
        for percent in percents
    )
    return f"greatest({', '.join(level_exprs)})"

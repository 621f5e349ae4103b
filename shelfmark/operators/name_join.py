"""Joins on name keys that implement the author matching rules."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.similarity import max_edit_rate, compact_name, name_tokens
from shelfmark.operators.text_join import spelling_join
from shelfmark.plans.checkpoints import Staged, stage
from shelfmark.plans.joins import skew_join
from shelfmark.plans.rarity import common_words, sort_by_rarity

# Longer names are indexed by single tokens, since their pairs would grow quadratically.
_MAX_PAIRED_TOKENS = 8
# Minimum ratio between the longest and the shortest spelling in a length band.
_MIN_BAND_RATIO = 1.2


def index_names(table: Staged, name_column: str) -> Staged:
    """Index a table by ``name_column`` for use as the left side of :func:`subset_name_join`."""
    signatures = _explode_signatures(
        table.frame, name_column, common_name_tokens(table, name_column), is_left=True
    )
    return stage(
        signatures.withColumnsRenamed(
            {"_tokens": "_left_tokens", "_seeks": "_left_seeks"}
        )
    )


def common_name_tokens(table: Staged, name_column: str) -> list[str]:
    """Return the name tokens that are too frequent in a table to be selective in a lookup."""
    return common_words(table, name_tokens(name_column))


def subset_name_join(
    index: Staged, right: DataFrame, name_column: str, common_tokens: Sequence[str]
) -> DataFrame:
    """Join rows whose name keys are equal, or where one token set is a subset of the other.

    The name with fewer tokens probes the other table's token pairs with its two rarest
    tokens, so that sharing only a common forename or surname generates no candidates.

    Args:
        index: The smaller table, from :func:`index_names`.
        right: A table that shares no column names with ``index``.
        name_column: The right table's key column.
        common_tokens: The right table's :func:`common_name_tokens`; they affect only performance.

    Returns:
        The columns of both tables, with one row per matching pair.
    """
    # Null-safe comparisons keep Spark from inferring null checks that would tokenize each name again.
    return (
        skew_join(
            _explode_signatures(right, name_column, common_tokens, is_left=False),
            index,
            "_signature",
        )
        .where(
            "_left_seeks <=> (size(_left_tokens) <= size(_tokens)) AND "
            "size(array_intersect(_left_tokens, _tokens)) <=> least(size(_left_tokens), size(_tokens))"
        )
        .drop("_signature", "_tokens", "_seeks", "_left_tokens", "_left_seeks")
    )


def fuzzy_name_join(
    left: Staged, right: DataFrame, name_columns: tuple[str, str], threshold: float
) -> DataFrame:
    """Join rows whose names, ignoring initials and spaces, have a ``similarity`` of at least ``threshold``.

    Each distinct spelling in the left table is compared once, and only against the length bands
    that could meet the threshold. This pruning drops no matches.
    """
    spelling_columns = ("_left_spelling", "_right_spelling")
    # Adding the spelling column at most doubles the row size.
    left_with_spelling = Staged(
        left.frame.withColumn(spelling_columns[0], compact_name(name_columns[0])),
        2 * left.size,
    )
    max_log_ratio = -math.log(max(1 - max_edit_rate(threshold), 1e-9))
    band_width = max(max_log_ratio, math.log(_MIN_BAND_RATIO))

    def length_band_sql(column: str, offset: float) -> str:
        return f"floor((ln(greatest(length({column}), 1)) + {offset}D) / {band_width}D)"

    bands_sql = f"explode(sequence({length_band_sql(spelling_columns[0], -max_log_ratio)}, {length_band_sql(spelling_columns[0], max_log_ratio)})) AS _band"
    left_banded = stage(
        left_with_spelling.frame.select(spelling_columns[0])
        .distinct()
        .selectExpr("*", bands_sql)
    )
    right_banded = right.withColumn(
        spelling_columns[1], compact_name(name_columns[1])
    ).withColumn("_band", expr(length_band_sql(spelling_columns[1], 0)))
    matches = spelling_join(
        left_banded, right_banded, spelling_columns, threshold, ["_band"]
    )
    return skew_join(matches, left_with_spelling, spelling_columns[0]).drop(
        *spelling_columns, "_band"
    )


def _explode_signatures(
    df: DataFrame, name_column: str, common_tokens: Sequence[str], is_left: bool
) -> DataFrame:
    """Explode each name into one row per signature: a token or token pair that it probes with or is indexed by."""
    # A name made only of initials is used as its own single token, which no other name can contain.
    sorted_tokens = sort_by_rarity(
        expr(f"if(size(_tokens) = 0, array({name_column}), _tokens)"), common_tokens
    )
    pair_template = "least({0}, {1}) || ' ' || greatest({0}, {1})"
    rarest_pair_sql = pair_template.format("_tokens[0]", "_tokens[1]")
    later_pairs_sql = f"transform(slice(_tokens, i + 2, size(_tokens)), later -> {pair_template.format('token', 'later')})"
    all_pairs_sql = f"flatten(transform(_tokens, (token, i) -> {later_pairs_sql}))"
    # A trailing space marks the single tokens of a long name; multi-token names probe with this form too.
    unpaired_sql = "transform(_tokens, token -> token || ' ')"
    return (
        df.withColumn("_tokens", name_tokens(name_column))
        .withColumn("_tokens", sorted_tokens)
        .selectExpr(
            "*",
            f"if(size(_tokens) = 1, _tokens, array({rarest_pair_sql}, _tokens[0] || ' ')) AS _sought",
            f"_tokens || if(size(_tokens) <= {_MAX_PAIRED_TOKENS}, {all_pairs_sql}, {unpaired_sql}) AS _offered",
        )
        .selectExpr("*", "posexplode(_sought || _offered) AS (_place, _phrase)")
        .selectExpr(
            *df.columns,
            "_tokens",
            "_place < size(_sought) AS _seeks",
            f"xxhash64(_phrase, (_place < size(_sought)) = {is_left}) AS _signature",
        )
    )

"""Exact similarity joins on titles and on spellings.

Spark groups the rows by their equi-join keys and splits hot groups into cells of bounded size.
Within each task, an index of text segments generates candidate pairs with no false negatives, and
native Spark expressions verify them. A string has about as many index entries as characters, so
building the index after the shuffle moves a small fraction of the data that a join on segments would.

A staged left table of at most 3 MiB is broadcast to every task instead, and the right table is
not shuffled at all. Otherwise both are scanned twice and should be cheap to read.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import IntegralType, StringType, StructType

from shelfmark.functions.similarity import (
    max_edit_rate,
    meets_threshold,
    spelling_similarity,
    title_score,
    title_similarity,
)
from shelfmark.kernels.bundles import PairFinder, PairingSpec
from shelfmark.kernels.candidates import candidate_pairs
from shelfmark.kernels.nearest import nearest_candidates
from shelfmark.plans.cells import BundleBudget, split_into_cells
from shelfmark.plans.checkpoints import Staged

# Rows are weighted by text length, so that a bundle holds about 7.7 million characters.
# Larger cells shuffle fewer replicas of a hot group's rows; a task indexes each cell in chunks.
_ROW_WEIGHT = "greatest(length({}), 16) / 64"
_INDEXED_BUDGET = BundleBudget(rows=120_000, pairs=1_200_000_000)
_NEAREST_BUDGET = BundleBudget(rows=120_000, pairs=1_200_000_000, left_cost=40)
_SMALL_TABLE_BYTES = 3 * 1024 * 1024


def title_join(
    left: DataFrame | Staged,
    right: DataFrame,
    titles: tuple[str, str],
    threshold: float,
    on: Sequence[str],
) -> DataFrame:
    """Join rows that have equal ``on`` keys and whose title keys satisfy the title matching rule.

    ``titles`` names the left and right title columns. The tables must share no column names except ``on``.
    The result has the columns of both plus ``title_score``, with one row per matching pair.
    """
    find_pairs = partial(candidate_pairs, rate=max_edit_rate(threshold), whole=False)
    return _filter_by_title_score(
        _candidates(left, right, titles, on, find_pairs, _INDEXED_BUDGET),
        titles,
        threshold,
    )


def title_self_join(
    rows: DataFrame, title: str, threshold: float, on: Sequence[str]
) -> DataFrame:
    """Self-join a table as in :func:`title_join`, returning each pair of different titles once.

    Columns other than ``on`` appear twice: suffixed ``_a`` for the shorter title and ``_b`` for the other.
    """
    non_key_columns = [name for name in rows.columns if name not in on]
    left, right = (
        rows.selectExpr(*on, *(f"{name} AS {name}_{side}" for name in non_key_columns))
        for side in "ab"
    )
    title_a, title_b = titles = (f"{title}_a", f"{title}_b")
    find_pairs = partial(
        candidate_pairs, rate=max_edit_rate(threshold), whole=False, both_ways=False
    )
    pairs = _candidates(left, right, titles, on, find_pairs, _INDEXED_BUDGET)
    return _filter_by_title_score(
        pairs.where(f"length({title_a}) < length({title_b}) OR {title_a} < {title_b}"),
        titles,
        threshold,
    )


def spelling_join(
    left: DataFrame | Staged,
    right: DataFrame,
    text_columns: tuple[str, str],
    threshold: float,
    on: Sequence[str],
) -> DataFrame:
    """Join like :func:`title_join`, but on whole-string ``similarity``."""
    find_pairs = partial(candidate_pairs, rate=max_edit_rate(threshold), whole=True)
    return (
        _candidates(left, right, text_columns, on, find_pairs, _INDEXED_BUDGET)
        .withColumn("similarity", spelling_similarity(*text_columns, floor=threshold))
        .where(meets_threshold(col("similarity"), threshold))
    )


def nearest_title_join(
    left: DataFrame,
    right: DataFrame,
    titles: tuple[str, str],
    on: Sequence[str],
    per: str,
) -> DataFrame:
    """For each value of ``per``, return the pairs with the most similar right title, with no minimum score.

    ``title_score`` is the similarity alone, without containment, and titles must be non-empty.
    Ties are broken by keeping the first title in code point order.
    """
    rank_window = Window.partitionBy(per).orderBy(desc("title_score"), titles[1])
    return (
        _candidates(left, right, titles, on, nearest_candidates, _NEAREST_BUDGET)
        .withColumn("title_score", title_similarity(*titles))
        .withColumn("_rank", rank().over(rank_window))
        .where("_rank = 1")
        .drop("_rank")
    )


def _filter_by_title_score(
    pairs: DataFrame, titles: tuple[str, str], threshold: float
) -> DataFrame:
    scored = pairs.withColumn("title_score", title_score(*titles, floor=threshold))
    return scored.where(meets_threshold(col("title_score"), threshold))


def _candidates(
    left: DataFrame | Staged,
    right: DataFrame,
    text_columns: tuple[str, str],
    on: Sequence[str],
    find_pairs: PairFinder,
    budget: BundleBudget,
) -> DataFrame:
    broadcast_left = (
        isinstance(left, Staged)
        and left.fits_broadcast
        and left.size <= _SMALL_TABLE_BYTES
    )
    left, right = (
        df.where(" AND ".join(f"{name} IS NOT NULL" for name in (text_column, *on)))
        for df, text_column in zip(
            (left.frame if isinstance(left, Staged) else left, right), text_columns
        )
    )
    right_fields = [field for field in right.schema if field.name not in on]
    pairing = PairingSpec(
        find_pairs, left.columns, [field.name for field in right_fields], text_columns
    )

    def add_group_key(rows: DataFrame, cell_sql: str) -> DataFrame:
        is_simple_key = len(on) == 1 and isinstance(
            rows.schema[on[0]].dataType, StringType | IntegralType
        )
        group_sql = (
            f"{cell_sql} || ' ' || {on[0]}"
            if is_simple_key
            else f"to_json(struct({', '.join([cell_sql, *on])}))"
        )
        return rows.selectExpr("*", f"{group_sql} AS _group")

    if broadcast_left:
        schema = StructType([*left.schema, *right_fields])
        return add_group_key(right, "0").mapInArrow(
            pairing.against(add_group_key(left, "0").toArrow()), schema
        )
    weights = (_ROW_WEIGHT.format(text_columns[0]), _ROW_WEIGHT.format(text_columns[1]))
    grid = split_into_cells(left, right, on, budget, weights=weights)
    combined = grid.place(grid.left.unionByName(grid.right, allowMissingColumns=True))
    schema = combined.drop("_cell", "_bundle").schema
    return (
        add_group_key(combined, "_cell")
        .groupBy("_bundle")
        .applyInArrow(pairing.within_bundle(), schema)
    )
